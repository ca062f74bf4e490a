"""Privacy transforms: PII masking, per-group column masks and row filters.

Group membership is an explicit argument: these are data transforms applied
when publishing a view for a group, not access control.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import col_, trim_blanks


def card_last4(card: str | Column) -> Column:
    """'****-****-****-' and the last four digits of the card number."""
    return F.concat(F.lit("****-****-****-"), F.substring(col_(card), -4, 4))


def name_token(name: str | Column) -> Column:
    """Lower-case hex SHA-256 of the trimmed, lower-cased name."""
    return F.sha2(F.lower(trim_blanks(name)), 256)


def mask_pii(df: DataFrame, card: str = "card_number", name: str = "cardholder_name") -> DataFrame:
    """Replace the card number by its last four digits and the name by a token; drop the raw columns."""
    return (df.withColumns({"card_number_masked": card_last4(card), "cardholder_token": name_token(name)})
            .drop(card, name))


def partial_email(c: str | Column) -> Column:
    """First two characters, '***@' and the domain (empty when there is no '@')."""
    e = col_(c)
    domain = F.when(F.instr(e, "@") > 0, F.substr(e, F.instr(e, "@") + 1)).otherwise(F.lit(""))
    return F.concat(F.substring(e, 1, 2), F.lit("***@"), domain)


@dataclass
class ColumnMask:
    """Per group, first match wins: (group, mask) pairs, then a default mask.

    A mask is "clear", "hash", "partial_email", a constant string or None (NULL).
    NULL input stays NULL under every mask.
    """

    rules: list[tuple[str, str | None]]
    default: str | None


def _mask_expr(c: Column, mask: str | None) -> Column:
    if mask == "clear":
        return c
    if mask == "hash":
        return F.sha2(c, 256)
    if mask == "partial_email":
        return partial_email(c)
    if mask is None:
        return F.lit(None).cast("string")
    return F.lit(mask)


def apply_column_masks(df: DataFrame, policies: dict[str, ColumnMask], groups: set[str]) -> DataFrame:
    """Mask each policy column for the caller's ``groups`` (first matching rule wins)."""
    out = {}
    for column, policy in policies.items():
        mask = policy.default
        for group, rule in policy.rules:
            if group in groups:
                mask = rule
                break
        c = F.col(column)
        out[column] = F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_mask_expr(c, mask))
    return df.withColumns(out)


# Contact-data masks of the customer view: compliance sees clear values,
# BI developers partial e-mail and hashed phone, everyone else constants.
CUSTOMER_CONTACT_MASKS = {
    "email": ColumnMask([("compliance_full", "clear"), ("bi_developer", "partial_email")], "***@***.***"),
    "phone": ColumnMask([("compliance_full", "clear"), ("bi_developer", "hash")], "***MASKED***"),
}


def mask_customer_contacts(df: DataFrame, groups: set[str]) -> DataFrame:
    return apply_column_masks(df, CUSTOMER_CONTACT_MASKS, groups)


@dataclass
class RowFilterPolicy:
    """Groups that see every row, and regional groups that see rows whose column is in a list."""

    all_rows_groups: list[str] = field(default_factory=list)
    regional: dict[str, tuple[str, list[str]]] = field(default_factory=dict)


def apply_row_filter(df: DataFrame, policy: RowFilterPolicy, groups: set[str]) -> DataFrame:
    """Keep rows visible to ``groups``: the OR of every granted predicate (none: no rows)."""
    if any(g in groups for g in policy.all_rows_groups):
        return df
    granted = [F.col(col).isin(values) for g, (col, values) in policy.regional.items() if g in groups]
    if not granted:
        return df.filter(F.lit(False))
    keep = granted[0]
    for p in granted[1:]:
        keep = keep | p
    return df.filter(F.coalesce(keep, F.lit(False)))


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Named SQL scalar functions for masks, usable in any query of the session."""
    ddl = {
        "mask_email": "CREATE OR REPLACE TEMPORARY FUNCTION mask_email(e STRING) RETURNS STRING RETURN "
                      "CASE WHEN e IS NULL THEN NULL ELSE concat(substr(e, 1, 2), '***@', "
                      "CASE WHEN instr(e, '@') > 0 THEN substr(e, instr(e, '@') + 1) ELSE '' END) END",
        "mask_card": "CREATE OR REPLACE TEMPORARY FUNCTION mask_card(c STRING) RETURNS STRING RETURN "
                     "concat('****-****-****-', right(c, 4))",
        "name_token": "CREATE OR REPLACE TEMPORARY FUNCTION name_token(n STRING) RETURNS STRING RETURN "
                      "sha2(lower(trim(BOTH ' \\t' FROM n)), 256)",
    }
    for stmt in ddl.values():
        spark.sql(stmt)
    return list(ddl)


def class_probability(c: str | Column, index: int = 1) -> Column:
    """Element ``index`` of an ML probability vector as a double; NULL stays NULL."""
    from pyspark.ml.functions import vector_to_array

    return F.when(col_(c).isNull(), F.lit(None).cast("double")).otherwise(vector_to_array(col_(c))[index])

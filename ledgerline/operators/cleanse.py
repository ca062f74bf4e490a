"""Projection, filtering and deduplication operators for the silver layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import clean_lower, clean_upper, col_, empty_to_null, trim_blanks


def _order(order_by: Iterable[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order_by]


def dedup_latest(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """One row per key: the first row in ``order_by`` (e.g. ``F.desc("_ingest_ts")``).

    Written as ``row_number() == 1``; Spark plans it with a partial group
    limit before the shuffle, so re-sent copies are dropped map-side.  Callers
    give a total order (or the ties must be identical rows).
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return (df.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def dedup_exact(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop identical rows (NULLs equal), or keep one arbitrary row per ``subset``."""
    return df.dropDuplicates(subset) if subset else df.distinct()


def conform(df: DataFrame, schema: str | StructType, defaults: Mapping[str, object] | None = None,
            safe: bool = False) -> DataFrame:
    """Select, order and cast columns to a target schema given as DDL or ``StructType``.

    ``safe`` uses ``try_cast`` so bad text becomes NULL instead of failing the
    job; ``defaults`` fills NULLs afterwards.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    defaults = defaults or {}
    cols = []
    for field in struct.fields:
        c = F.col(field.name)
        c = c.try_cast(field.dataType) if safe else c.cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def filter_valid(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true (a NULL predicate drops the row)."""
    keep = F.lit(True)
    for p in predicates:
        keep = keep & F.coalesce(p, F.lit(False))
    return df.filter(keep)


def lookback(df: DataFrame, ts: str, as_of: str, days: int, include_end: bool = False) -> DataFrame:
    """Rows with ``ts`` in ``[as_of - days, as_of)``, or up to and at ``as_of``; literal bounds push into the scan."""
    end = F.to_timestamp(F.lit(as_of))
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.filter((F.col(ts) >= start) & (F.col(ts) <= end if include_end else F.col(ts) < end))


def normalize_text(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply named text rules per column: trim, upper, lower, title, blank_null, digits."""
    from ..functions.text import digits_only, title_words

    ops = {
        "trim": trim_blanks,
        "upper": clean_upper,
        "lower": clean_lower,
        "title": lambda c: title_words(trim_blanks(c)),
        "blank_null": lambda c: empty_to_null(trim_blanks(c)),
        "digits": digits_only,
    }
    return df.withColumns({name: ops[rule](col_(name)) for name, rule in rules.items()})


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """SQL ``UPDATE ... SET ... WHERE`` as a projection: rows that match get new values."""
    return df.withColumns({k: F.when(predicate, v).otherwise(F.col(k)) for k, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """SQL ``DELETE WHERE``: a NULL predicate keeps the row, as in SQL."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def derive_columns(df: DataFrame, generated: Mapping[str, Column]) -> DataFrame:
    """Generated columns (event date, month label, debit flag, absolute amount ...)."""
    return df.withColumns(dict(generated))


def local_time(ts: str | Column, tz: str | Column) -> Column:
    """The wall-clock time of a UTC instant in zone ``tz`` (daylight saving per zone)."""
    return F.from_utc_timestamp(col_(ts), col_(tz))


def utc_time(ts: str | Column, tz: str | Column) -> Column:
    """The UTC instant of a wall-clock time in zone ``tz``: the reverse of :func:`local_time`."""
    return F.to_utc_timestamp(col_(ts), col_(tz))

"""Code lookups, bands and the fixed lookup lists the bank's rules use."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# EU member states (ISO-2), the countries whose residents are EU data subjects.
EU_COUNTRIES = ["AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "HU",
                "IE", "IT", "LV", "LT", "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE"]

# Merchant category code -> category for core-banking landing files.
LANDING_MCC_CATEGORIES = {
    "0000": "Payroll / Internal",
    "4511": "Airlines",
    "5200": "Home Improvement",
    "5411": "Grocery Stores",
    "5541": "Service Stations / Fuel",
    "5734": "Electronics / Software",
    "5732": "Electronics Stores",
    "5912": "Drug Stores / Pharmacies",
    "5944": "Jewelry Stores",
    "5999": "Online Retail / Misc",
    "6012": "Financial Institutions / Transfers",
    "6552": "Real Estate / Mortgage",
}

# Card merchant codes treated as high risk by the card risk score (ATM cash, wire transfer).
HIGH_RISK_MCC = ["6011", "4829"]


def map_codes(c: str | Column, mapping: dict[str, str], default: str | Column | None = "other") -> Column:
    """Look a code up in a literal map.

    ``default="other"`` gives ``Other (<code>)`` for unknown codes (``Other ()``
    for NULL), a string gives that fixed value, ``None`` gives NULL.
    """
    code = col_(c)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    hit = F.try_element_at(lookup, code)
    if isinstance(default, Column):
        fallback = default
    elif default == "other":
        fallback = F.concat(F.lit("Other ("), F.coalesce(code, F.lit("")), F.lit(")"))
    elif default is None:
        fallback = F.lit(None).cast("string")
    else:
        fallback = F.lit(default)
    return F.coalesce(hit, fallback)


def band(c: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label by the highest edge reached, lower edges inclusive; NULL stays NULL.

    ``labels`` has one more entry than ``edges`` (the label below the first edge).
    """
    value = col_(c)
    expr = F.lit(labels[0])
    for edge, label in zip(edges, labels[1:]):
        expr = F.when(value >= F.lit(edge), F.lit(label)).otherwise(expr)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr)


def credit_band(c: str | Column) -> Column:
    return band(c, [650, 700, 750], ["POOR", "FAIR", "GOOD", "EXCELLENT"])


def income_band(c: str | Column) -> Column:
    return band(c, [75000, 150000], ["LOW", "MID", "HIGH"])


def amount_bucket(abs_amount: str | Column) -> Column:
    """Card amount size: under 25 micro, under 100 small, under 500 medium, else large."""
    a = col_(abs_amount)
    return (F.when(a < 25, "micro").when(a < 100, "small").when(a < 500, "medium")
            .otherwise("large"))

"""Surrogate keys, change-detection hashes and deterministic hash selection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

NULL_TOKEN = "\\N"


def md5_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the columns' text joined by '|' (NULL written as \\N)."""
    return F.md5(null_safe_concat(*cols))


def null_safe_concat(*cols: str | Column, sep: str = "|") -> Column:
    """Join the text of ``cols`` with ``sep``, writing NULL as the two characters \\N.

    ``concat_ws`` skips NULLs, so ("a", NULL, "b") and ("a", "b", NULL) would
    share an input; an explicit token keeps every row's input distinct.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.concat_ws(sep, *parts)


def md5_prefix_bucket(c: str | Column, modulus: int, hex_digits: int = 8) -> Column:
    """First ``hex_digits`` hex digits of MD5(c) as an unsigned integer, modulo ``modulus``.

    The same key always lands in the same bucket, on every run and at every
    scale, so samples and splits built on it are reproducible.
    """
    return F.pmod(F.conv(F.substring(F.md5(col_(c).cast("string")), 1, hex_digits), 16, 10)
                  .cast("bigint"), F.lit(modulus))

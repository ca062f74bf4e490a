"""Text cleansing expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Remove spaces and tabs at both ends (SQL ``TRIM(BOTH ' \\t' FROM c)``)."""
    return F.trim(col_(c), F.lit(BLANKS))


def clean_upper(c: str | Column) -> Column:
    """Trimmed of spaces and tabs, then upper-cased."""
    return F.upper(trim_blanks(c))


def clean_lower(c: str | Column) -> Column:
    return F.lower(trim_blanks(c))


def empty_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only white space."""
    c = col_(c)
    return c.isNull() | c.rlike(r"^\s*$")


def capitalize_first(c: str | Column) -> Column:
    """First character upper-case, the rest lower-case ("PREMIUM" -> "Premium")."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def title_words(c: str | Column) -> Column:
    """Each blank-separated word: first character upper-case, rest lower-case.

    Unlike ``initcap`` only blanks separate words, so "o'neil" keeps its
    lower-case n.
    """
    words = F.split(col_(c), " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                              F.lower(F.substr(w, F.lit(2))))),
        " ")


def digits_only(c: str | Column) -> Column:
    """Every non-digit removed; empty becomes NULL."""
    return empty_to_null(F.regexp_replace(col_(c), r"[^0-9]", ""))


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains at least one of ``needles`` (plain substrings)."""
    return reduce(lambda a, b: a | b, [text.contains(n) for n in needles])

"""Quality rules whose thresholds follow the documents of each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table

BLANK = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Measures compared with the group's quartiles, and the least spread that counts, so that
#: a group of near-equal documents doesn't turn small differences into failures.
MEASURES = {"word_length": 1.0, "symbol_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.1}


def _longs(value: Column) -> Column:
    return value.cast("long")


def text_metrics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each text: words between white space, their characters, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words``
    counts words in runs of three that the text has at least twice. Null is a text without
    words. Also returns ``lang``, ``source`` and ``n_lines`` (lines with a word).
    """
    given = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    rows = docs.select(F.col(id_col).alias("id"), *given, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select(
        "id", "lang", "source", F.translate("text", BLANK, "").alias("solid"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1)).alias("words"))
    at = F.sequence(F.lit(0), F.size("words") - 3)
    runs = F.transform(at, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.select(
        "id", "lang", "source", F.size("words").alias("n_words"), F.length("solid").alias("word_chars"),
        (F.length("solid") - F.length(F.translate("solid", SYMBOLS, ""))).alias("n_symbols"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 3, runs).otherwise(F.array().cast("array<long>")).alias("runs"))
    # equal runs are neighbours once sorted; their places are then sorted again to count each word once
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    twice = F.filter("placed", lambda x, j: F.coalesce(x.h == F.get("placed", j + 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get("placed", j - 1).h, F.lit(False)))
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda x: x.i))).drop("placed")
    covered = F.transform("places", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("places", j + 1) - p, F.lit(3))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    return rows.select(F.col("id").alias(id_col), "lang", "source", _longs(F.col("n_lines")).alias("n_lines"),
                       *(_longs(repeated if c == "n_repeat_words" else F.col(c)).alias(c) for c in METRICS))


def _measures(metrics: DataFrame) -> DataFrame:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return metrics.withColumns({"word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
                                "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")})


def adaptive_limits(measured: DataFrame, reach: float = 3.0) -> DataFrame:
    """Lower and upper limits of each measure by ``lang`` and ``source``.

    Limits lie ``reach`` times the distance between the group's own quartiles beyond these,
    however small the group is. Quartiles come from one sketch for each group.
    """
    sketch = lambda c: F.kll_sketch_agg_double(c, F.lit(1024)).alias(c)
    groups = measured.groupBy("lang", "source").agg(*map(sketch, MEASURES)).checkpoint()
    limits = []
    for c, spread in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for q in (0.25, 0.75))
        width = reach * F.greatest(high - low, F.lit(spread))
        limits += [(low - width).alias(f"{c}_low"), (high + width).alias(f"{c}_high")]
    return groups.select(F.col("lang").alias("lang_"), F.col("source").alias("source_"), *limits)


def judge(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Metrics of each document, ``base_failed`` and ``kept``; one row for each row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``most_repeated`` of them in
    repeated runs. Other documents are ``kept`` unless a measure is beyond the limits of
    their language and source (:func:`adaptive_limits`). Missing languages or sources
    are groups like any other.
    """
    checkpoint_root(docs.sparkSession)
    measured = _measures(text_metrics(docs, id_col, text_col)).checkpoint()
    limits = adaptive_limits(measured)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    inside = F.lit(True)
    for c in MEASURES:
        inside = inside & F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high"))
    same = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
    return measured.join(limits, same, "left").select(
        id_col, *METRICS, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"), "lang", "source", *MEASURES)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metrics and verdict of each document: at least 50 words, at most half of them repeated, and usual for its group."""
    return judge(table(spark, sf_dir, "documents"), min_words=50, most_repeated=0.5)

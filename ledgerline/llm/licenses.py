"""Licence notices in texts, found by a positional index of rare words."""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table


class Notice(NamedTuple):
    """A licence's ``label``, the wording of a notice and the ``key`` phrase in it that must be there."""

    label: str
    wording: str
    key: str


#: Phrases that name a licence wherever they stand.
NAMES = [Notice("mit", "mit license", "mit license"), Notice("apache", "apache license", "apache license"),
         Notice("gpl", "general public license", "general public license")]
#: Opening words of common notices.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
]
WORD = r"([0-9a-z\x{80}-\x{10FFFF}]+)"


def _notice_words(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """One row for each word of each notice: its place, and whether it is in the key phrase."""
    rows = []
    for n, notice in enumerate(notices):
        words, key = notice.wording.split(), notice.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rows += [F.struct(F.lit(n).alias("notice"), F.lit(notice.label).alias("label"), F.lit(w).alias("word"), F.lit(i).alias("offset"),
                          F.lit(at <= i < at + len(key)).alias("in_key")) for i, w in enumerate(words)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_notices(docs: DataFrame, notices: list[Notice], id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Word counts of the documents, and each place of a notice's key phrase.

    Words are runs of digits, letters and non-ASCII characters, in lower case. How many
    documents have a word makes it rare or common. Each notice is looked up by the rarest
    word of its key phrase; a hit fixes where its other words should stand, and the
    place counts if the whole key phrase is there. ``score`` is the share of the notice's
    words in place, weighed by rarity.

    Returns (``id``, ``text_key``, ``n_words``) with a row for each document, and (``id``,
    ``text_key``, ``notice``, ``label``, ``start`` of the key phrase, ``score``).
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    vocabulary = sorted({w for n in notices for w in n.wording.split()})
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = texts.select("id", F.xxhash64("text").alias("text_key"),
                         F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(1)).alias("words"))
    known = words.withColumn("present", F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
    complete = (F.size(F.array_except(F.array(*map(F.lit, re.split(" ", k))), "present")) == 0 for k in sorted({n.key for n in notices}))
    places = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x.word.isin(vocabulary))
    scanned = known.select("id", "text_key", F.size("words").cast("long").alias("n_words"), "present",
                           F.when(reduce(lambda a, b: a | b, complete), places).alias("places")).checkpoint()

    total = scanned.agg(F.count(F.lit(1)).alias("documents"))
    having = scanned.select(F.explode("present").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    # a row for each word of the notices, whatever the documents
    index = (_notice_words(spark, notices).join(having, "word", "left").crossJoin(total)
             .withColumn("weight", F.log((F.col("documents") + 1) / (F.coalesce("having", F.lit(0)) + 0.5))).drop("having", "documents")).checkpoint()
    whole = index.groupBy("notice").agg(F.sum("weight").alias("whole"), F.sum(F.col("in_key").cast("int")).alias("key_words"),
                                        F.min(F.when(F.col("in_key"), F.col("offset"))).alias("key_at"),
                                        F.max_by("offset", F.when(F.col("in_key"), F.struct("weight", "offset"))).alias("rarest"))
    found = scanned.filter(F.size("places") > 0).select("id", "text_key", F.inline("places")).distinct()
    lookup = index.join(whole, "notice").filter("offset = rarest").select("notice", "word", "offset", "whole", "key_words", "key_at")
    starts = found.join(F.broadcast(lookup), "word").withColumn("begin", F.col("at") - F.col("offset")).drop("word", "at", "offset")
    expected = starts.join(F.broadcast(index), "notice")
    there = found.select(F.col("id").alias("id_"), F.col("text_key").alias("key_"), F.col("at").alias("at_"), F.col("word").alias("word_"))
    in_place = (F.col("id").eqNullSafe(F.col("id_")) & (F.col("text_key") == F.col("key_"))
                & (F.col("begin") + F.col("offset") == F.col("at_")) & (F.col("word") == F.col("word_")))
    met = (expected.join(there, in_place).groupBy("id", "text_key", "notice", "label", "begin", "whole", "key_words", "key_at")
           .agg(F.sum("weight").alias("weight"), F.sum(F.col("in_key").cast("int")).alias("met")))
    hits = met.filter("met >= key_words").select("id", "text_key", "notice", "label", (F.col("begin") + F.col("key_at")).cast("long").alias("start"),
                                                 F.least(F.lit(1.0), F.col("weight") / F.col("whole")).alias("score"))
    return scanned.select("id", "text_key", "n_words"), hits


def scan_licenses(docs: DataFrame, least_score: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of each document: one row for each row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of places that name a
    licence (``NAMES``). ``labels`` adds the notices (``NOTICES``) of which at least
    ``least_score`` is in place. ``score`` is the best of either, 0 without a licence. Null
    and empty texts have no words. Rows that repeat an id are documents of their own.
    """
    counts, hits = find_notices(docs, NAMES + NOTICES, id_col, text_col)
    base = F.col("notice") < len(NAMES)
    place = F.when(base, F.col("start"))
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    found = hits.groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        labels(base).alias("base_labels"), labels(base | (F.col("score") >= least_score)).alias("labels"),
        F.max(F.when(base | (F.col("score") >= least_score), F.col("score"))).alias("score"))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return counts.join(found, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or granted in each document."""
    return scan_licenses(table(spark, sf_dir, "documents"))

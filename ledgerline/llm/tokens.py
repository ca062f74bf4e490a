"""Exact token counts of documents, mostly by looking up the lengths of frequent words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import table

SPACE = "▁"
#: How many sketches one task merges at most, for tables of up to FAN_IN ** 4 partitions.
FAN_IN = 32
#: A word with the spaces before it. No piece of the vocabulary has a space after another character,
#: or a line end, so pieces never cross these borders.
PRE_TOKEN = f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"


@cache
def _model(path: str):
    """The tokenizer, and whether its pieces keep to the borders of pre-tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model, not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces) and model.encode("a  b\n ", out_type=str)[-1] == SPACE


def pre_tokens(text: Column) -> Column:
    """The pre-tokens of a text as an array, as the counting looks them up."""
    marked = F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))
    return F.regexp_extract_all(marked, F.lit(f"({PRE_TOKEN})"), F.lit(1))


class _Lengths(dict):
    """Token counts of pre-tokens: frequent ones are given, others are encoded once and kept up to a bound."""

    def __init__(self, model, known: dict[str, int], most: int):
        super().__init__(known)
        self.encode, self.known, self.most = model.encode, known, most
        self.border = len(model.encode("\n"))

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most + len(self.known):
            self.clear()
            self.update(self.known)
        # the tokenizer itself puts one space before a text; behind a line end a word has none
        self[word] = n = (len(self.encode(word[1:])) if len(word) > 1 and word[0] == SPACE
                          else len(self.encode("\n" + word)) - self.border)
        return n


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = 50_000) -> list[str]:
    """About the ``most`` most frequent pre-tokens of all documents, by a mergeable sketch.

    Each task keeps a sketch of bounded size, so no pre-token is shuffled. Sketches are
    merged in a tree, so no task reads those of all partitions.
    """
    words = docs.select(F.spark_partition_id().alias("part"), F.explode(pre_tokens(F.col(text_col).cast("string"))).alias("word"))
    group = F.floor(F.col("part") / FAN_IN).alias("part")
    sketches = words.groupBy(group).agg(F.expr(f"approx_top_k_accumulate(word, {4 * most})").alias("sketch"))
    for key in (group, group, F.lit(0).alias("part")):
        sketches = sketches.groupBy(key).agg(F.expr(f"approx_top_k_combine(sketch, {4 * most})").alias("sketch"))
    found = sketches.select(F.expr(f"approx_top_k_estimate(sketch, {most})").alias("top")).first()
    return [r["item"] for r in found["top"] if len(r["item"]) < 100] if found else []


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = 50_000, cached: int = 500_000) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a sentencepiece model that every executor can read, or
    one that only the driver can, which is then sent along. The counts are those of the
    library for whole texts, without begin or end tokens. The lengths of the ``frequent``
    most frequent words are broadcast; each worker encodes others itself and remembers
    up to ``cached`` of them. Null counts as an empty text: no bytes and no tokens.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    model, splits = _model(tokenizer)
    lengths = _Lengths(model, {}, 2 * frequent)
    known = spark.sparkContext.broadcast({w: lengths[w] for w in frequent_words(docs, text_col, frequent)} if splits else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, split = _model(SparkFiles.get(name))
        lengths, words = _Lengths(own, known.value, cached), re.compile(PRE_TOKEN).findall
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                if not split:
                    tokens.append(len(own.encode(text)))
                else:
                    tokens.append(sum(map(lengths.__getitem__, words(SPACE + text.replace(" ", SPACE)))) if text else 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of each document and whether it exceeds a context of ``limit`` tokens.

    The tokenizer is piece_bpe_32k.model in the folder TOKENIZER_DIR unless another path is given.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, sf_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)

"""From raw documents to a training mix: drop toxic ones, near copies, repeated passages and benchmark leaks, then mix sources.

Each stage takes the documents that the one before kept. All but the last return the
columns of ``documents``; the last adds ``copies``, how often training reads a document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import drop_contaminated
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.simhash import keep_one_of_each_group
from ledgerline.llm.substrings import remove_repeats
from ledgerline.llm.toxicity import learn_from_labels, score_toxicity
from ledgerline.session import checkpoint_root
from ledgerline.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7; null and empty texts score like any other."""
    model = learn_from_labels(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, name="toxicity_").filter("toxicity_ < 0.7").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle=4, max_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words that a document with a smaller id has.

    A text that loses a passage gets a new ``n_chars``; a document that loses all of its words is dropped.
    """
    left = remove_repeats(docs, size=50).filter("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of 10 words from the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), size=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix of 150 % of the words takes, sources weighing 5, 2 and 1 in turn, with ``copies``."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2)


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("repeats", cut_repeats), ("benchmark_leaks", drop_leaks), ("mix", mix_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written under spark.checkpoint.dir and read again."""
    docs, folder = table(spark, sf_dir, "documents"), f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Benchmark texts inside training documents, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..session import checkpoint_root
from ..sources.tables import table
from .bitmaps import hash_bitmap, in_bitmap
from .words import ALPHANUMERIC, BASES, Words, lists, slices, window_hashes, sliding_argmin

#: What a window is compared by: its length and 128 bits of hash of all its words.
KEYS = ["size", "a", "b"]


def _fingerprints(hashes: np.ndarray, start: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the ``gram`` consecutive words with the smallest hash in each window of ``size`` words."""
    gram = min(gram, size)
    grams = window_hashes(hashes, np.arange(max(0, len(hashes) - gram + 1)), gram)
    place = sliding_argmin(grams, size - gram + 1)[start] if len(start) else np.zeros(0, np.int64)
    return place, grams[place]


def benchmark_windows(benchmark: DataFrame, size: int = 10, gram: int = 5, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """All windows of ``size`` words of the items, each with its fingerprint; a shorter item is one window."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, counts = words.hashes(), words.counts()
            starts = {size: words.windows(size)} | {n: words.first[:-1][counts == n] for n in set(counts[(counts > 0) & (counts < size)])}
            found = [[words.text[start], _fingerprints(hashes, start, n, gram)[1], np.full(len(start), n),
                      *(window_hashes(hashes, start, n, base) for base in BASES)] for n, start in starts.items()]
            text, *keys = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text)),
                                              *(pa.array(k.astype(np.int64)) for k in keys)], ["item_id", "fingerprint", *KEYS])

    fields = [StructField(k, LongType()) for k in ("fingerprint", *KEYS)]
    return items.mapInArrow(run, StructType([items.schema["item_id"], *fields])).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, gram: int = 5, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Word counts of the documents, and where windows of the benchmark occur in them.

    Of each window of ``size`` words the smallest hash of ``gram`` consecutive words is its
    fingerprint. Equal windows have equal fingerprints, so every shared span of ``size``
    words is found. Neighbouring windows mostly share one, which is kept once, with its place.
    Documents and items are joined on fingerprints. Only hits are extended to the windows
    around them, which are compared by 128 bits of hash. Items shorter than ``size`` words are matched whole.

    A bitmap of fixed size has the benchmark's fingerprints, so few fingerprints of clean
    documents are shuffled; however large the benchmark, none that matches is lost.

    Returns (``doc_id``, ``text_key``, ``n_words``) with a row for each document,
    (``doc_id``, ``text_key``, ``start``, ``size``) with a row for each place where a window
    of any item occurs, counted in words from 0, and (``doc_id``, ``text_key``, ``item_id``) with
    the items found. ``text_key`` tells apart rows that share an id. Places and items are found
    apart, so a phrase that many items share doesn't multiply the places it has in a document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items = benchmark_windows(benchmark, size, gram, item_col, item_text_col).checkpoint()
    sizes = sorted({size, *(r[0] for r in items.select("size").distinct().collect())})
    known = spark.sparkContext.broadcast(hash_bitmap(items, "fingerprint"))
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    columns = {"start": LongType(), "size": LongType(), "fingerprint": LongType(), "a": ArrayType(LongType()), "b": ArrayType(LongType())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            text, found = [], []
            for n in sizes:
                start = words.windows(n)
                place, prints = _fingerprints(hashes, start, n, gram)
                hit = in_bitmap(known.value, prints)
                start, place, prints = start[hit], place[hit], prints[hit]
                first = np.flatnonzero(np.diff(place, prepend=-1))  # windows with the same fingerprint follow each other
                around = np.diff(np.append(first, len(start)))
                text.append(words.text[start[first]])
                found.append([pa.array((start[first] - words.first[text[-1]]).astype(np.int64)), pa.array(np.full(len(first), n, np.int64)),
                              pa.array(prints[first].view(np.int64)),
                              *(lists(around, pa.array(window_hashes(hashes, start, n, base).view(np.int64))) for base in BASES)])
            text = np.concatenate(text)
            order, counts = pa.array(np.argsort(text, kind="stable")), np.bincount(text, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(words.counts().astype(np.int64)),
                 *(lists(counts, pa.concat_arrays(c).take(order)) for c in zip(*found))], ["doc_id", "text_key", "n_words", *columns])

    schema = StructType([rows.schema["doc_id"], rows.schema["text_key"], StructField("n_words", LongType()),
                         *(StructField(c, ArrayType(t)) for c, t in columns.items())])
    scanned = rows.mapInArrow(run, schema).checkpoint()
    prints = scanned.filter(F.size("start") > 0).select("doc_id", "text_key", F.inline(F.arrays_zip(*columns)))
    hits = prints.join(items.select("size", "fingerprint").distinct(), ["size", "fingerprint"])
    windows = hits.select("doc_id", "text_key", "size", "start", F.posexplode(F.arrays_zip("a", "b")).alias("offset", "hash"))
    windows = windows.select("doc_id", "text_key", (F.col("start") + F.col("offset")).alias("start"), "size", "hash.a", "hash.b")
    places = windows.join(items.select(*KEYS).distinct(), KEYS).checkpoint()
    found = places.select("doc_id", "text_key", *KEYS).distinct().join(items, KEYS).select("doc_id", "text_key", "item_id").distinct()
    return scanned.select("doc_id", "text_key", "n_words"), places.select("doc_id", "text_key", "start", "size").distinct(), found


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """How much of each document is in the benchmark: one row for each row of ``docs``.

    Columns: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside any occurrence)
    and ``items`` (sorted ids of the items that occur, as strings). Takes the options of
    :func:`find_passages`. Null and blank texts have no words and match nothing, as do
    items without words; items without an id hit words but aren't listed.
    """
    counts, places, items = find_passages(docs, benchmark, **options)
    document = Window.partitionBy("doc_id", "text_key").orderBy("start", "size")
    reached = F.coalesce(F.max(F.col("start") + F.col("size")).over(document.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.lit(0), F.col("start") + F.col("size") - F.greatest(reached, "start"))
    key = [F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")]
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("text_key").eqNullSafe(F.col("hit_key"))
    hit = places.withColumn("new", new).groupBy(*key).agg(F.sum("new").alias("n_hit"))
    held = items.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    out = counts.join(hit, same, "left").drop("hit_id", "hit_key").join(held, same, "left")
    return out.select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that have no passage of the benchmark, unchanged."""
    _, places, _ = find_passages(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    hits = places.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    same = F.col(id_col).eqNullSafe(F.col("hit_id")) & (F.xxhash64(F.col(text_col).cast("string")) == F.col("hit_key"))
    return docs.join(hits, same, "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of the benchmark in each document, by windows of 10 words."""
    found = contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

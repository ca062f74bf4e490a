"""Removing passages that repeat across documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..session import checkpoint_root
from ..sources.tables import table
from .bitmaps import hash_bitmap, in_bitmap
from .words import BASES, TOKENS, Words, slices, sliding_argmin, window_hashes

#: A window with more than one in SPREAD of all repeated places is split, so fewer than SPREAD windows are.
SPREAD = 1000


def _half_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, starts of windows of ``size``, and for each the place and hash of the half window that stands for it."""
    half, hashes, start = max(1, size // 2), words.hashes(), words.windows(size)
    halves = window_hashes(hashes, np.arange(max(0, len(hashes) - half + 1)), half)
    place = sliding_argmin(halves, size - half + 1)[start] if len(start) else start
    return hashes, start, place, halves


def repeated_windows(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     bits: int = 27) -> DataFrame:
    """Windows of ``size`` words that also start in a document with a smaller id: (``id``, ``start``).

    Works up from half the length. Each window is stood for by the half window in it
    with the smallest hash, so equal windows choose alike and neighbours mostly share one:
    about one word in 13 starts a chosen half of 25 words. Halves found in one document
    only can't be part of a repeated window. Windows around the others are extended
    to the full length and compared by 96 bits of hash. Longer repeats need no further
    doubling, since each of their words is in a repeated window of this length.

    Which halves repeat is told to the readers of the texts by a bitmap of ``2 ** bits``
    bits. With more repeated halves than bits more windows are compared, to the same result.
    Places of a window that very many documents share are compared in several tasks.
    """
    spark = docs.sparkSession
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), TOKENS)
            _, _, place, hashes = _half_windows(words, size)
            chosen = np.unique(place)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(words.text[chosen])),
                                              pa.array(hashes[chosen].view(np.int64))], ["id", "half"])

    found = texts.mapInArrow(halves, StructType([texts.schema["id"], StructField("half", LongType())]))
    shared = found.groupBy("half").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    known = spark.sparkContext.broadcast(hash_bitmap(shared, "half", bits))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), TOKENS)
            hashes, start, place, half = _half_windows(words, size)
            start = start[in_bitmap(known.value, half[place])]
            text = words.text[start]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), pa.array((start - words.first[text]).astype(np.int32)),
                 pa.array(window_hashes(hashes, start, size, BASES[0]).view(np.int64)),
                 pa.array(window_hashes(hashes, start, size, BASES[1]).astype(np.uint32).view(np.int32))], ["id", "start", "a", "b"])

    fields = [StructField("start", IntegerType()), StructField("a", LongType()), StructField("b", IntegerType())]
    windows = texts.mapInArrow(extended, StructType([texts.schema["id"], *fields]))
    path = f"{checkpoint_root(spark).rstrip('/')}/windows-{uuid.uuid4().hex}"
    windows.groupBy("a", "b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").write.parquet(path)
    owners = spark.read.parquet(path)
    total = owners.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * SPREAD / total).cast("int")
    split = owners.select("a", "b", parts.alias("parts")).filter("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.lit(0))
    windows = windows.join(F.broadcast(split), ["a", "b"], "left").select("id", "start", "a", "b", part.alias("part"))
    owners = owners.select("a", "b", "first", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return windows.join(owners, ["a", "b", "part"]).filter("first < id").select("id", "start")


def remove_repeats(docs: DataFrame, size: int = 50, keep_spacing: bool = True, id_col: str = "doc_id",
                   text_col: str = "text", bits: int = 27) -> DataFrame:
    """Cut each word that is in a window of ``size`` words which also starts in a document with a smaller id.

    Returns ``docs`` with what is left of each text and two more columns, ``n_words`` (before)
    and ``n_removed``; columns of these names are replaced. Kept words have the white
    space that followed them, or one space between them without ``keep_spacing``.

    Repeats within one document stay. Null texts stay null and, like blank ones, have no
    words. A document without an id is compared with none and stays whole. Rows that
    repeat an id lose the same places.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    names = [f"column_{i}" for i in range(len(docs.columns))]
    at, own_id = docs.columns.index(text_col), names[docs.columns.index(id_col)]
    cuts = repeated_windows(docs, size, id_col, text_col, bits)
    # a document's places are bounded by its own length
    cuts = cuts.groupBy("id").agg(F.collect_set("start").alias("starts"))
    joined = docs.toDF(*names).join(cuts, F.col(own_id) == F.col("id"), "left").select(*names, "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, names[at]):
            words = Words(batch.column(at), TOKENS)
            total, removed, kept = words.counts(), [], []
            for i, (text, starts) in enumerate(zip(batch.column(at), batch.column("starts"))):
                gone, text = 0, text.as_py()
                if starts.is_valid and text:
                    body, places = text.encode(), np.array(starts.values)
                    places = places[places + size <= total[i]]
                    change = np.bincount(places, minlength=total[i] + 1) - np.bincount(places + size, minlength=total[i] + 1)
                    cover = np.cumsum(change)[:-1] > 0
                    gone = int(cover.sum())
                    if gone:  # a word goes with the white space behind it
                        begin = words.start[words.first[i]:words.first[i + 1]] - words.offsets[i]
                        begin[0] = 0 if cover[0] else begin[0]
                        kept_bytes = np.ones(len(body), bool)
                        kept_bytes[begin[0]:] = np.repeat(~cover, np.diff(np.append(begin, len(body))))
                        text = np.frombuffer(body, np.uint8)[kept_bytes].tobytes().decode()
                removed.append(gone)
                kept.append(text if keep_spacing or text is None else b" ".join(text.encode().split()).decode())
            columns = [*batch.columns[:-1], pa.array(total.astype(np.int64)), pa.array(removed, pa.int64())]
            columns[at] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_removed"])

    fields = [StructField(n, StringType() if i == at else f.dataType) for i, (n, f) in enumerate(zip(names, docs.schema))]
    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(cut, schema).toDF(*docs.columns, "n_words", "n_removed")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    found = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"), size=50, keep_spacing=False)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

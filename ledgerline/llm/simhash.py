"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from ..session import checkpoint_root
from ..sources.tables import table
from .components import connected_components

BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the text's shingles, as a signed 64-bit number; zero if it has no words.

    ASCII letters are lower-cased and words are split at ASCII white space. A text
    of fewer words than ``shingle`` is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    at = [0, *accumulate(len(w) + 1 for w in words)]
    size, total, ones = min(shingle, len(words)), len(words) - min(shingle, len(words)) + 1, np.zeros(64, np.int64)
    for i in range(0, total, BLOCK):
        n = min(BLOCK, total - i)
        pieces = (joined[a:b - 1] for a, b in zip(at[i:i + n], at[i + size:i + size + n]))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(seed)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id_col``, ``fingerprint`` long) for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array((fingerprint(t.as_py(), shingle) for t in b.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), found], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["id"], StructField("fingerprint", LongType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _masks(low: int, high: int, radius: int) -> np.ndarray:
    """All ways to flip up to ``radius`` of the bits ``low`` to ``high``."""
    found, last = [0], [(0, low)]
    for _ in range(radius):
        last = [(m | 1 << b, b + 1) for m, start in last for b in range(start, high)]
        found += [m for m, _ in last]
    return np.array(found, np.uint64)


def _variants(prints: DataFrame, parts: list[tuple[int, int]], radius: int) -> DataFrame:
    """All variants within ``radius`` of the given bit ranges of each ``fingerprint``; other bits are zero."""
    plans = [(np.uint64((1 << high) - (1 << low)), _masks(low, high, radius)) for low, high in parts]
    step = max(1, (1 << 20) // sum(len(m) for _, m in plans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(whole), step):
                own = whole[i:i + step]
                for kept, masks in plans:
                    variant = ((own & kept)[:, None] ^ masks).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(variant.view(np.int64)), pa.array(
                        np.repeat(own, len(masks)).view(np.int64))], ["variant", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "variant long, fingerprint long")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    Two such fingerprints share a variant that lies within half the distance of
    either, so each fingerprint emits its ball of variants and those that meet on one
    are linked. Only neighbours in sorted order are, not all pairs: the members of one
    variant are within its ball, which also bounds their number. If ``max_bits`` is odd, two
    members can differ in one bit more, but not if one lies within the smaller half of the
    distance from the variant. Those come first in the order, and others are linked to the last of them.

    A ball of radius 2 has 2,081 variants, so fingerprints that can't have a partner are
    set aside first, by the same method on halves: one half of the bits holds at most
    half of the differences, and its ball of radius 1 has 33 variants. A half variant
    is of no use if one fingerprint alone has it, or two that differ in too many bits;
    the latter shows in the AND and OR of its members, without pairing them.
    """
    halves = _variants(prints, [(0, 32), (32, 64)], (max_bits // 2 + 1) // 2)
    useful = (halves.groupBy("variant")
              .agg(F.count(F.lit(1)).alias("n"), F.bit_and("fingerprint").alias("all"), F.bit_or("fingerprint").alias("any"))
              .filter((F.col("n") > 2) | ((F.col("n") == 2) & (_distance(F.col("all"), F.col("any")) <= max_bits))))
    candidates = halves.join(useful, "variant", "left_semi").select("fingerprint").distinct()
    balls = _variants(candidates, [(0, 64)], (max_bits + 1) // 2)
    members = Window.partitionBy("variant")
    before = F.lag("fingerprint").over(members.orderBy("fingerprint"))
    if max_bits % 2:
        inner = _distance(F.col("variant"), F.col("fingerprint")) <= max_bits // 2
        earlier = members.orderBy(~inner, "fingerprint").rowsBetween(Window.unboundedPreceding, -1)
        before = F.last(F.when(inner, F.col("fingerprint")), ignorenulls=True).over(earlier)
    return (balls.select(before.alias("a"), F.col("fingerprint").alias("b"))
            .filter(F.col("a").isNotNull() & (_distance(F.col("a"), F.col("b")) <= max_bits)).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of ``max_bits`` or fewer bits.

    Returns one row for each row of ``docs``: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group. Null, empty and blank texts have
    fingerprint zero and so form a group. A missing id gets a row too, but never names
    a group that has another id. Repeated rows are returned as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = connected_components(close_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group: one with its smallest id, or any if none has an id.

    Documents are told apart by id and a digest of the text, as ids can be missing or repeated.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), digest.alias("digest"))
    keyed = docs.withColumn("group_key_", key)
    found = near_duplicates(keyed, shingle, max_bits, "group_key_", text_col)
    kept = found.select(F.col("component_id").alias("kept_key_")).distinct()
    return keyed.dropDuplicates(["group_key_"]).join(kept, F.col("group_key_") == F.col("kept_key_"), "left_semi").drop("group_key_")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(table(spark, sf_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

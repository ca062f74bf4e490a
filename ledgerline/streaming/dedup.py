"""Deduplication of a stream against everything already written, whatever time a copy takes to arrive.

The ids written so far are kept as a Bloom filter of fixed size. A row whose id isn't in it is new. The few
others are compared with the table itself, of which only the days that they belong to are read. As the filter
fills up more rows take that second step; none is ever dropped or kept by the filter alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import BatchLog, VersionedTable

#: Bits of the filter: 8 MB, which is also what each task receives of it.
FILTER_BITS = 1 << 26
HASHES = 3
SEGMENT_BITS = 32_768


def _places(key: str, bits: int) -> list[Column]:
    """The bits that stand for an id, counted from 1 as the bitmap functions do."""
    return [F.pmod(F.xxhash64(F.col(key), F.lit(n)), F.lit(bits)) + 1 for n in range(HASHES)]


def filter_segments(rows: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """A Bloom filter of the ids as rows of 4 KB: ``segment`` and ``bytes``."""
    place = rows.select(F.explode(F.array(*_places(key, bits))).alias("place"))
    return (place.select(F.bitmap_bucket_number("place").alias("segment"), F.bitmap_bit_position("place").alias("bit"))
            .groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bytes")))


def may_contain(rows: DataFrame, segments: DataFrame, key: str, bits: int = FILTER_BITS, name: str = "seen") -> DataFrame:
    """Add ``name``: false if the id is certainly not in the filter. The filter's fixed size allows the broadcast."""
    out = rows.withColumn(name, F.lit(True))
    for place in _places(key, bits):
        at = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring("__bytes", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        one = segments.select(F.col("segment").alias("__segment"), F.col("bytes").alias("__bytes"))
        hit = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
        out = (out.join(F.broadcast(one), F.bitmap_bucket_number(place) == F.col("__segment"), "left")
               .withColumn(name, F.col(name) & hit).drop("__segment", "__bytes"))
    return out


def first_arrivals(rows: DataFrame, key: str, arrival: str) -> DataFrame:
    """Per id the first row to arrive, of several at once the least; rows without an id are dropped.

    Reduced before the shuffle, however often an id is sent.
    """
    first = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*rows.columns), F.struct(arrival, *[c for c in rows.columns if c != arrival])).alias("row"))
    return first.select("row.*")


def append_new(batch: DataFrame, batch_id: int, written: BatchLog, seen: VersionedTable, key: str, ts: str, arrival: str,
               bits: int = FILTER_BITS) -> None:
    """Append the rows of a micro-batch whose id isn't written yet.

    The table is partitioned by ``day``, the date of ``ts``. A copy mostly has the day of the first row, so ids that
    the filter knows are looked for there first. The few that are left, ids used again on another day or mistaken by
    the filter, are compared with the ids of all days. A batch that runs again doesn't see its own earlier attempt.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    rows = first_arrivals(batch, key, arrival).withColumn("day", F.to_date(ts))
    segments = seen.read(spark, before=batch_id)
    if segments is not None:
        rows = may_contain(rows, segments, key, bits).checkpoint()
        suspects = rows.filter("seen")
        days = [r[0] for r in suspects.select("day").distinct().collect()]
        old = written.read(spark, schema=rows.drop("seen").schema, before=batch_id)
        if days and old is not None:
            suspects = suspects.join(old.filter(F.col("day").isin(days)).select(key), key, "left_anti").checkpoint()
            if not suspects.isEmpty():
                suspects = suspects.join(old.select(key), key, "left_anti")
        rows = rows.filter("not seen").unionByName(suspects).drop("seen")
    rows = rows.checkpoint()
    written.write(rows, batch_id, partition_by=["day"])
    added = filter_segments(rows, key, bits)
    both = added if segments is None else segments.unionByName(added).groupBy("segment").agg(F.bitmap_or_agg("bytes").alias("bytes"))
    seen.write(both.coalesce(1), batch_id)

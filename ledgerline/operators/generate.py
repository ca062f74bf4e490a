"""Distributed table generation and test-data shaping, all from row numbers.

Every value is a pure function of a row number or key (hashes, modulo,
weighted picks), so generation runs on every executor in parallel and the
same inputs always give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..functions.keys import md5_prefix_bucket
from .rows import ordered_row_numbers


def unit_hash(*cols: str | Column, salt: str = "") -> Column:
    """A deterministic pseudo-random double in [0, 1) from the columns and a salt."""
    parts = [F.lit(salt)] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    h = F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 13), 16, 10).cast("double")
    return h / F.lit(float(16 ** 13))


def with_unit_hashes(ids: DataFrame, salts: dict[str, str]) -> DataFrame:
    """Add to a table of row numbers ``id`` one ``unit_hash`` of them for each column name and salt.

    Column expressions turn every hash into text and back, and repeat that in each branch that compares it;
    here whole batches are hashed once.
    """
    schema = StructType([ids.schema["id"], *[StructField(name, DoubleType()) for name in salts]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [b"|%d" % i for i in batch.column("id").to_numpy().tolist()]
            columns = [batch.column("id")]
            for salt in salts.values():
                start = salt.encode()
                digests = np.frombuffer(b"".join([md5(start + key).digest() for key in keys]), ">u8")
                # the first 13 hexadecimal digits of each
                columns.append(pa.array((digests[::2] >> 12) / 16.0 ** 13))
            yield pa.RecordBatch.from_arrays(columns, ["id", *salts])

    return ids.mapInArrow(run, schema)


def weighted_pick(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Pick a label by cumulative weight with ``u`` uniform in [0, 1)."""
    total = sum(w for _, w in choices)
    acc = 0.0
    cases = []
    for label, weight in choices:
        acc += weight / total
        cases.append((acc, label))
    expr = F.lit(cases[-1][1])
    for bound, label in reversed(cases[:-1]):
        expr = F.when(u < F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


@dataclass
class ColumnSpec:
    """How one generated column derives from the row number ``id``."""

    name: str
    kind: str  # "id", "choice", "uniform", "timestamp", "fk", "const"
    prefix: str = ""
    width: int = 0
    choices: list[tuple[str, float]] | None = None
    low: float = 0.0
    high: float = 1.0
    start: str = ""
    end: str = ""
    modulus: int = 1
    value: object = None


def generate_table(spark: SparkSession, n: int, columns: list[ColumnSpec],
                   num_partitions: int | None = None) -> DataFrame:
    """``n`` rows from ``spark.range``: padded ids, weighted categories, ranges, spans, keys."""
    df = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    hashed = {f"__u{i}": spec.name for i, spec in enumerate(columns) if spec.kind in ("choice", "uniform", "timestamp", "fk")}
    df = with_unit_hashes(df, hashed) if hashed else df
    cols = []
    for i, spec in enumerate(columns):
        u = F.col(f"__u{i}")
        if spec.kind == "id":
            c = F.concat(F.lit(spec.prefix), F.lpad(F.col("id").cast("string"), spec.width, "0")) \
                if spec.prefix or spec.width else F.col("id")
        elif spec.kind == "choice":
            c = weighted_pick(u, spec.choices or [("", 1.0)])
        elif spec.kind == "uniform":
            c = F.round(F.lit(spec.low) + u * F.lit(spec.high - spec.low), 2)
        elif spec.kind == "timestamp":
            start = F.unix_seconds(F.to_timestamp(F.lit(spec.start)))
            end = F.unix_seconds(F.to_timestamp(F.lit(spec.end)))
            c = F.timestamp_seconds(start + F.floor(u * (end - start)))
        elif spec.kind == "fk":
            c = F.floor(u * F.lit(spec.modulus)).cast("bigint")
        else:
            c = F.lit(spec.value)
        cols.append(c.alias(spec.name))
    return df.select(*cols)


def skewed_keys(df: DataFrame, key_name: str, row_key: str, keys: DataFrame, key_col: str,
                hot_share: float = 0.4, hot_key: object | None = None) -> DataFrame:
    """Assign each row a foreign key: ``hot_share`` of rows get the hot key, the rest spread.

    The hot key is ``hot_key`` or else the smallest key.  Rows are picked by
    an MD5 bucket of ``row_key``; the rest are spread evenly over the other
    keys by a second hash.  Keys are numbered with distributed row numbers
    and joined back, so nothing is collected to the driver.
    """
    spark = df.sparkSession
    hot = (spark.range(1).select(F.lit(hot_key).alias("__hot")) if hot_key is not None
           else keys.agg(F.min(key_col).alias("__hot")))
    others = (keys.select(F.col(key_col).alias("__key")).distinct().crossJoin(F.broadcast(hot))
              .filter(F.col("__key") != F.col("__hot")).drop("__hot"))
    numbered = ordered_row_numbers(others, ["__key"], "__idx")
    m = numbered.agg(F.count(F.lit(1)).alias("__m"))
    is_hot = md5_prefix_bucket(row_key, 100000) < int(round(hot_share * 100000))
    rows = df.withColumn("__is_hot", is_hot).crossJoin(F.broadcast(m)).crossJoin(F.broadcast(hot)).withColumn(
        "__idx", F.pmod(F.conv(F.substring(F.sha2(F.col(row_key).cast("string"), 256), 1, 12), 16, 10)
                        .cast("bigint"), F.col("__m")) + 1)
    joined = rows.join(numbered, "__idx", "left")
    return (joined.withColumn(key_name, F.when(F.col("__is_hot"), F.col("__hot")).otherwise(F.col("__key")))
            .drop("__is_hot", "__idx", "__m", "__key", "__hot"))


def expand_children(df: DataFrame, key: str, count: Column, line_name: str = "line_no") -> DataFrame:
    """One row per parent and line number 1..count (keys stay consistent)."""
    return df.withColumn(line_name, F.explode(F.sequence(F.lit(1), count.cast("int"))))


def scale_out(df: DataFrame, k: int, id_col: str, key_cols: list[str], time_cols: list[str],
              key_step: int = 1_000_000_000_000, days_step: int = 7) -> DataFrame:
    """Replicate rows ``k`` times: new ids, child keys shifted together, times shifted.

    Copy 0 keeps the original id; copy c appends ``#c``, adds ``c * key_step`` to
    every key column (NULL stays NULL) and ``c * days_step`` days to the times.
    The copy numbers are a broadcast ``k``-row range, so the work is one
    narrow, map-only cross product.
    """
    copies = df.sparkSession.range(k).select(F.col("id").cast("int").alias("copy_no"))
    out = df.crossJoin(F.broadcast(copies))
    c = F.col("copy_no")
    updates = {id_col: F.when(c == 0, F.col(id_col)).otherwise(F.concat(F.col(id_col), F.lit("#"), c.cast("string")))}
    for kc in key_cols:
        updates[kc] = F.col(kc) + c.cast("bigint") * F.lit(key_step)
    for tc in time_cols:
        updates[tc] = F.col(tc) + F.make_interval(days=c * F.lit(days_step))
    return out.withColumns(updates)


def inject_defects(df: DataFrame, key: str, rates: dict[str, float], amount: str | None = None,
                   ts: str | None = None, null_cols: list[str] | None = None,
                   late_days: int = 30) -> DataFrame:
    """Add duplicates, NULLs, x50 and negative outliers and late rows at set rates.

    Rows are chosen by hash buckets of ``key`` so the same rows are hit on every
    run.  ``rates`` keys: duplicate, null, outlier, negative, late.  A
    ``defect`` column names what was done to each row (NULL for clean rows).
    """
    def picked(name: str) -> Column:
        return unit_hash(key, salt=name) < F.lit(rates.get(name, 0.0))

    out = df.withColumn("defect", F.lit(None).cast("string"))
    if null_cols:
        out = out.withColumns({c: F.when(picked("null"), F.lit(None)).otherwise(F.col(c)) for c in null_cols})
        out = out.withColumn("defect", F.when(picked("null"), "null").otherwise(F.col("defect")))
    if amount:
        out = out.withColumn(amount, F.when(picked("outlier"), F.col(amount) * 50)
                             .when(picked("negative"), -F.col(amount)).otherwise(F.col(amount)))
        out = out.withColumn("defect", F.when(picked("outlier"), "outlier")
                             .when(picked("negative"), "negative").otherwise(F.col("defect")))
    if ts:
        out = out.withColumn(ts, F.when(picked("late"), F.col(ts) - F.make_interval(days=F.lit(late_days)))
                             .otherwise(F.col(ts)))
        out = out.withColumn("defect", F.when(picked("late"), "late").otherwise(F.col("defect")))
    dups = out.filter(picked("duplicate")).withColumn("defect", F.lit("duplicate"))
    return out.unionByName(dups)


def make_change_log(base: DataFrame, key: str, segment: str, start: str = "2025-07-01",
                    update_slots: tuple[int, ...] = (1, 2, 3, 4), delete_slot: int = 5) -> DataFrame:
    """A change log over a current-state table: inserts for all keys, then updates and deletes.

    Keys are numbered r = 1..N in ascending order (distributed row numbers).
    Every key gets an INSERT at ``start`` with seq r; keys with r mod 100 in
    ``update_slots`` get an UPDATE a day later (seq N + r) that flips the
    segment between Premium and Retail; keys with r mod 100 = ``delete_slot``
    get a DELETE two days later (seq 2N + r).  The update and delete key
    ranges are disjoint, so applying the log leaves N minus the deletes.
    """
    numbered = ordered_row_numbers(base, [key], "__r")
    n = numbered.agg(F.count(F.lit(1)).alias("__n"))
    rows = numbered.crossJoin(F.broadcast(n))
    t0 = F.to_timestamp(F.lit(start))
    slot = F.pmod(F.col("__r"), F.lit(100))
    flipped = F.when(F.lower(F.trim(F.col(segment), F.lit(" \t"))) == "premium", F.lit("Retail")) \
        .otherwise(F.lit("Premium"))
    inserts = rows.select("*", F.lit("INSERT").alias("op"), F.col("__r").alias("seq"), t0.alias("change_ts"))
    updates = rows.filter(slot.isin(*update_slots)).select(
        *[c for c in rows.columns if c != segment], flipped.alias(segment), F.lit("UPDATE").alias("op"),
        (F.col("__n") + F.col("__r")).alias("seq"), (t0 + F.expr("INTERVAL 1 DAY")).alias("change_ts"))
    deletes = rows.filter(slot == delete_slot).select(
        "*", F.lit("DELETE").alias("op"), (2 * F.col("__n") + F.col("__r")).alias("seq"),
        (t0 + F.expr("INTERVAL 2 DAYS")).alias("change_ts"))
    out = inserts.unionByName(updates).unionByName(deletes)
    return out.drop("__r", "__n")

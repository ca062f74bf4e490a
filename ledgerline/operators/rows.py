"""Row-level operators: top-k, distributed row numbers, hash samples, set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import md5_prefix_bucket


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition
    keeps its own top ``k`` and only those meet, so there is no full sort.
    """
    top = df.orderBy(*order_by).limit(k)
    if rank_name is None:
        return top
    # k rows at most: numbering them in one partition is bounded by k.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order_by: list[Column], k: int,
                    rank_name: str = "rank", ties: bool = True) -> DataFrame:
    """Rows ranked within each group; ``rank`` keeps ties (may exceed k rows)."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_name, fn.over(w).cast("int")).filter(F.col(rank_name) <= k)


def union_all(dfs: list[DataFrame], by_name: bool = True, allow_missing: bool = False) -> DataFrame:
    """Bag union by column name (or by position)."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference with duplicates removed (SQL EXCEPT DISTINCT)."""
    return left.subtract(right)


def sample_by_key_hash(df: DataFrame, key: str, modulus: int = 100, keep: int = 0) -> DataFrame:
    """Reproducible sample: rows whose key hashes to bucket ``keep`` of ``modulus``.

    All copies of a key go together, and the same keys are chosen at any scale.
    """
    return df.filter(md5_prefix_bucket(key, modulus) == keep)


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample; repeatable for the same input partitioning (use the key-hash sample
    when it must not depend on partitioning)."""
    return df.sample(fraction=fraction, seed=seed)


def split_ordered(df: DataFrame, order_by: list[str], share: float = 0.1,
                  name: str = "part") -> DataFrame:
    """Deterministic split: the first ``floor(N * share)`` rows in order are ``seed``, the rest ``merge``."""
    numbered = ordered_row_numbers(df, order_by, "row_no", total=True)
    return (numbered.withColumn(name, F.when(F.col("row_no") <= F.floor(F.col("__total") * share), "seed")
                                .otherwise("merge"))
            .drop("__total"))


def identity_keys(df: DataFrame, target: DataFrame | None, key: str, order_by: list[str]) -> DataFrame:
    """Identity-style surrogate keys: the target's current maximum plus a distributed row number."""
    numbered = ordered_row_numbers(df, order_by, "__r")
    if target is None:
        return numbered.withColumn(key, F.col("__r")).drop("__r")
    top = target.agg(F.coalesce(F.max(key), F.lit(0)).alias("__max"))
    return (numbered.crossJoin(F.broadcast(top)).withColumn(key, F.col("__max") + F.col("__r"))
            .drop("__r", "__max"))


def ordered_row_numbers(df: DataFrame, order_by: list[str], name: str = "row_no",
                        num_partitions: int | None = None, total: bool = False) -> DataFrame:
    """Number rows 1..N in a global total order without a single-partition window.

    Rows are range-partitioned on the order columns and sorted within each
    partition; a tiny per-partition count gives each partition its offset,
    which is broadcast back.  Work stays spread over all partitions.  The
    ranged rows are checkpointed once (to ``spark.checkpoint.dir``) so the
    counts and the numbering read the very same partitions, even if a task
    is retried on another executor.  With ``total`` the row count N is added.
    """
    from ..session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)) \
        .checkpoint(eager=True)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition: a window over this tiny table is cheap
    offsets = counts.select(
        "__pid",
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)).alias("__off"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"))
    out = ranged.join(F.broadcast(offsets), "__pid")
    out = out.withColumn(name, F.coalesce("__off", F.lit(0)) + F.col("__pos") + 1)
    drop = ["__pid", "__mid", "__pos", "__off"] + ([] if total else ["__total"])
    return out.drop(*drop)

"""Join operators: checked broadcasts, aggregate-then-join, temporal and anti joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest estimated size of a side we hint as broadcast (per executor copy).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan (no job runs); None when unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is known and under ``limit``.

    Otherwise the plan is left to Spark: a shuffle join, which adaptive
    execution may still turn into a broadcast once real sizes are known.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df


def enrich(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a dimension onto a fact, broadcasting it when it is checked to be small."""
    return fact.join(maybe_broadcast(dim), on, how)


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str | list[str] | Column]],
              how: str = "inner") -> DataFrame:
    """Multi-way equi-join of a fact with several dimensions (USING names or ON conditions)."""
    return reduce(lambda acc, d: acc.join(maybe_broadcast(d[0]), d[1], how), dims, fact)


def join_aggregates(left: DataFrame, right: DataFrame, key: str | list[str],
                    fill: dict[str, object] | None = None) -> DataFrame:
    """Left join of two already-aggregated sides, missing measures filled (no fan-out)."""
    out = left.join(right, key, "left")
    return out.fillna(fill) if fill else out


def temporal_join(fact: DataFrame, history: DataFrame, keys: list[str], ts: str,
                  start: str = "__START_AT", end: str = "__END_AT", how: str = "left", spread: int = 8) -> DataFrame:
    """Attach the history version valid at the fact's ``ts``: ``start <= ts < end``.

    A NULL end is open; a key's versions must not overlap. Facts and versions are merged in time order and
    each fact takes the last version before it, so none is ever paired with all versions of its key. The facts
    of a key are dealt to ``spread`` groups, each with all of its versions, so a busy key isn't one task.
    """
    columns = [c for c in history.columns if c not in keys]
    versions = history.dropna(subset=[*keys, start]).select(
        *keys, F.col(start).alias(ts), F.struct(*columns).alias("__version"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("__part"))
    group = F.pmod(F.xxhash64(ts, *[c for c in fact.columns if c not in (ts, *keys)][:1]), F.lit(spread)).cast("int")
    both = fact.withColumns({"__part": group, "__is_fact": F.lit(True)}).unionByName(versions, allowMissingColumns=True)
    order = Window.partitionBy(*keys, "__part").orderBy(ts, F.col("__is_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    last = both.withColumn("__version", F.last("__version", ignorenulls=True).over(order)).filter("__is_fact")
    valid = F.col(f"__version.{end}").isNull() | (F.col(ts) < F.col(f"__version.{end}"))
    out = last.withColumn("__version", F.when(valid, F.col("__version")))
    if how == "inner":
        out = out.filter(F.col("__version").isNotNull())
    return out.select(*fact.columns, *[F.col(f"__version.{c}").alias(c) for c in columns])


def anti_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """NOT EXISTS: left rows with no equal key on the right (NULL right keys match nothing)."""
    return left.join(right, on, "left_anti")


def not_in(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """SQL NOT IN: empty as soon as the right column holds a NULL; a NULL on the left passes only if the right is empty.

    One look at the right column decides between these cases, so the join itself is a plain anti join.
    """
    values = right.select(F.col(right_col).alias("__r"))
    if not values.filter(F.col("__r").isNull()).isEmpty():
        return left.limit(0)
    if values.isEmpty():
        return left
    return left.filter(F.col(left_col).isNotNull()).join(values, F.col(left_col) == F.col("__r"), "left_anti")


def join_on_derived_key(left: DataFrame, right: DataFrame, left_text: str, pattern: str, right_key: str,
                        key_name: str = "derived_key", how: str = "left") -> DataFrame:
    """Join on a key extracted from text: group 1 of ``pattern`` when the whole text matches, as bigint."""
    full = pattern if pattern.startswith("^") else f"^{pattern}$"
    key = F.when(F.col(left_text).rlike(full), F.regexp_extract(left_text, full, 1).try_cast("bigint"))
    r = right.withColumnRenamed(right_key, "__rk")
    out = left.withColumn(key_name, key).join(r, F.col(key_name) == F.col("__rk"), how)
    return out.withColumn("matched", F.col("__rk").isNotNull()).drop("__rk")


def collated_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                  collation: str = "UNICODE_CI_AI", how: str = "inner") -> DataFrame:
    """Equi-join on text compared under a collation (e.g. ignoring case and accents)."""
    cond = F.collate(F.col(left_col), collation) == F.collate(F.col(right_col), collation)
    return left.join(right, cond, how)


def scalar_kpis(parts: list[DataFrame]) -> DataFrame:
    """Several one-row aggregates side by side in one row."""
    return reduce(lambda a, b: a.crossJoin(b), parts)

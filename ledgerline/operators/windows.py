"""Window operators: running totals, ranks, period changes, rolling means, velocity and deviations.

Running, rolling and trailing windows cut each key's rows into slices of time. A
slice is sorted on its own, and what it needs from before its start is carried
in: a total, the last few rows, or the rows of the slice before. So a key with a
large share of all rows is spread over many tasks. No window orders a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Stands for a missing time, which sorts first.
NO_TIME = "0001-01-01"


def _sliced(df: DataFrame, ts: str, unit: str) -> DataFrame:
    return df.withColumn("__slice", F.coalesce(F.date_trunc(unit, ts), F.to_timestamp(F.lit(NO_TIME))))


def running_balance(df: DataFrame, key: list[str], order: list[str], amount: str,
                    name: str = "running_balance", unit: str = "month") -> DataFrame:
    """Cumulative sum per key over rows in ``order`` (current row included); ``order`` begins with a time.

    Rows are summed within each ``unit`` of time and the totals of the units before are added. Rows without a key get NULL.
    """
    rows = _sliced(df, order[0], unit)
    before = Window.partitionBy(*key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(*key, "__slice").agg(F.sum(amount).alias("__total"))
              .select(*key, "__slice", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__carried")))
    own = Window.partitionBy(*key, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.join(totals, [*key, "__slice"], "left").withColumn(name, F.coalesce(F.sum(amount).over(own), F.lit(0)) + F.col("__carried"))
    return out.select(*[c for c in df.columns if c != name], name)


def rank_within(df: DataFrame, keys: list[str], measure: Column, name: str = "size_rank") -> DataFrame:
    """Rank by ``measure`` within each key group; ties share a rank and the next rank skips."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(measure)))


def period_change(df: DataFrame, key: list[str], period: str, measure: str, prefix: str = "prev_") -> DataFrame:
    """The key's previous period present in the data, its measure, and the change."""
    w = Window.partitionBy(*key).orderBy(period)
    return (df.withColumns({f"{prefix}{period}": F.lag(period).over(w), f"{prefix}{measure}": F.lag(measure).over(w)})
            .withColumn("change", F.col(measure) - F.col(f"{prefix}{measure}")))


def rolling_average(df: DataFrame, key: list[str], order: list[str], value: Column, n: int,
                    name: str = "rolling_avg", unit: str = "month") -> DataFrame:
    """Mean of ``value`` over the current row and up to ``n - 1`` rows before it; ``order`` begins with a time.

    Each ``unit`` of time receives the last ``n - 1`` values before it. Rows without a key see their own unit only.
    """
    rows = _sliced(df, order[0], unit).withColumn("__value", value.cast("double"))
    if n < 2:
        return rows.withColumn(name, F.col("__value")).drop("__slice", "__value")
    back = Window.partitionBy(*key, "__slice").orderBy(*[F.desc(c) for c in order])
    last = (rows.select(*dict.fromkeys([*key, "__slice", *order, "__value"])).withColumn("__back", F.row_number().over(back)).filter(F.col("__back") < n)
            .groupBy(*key, "__slice").agg(F.sort_array(F.collect_list(F.struct((-F.col("__back")).alias("at"), "__value"))).alias("__last")))
    before = Window.partitionBy(*key).orderBy("__slice").rowsBetween(1 - n, -1)
    carried = last.select(*key, "__slice", F.flatten(F.collect_list("__last").over(before))["__value"].alias("__carried"))
    own = Window.partitionBy(*key, "__slice").orderBy(*order).rowsBetween(1 - n, 0)
    missing = F.lit(n) - F.count(F.lit(1)).over(own)
    rows = rows.join(carried, [*key, "__slice"], "left").withColumns({
        "__missing": missing.cast("int"), "__sum": F.coalesce(F.sum("__value").over(own), F.lit(0.0)), "__count": F.count("__value").over(own)})
    held = F.coalesce("__carried", F.array().cast("array<double>"))
    taken = F.filter(F.slice(held, F.greatest(F.size(held) - F.col("__missing") + 1, F.lit(1)), F.col("__missing")), lambda v: v.isNotNull())
    total = F.col("__sum") + F.aggregate(taken, F.lit(0.0), lambda a, v: a + v)
    count = F.col("__count") + F.size(taken)
    return rows.withColumn(name, F.when(count > 0, total / count)).select(*[c for c in df.columns if c != name], name)


def velocity_counts(df: DataFrame, key: list[str], ts: str, windows: dict[str, int]) -> DataFrame:
    """For each name in ``windows`` the rows of the same key in the last so many seconds, both ends inclusive.

    Time is cut into slices as long as the longest window, and each row is also copied into the slice after its own.
    """
    micros = F.unix_micros(ts)
    home = F.floor(micros / (max(windows.values()) * 1_000_000))
    rows = df.withColumn("__home", home).withColumn("__slice", F.explode(F.when(home.isNull(), F.array(home)).otherwise(F.array(home, home + 1))))
    order = Window.partitionBy(*key, "__slice").orderBy(micros)
    counts = {n: F.count(F.lit(1)).over(order.rangeBetween(-s * 1_000_000, 0)) for n, s in windows.items()}
    return rows.withColumns(counts).filter(F.col("__slice").eqNullSafe(F.col("__home"))).drop("__slice", "__home")


def velocity_count(df: DataFrame, key: list[str], ts: str, seconds: int, name: str) -> DataFrame:
    """Rows of the same key with time in ``[ts - seconds, ts]`` (both ends inclusive, microseconds count)."""
    return velocity_counts(df, key, ts, {name: seconds})


def deviation_from_mean(df: DataFrame, keys: list[str], value: Column, mean_name: str = "group_mean",
                        name: str = "deviation") -> DataFrame:
    """Value minus its group's mean, the mean from a grouped aggregate joined back."""
    from .joins import maybe_broadcast

    tmp = df.withColumn("__v", value)
    means = tmp.groupBy(*keys).agg(F.avg("__v").alias(mean_name))
    return tmp.join(maybe_broadcast(means), keys).withColumn(name, F.col("__v") - F.col(mean_name)).drop("__v")

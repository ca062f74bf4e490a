"""Trades of bank customers: local desk times to UTC instants, and volume per customer version and security."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import conform, dedup_latest, local_time, utc_time
from ..operators.joins import temporal_join
from ..operators.quality import Rule, quarantine
from ..sources.tables import table
from .customers import customer_history
from .landing import typed


def split_trades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest row of each trade, as (trades with their UTC instant, quarantined trades with the reason).

    ``trade_timestamp`` is a wall-clock time in ``source_timezone``.  A time that a clock change repeats means
    its first occurrence; one that it skips moves forward by the skipped span.
    """
    zone = F.col("source_timezone")
    # known names only, and only those that Spark's own zone rules can read too
    known = zone.isin(sorted(available_timezones())) & F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), zone), F.lit("yyyy-MM-dd VV")).isNotNull()
    latest = dedup_latest(raw, ["trade_id"], [F.desc("ingest_ts")]).withColumn("__local", typed("trade_timestamp", "timestamp"))
    good, bad = quarantine(latest, [Rule("readable_time", F.col("__local").isNotNull()), Rule("known_zone", F.coalesce(known, F.lit(False)))])
    # the filter may run after the projection, so an unknown zone must not reach the conversion
    good = good.withColumn("trade_ts_utc", utc_time("__local", F.when(known, zone)))
    good = good.withColumn("trade_business_date", F.to_date(local_time("trade_ts_utc", F.when(known, zone))))
    return good.drop("__local"), bad.drop("__local")


def trade_time_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Each trade with its UTC instant, the desk's time zone and the desk's business date."""
    good, _ = split_trades(table(spark, base, "trades"))
    return conform(good.withColumn("trade_tz", F.col("source_timezone")),
                   "trade_id bigint, customer_id bigint, security_id bigint, trade_ts_utc timestamp, trade_tz string, "
                   "trade_business_date date, trade_amount decimal(38,10)")


def daily_trade_volume(trades: DataFrame) -> DataFrame:
    """Trades and traded amount per business date and time zone."""
    return trades.groupBy("trade_business_date", F.col("source_timezone").alias("trade_tz")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_amount").alias("trade_amount"))


def trading_summary(spark: SparkSession, base: str) -> DataFrame:
    """Volume, commission, net amount and mean price per business date, customer version at trade time and security.

    Customers without a version at that time have a NULL segment and version start.
    """
    trades, _ = split_trades(table(spark, base, "trades"))
    versions = customer_history(spark, base).select("customer_id", "segment", "__START_AT", "__END_AT")
    rows = temporal_join(trades, versions, ["customer_id"], "trade_ts_utc")
    return rows.groupBy("trade_business_date", "customer_id", F.col("__START_AT").alias("version_start"), "segment", "security_id").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume"), F.sum("commission").alias("commission"),
        F.sum("net_amount").alias("net_amount"), F.avg("execution_price").alias("avg_price"))


def write_trade_layers(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Write timed and quarantined trades, daily volume per zone and the trading summary under ``target``."""
    from .refresh import write_layers

    good, bad = split_trades(table(spark, base, "trades"))
    return write_layers({"silver_trades": good, "quarantined_trades": bad, "gold_daily_trade_volume": daily_trade_volume(good),
                         "gold_trading_summary": trading_summary(spark, base)}, target)

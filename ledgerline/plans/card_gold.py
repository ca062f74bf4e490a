"""Card fraud gold: merchant risk, cardholder features and hourly volume over silver card rows.

The silver rows are the batch twin of the card silver stream (validated,
masked, scored, latest row per transaction), so these marts run as one plan
and equal what the streaming silver table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import exact_mean
from ..operators.cleanse import conform, dedup_latest
from ..operators.quality import quarantine
from ..sources.tables import table
from ..streaming.jobs import CARD_SILVER_COLUMNS, card_rules, score_card_rows


def card_silver(spark: SparkSession, base: str) -> DataFrame:
    """Valid card rows, masked and scored, one per transaction_id (latest ingest)."""
    rules, known = card_rules(table(spark, base, "merchants"))
    rows = table(spark, base, "card_txns").join(F.broadcast(known), F.col("mcc_code") == F.col("__mcc"), "left") \
        .drop("__mcc")
    valid, _ = quarantine(rows, rules)
    return dedup_latest(score_card_rows(valid.drop("__known")), ["transaction_id"], [F.desc("_ingest_ts")]) \
        .select(*CARD_SILVER_COLUMNS)


def card_silver_view(spark: SparkSession, base: str) -> DataFrame:
    """The published silver card columns (lineage columns dropped)."""
    return card_silver(spark, base).select(*CARD_SILVER_COLUMNS[:14])


def merchant_risk(spark: SparkSession, base: str) -> DataFrame:
    s = card_silver(spark, base).filter(F.col("merchant_id").isNotNull()).withColumn("__a", F.abs("amount"))
    out = s.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("__a").alias("total_volume"),
        F.count_distinct("cardholder_token").alias("unique_cardholders"),
        F.count_if(F.col("risk_score_raw") >= 50).alias("high_risk_txns"),
        F.count_if(F.col("is_online")).alias("online_txns"),
        F.count_if(F.col("is_international")).alias("international_txns"),
        F.count_if(F.col("velocity_flag")).alias("velocity_alerts"))
    out = out.withColumns({
        "avg_ticket": F.round(F.col("total_volume") / F.col("txn_count"), 2),
        "high_risk_pct": F.round(100.0 * F.col("high_risk_txns") / F.col("txn_count"), 2)})
    return conform(out, "merchant_id bigint, txn_count bigint, total_volume decimal(25,2), avg_ticket decimal(19,2), "
                        "unique_cardholders bigint, high_risk_txns bigint, high_risk_pct decimal(7,2), "
                        "online_txns bigint, international_txns bigint, velocity_alerts bigint")


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    s = card_silver(spark, base).withColumn("__a", F.abs("amount"))
    out = s.groupBy("event_date", "event_hour", "card_network", "mcc_code").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("__a").alias("total_volume"),
        exact_mean("__a", 2).alias("avg_amount"),
        F.count_distinct("cardholder_token").alias("unique_cardholders"),
        F.round(F.avg("risk_score_raw"), 2).alias("avg_risk_score"))
    return conform(out, "event_date date, event_hour int, card_network string, mcc_code string, txn_count bigint, "
                        "total_volume decimal(25,2), avg_amount decimal(19,2), unique_cardholders bigint, "
                        "avg_risk_score double")


def cardholder_features(spark: SparkSession, base: str) -> DataFrame:
    """About 22 per-cardholder model features, first and last seen, and a suspicious flag.

    Suspicious: mean risk score at least 40, two or more velocity alerts, or
    three or more amount anomalies (|amount| over 400).
    """
    s = card_silver(spark, base).withColumn("__a", F.abs("amount").cast("double"))
    n = F.count(F.lit(1))
    out = s.groupBy("cardholder_token").agg(
        n.alias("txn_count"), F.sum("__a").alias("total_spend"), F.avg("__a").alias("avg_amount"),
        F.stddev_samp("__a").alias("std_amount"), F.min("__a").alias("min_amount"), F.max("__a").alias("max_amount"),
        F.percentile_approx("__a", 0.5, 1000).alias("median_amount"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.count_distinct("mcc_code").alias("unique_mcc"),
        F.count_distinct("card_network").alias("unique_networks"),
        F.count_distinct("event_date").alias("active_days"),
        (F.count_if(F.col("is_online")) / n).alias("online_ratio"),
        (F.count_if(F.col("is_international")) / n).alias("international_ratio"),
        (F.count_if(F.col("is_high_risk_mcc")) / n).alias("high_risk_mcc_ratio"),
        (F.count_if((F.col("event_hour") < 6) | (F.col("event_hour") >= 22)) / n).alias("night_ratio"),
        F.count_if(F.col("velocity_flag")).alias("velocity_alerts"),
        F.count_if(F.col("__a") > 400).alias("amount_anomalies"),
        F.avg("risk_score_raw").alias("avg_risk_score"), F.max("risk_score_raw").alias("max_risk_score"),
        (F.count_if(F.col("amount_bucket") == "large") / n).alias("large_txn_ratio"),
        (F.count_if(F.col("amount_bucket") == "micro") / n).alias("micro_txn_ratio"),
        F.min("txn_ts").alias("first_seen"), F.max("txn_ts").alias("last_seen"))
    out = out.withColumn("cv_amount", F.try_divide(F.col("std_amount"), F.col("avg_amount")))
    return out.withColumn("is_suspicious", (F.col("avg_risk_score") >= 40) | (F.col("velocity_alerts") >= 2)
                          | (F.col("amount_anomalies") >= 3))

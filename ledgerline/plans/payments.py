"""Payments bronze -> silver -> gold, with constraints, reconciliation and dashboard marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import conform, dedup_latest
from ..operators.generate import inject_defects as inject
from ..operators.generate import skewed_keys
from ..operators.quality import (Rule, constraint_report, guard_constraints, layer_counts, reconcile_rows,
                                 reconcile_stored, reconcile_totals)
from ..operators.rows import top_k
from ..session import scratch_path
from ..sources.tables import table
from .silver import payments_first, payments_latest

CURRENCIES = ["USD", "EUR", "GBP"]
STATUSES = ["APPROVED", "DECLINED", "REVIEW"]
NOT_NULL = ["txn_id", "account_id", "merchant_id", "event_ts", "amount", "currency", "status",
            "source_system", "ingest_ts"]


def payment_checks() -> list[Rule]:
    """The CHECK constraints of the payments table."""
    return [Rule("chk_currency", F.col("currency").isin(CURRENCIES)),
            Rule("chk_status", F.col("status").isin(STATUSES)),
            Rule("chk_amount", F.col("amount") >= 0)]


SILVER_COLUMNS = ("txn_id string, account_id bigint, merchant_id bigint, event_ts timestamp, "
                  "amount decimal(18,2), currency string, status string, ingest_ts timestamp")
STATE_COLUMNS = ["account_id", "merchant_id", "event_ts", "amount", "currency", "status", "payment_type", "processor"]
GOLD_COLUMNS = ("event_date date, merchant_id bigint, currency string, txn_count bigint, "
                "total_amount decimal(38,2), approved_count bigint, declined_count bigint, "
                "review_count bigint, decline_rate decimal(5,4)")


def payment_constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Violations per payments constraint; the write is allowed only if all are 0."""
    out = constraint_report(table(spark, base, "payments"), NOT_NULL, payment_checks())
    return conform(out, "constraint_name string, violations bigint, write_allowed boolean")


def payments_daily(silver: DataFrame) -> DataFrame:
    """Gold: per UTC event date, merchant and currency: counts by status and decline rate."""
    st = F.col("status")
    out = silver.groupBy(F.to_date("event_ts").alias("event_date"), "merchant_id", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
        F.count_if(st == "APPROVED").alias("approved_count"), F.count_if(st == "DECLINED").alias("declined_count"),
        F.count_if(st == "REVIEW").alias("review_count"))
    return out.withColumn("decline_rate", F.round(F.col("declined_count") / F.col("txn_count"), 4))


def payments_silver(spark: SparkSession, base: str) -> DataFrame:
    return conform(payments_latest(spark, base), SILVER_COLUMNS)


def payments_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Bronze payments; reading it fails as a whole if any row has an unknown currency or status or a negative amount."""
    return guard_constraints(table(spark, base, "payments"), [], payment_checks())


def payments_medallion(spark: SparkSession, base: str) -> DataFrame:
    """Daily merchant-currency gold over latest-state silver payments of a constrained bronze."""
    bronze = payments_bronze(spark, base)
    silver = dedup_latest(bronze, ["txn_id"], [F.desc("ingest_ts")])
    return conform(payments_daily(silver), GOLD_COLUMNS)


def payments_layer_counts(spark: SparkSession, base: str) -> DataFrame:
    bronze = table(spark, base, "payments")
    silver = payments_latest(spark, base)
    gold = payments_daily(silver)
    expected = bronze.agg(F.count_distinct("txn_id"))
    out = layer_counts({"bronze": bronze, "silver": silver, "gold": gold},
                       {"bronze": None, "silver": expected, "gold": None})
    return conform(out, "layer string, row_count bigint, expected bigint, ok boolean")


def reconcile_layer_totals(spark: SparkSession, base: str) -> DataFrame:
    silver = payments_latest(spark, base).withColumn("event_date", F.to_date("event_ts"))
    gold = payments_daily(payments_latest(spark, base))
    out = reconcile_totals(silver, gold, "event_date", "amount", "total_amount")
    return conform(out, "event_date date, silver_total decimal(38,2), gold_total decimal(38,2), "
                        "delta decimal(38,2), pct_delta double, status string")


def reconcile_payment_rows(spark: SparkSession, base: str) -> DataFrame:
    out = reconcile_rows(payments_first(spark, base), payments_latest(spark, base), ["txn_id"], STATE_COLUMNS)
    return conform(out, "txn_id string, result string, diff_columns array<string>")


def payment_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Payments that the feed's last day added or changed, with the columns that differ.

    The states before and after that day are written as tables, one for each nightly run, and compared by checksums.
    Rows without an ingest time count as older than the last day.
    """
    feed = table(spark, base, "payments")
    last_day = feed.agg(F.to_date(F.max("ingest_ts")).alias("last_day"))
    earlier = feed.crossJoin(F.broadcast(last_day)).filter(F.coalesce(F.col("ingest_ts") < F.col("last_day"), F.lit(True)))
    states, root = [], scratch_path(spark, "payment-states")
    for name, rows in (("before", earlier.drop("last_day")), ("after", feed)):
        dedup_latest(rows, ["txn_id"], [F.desc("ingest_ts")]).select("txn_id", *STATE_COLUMNS).write.parquet(f"{root}/{name}")
        states.append(spark.read.parquet(f"{root}/{name}"))
    out = reconcile_stored(*states, ["txn_id"], STATE_COLUMNS).filter("result != 'MATCH'")
    return conform(out, "txn_id string, result string, diff_columns array<string>")


def largest_declined_payments(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    df = payments_latest(spark, base).filter(F.col("status").isin("DECLINED", "REVIEW") & (F.col("amount") > 1000))
    out = top_k(df, [F.desc("amount"), F.asc("txn_id")], k, "rank")
    return conform(out, "rank int, txn_id string, account_id bigint, merchant_id bigint, "
                        "amount decimal(18,2), status string, event_ts timestamp")


def payment_mix(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    df = payments_latest(spark, base).withColumns({
        "payment_type": F.coalesce("payment_type", F.lit("unknown")),
        "processor": F.coalesce("processor", F.lit("unknown"))})
    pairs = df.groupBy("payment_type", "processor").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
        (F.count_if(F.col("status") == "APPROVED") / F.count(F.lit(1))).alias("approved_share"))
    out = top_k(pairs, [F.desc("txn_count"), F.asc("payment_type"), F.asc("processor")], k, "rank")
    return conform(out, "rank int, payment_type string, processor string, txn_count bigint, "
                        "total_amount decimal(38,2), approved_share double")


def payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard roll-up of latest-state payments by status, currency and month."""
    return payments_latest(spark, base).groupBy(
        "status", "currency", F.trunc(F.to_date("event_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))


def hot_key_assignment(spark: SparkSession, base: str, hot_share: float = 0.4) -> DataFrame:
    """Assign latest-state payments an account with one hot key taking ``hot_share`` of rows."""
    pays = payments_latest(spark, base).select("txn_id")
    out = skewed_keys(pays, "new_account_id", "txn_id", table(spark, base, "accounts"), "account_id", hot_share)
    return conform(out, "txn_id string, new_account_id bigint")


def inject_defects(spark: SparkSession, base: str) -> DataFrame:
    """Latest-state payments with duplicates, NULLs, x50 and negative outliers and late rows added."""
    rates = {"duplicate": 0.01, "null": 0.02, "outlier": 0.01, "negative": 0.01, "late": 0.01}
    return inject(payments_latest(spark, base), "txn_id", rates, amount="amount", ts="event_ts",
                  null_cols=["payment_type", "processor"])

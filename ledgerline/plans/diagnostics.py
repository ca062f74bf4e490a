"""Table diagnostics over the bank's raw tables: NULLs, orphans, skew, profiles, rule reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_upper
from ..operators.cleanse import conform
from ..operators.quality import Rule, duplicate_keys, expectation_report, hot_keys, key_skew, null_profile, orphan_keys
from ..operators.quality import partition_skew as partition_rows
from ..operators.quality import profile
from ..operators.rows import union_all
from ..sources.files import write_clustered
from ..sources.tables import table

DOMAIN_TABLES = ["merchants", "bank_customers", "accounts", "card_txns", "landing_txn_rows", "interactions",
                 "app_events", "customer_cdc", "payments", "policy_docs", "policy_questions", "churn_outcomes"]


def null_profile_all(spark: SparkSession, base: str) -> DataFrame:
    parts = [null_profile(table(spark, base, t), t) for t in DOMAIN_TABLES]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return conform(out, "table_name string, column_name string, row_count bigint, null_count bigint, null_pct double")


def orphan_keys_all(spark: SparkSession, base: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return table(spark, base, name)

    rels = [("accounts", "customer_id", "bank_customers", "customer_id"),
            ("card_txns", "account_id", "accounts", "account_id"),
            ("card_txns", "merchant_id", "merchants", "merchant_id"),
            ("payments", "account_id", "accounts", "account_id"),
            ("payments", "merchant_id", "merchants", "merchant_id")]
    parts = [orphan_keys(t(c), t(p), cc, pc, f"{c}.{cc}") for c, cc, p, pc in rels]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return conform(out, "relation string, orphan_key bigint, child_rows bigint")


def merchant_key_skew(spark: SparkSession, base: str) -> DataFrame:
    out = key_skew(table(spark, base, "card_txns"), "merchant_id")
    return conform(out, "distinct_keys bigint, min_count bigint, max_count bigint, mean_count double, "
                        "stddev_count double, skew_ratio double, top_key bigint, top_share double")


def partition_skew(spark: SparkSession, base: str) -> DataFrame:
    """Rows per physical partition of the card feed as scanned, empty partitions included."""
    return partition_rows(table(spark, base, "card_txns"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    out = profile(table(spark, base, "card_txns"))
    return conform(out, "column_name string, data_type string, row_count bigint, non_null bigint, nulls bigint, "
                        "distinct_values bigint, min_value string, max_value string")


def card_rules(spark: SparkSession, base: str) -> tuple[DataFrame, list[Rule]]:
    """Card rows flagged with a known-MCC test, and the named card data-quality rules."""
    codes = table(spark, base, "merchants").select(F.col("mcc_code").alias("__mcc")).distinct() \
        .withColumn("__known", F.lit(True))
    rows = table(spark, base, "card_txns").join(F.broadcast(codes), F.col("mcc_code") == F.col("__mcc"), "left")
    rules = [
        Rule("id_present", F.col("transaction_id").isNotNull()),
        Rule("amount_nonzero", F.col("amount") != 0),
        Rule("card_16_digits", F.col("card_number").rlike(r"^[0-9]{16}\z")),
        Rule("known_mcc", F.col("__known")),
        Rule("valid_type", clean_upper("txn_type").isin("DEBIT", "CREDIT", "REFUND", "REVERSAL")),
        Rule("valid_currency", F.col("currency").isin("USD", "EUR", "GBP")),
    ]
    return rows, rules


def txn_expectation_report(spark: SparkSession, base: str) -> DataFrame:
    rows, rules = card_rules(spark, base)
    return conform(expectation_report(rows, rules), "rule string, passed bigint, failed bigint, failed_pct double")


def duplicate_txn_keys(spark: SparkSession, base: str) -> DataFrame:
    out = duplicate_keys(table(spark, base, "card_txns"), ["transaction_id"])
    return conform(out, "transaction_id string, occurrences bigint, distinct_versions bigint")


def cluster_card_files(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rewrite the card feed range-partitioned and sorted by account and time; read it back."""
    from ..session import scratch_path

    path = target or scratch_path(spark, "card_txns_clustered")
    write_clustered(table(spark, base, "card_txns"), path, ["account_id", "txn_ts"])
    out = spark.read.parquet(path)
    return conform(out, "transaction_id string, account_id bigint, txn_ts timestamp, amount decimal(15,2), "
                        "_ingest_ts timestamp, _source_file string")


def hot_key_report(spark: SparkSession, base: str, top_n: int = 20) -> DataFrame:
    """The most frequent values of each join key of the card and payment feeds, which may overload one task."""
    keys = {"card_txns": ["account_id", "customer_id", "merchant_id"], "payments": ["account_id", "merchant_id"]}
    return union_all([hot_keys(table(spark, base, name), key, top_n).select(F.lit(f"{name}.{key}").alias("key_column"), "*")
                      for name, columns in keys.items() for key in columns])

"""Regulatory gold: risk-weighted transaction fact with customer attributes valid at transaction time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import EU_COUNTRIES
from ..operators.cleanse import conform
from ..operators.joins import enrich, temporal_join
from ..sources.tables import table
from .customers import customer_history
from .silver import AS_OF, card_latest

# Merchant risk classes and their risk weights for capital reporting.
RWA_WEIGHTS = {"high_risk": 1.50, "retail": 0.75, "hospitality": 0.75, "travel": 1.00, "general": 0.85}
RETAIL = ["Grocery", "Misc Retail", "Electronics", "Books", "Pharmacy"]
HOSPITALITY = ["Restaurants", "Lodging"]
TRAVEL = ["Airlines", "Taxi"]


def mcc_class(is_high_risk: F.Column, category: F.Column) -> F.Column:
    return (F.when(F.coalesce(is_high_risk, F.lit(False)), "high_risk")
            .when(category.isin(RETAIL), "retail").when(category.isin(HOSPITALITY), "hospitality")
            .when(category.isin(TRAVEL), "travel").otherwise("general"))


def risk_weighted_fact(spark: SparkSession, base: str) -> DataFrame:
    """One row per deduplicated transaction with exposure, class, weight, RWA and the
    customer's segment, country and AML score from the version valid at txn_ts."""
    merchants = table(spark, base, "merchants").select("merchant_id", "category", "is_high_risk")
    fact = enrich(card_latest(spark, base).filter(F.col("customer_id").isNotNull()), merchants,
                  "merchant_id", "left")
    cls = mcc_class(F.col("is_high_risk"), F.col("category"))
    weight = F.lit(RWA_WEIGHTS["general"])
    for name, w in RWA_WEIGHTS.items():
        weight = F.when(F.col("mcc_class") == name, F.lit(w)).otherwise(weight)
    fact = fact.withColumn("exposure", F.abs("amount")).withColumn("mcc_class", cls) \
        .withColumn("rwa_weight", weight.cast("decimal(3,2)"))
    fact = fact.withColumn("rwa", (F.col("exposure") * F.col("rwa_weight")).cast("decimal(38,4)"))
    hist = customer_history(spark, base).select(
        "customer_id", F.col("segment").alias("customer_segment"), F.col("country").alias("country_code"),
        "aml_risk_score", "__START_AT", "__END_AT")
    joined = temporal_join(fact, hist, ["customer_id"], "txn_ts")
    return joined.withColumn("posting_date", F.to_date("txn_ts"))


def regulatory_marts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly regulatory summary per segment, class, country and currency."""
    f = risk_weighted_fact(spark, base)
    out = f.groupBy(F.year("txn_ts").alias("posting_year"), F.month("txn_ts").alias("posting_month"),
                    "customer_segment", "mcc_class", "country_code", "currency").agg(
        F.count_distinct("account_id").alias("active_accounts"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("exposure").alias("total_volume"), F.sum("rwa").alias("total_rwa"),
        F.avg("aml_risk_score").alias("avg_aml_score"),
        F.count_if(F.col("channel") == "online").alias("online_count"),
        F.count_if(F.col("channel") == "branch").alias("branch_count"),
        F.count_if(F.col("channel") == "mobile").alias("mobile_count"))
    out = out.withColumn("capital_required", F.col("total_rwa") * F.lit(0.08).cast("decimal(3,2)"))
    return conform(out, "posting_year int, posting_month int, customer_segment string, mcc_class string, "
                        "country_code string, currency string, active_accounts bigint, total_transactions bigint, "
                        "total_volume decimal(38,2), total_rwa decimal(38,4), capital_required decimal(38,4), "
                        "avg_aml_score double, online_count bigint, branch_count bigint, mobile_count bigint")


def daily_account_exposure(spark: SparkSession, base: str) -> DataFrame:
    f = risk_weighted_fact(spark, base).filter(F.col("account_id").isNotNull())
    out = f.groupBy("posting_date", "account_id", "customer_segment", "country_code").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("exposure").alias("gross_exposure"),
        F.sum("rwa").alias("risk_weighted_exposure"), F.avg("aml_risk_score").alias("avg_aml"),
        F.max("aml_risk_score").alias("max_aml"))
    out = out.withColumn("min_capital", F.col("risk_weighted_exposure") * F.lit(0.08).cast("decimal(3,2)"))
    return conform(out, "posting_date date, account_id bigint, customer_segment string, country_code string, "
                        "transaction_count bigint, gross_exposure decimal(38,2), risk_weighted_exposure decimal(38,4), "
                        "avg_aml double, max_aml double, min_capital decimal(38,4)")


def executive_kpis(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    end = F.to_date(F.lit(as_of))
    f = risk_weighted_fact(spark, base).filter(
        (F.col("posting_date") >= F.date_sub(end, days)) & (F.col("posting_date") < end))
    out = f.groupBy("customer_segment").agg(
        F.count_distinct("account_id").alias("active_accounts"), F.count(F.lit(1)).alias("transactions"),
        F.sum("exposure").alias("total_volume"), F.sum("rwa").alias("total_rwa"),
        F.count_distinct(F.when(F.col("aml_risk_score") > 7.5, F.col("account_id"))).alias("high_risk_accounts"))
    out = out.withColumn("volume_per_account",
                         F.try_divide(F.col("total_volume").cast("double"), F.col("active_accounts").cast("double")))
    out = out.withColumn("volume_per_account",
                         F.when(F.col("active_accounts") == 0, F.lit(None)).otherwise(F.col("volume_per_account")))
    return conform(out, "customer_segment string, active_accounts bigint, transactions bigint, "
                        "total_volume decimal(38,2), volume_per_account double, total_rwa decimal(38,4), "
                        "high_risk_accounts bigint")


def retention_status(spark: SparkSession, base: str, as_of: str = AS_OF, keep_days: int = 2555) -> DataFrame:
    f = risk_weighted_fact(spark, base)
    out = f.groupBy("customer_id", "country_code").agg(
        F.min("posting_date").alias("earliest_transaction_date"),
        F.max("posting_date").alias("latest_transaction_date"),
        F.count(F.lit(1)).alias("total_transactions"))
    out = out.withColumns({
        "retention_status": F.when(F.col("earliest_transaction_date") < F.date_sub(F.to_date(F.lit(as_of)), keep_days),
                                   "eligible_for_review").otherwise("within_retention"),
        "is_eu_subject": F.coalesce(F.col("country_code").isin(EU_COUNTRIES), F.lit(False))})
    return conform(out, "customer_id bigint, country_code string, earliest_transaction_date date, "
                        "latest_transaction_date date, total_transactions bigint, retention_status string, "
                        "is_eu_subject boolean")

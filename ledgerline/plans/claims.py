"""Health-insurance claims: validation, provider metrics, anomalies and the monthly summary per specialty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_lower, clean_upper
from ..operators.cleanse import conform, dedup_latest
from ..operators.joins import enrich
from ..operators.quality import Rule, quarantine
from ..sources.tables import table


def split_claims(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest row of each claim, as (valid claims, quarantined claims with the reason).

    An invalid latest row is not replaced by an earlier one.  Codes and status lose outer blanks and get one case.
    """
    latest = dedup_latest(raw, ["claim_id"], [F.desc("ingest_ts")]).withColumns({
        "diagnosis_code": clean_upper("diagnosis_code"), "procedure_code": clean_upper("procedure_code"),
        "claim_status": clean_lower("claim_status")})
    return quarantine(latest, [
        Rule("amount_positive", F.coalesce(F.col("claim_amount") > 0, F.lit(False))),
        Rule("submitted_after_service", ~F.coalesce(F.col("submitted_date") < F.col("service_date"), F.lit(False)))])


def silver_claims(spark: SparkSession, base: str) -> DataFrame:
    return split_claims(table(spark, base, "claims"))[0]


def _mark_copies(claims: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: the member's visit is billed more than once for one procedure."""
    visit = Window.partitionBy("member_id", "provider_id", "service_date", "procedure_code")
    return claims.withColumn("is_duplicate", F.count(F.lit(1)).over(visit) > 1)


def provider_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per provider: claims, denial rate, duplicates, amount spread, claims per member, and whether
    its mean amount is above twice that of its specialty.  Claims without a provider form one row without a specialty."""
    claims = _mark_copies(silver_claims(spark, base))
    per = claims.groupBy("provider_id").agg(
        F.max("provider_name").alias("provider_name"), F.max(F.when(F.col("provider_id").isNotNull(), F.col("specialty"))).alias("specialty"), F.count(F.lit(1)).alias("claims"),
        F.avg((F.col("claim_status") == "denied").cast("int")).alias("denial_rate"),
        F.count_if("is_duplicate").alias("duplicate_claims"), F.avg("claim_amount").cast("double").alias("avg_amount"),
        F.stddev_samp("claim_amount").alias("amount_stddev"),
        (F.count(F.lit(1)) / F.count_distinct("member_id")).alias("claims_per_member"))
    specialties = claims.groupBy("specialty").agg(F.avg("claim_amount").cast("double").alias("specialty_avg_amount"))
    above = F.coalesce(F.col("avg_amount") > 2 * F.col("specialty_avg_amount"), F.lit(False))
    return enrich(per, specialties, "specialty").withColumn("above_2x_specialty", above)


def claim_anomalies(spark: SparkSession, base: str, z: float = 3.0, late_days: int = 90) -> DataFrame:
    """Valid claims flagged as beyond ``z`` standard deviations of their specialty's mean, billed twice, or submitted late."""
    claims = silver_claims(spark, base)
    stats = claims.groupBy("specialty").agg(F.avg("claim_amount").alias("__mean"), F.stddev_samp("claim_amount").alias("__sd"))
    outlier = F.abs(F.col("claim_amount") - F.col("__mean")) > z * F.col("__sd")
    return enrich(_mark_copies(claims), stats, "specialty").select(
        "claim_id", "member_id", "provider_id", "specialty", "claim_amount", "procedure_code", "service_date", "submitted_date",
        F.coalesce(outlier, F.lit(False)).alias("amount_outlier"), "is_duplicate",
        F.coalesce(F.datediff("submitted_date", "service_date") > late_days, F.lit(False)).alias("submitted_late"))


def claims_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Valid claims per month of service and specialty: number, billed total, mean amount and percent denied."""
    total = F.count(F.lit(1)).cast("decimal(19,0)")
    out = silver_claims(spark, base).groupBy(F.trunc("service_date", "month").alias("month"), "specialty").agg(
        F.count(F.lit(1)).alias("total_claims"), F.sum("claim_amount").alias("total_billed"),
        F.round(F.sum("claim_amount") / total, 2).alias("avg_amount"),
        F.round(100 * F.count_if(F.col("claim_status") == "denied").cast("decimal(19,0)") / total, 2).alias("denial_rate"))
    return conform(out, "month date, specialty string, total_claims bigint, total_billed decimal(25,2), "
                        "avg_amount decimal(12,2), denial_rate decimal(5,2)")


def write_claims_layers(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Write valid and quarantined claims, provider metrics, flagged claims and the monthly summary under ``target``."""
    from .refresh import write_layers

    valid, bad = split_claims(table(spark, base, "claims"))
    return write_layers({
        "silver_claims": valid, "quarantined_claims": bad, "gold_provider_metrics": provider_metrics(spark, base),
        "gold_claim_anomalies": claim_anomalies(spark, base).filter("amount_outlier or is_duplicate or submitted_late"),
        "gold_claims_monthly": claims_refresh(spark, base)}, target)

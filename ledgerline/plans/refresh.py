"""Layer refresh jobs: run a pipeline end to end and write every layer it produces.

Each job writes its tables as Parquet folders under ``target`` (which must
not hold them yet: nothing is overwritten) and returns the paths written.
Incremental targets (payments silver and gold) are versioned folders, so a
refresh reads the previous version and writes the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc
from ..operators.quality import duplicate_keys, expectation_report, layer_counts, reconcile_totals
from ..session import checkpoint_root
from ..streaming.tables import VersionedTable


def write_layers(outputs: dict[str, DataFrame], target: str, partition_by: dict[str, list[str]] | None = None
                 ) -> dict[str, str]:
    """Write each named DataFrame to ``target/<name>`` (failing if it already exists)."""
    paths = {}
    for name, df in outputs.items():
        path = os.path.join(target, name)
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        paths[name] = path
    return paths


def engagement_refresh(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Silver events and weekly metrics, gold churn risk, intervention queue and alert results."""
    from . import engagement

    events = engagement.silver_events(spark, base)
    return write_layers({
        "silver_app_events": events,
        "silver_weekly_metrics": engagement.weekly_metrics(events),
        "gold_churn_risk": engagement.app_engagement_refresh(spark, base),
        "gold_intervention_queue": engagement.intervention_queue(spark, base),
        "gold_alert_results": engagement.churn_alerts(spark, base),
    }, target)


def landing_refresh(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Bronze with source file and ingest time, expectation counts, silver, cash flow and velocity gold."""
    from . import landing

    bronze = landing.landing_bronze(spark, base).withColumn("_ingest_ts", F.current_timestamp())
    return write_layers({
        "bronze_landing_txns": bronze,
        "bronze_expectations": expectation_report(landing.landing_bronze(spark, base), landing.bronze_rules()),
        "silver_landing_txns": landing.landing_csv_ingest(spark, base),
        "gold_monthly_cash_flow": landing.monthly_cash_flow(spark, base),
        "gold_spend_velocity": landing.spend_velocity_flags(spark, base),
    }, target)


def regulatory_refresh(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Risk-weighted fact, monthly marts, daily account exposure, executive KPIs and retention."""
    from . import regulatory

    return write_layers({
        "gold_risk_weighted_fact": regulatory.risk_weighted_fact(spark, base).drop("__START_AT", "__END_AT"),
        "gold_regulatory_monthly": regulatory.regulatory_marts(spark, base),
        "gold_daily_account_exposure": regulatory.daily_account_exposure(spark, base),
        "gold_executive_kpis": regulatory.executive_kpis(spark, base),
        "gold_retention_status": regulatory.retention_status(spark, base),
    }, target, {"gold_risk_weighted_fact": ["posting_date"]})


def payments_refresh(spark: SparkSession, base: str, target: str, run_no: int) -> dict[str, str]:
    """Constrained bronze, guarded silver upsert and gold rebuilt over the touched date window.

    Bronze is read through the constraint guard, so one bad row stops the run
    before anything is written.  Silver replaces a row only for a strictly
    later ingest.  Gold is aggregated from the merged silver for all dates from
    the first to the last that this load touches, including the old dates of
    rows it changes; other dates stay.  Validation rows (layer
    counts, duplicate ids, gold-versus-silver totals) are written too.
    """
    from ..operators.cleanse import dedup_latest
    from . import payments

    silver_t = VersionedTable(os.path.join(target, "silver_payments"))
    gold_t = VersionedTable(os.path.join(target, "gold_payments_daily"))
    bronze = payments.payments_bronze(spark, base)
    fresh = dedup_latest(bronze, ["txn_id"], [F.desc("ingest_ts")])
    prev = silver_t.read(spark)
    silver = fresh if prev is None else cdc.merge_upsert(prev, fresh.select(*prev.columns), ["txn_id"],
                                                         newer="ingest_ts")
    silver_path = silver_t.write(silver, run_no)
    silver = spark.read.parquet(silver_path)
    old_gold = gold_t.read(spark)
    if prev is None or old_gold is None:
        gold = payments.payments_daily(silver)
    else:
        touched = fresh.select("event_ts").unionByName(prev.join(fresh, "txn_id", "left_semi").select("event_ts"))
        lo, hi = touched.agg(F.to_date(F.min("event_ts")), F.to_date(F.max("event_ts"))).first()
        dates = F.col("event_date").between(F.lit(lo), F.lit(hi))  # NULL after an empty load, which replaces nothing
        gold = cdc.replace_window(old_gold, payments.payments_daily(silver), dates)
    gold_path = gold_t.write(gold, run_no)
    gold = spark.read.parquet(gold_path)
    checks = {
        "validation_layer_counts": layer_counts(
            {"bronze": bronze, "silver": silver, "gold": gold},
            {"silver": bronze.agg(F.count_distinct("txn_id"))}),
        "validation_duplicate_ids": duplicate_keys(silver.select("txn_id"), ["txn_id"]),
        "validation_totals": reconcile_totals(silver.withColumn("event_date", F.to_date("event_ts")), gold,
                                              "event_date", "amount", "total_amount"),
    }
    paths = write_layers(checks, os.path.join(target, f"run={run_no:06d}"))
    paths.update({"silver_payments": silver_path, "gold_payments_daily": gold_path})
    return paths


def policy_refresh(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Policy chunk table (with document name and category) and the per-question top chunks and contexts."""
    from . import policy

    return write_layers({"silver_policy_chunks": policy.policy_chunks(spark, base),
                         "gold_policy_retrieval": policy.policy_retrieval(spark, base)}, target)


def churn_model_job(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Train, evaluate and score the churn model; write predictions, metrics and the at-risk view."""
    from . import banking, models

    model, metrics, rows = models.train_churn(spark, base)
    scored = model.transform(rows).withColumn("churn_probability", models.ml.probability())
    predictions = scored.select("customer_id", "churn_probability",
                                models.ml.tier(F.col("churn_probability")).alias("churn_tier"),
                                F.lit(models.CHURN_MODEL_VERSION).alias("model_version"),
                                F.current_timestamp().alias("scored_at"))
    metric_rows = spark.createDataFrame([(k, float(v)) for k, v in metrics.as_dict().items()],
                                        "metric string, value double")
    return write_layers({"gold_churn_predictions": predictions, "gold_churn_model_metrics": metric_rows,
                         "gold_at_risk_portfolio": banking.at_risk_portfolio(spark, base, predictions)}, target)


def weekly_churn_job(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Train the weekly churn model; save it and write its predictions and held-out metrics."""
    from . import models

    checkpoint_root(spark)
    rows = models.weekly_training_set(spark, base).checkpoint()
    model, metrics = models.fit_weekly_churn(rows)
    model.save(os.path.join(target, "model"))
    metric_rows = spark.createDataFrame([(k, float(v)) for k, v in metrics.as_dict().items()], "metric string, value double")
    return write_layers({"gold_weekly_churn": models.score_weeks(model, rows), "gold_weekly_churn_metrics": metric_rows}, target)


def fraud_model_job(spark: SparkSession, base: str, target: str) -> dict[str, str]:
    """Train both fraud models, write per-model metrics, ranked importances and the winner's scores."""
    from . import models

    fitted, metrics, best, rows, _ = models.train_fraud(spark, base)
    scored = fitted[best].transform(rows).withColumn("fraud_probability", models.ml.probability())
    out = scored.select("transaction_id", "fraud_probability", (F.col("fraud_probability") >= 0.5).alias("predicted"),
                        F.lit(best).alias("model_name"), F.lit(f"fraud-{best}-1").alias("model_version"),
                        F.current_timestamp().alias("scored_at"))
    metric_rows = spark.createDataFrame(
        [(name, k, float(v)) for name, m in metrics.items() for k, v in m.as_dict().items()],
        "model string, metric string, value double")
    importances = spark.createDataFrame(
        [(name, f, float(v)) for name, m in fitted.items()
         for f, v in models.ml.feature_importances(m, models.FRAUD_FEATURES)],
        "model string, feature string, importance double")
    return write_layers({"gold_fraud_scores": out, "gold_fraud_model_metrics": metric_rows,
                         "gold_fraud_feature_importances": importances}, target)

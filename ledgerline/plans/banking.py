"""Banking customer 360: RFM features, rule-based churn score, segment KPIs and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import capitalize_first, trim_blanks
from ..operators.aggregates import histogram, share_of_total
from ..operators.cleanse import conform
from ..operators.joins import join_aggregates, scalar_kpis
from ..operators.text import extractive_summary
from ..sources.tables import table
from .silver import AS_OF, card_latest, customers_latest, notes_latest, silver_notes, silver_transactions


def rfm_features(txns: DataFrame, notes: DataFrame, customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per customer with silver transactions who is a known customer: RFM and note features.

    Each side is aggregated to one row per customer before joining, so a
    customer with many notes never multiplies its transactions.
    """
    tx = (txns.groupBy("customer_id")
          .agg(F.count_distinct("transaction_id").alias("txn_count"),
               F.max(F.to_date("txn_ts")).alias("__last"),
               F.sum("abs_amount").alias("__total")))
    known = customers.select("customer_id").distinct()
    tx = tx.join(known, "customer_id", "left_semi")
    nt = (notes.groupBy("customer_id")
          .agg(F.count_if(F.col("category") == "complaint").alias("complaint_count"),
               F.count_if(F.col("category") == "escalation").alias("escalation_count"),
               F.avg("sentiment_score").alias("avg_sentiment")))
    out = join_aggregates(tx, nt, "customer_id",
                          fill={"complaint_count": 0, "escalation_count": 0, "avg_sentiment": 0.0})
    return out.select(
        "customer_id", "txn_count",
        F.datediff(F.to_date(F.lit(as_of)), F.col("__last")).alias("days_since_last_txn"),
        F.col("__total").cast("decimal(18,2)").alias("total_amount"),
        "complaint_count", "escalation_count", "avg_sentiment")


def customer_rfm_features(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Feature store for churn models: recency, frequency, amounts, accounts, channels, failures, contacts and sentiment.

    One row per customer with silver transactions; without notes the note features are 0.
    """
    day, amount = F.to_date("txn_ts"), F.col("abs_amount")
    tx = silver_transactions(spark, base).groupBy("customer_id").agg(
        F.max(day).alias("last_txn_date"), F.count(F.lit(1)).alias("txn_count"),
        # few values each, so sets stay small and only one distinct count multiplies rows
        F.size(F.collect_set(F.trunc(day, "month"))).alias("active_months"), F.size(F.collect_set("channel")).alias("channel_diversity"),
        F.count_distinct("account_id").alias("account_count"), F.sum(amount).alias("total_amount"),
        F.round(F.sum(amount) / F.count(F.lit(1)).cast("decimal(19,0)"), 2).alias("avg_txn_amount"), F.max(amount).alias("max_txn_amount"),
        F.count_if(F.col("txn_status") == "FAILED").alias("failed_txn_count"))
    category = F.col("category")
    notes = silver_notes(spark, base).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("interaction_count"), F.count_if(category == "complaint").alias("complaint_count"),
        F.count_if(category == "escalation").alias("escalation_count"), F.count_if(category == "praise").alias("praise_count"),
        F.avg("sentiment_score").alias("avg_sentiment_score"))
    out = join_aggregates(tx, notes, "customer_id", fill={c: 0 for c in notes.columns if c != "customer_id"})
    out = out.withColumn("days_since_last_txn", F.datediff(F.to_date(F.lit(as_of)), "last_txn_date"))
    return conform(out, "customer_id bigint, last_txn_date date, days_since_last_txn int, txn_count bigint, active_months bigint, "
                        "account_count bigint, total_amount decimal(18,2), avg_txn_amount decimal(15,2), max_txn_amount decimal(15,2), "
                        "failed_txn_count bigint, channel_diversity bigint, interaction_count bigint, complaint_count bigint, "
                        "escalation_count bigint, praise_count bigint, avg_sentiment_score double")


def churn_score(features: DataFrame) -> DataFrame:
    """Add ``churn_score`` (0..100) and ``churn_risk_tier`` from the rule ladders."""
    d = F.col("days_since_last_txn")
    c = F.col("complaint_count")
    e = F.col("escalation_count")
    s = F.col("avg_sentiment")
    n = F.col("txn_count")
    recency = F.when(d > 120, 30).when(d > 90, 22).when(d > 60, 14).when(d > 30, 6).otherwise(0)
    complaints = F.when(c >= 3, 25).when(c >= 2, 18).when(c >= 1, 10).otherwise(0)
    escalations = F.when(e >= 2, 20).when(e >= 1, 12).otherwise(0)
    sentiment = F.when(s < -0.6, 15).when(s < -0.3, 10).when(s < 0, 5).otherwise(0)
    activity = F.when(n < 5, 10).when(n < 15, 5).otherwise(0)
    score = F.least(F.greatest(recency + complaints + escalations + sentiment + activity, F.lit(0)),
                    F.lit(100)).cast("double")
    return (features.withColumn("churn_score", score)
            .withColumn("churn_risk_tier",
                        F.when(F.col("churn_score") >= 65, "HIGH")
                        .when(F.col("churn_score") >= 35, "MEDIUM").otherwise("LOW")))


CUSTOMER360_COLUMNS = ("customer_id bigint, txn_count bigint, days_since_last_txn int, "
                       "total_amount decimal(18,2), complaint_count bigint, escalation_count bigint, "
                       "avg_sentiment double, churn_score double, churn_risk_tier string")


def customer360(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Gold churn-risk table: RFM features plus rule-based churn score and tier."""
    feats = rfm_features(silver_transactions(spark, base), silver_notes(spark, base),
                         table(spark, base, "bank_customers"), as_of)
    return conform(churn_score(feats), CUSTOMER360_COLUMNS)


def customer360_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Banking customer-360 refresh (silver -> RFM features -> churn score and tier)."""
    return customer360(spark, base)


def write_customer360_layers(spark: SparkSession, base: str, target: str, as_of: str = AS_OF) -> dict:
    """Write the refresh's tables under ``target``: silver, features, risk and segment KPIs."""
    from .refresh import write_layers

    return write_layers({
        "silver_transactions": silver_transactions(spark, base),
        "silver_interactions": silver_notes(spark, base),
        "gold_customer_features": rfm_features(silver_transactions(spark, base),
                                               silver_notes(spark, base),
                                               table(spark, base, "bank_customers"), as_of),
        "gold_churn_risk": customer360(spark, base, as_of),
        "gold_segment_kpis": segment_kpis(spark, base),
    }, target)


def churn_tier_share(spark: SparkSession, base: str) -> DataFrame:
    """Customers and percent of all customers per churn risk tier."""
    out = share_of_total(customer360(spark, base), ["churn_risk_tier"], "customers", "pct", 2)
    return conform(out, "churn_risk_tier string, customers bigint, pct double")


def churn_score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Customers per churn-score bucket (nearest multiple of ten, halves up)."""
    out = histogram(customer360(spark, base), "churn_score", 10, "bucket", "customers")
    return conform(out, "bucket int, customers bigint")


def segment_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Churn KPIs per segment and region of the latest customer record."""
    risk = customer360(spark, base)
    mean_amount = (silver_transactions(spark, base).groupBy("customer_id")
                   .agg(F.avg("abs_amount").alias("__mean_amount")))
    cust = customers_latest(spark, base).select(
        "customer_id", capitalize_first(trim_blanks("segment")).alias("segment"), "region")
    rows = risk.join(cust, "customer_id").join(mean_amount, "customer_id")
    tier = F.col("churn_risk_tier")
    out = rows.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.round(F.avg("__mean_amount"), 2).alias("avg_txn_amount"),
        F.round(F.avg("days_since_last_txn"), 1).alias("avg_days_inactive"),
        F.round(F.avg("churn_score"), 1).alias("avg_churn_score"),
        F.count_if(tier == "HIGH").alias("high_risk_count"),
        F.count_if(tier == "MEDIUM").alias("medium_risk_count"),
        F.count_if(tier == "LOW").alias("low_risk_count"))
    out = out.withColumn("high_risk_pct",
                         F.round(100.0 * F.col("high_risk_count") / F.col("customer_count"), 1))
    return conform(out, "segment string, region string, customer_count bigint, "
                        "total_revenue decimal(18,2), avg_txn_amount decimal(10,2), "
                        "avg_days_inactive decimal(8,1), avg_churn_score decimal(5,1), "
                        "high_risk_count bigint, medium_risk_count bigint, low_risk_count bigint, "
                        "high_risk_pct decimal(5,1)")


def bank_headline_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One row of dashboard headline figures, each its own scalar aggregate."""
    customers = table(spark, base, "bank_customers").agg(
        F.count_distinct("customer_id").alias("customers"))
    accounts = table(spark, base, "accounts").agg(
        F.count_if(F.col("account_status") == "ACTIVE").alias("active_accounts"))
    txns = table(spark, base, "card_txns").agg(F.count_distinct("transaction_id").alias("transactions"))
    volume = card_latest(spark, base).agg(F.sum(F.abs("amount")).alias("total_volume"))
    high = customer360(spark, base).agg(
        F.count_if(F.col("churn_risk_tier") == "HIGH").alias("high_risk_customers"))
    complaints = silver_notes(spark, base).agg(
        F.count_if(F.col("category") == "complaint").alias("complaints"))
    out = scalar_kpis([customers, accounts, txns, volume, high, complaints])
    return conform(out, "customers bigint, active_accounts bigint, transactions bigint, "
                        "total_volume decimal(25,2), high_risk_customers bigint, complaints bigint")


def classify_interaction_notes(spark: SparkSession, base: str) -> DataFrame:
    """Each CRM note labelled escalation, complaint, praise or inquiry."""
    return conform(notes_latest(spark, base),
                   "interaction_id string, customer_id bigint, interaction_ts timestamp, category string")


def note_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each CRM note labelled positive, negative, mixed or neutral."""
    return conform(notes_latest(spark, base), "interaction_id string, customer_id bigint, sentiment string")


def customer_briefs(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: note counts, last contact date and an extractive summary of the notes."""
    notes = notes_latest(spark, base).filter(F.col("customer_id").isNotNull())
    counts = notes.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_if(F.col("category") == "complaint").alias("complaint_count"),
        F.count_if(F.col("category") == "escalation").alias("escalation_count"),
        F.max(F.to_date("interaction_ts")).alias("last_interaction_date"))
    summary = extractive_summary(notes, "customer_id", "note_text", ["interaction_ts", "interaction_id"])
    out = counts.join(summary, "customer_id", "left")
    return conform(out, "customer_id bigint, total_interactions bigint, complaint_count bigint, "
                        "escalation_count bigint, last_interaction_date date, summary string")


def at_risk_portfolio(spark: SparkSession, base: str, predictions: DataFrame | None = None) -> DataFrame:
    """HIGH-tier churn customers with segment, revenue at risk, model probability and brief.

    ``predictions`` are scored customers of a trained churn model; without them one is trained.
    """
    from .models import churn_predictions

    risk = customer360(spark, base).filter(F.col("churn_risk_tier") == "HIGH")
    seg = customers_latest(spark, base).select("customer_id", "segment")
    probs = (churn_predictions(spark, base) if predictions is None else predictions).select(
        "customer_id", F.col("churn_probability").alias("model_probability"))
    briefs = customer_briefs(spark, base).select("customer_id", F.col("summary").alias("brief"))
    out = (risk.join(seg, "customer_id", "left").join(probs, "customer_id", "left")
           .join(briefs, "customer_id", "left")
           .withColumn("revenue_at_risk_k", F.round(F.col("total_amount").cast("double") / 1000.0, 1)))
    return conform(out, "customer_id bigint, segment string, churn_score double, "
                        "revenue_at_risk_k double, model_probability double, brief string")


def tier_backtest(risk: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How well the rule-based tiers told who would churn: churn rate, lift, share of churners and lost revenue per tier.

    Customers without an observed outcome are left out. Lift and share are NULL if nobody churned.
    """
    left = F.col("churned") == 1
    tiers = risk.join(outcomes.select("customer_id", "churned"), "customer_id").groupBy("churn_risk_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(left).alias("churned_customers"),
        F.coalesce(F.sum(F.when(left, F.col("total_amount"))), F.lit(0)).alias("lost_revenue"))
    whole = tiers.agg(F.sum("customers").alias("__customers"), F.sum("churned_customers").alias("__churned"))
    rate = F.col("churned_customers") / F.col("customers")
    return tiers.crossJoin(F.broadcast(whole)).select(
        "churn_risk_tier", "customers", "churned_customers", rate.alias("churn_rate"),
        F.when(F.col("__churned") > 0, rate / (F.col("__churned") / F.col("__customers"))).alias("lift"),
        F.when(F.col("__churned") > 0, F.col("churned_customers") / F.col("__churned")).alias("share_of_churners"), "lost_revenue")


def churn_tier_backtest(spark: SparkSession, base: str) -> DataFrame:
    return conform(tier_backtest(customer360(spark, base), table(spark, base, "churn_outcomes")),
                   "churn_risk_tier string, customers bigint, churned_customers bigint, churn_rate double, lift double, "
                   "share_of_churners double, lost_revenue decimal(25,2)")


def churn_segment_tier_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard matrix: customers per latest segment and churn tier, plus revenue at risk of the HIGH tier."""
    risk = customer360(spark, base).join(customers_latest(spark, base).select("customer_id", "segment"),
                                         "customer_id", "left")
    tier = F.col("churn_risk_tier")
    out = risk.groupBy("segment").agg(
        F.count_if(tier == "HIGH").alias("high"), F.count_if(tier == "MEDIUM").alias("medium"),
        F.count_if(tier == "LOW").alias("low"),
        F.round(F.sum(F.when(tier == "HIGH", F.col("total_amount")).otherwise(F.lit(0))).cast("double") / 1000.0, 1)
        .alias("high_revenue_at_risk_k"))
    return conform(out, "segment string, high bigint, medium bigint, low bigint, high_revenue_at_risk_k double")

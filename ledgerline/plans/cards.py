"""Card-transaction marts: spend, fraud, risk scores, windows and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_upper
from ..operators import windows
from ..operators.aggregates import MetricView, distinct_counts, exact_mean, pivot_sum, quantiles
from ..operators.quality import collation_audit
from ..operators.cleanse import conform
from ..operators.joins import anti_join, enrich, star_join
from ..operators.rows import sample_by_key_hash, split_ordered, top_k_per_group
from ..sources.tables import table
from .silver import AS_OF, card_debits, card_latest, customers_latest

UNCATEGORIZED = "Uncategorized"


def _month(ts: str) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def _categories(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "merchants").select("merchant_id", "category")


def _with_category(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Left join the merchant category; 'Uncategorized' when the merchant is unknown."""
    out = enrich(df, _categories(spark, base), "merchant_id", "left")
    return out.withColumn("category", F.coalesce("category", F.lit(UNCATEGORIZED)))


def account_running_balance(spark: SparkSession, base: str) -> DataFrame:
    """Running balance per account over completed transactions in time order."""
    df = card_latest(spark, base).filter(
        F.col("account_id").isNotNull() & (clean_upper("txn_status") == "COMPLETED"))
    out = windows.running_balance(df, ["account_id"], ["txn_ts", "transaction_id"], "amount")
    return conform(out, "account_id bigint, transaction_id string, txn_ts timestamp, "
                        "amount decimal(15,2), running_balance decimal(25,2)")


def accounts_without_activity(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with no card transaction (NOT EXISTS; NULL account ids match nothing)."""
    txns = table(spark, base, "card_txns").select("account_id")
    out = anti_join(table(spark, base, "accounts"), txns, "account_id")
    return conform(out, "account_id bigint, customer_id bigint, account_type string, "
                        "account_status string, opened_date date")


def amount_deviation(spark: SparkSession, base: str) -> DataFrame:
    """|amount| minus the merchant's mean |amount|."""
    df = card_latest(spark, base).filter(F.col("merchant_id").isNotNull()) \
        .withColumn("abs_amount", F.abs("amount"))
    out = windows.deviation_from_mean(df, ["merchant_id"], F.col("abs_amount").cast("double"), "merchant_mean")
    return conform(out, "transaction_id string, merchant_id bigint, abs_amount decimal(15,2), "
                        "merchant_mean double, deviation double")


def amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of |amount| per merchant category."""
    df = enrich(card_latest(spark, base), _categories(spark, base), "merchant_id", "inner")
    out = quantiles(df, ["category"], F.abs("amount"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return conform(out, "category string, n bigint, p50 decimal(15,2), p90 decimal(15,2), p99 decimal(15,2)")


def card_velocity_24h(spark: SparkSession, base: str) -> DataFrame:
    """Per transaction: the card's transactions in the trailing 24 hours and hour, ends inclusive."""
    df = card_latest(spark, base).select("transaction_id", "card_number", "txn_ts")
    out = windows.velocity_counts(df, ["card_number"], "txn_ts", {"txns_24h": 86_400, "txns_1h": 3_600})
    return conform(out, "transaction_id string, card_number string, txn_ts timestamp, "
                        "txns_24h bigint, txns_1h bigint")


def cardholder_name_match(spark: SparkSession, base: str) -> DataFrame:
    """Cardholder name against the account holder's name, ignoring case and accents."""
    txns = card_latest(spark, base).filter(F.col("customer_id").isNotNull())
    holders = customers_latest(spark, base).select(
        "customer_id", F.concat_ws(" ", "first_name", "last_name").alias("holder_name"))
    df = txns.join(holders, "customer_id")
    out = df.withColumns({
        "name_match": F.collate("cardholder_name", "UNICODE_CI_AI") == F.collate("holder_name", "UNICODE_CI_AI"),
        "exact_match": F.col("cardholder_name") == F.col("holder_name"),
    })
    return conform(out, "transaction_id string, customer_id bigint, cardholder_name string, "
                        "holder_name string, name_match boolean, exact_match boolean")


def category_spend(spark: SparkSession, base: str) -> DataFrame:
    """Debit count, sum, mean and maximum per customer, merchant category and month."""
    df = _with_category(card_debits(spark, base), spark, base).withColumn("abs_amount", F.abs("amount"))
    out = df.groupBy("customer_id", "category", _month("txn_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("debit_count"),
        F.sum("abs_amount").alias("total_spend"),
        exact_mean("abs_amount", 2).alias("avg_spend"),
        F.max("abs_amount").alias("max_spend"))
    return conform(out, "customer_id bigint, category string, month date, debit_count bigint, "
                        "total_spend decimal(25,2), avg_spend decimal(19,2), max_spend decimal(15,2)")


# Merchant categories given their own column in the spend pivot, and the column names.
PIVOT_CATEGORIES = {"Grocery": "grocery", "Fuel": "fuel", "Restaurants": "restaurants",
                    "Lodging": "lodging", "Airlines": "airlines", "Electronics": "electronics",
                    "Misc Retail": "misc_retail"}


def category_spend_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per customer one debit-spend column per listed category; NULL where none."""
    df = enrich(card_debits(spark, base), _categories(spark, base), "merchant_id", "inner")
    out = pivot_sum(df, ["customer_id"], "category", F.abs("amount"), PIVOT_CATEGORIES)
    cols = ", ".join(f"{c} decimal(25,2)" for c in PIVOT_CATEGORIES.values())
    return conform(out, f"customer_id bigint, {cols}")


def customer_fraud_360(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer: spend statistics, recency and confirmed fraud count and rate."""
    df = card_latest(spark, base).filter(F.col("customer_id").isNotNull()) \
        .withColumn("abs_amount", F.abs("amount"))
    out = df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("abs_amount").alias("total_spend"),
        F.avg(F.col("abs_amount").cast("double")).alias("avg_spend"),
        F.max("abs_amount").alias("max_spend"),
        F.datediff(F.to_date(F.lit(as_of)), F.max(F.to_date("txn_ts"))).alias("days_since_last"),
        F.count_if(F.col("reported_fraud")).alias("fraud_count"))
    out = out.withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    return conform(out, "customer_id bigint, txn_count bigint, total_spend decimal(25,2), "
                        "avg_spend double, max_spend decimal(15,2), days_since_last int, "
                        "fraud_count bigint, fraud_rate double")


def daily_fraud_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: volume, confirmed fraud count, amount and rate, and the top fraud category."""
    df = _with_category(card_latest(spark, base), spark, base) \
        .withColumn("txn_date", F.to_date("txn_ts"))
    fraud = F.coalesce(F.col("reported_fraud"), F.lit(False))
    daily = df.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(fraud).alias("fraud_count"),
        F.sum(F.when(fraud, F.abs("amount")).otherwise(F.lit(0))).alias("fraud_amount"))
    per_cat = df.filter(fraud).groupBy("txn_date", "category").agg(F.count(F.lit(1)).alias("__n"))
    top = top_k_per_group(per_cat, ["txn_date"], [F.desc("__n"), F.asc("category")], 1,
                          "__r", ties=False).select("txn_date", F.col("category").alias("top_fraud_category"))
    out = daily.join(top, "txn_date", "left").withColumn(
        "fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    return conform(out, "txn_date date, txn_count bigint, fraud_count bigint, "
                        "fraud_amount decimal(25,2), fraud_rate double, top_fraud_category string")


def fraud_by_category_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, merchant category and channel: volume, fraud count, fraud amount and rate."""
    df = _with_category(card_latest(spark, base), spark, base)
    fraud = F.coalesce(F.col("reported_fraud"), F.lit(False))
    out = df.groupBy(F.to_date("txn_ts").alias("txn_date"), "category", "channel").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(fraud).alias("fraud_count"),
        F.sum(F.when(fraud, F.abs("amount")).otherwise(F.lit(0))).alias("fraud_amount"))
    out = out.withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    return conform(out, "txn_date date, category string, channel string, txn_count bigint, fraud_count bigint, "
                        "fraud_amount decimal(25,2), fraud_rate double")


def distinct_channel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per customer segment, several exact distinct counts at once, some conditional."""
    cust = customers_latest(spark, base).select("customer_id", clean_upper("segment").alias("segment"))
    df = card_latest(spark, base).join(cust, "customer_id")
    out = distinct_counts(df, ["segment"], {
        "customers": F.col("customer_id"), "accounts": F.col("account_id"), "channels": F.col("channel"),
        "merchants": F.col("merchant_id"),
        "online_customers": F.when(F.col("channel") == "online", F.col("customer_id")),
        "failed_accounts": F.when(F.col("txn_status") == "FAILED", F.col("account_id"))})
    return conform(out, "segment string, customers bigint, accounts bigint, channels bigint, "
                        "merchants bigint, online_customers bigint, failed_accounts bigint")


def high_value_customers(spark: SparkSession, base: str, floor: float = 1000) -> DataFrame:
    """Customers whose debit spend over all their accounts exceeds ``floor``, split by category."""
    debits = card_latest(spark, base).filter(clean_upper("txn_type") == "DEBIT").drop("customer_id")
    accounts = table(spark, base, "accounts").select("account_id", "customer_id")
    df = _with_category(debits.join(accounts, "account_id"), spark, base) \
        .withColumn("abs_amount", F.abs("amount"))
    per_cat = df.groupBy("customer_id", "category").agg(F.sum("abs_amount").alias("category_spend"))
    totals = per_cat.groupBy("customer_id").agg(F.sum("category_spend").alias("customer_total")) \
        .filter(F.col("customer_total") > floor)
    out = per_cat.join(totals, "customer_id") \
        .withColumn("share", F.col("category_spend").cast("double") / F.col("customer_total").cast("double"))
    return conform(out, "customer_id bigint, category string, category_spend decimal(25,2), "
                        "customer_total decimal(25,2), share double")


def local_business_day_volume(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume by the merchant's local business date and zone (DST per zone)."""
    merchants = table(spark, base, "merchants").select("merchant_id", "timezone")
    df = enrich(card_latest(spark, base), merchants, "merchant_id", "inner")
    local = F.from_utc_timestamp("txn_ts", F.col("timezone"))
    df = df.select("timezone", F.abs("amount").alias("abs_amount"),
                   F.to_date(local).alias("business_date"), F.hour(local).alias("local_hour"))
    daily = df.groupBy("business_date", "timezone").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("abs_amount").alias("total_volume"))
    hours = df.groupBy("business_date", "timezone", "local_hour").agg(F.count(F.lit(1)).alias("__n"))
    peak = top_k_per_group(hours, ["business_date", "timezone"], [F.desc("__n"), F.asc("local_hour")],
                           1, "__r", ties=False).select("business_date", "timezone",
                                                        F.col("local_hour").alias("peak_local_hour"))
    out = daily.join(peak, ["business_date", "timezone"])
    return conform(out, "business_date date, timezone string, txn_count bigint, "
                        "total_volume decimal(25,2), peak_local_hour int")


def merchant_name_case_audit(spark: SparkSession, base: str) -> DataFrame:
    """Statement names equal ignoring case but spelled differently, and the rows a binary join splits."""
    out = collation_audit(table(spark, base, "card_txns"), "merchant_name")
    return conform(out, "name_key string, spellings bigint, row_count bigint, rows_lost bigint")


def monthly_spend_change(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's monthly debit spend with the previous month present and the change."""
    monthly = card_debits(spark, base).groupBy("customer_id", _month("txn_ts").alias("month")) \
        .agg(F.sum(F.abs("amount")).alias("spend"))
    out = windows.period_change(monthly, ["customer_id"], "month", "spend")
    return conform(out, "customer_id bigint, month date, spend decimal(25,2), prev_month date, "
                        "prev_spend decimal(25,2), change decimal(26,2)")


def monthly_txn_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank by size within account and month, gaps after ties."""
    df = card_latest(spark, base).filter(F.col("account_id").isNotNull()) \
        .withColumns({"txn_month": _month("txn_ts"), "abs_amount": F.abs("amount")})
    out = windows.rank_within(df, ["account_id", "txn_month"], F.desc("abs_amount"))
    return conform(out, "account_id bigint, txn_month date, transaction_id string, "
                        "abs_amount decimal(15,2), size_rank int")


def rolling_amount_average(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Mean |amount| of each account's last ``n`` transactions, current included."""
    df = card_latest(spark, base).filter(F.col("account_id").isNotNull())
    out = windows.rolling_average(df, ["account_id"], ["txn_ts", "transaction_id"], F.abs("amount").cast("double"),
                                  n, "rolling_avg_5")
    return conform(out, "account_id bigint, transaction_id string, txn_ts timestamp, rolling_avg_5 double")


def sample_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 1% sample of card rows chosen by an MD5 hash of transaction_id."""
    out = sample_by_key_hash(table(spark, base, "card_txns"), "transaction_id", 100, 0)
    return conform(out, "transaction_id string, account_id bigint, txn_ts timestamp, "
                        "amount decimal(15,2), _ingest_ts timestamp")


def scale_out_txns(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Replicate deduplicated transactions ``k`` times with new keys and shifted times."""
    from ..operators.generate import scale_out

    out = scale_out(card_latest(spark, base), k, id_col="transaction_id",
                    key_cols=["account_id", "customer_id"], time_cols=["txn_ts", "_ingest_ts"])
    return conform(out, "transaction_id string, copy_no int, account_id bigint, customer_id bigint, "
                        "txn_ts timestamp, amount decimal(15,2), _ingest_ts timestamp")


def seed_then_merge_split(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic split: first tenth by (txn_ts, transaction_id) seeds, the rest merges."""
    out = split_ordered(card_latest(spark, base).select("transaction_id", "txn_ts"),
                        ["txn_ts", "transaction_id"], 0.1)
    return conform(out, "transaction_id string, txn_ts timestamp, row_no bigint, part string")


def top_merchants_per_customer(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each customer's top merchants by debit spend; tied merchants all stay."""
    df = card_debits(spark, base).filter(F.col("merchant_id").isNotNull())
    spend = df.groupBy("customer_id", "merchant_id").agg(
        F.sum(F.abs("amount")).alias("spend"), F.count(F.lit(1)).alias("txn_count"))
    out = top_k_per_group(spend, ["customer_id"], [F.desc("spend")], k, "spend_rank", ties=True)
    return conform(out, "customer_id bigint, merchant_id bigint, spend decimal(25,2), "
                        "txn_count bigint, spend_rank int")


def txn_metric_view(spark: SparkSession, base: str) -> MetricView:
    """The transaction metric view: source, dimension joins, dimensions and measures."""
    a = F.abs("amount")
    return MetricView(
        source=card_latest(spark, base),
        joins=[(_categories(spark, base), "merchant_id", "left")],
        dimensions={"month": _month("txn_ts"), "category": F.col("category"),
                    "channel": F.col("channel")},
        measures={
            "txn_count": F.count(F.lit(1)),
            "total_volume": F.sum(a),
            "customers": F.count_distinct("customer_id"),
            "avg_ticket": F.sum(a).cast("double") / F.count(F.lit(1)),
            "failed_rate": F.count_if(F.col("txn_status") == "FAILED") / F.count(F.lit(1)),
        })


def txn_metric_month_category(spark: SparkSession, base: str) -> DataFrame:
    """Transaction measures at the month x category grain, recomputed from rows."""
    out = txn_metric_view(spark, base).query(["month", "category"])
    return conform(out, "month date, category string, txn_count bigint, total_volume decimal(25,2), "
                        "customers bigint, avg_ticket double, failed_rate double")


def txn_risk_scored(spark: SparkSession, base: str) -> DataFrame:
    """Latest card rows scored by customer tier, risky merchant and amount (first match)."""
    tiers = customers_latest(spark, base).select("customer_id", F.col("risk_tier").alias("__tier"))
    risky = table(spark, base, "merchants").select("merchant_id", F.col("is_high_risk").alias("__risky"))
    df = enrich(card_latest(spark, base).join(tiers, "customer_id", "left"), risky, "merchant_id", "left")
    h = F.coalesce(F.col("__tier") == "HIGH", F.lit(False))
    m = F.coalesce(F.col("__tier") == "MEDIUM", F.lit(False))
    r = F.coalesce(F.col("__risky"), F.lit(False))
    a = F.abs("amount")
    fallback = F.pmod(F.crc32(F.encode("transaction_id", "UTF-8")), F.lit(16)) + 5
    score = (F.when(h & r & (a > 1000), 92).when(h & r, 78).when(h & (a > 5000), 72)
             .when(m & r & (a > 500), 65).when(h & (a > 1000), 58).when(a > 8000, 55)
             .when(h, 45).when(r, 38).when(m & (a > 2000), 30).when(m, 22).otherwise(fallback))
    return (df.withColumns({"abs_amount": a, "risk_score": score.cast("int")})
            .withColumn("risk_level", F.when(F.col("risk_score") >= 70, "HIGH")
                        .when(F.col("risk_score") >= 40, "MEDIUM").otherwise("LOW")))


def txn_risk_score(spark: SparkSession, base: str) -> DataFrame:
    return conform(txn_risk_scored(spark, base),
                   "transaction_id string, customer_id bigint, merchant_id bigint, "
                   "abs_amount decimal(15,2), risk_score int, risk_level string")


def rollup_risk(scored: DataFrame, by: list[F.Column]) -> DataFrame:
    """Volume, HIGH and MEDIUM counts, HIGH amount and rate and mean score of scored rows at any grain."""
    lvl = F.col("risk_level")
    out = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("abs_amount").alias("total_amount"),
        F.count_if(lvl == "HIGH").alias("high_count"),
        F.count_if(lvl == "MEDIUM").alias("medium_count"),
        F.sum(F.when(lvl == "HIGH", F.col("abs_amount")).otherwise(F.lit(0))).alias("high_risk_amount"),
        F.avg("risk_score").alias("avg_score"))
    return out.withColumn("high_rate", F.col("high_count") / F.col("txn_count"))


ROLLUP_MEASURES = ("txn_count bigint, total_amount decimal(25,2), high_count bigint, medium_count bigint, "
                   "high_risk_amount decimal(25,2), high_rate double, avg_score double")


def risk_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Scored transactions by UTC day and channel: volume, high/medium counts, rate, mean score."""
    out = rollup_risk(txn_risk_scored(spark, base), [F.to_date("txn_ts").alias("txn_date"), F.col("channel")])
    return conform(out, "txn_date date, channel string, " + ROLLUP_MEASURES)


def risk_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Scored transactions by customer segment, customer risk tier and merchant country."""
    scored = txn_risk_scored(spark, base)
    seg = customers_latest(spark, base).select("customer_id", clean_upper("segment").alias("segment"))
    countries = table(spark, base, "merchants").select("merchant_id", "merchant_country")
    df = enrich(scored.join(seg, "customer_id", "left"), countries, "merchant_id", "left")
    out = rollup_risk(df, [F.col("segment"), F.col("__tier").alias("risk_tier"), F.col("merchant_country")])
    return conform(out, "segment string, risk_tier string, merchant_country string, " + ROLLUP_MEASURES)


def risk_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Scored transactions per merchant (rows without a merchant form one NULL group)."""
    out = rollup_risk(txn_risk_scored(spark, base), [F.col("merchant_id")])
    return conform(out, "merchant_id bigint, " + ROLLUP_MEASURES)


def txn_star_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated transactions inner-joined to account, customer and merchant dimensions."""
    accounts = table(spark, base, "accounts").select("account_id", "customer_id", "account_type")
    customers = customers_latest(spark, base).select("customer_id", "segment", "region")
    merchants = _categories(spark, base)
    fact = card_latest(spark, base).drop("customer_id")
    out = star_join(fact, [(accounts, "account_id"), (customers, "customer_id"), (merchants, "merchant_id")])
    return conform(out, "transaction_id string, account_id bigint, customer_id bigint, merchant_id bigint, "
                        "amount decimal(15,2), account_type string, segment string, region string, "
                        "category string")

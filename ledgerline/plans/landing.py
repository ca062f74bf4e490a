"""Core-banking landing files: typed bronze, expectations, silver, cash-flow gold and file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import LANDING_MCC_CATEGORIES, map_codes
from ..operators.aggregates import exact_mean
from ..operators.cleanse import conform, dedup_latest
from ..operators.joins import join_on_derived_key
from ..operators.quality import Rule, apply_expectations, expectation_report
from ..sources.files import evolve_schema_report, load_new_files, rescue_malformed
from ..sources.tables import table

LANDING_COLUMNS = ["_file_path", "_line_number", "_file_modified", "transaction_id", "account_id",
                   "customer_id", "txn_date", "txn_ts", "amount", "txn_type", "merchant_name", "mcc_code",
                   "status", "channel"]

# Typed columns of the landing schema and their parse rules.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
RESCUE_RULES = {"txn_date": ("date", r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
                "txn_ts": ("timestamp", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
                "amount": ("decimal(15,2)", AMOUNT_PATTERN, None)}


def typed(col: str, kind: str) -> F.Column:
    """Parse landing text; text that does not fit the format gives NULL."""
    c = F.col(col)
    if kind == "date":
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))
    if kind == "timestamp":
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
    if kind == "amount":
        return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("decimal(15,2)"))
    raise ValueError(kind)


def landing_bronze(spark: SparkSession, base: str) -> DataFrame:
    return typed_bronze(table(spark, base, "landing_txn_rows"))


def typed_bronze(raw: DataFrame) -> DataFrame:
    """Typed bronze: date, timestamp and amount parsed; unparsable text becomes NULL."""
    return raw.withColumns({
        "txn_date": typed("txn_date", "date"),
        "txn_ts": typed("txn_ts", "timestamp"),
        "amount": F.col("amount").try_cast("decimal(15,2)"),
        "_source_file": F.col("_file_path"),
    })


def bronze_rules() -> list[Rule]:
    """Landing expectations: missing account or amount drops the row; the rest only warn."""
    return [
        Rule("account_present", F.col("account_id").isNotNull(), "drop"),
        Rule("amount_present", F.col("amount").isNotNull(), "drop"),
        Rule("valid_txn_type", F.col("txn_type").isin("DEBIT", "CREDIT"), "warn"),
        Rule("mcc_4_chars", F.length("mcc_code") == 4, "warn"),
    ]


def landing_silver(spark: SparkSession, base: str) -> DataFrame:
    return silver_from_bronze(apply_expectations(landing_bronze(spark, base), bronze_rules()))


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver landing transactions: valid types, one row per id (latest file), MCC category."""
    valid = bronze.filter(F.col("txn_type").isin("DEBIT", "CREDIT"))
    latest = dedup_latest(valid, ["transaction_id"],
                          [F.desc("_file_modified"), F.desc("_file_path"), F.desc("_line_number")])
    return latest.withColumns({
        "mcc_category": map_codes("mcc_code", LANDING_MCC_CATEGORIES, "other"),
        "is_debit": F.col("txn_type") == "DEBIT",
        "abs_amount": F.abs("amount"),
        "txn_month": F.date_format("txn_date", "yyyy-MM"),
    })


def landing_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    return conform(landing_silver(spark, base),
                   "transaction_id string, account_id string, customer_id string, txn_date date, "
                   "txn_ts timestamp, amount decimal(15,2), txn_type string, merchant_name string, "
                   "mcc_code string, mcc_category string, is_debit boolean, abs_amount decimal(15,2), "
                   "txn_month string, _source_file string")


def landing_expectation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pass and fail counts of every bronze expectation, in one pass."""
    return expectation_report(landing_bronze(spark, base), bronze_rules())


def monthly_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    s = landing_silver(spark, base)
    debit = F.col("is_debit")
    out = s.groupBy("customer_id", "account_id", "txn_month").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.when(debit, F.col("abs_amount"))).alias("total_debits"),
        F.sum(F.when(~debit, F.col("abs_amount"))).alias("total_credits"),
        exact_mean("abs_amount", 2).alias("avg_txn_amount"),
        F.max("abs_amount").alias("largest_txn"),
        F.count_distinct("mcc_category").alias("unique_categories"))
    out = out.withColumn("net_flow", F.coalesce("total_credits", F.lit(0)) - F.coalesce("total_debits", F.lit(0)))
    return conform(out, "customer_id string, account_id string, txn_month string, txn_count bigint, "
                        "total_debits decimal(25,2), total_credits decimal(25,2), net_flow decimal(25,2), "
                        "avg_txn_amount decimal(19,2), largest_txn decimal(15,2), unique_categories bigint")


def spend_velocity_flags(spark: SparkSession, base: str) -> DataFrame:
    return flag_spend_velocity(landing_silver(spark, base))


def flag_spend_velocity(silver: DataFrame) -> DataFrame:
    """Each debit against the mean debit of its customer and merchant code (own row included).

    The means are a grouped aggregate joined back on the key (partial
    aggregation before the shuffle; a hot key is split by adaptive skew
    handling) rather than a window that sorts each key's rows in one task.
    Flags and ratios compare exact sums, since a decimal mean is rounded.
    """
    s = silver.filter(F.col("is_debit"))
    keys = ["customer_id", "mcc_code"]
    means = s.groupBy(*keys).agg(exact_mean("abs_amount", 2).alias("avg_spend_this_mcc"), F.sum("abs_amount").alias("__sum"),
                                 F.count("abs_amount").cast("decimal(18,0)").alias("__n"))
    joined = s.join(means, [s[k].eqNullSafe(means[k]) for k in keys]).drop(*[means[k] for k in keys])
    out = joined.withColumns({
        "spend_ratio": F.when(F.col("__sum") != 0, F.round(F.col("abs_amount") * F.col("__n") / F.col("__sum"), 1)),
        "velocity_flag": F.when(F.col("abs_amount") * F.col("__n") > 3 * F.col("__sum"), "HIGH")
        .when(F.col("abs_amount") * F.col("__n") > 2 * F.col("__sum"), "MEDIUM").otherwise("NORMAL")})
    return conform(out, "transaction_id string, customer_id string, account_id string, mcc_code string, "
                        "abs_amount decimal(15,2), avg_spend_this_mcc decimal(19,2), spend_ratio decimal(10,1), "
                        "velocity_flag string")


def landing_account_match(spark: SparkSession, base: str) -> DataFrame:
    """Landing rows joined to accounts on the number inside the text account id."""
    raw = table(spark, base, "landing_txn_rows")
    acc = table(spark, base, "accounts").select(F.col("account_id").alias("__acc"), "account_type", "account_status")
    out = join_on_derived_key(raw, acc, "account_id", r"A([0-9]+)", "__acc", "account_key")
    return conform(out, "_file_path string, _line_number bigint, account_id string, account_key bigint, "
                        "matched boolean, account_type string, account_status string")


def landing_file_profile(spark: SparkSession, base: str) -> DataFrame:
    raw = table(spark, base, "landing_txn_rows")
    out = raw.groupBy("_file_path").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_line_number").alias("min_line"),
        F.max("_line_number").alias("max_line"), F.max("_file_modified").alias("_file_modified"),
        F.bool_or(F.col("channel").isNotNull()).alias("has_channel"),
        F.count_distinct("transaction_id").alias("distinct_transactions"))
    return conform(out, "_file_path string, row_count bigint, min_line bigint, max_line bigint, "
                        "_file_modified timestamp, has_channel boolean, distinct_transactions bigint")


def landing_file_load(spark: SparkSession, base: str) -> DataFrame:
    """The bronze target after two idempotent load runs over the landing files."""
    raw = table(spark, base, "landing_txn_rows")
    first = load_new_files(raw, None, "_file_path")
    second_batch = load_new_files(raw, first, "_file_path")
    out = first.unionByName(second_batch)
    return conform(out, ", ".join(f"{c} {t}" for c, t in zip(
        LANDING_COLUMNS, ["string", "bigint", "timestamp"] + ["string"] * 11)))


def rescue_malformed_txns(spark: SparkSession, base: str) -> DataFrame:
    raw = table(spark, base, "landing_txn_rows")
    out = rescue_malformed(raw, RESCUE_RULES)
    return conform(out, "_file_path string, _line_number bigint, transaction_id string, txn_date date, "
                        "txn_ts timestamp, amount decimal(15,2), _rescued_data map<string,string>, "
                        "quarantined boolean")


def evolve_landing_schema(spark: SparkSession, base: str) -> DataFrame:
    raw = table(spark, base, "landing_txn_rows")
    out = evolve_schema_report(raw, "_file_path", "_file_modified",
                               base_columns=[c for c in LANDING_COLUMNS if c != "channel"],
                               optional_columns=["channel"])
    return conform(out, "_file_path string, load_no int, row_count bigint, target_columns int")

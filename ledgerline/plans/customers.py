"""Customer master data: change-log merges, SCD histories, snapshots and customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import EU_COUNTRIES, credit_band, income_band
from ..functions.keys import md5_key
from ..functions.text import clean_upper, digits_only, empty_to_null, title_words, trim_blanks
from ..operators import cdc
from ..operators.cleanse import conform
from ..sources.tables import table
from .silver import AS_OF, customers_latest

ATTRIBUTES = ["legal_name", "email", "phone", "segment", "risk_rating", "kyc_status", "address_line",
              "city", "state", "postal_code", "country", "aml_risk_score"]
STATE_COLUMNS = ("customer_id bigint, legal_name string, email string, phone string, segment string, "
                 "risk_rating string, kyc_status string, address_line string, city string, state string, "
                 "postal_code string, country string, aml_risk_score double")
MERGE_ORDER = ["seq", "updated_ts", "_ingest_ts"]
EVENT_ORDER = ["updated_ts", "seq", "_ingest_ts"]


def customer_changes(spark: SparkSession, base: str) -> DataFrame:
    """customer_cdc with the operation normalized into ``op``."""
    return cdc.with_op(table(spark, base, "customer_cdc"))


def normalize_cdc_ops(spark: SparkSession, base: str) -> DataFrame:
    """Every change-log row with its raw operation and the normalized one."""
    out = table(spark, base, "customer_cdc").select(
        "customer_id", "seq", "_ingest_ts", F.col("operation").alias("raw_operation"),
        cdc.normalize_op("operation").alias("op"))
    return conform(out, "customer_id bigint, seq bigint, _ingest_ts timestamp, raw_operation string, op string")


def merged_state(changes: DataFrame) -> DataFrame:
    """SCD 1 current state: the greatest (seq, updated_ts, _ingest_ts) change per customer wins."""
    known = changes.filter(F.col("op") != "UNKNOWN")
    return cdc.apply_scd1(known, ["customer_id"], MERGE_ORDER)


def incremental_customer_merge(spark: SparkSession, base: str) -> DataFrame:
    """SCD 1 customer table after all incremental runs (equal to one run over the whole log)."""
    return conform(merged_state(customer_changes(spark, base)), STATE_COLUMNS + ", seq bigint")


def customer_state_as_of(spark: SparkSession, base: str, point: str = "2025-01-01 00:00:00") -> DataFrame:
    """The SCD 1 customer table as it stood at ``point`` (by ingest time)."""
    changes = customer_changes(spark, base).filter(F.col("_ingest_ts") <= F.to_timestamp(F.lit(point)))
    return conform(merged_state(changes), STATE_COLUMNS + ", seq bigint")


def merge_with_truncate(changes: DataFrame) -> DataFrame:
    """SCD 1 state of a change log that may carry TRUNCATE events (``op``).

    Everything at or before the last truncate's ``seq`` is discarded, keys it
    created included, and the remaining changes are merged.
    """
    kept = cdc.after_truncate(changes, "seq")
    return conform(merged_state(kept), "customer_id bigint, legal_name string, segment string, "
                                       "kyc_status string, seq bigint")


def merge_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per merged batch: rows read and customers inserted, updated, deleted and unchanged."""
    out = cdc.merge_outcomes(customer_changes(spark, base), ["customer_id"], "_batch_id", MERGE_ORDER,
                             ATTRIBUTES)
    return conform(out, "_batch_id bigint, source_rows bigint, keys bigint, inserted bigint, "
                        "updated bigint, deleted bigint, unchanged bigint")


def guarded_customer_merge(spark: SparkSession, base: str) -> DataFrame:
    """Customer batches applied with time guards and tombstones; present customers only."""
    values = ["legal_name", "email", "segment", "risk_rating", "kyc_status", "country", "aml_risk_score"]
    out = cdc.guarded_merge_log(customer_changes(spark, base), ["customer_id"], "_batch_id",
                                "updated_ts", "_ingest_ts", values)
    return conform(out.filter(~F.col("__deleted")),
                   "customer_id bigint, legal_name string, email string, segment string, "
                   "risk_rating string, kyc_status string, country string, aml_risk_score double, "
                   "updated_ts timestamp")


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Timestamp-style SCD 2 customer history over the whole change log.

    One shuffle on the key serves the exact-duplicate removal (hash
    partitioning on customer_id already clusters equal rows) and every
    per-customer window after it.
    """
    changes = customer_changes(spark, base).repartition("customer_id").dropDuplicates()
    hist = cdc.apply_scd2(changes, ["customer_id"], EVENT_ORDER, ATTRIBUTES)
    return conform(hist, STATE_COLUMNS + ", __START_AT timestamp, __END_AT timestamp")


def customer_scd2_tracked(spark: SparkSession, base: str) -> DataFrame:
    """History where only segment, risk rating and KYC status open versions."""
    changes = customer_changes(spark, base).repartition("customer_id").dropDuplicates()
    hist = cdc.scd2_track_columns(changes, ["customer_id"], EVENT_ORDER, ATTRIBUTES,
                                  ["segment", "risk_rating", "kyc_status"])
    return conform(hist, "customer_id bigint, segment string, risk_rating string, kyc_status string, "
                         "legal_name string, email string, city string, aml_risk_score double, "
                         "__START_AT timestamp, __END_AT timestamp")


def customer_history_slice(spark: SparkSession, base: str, at: str = "2025-01-01 00:00:00") -> DataFrame:
    out = cdc.history_slice(customer_history(spark, base), at)
    return conform(out, "customer_id bigint, segment string, risk_rating string, kyc_status string, "
                        "country string, aml_risk_score double, __START_AT timestamp, __END_AT timestamp")


def customer_history_audit(spark: SparkSession, base: str) -> DataFrame:
    out = cdc.history_audit(customer_history(spark, base), ["customer_id"])
    return conform(out, "customer_id bigint, versions bigint, current_versions bigint, overlaps bigint, "
                        "status string")


def deleted_customers(spark: SparkSession, base: str) -> DataFrame:
    out = cdc.deleted_entities(customer_history(spark, base), ["customer_id"])
    return conform(out, "customer_id bigint, versions bigint, first_start timestamp, last_end timestamp")


def month_ends(spark: SparkSession, first: str = "2024-01-31", months: int = 18) -> DataFrame:
    """The last day of each month from ``first`` on, with the next day's midnight."""
    return (spark.range(months).select(
        F.last_day(F.add_months(F.to_date(F.lit(first)), F.col("id").cast("int"))).alias("month_end"))
        .withColumn("__at", F.to_timestamp(F.date_add("month_end", 1))))


def month_end_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """State of every customer at each month end, January 2024 to June 2025."""
    out = cdc.period_snapshots(customer_history(spark, base), month_ends(spark), "__at")
    return conform(out, "month_end date, customer_id bigint, segment string, risk_rating string, "
                        "kyc_status string, aml_risk_score double")


def customer_version_diff(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per version: number, days in version, value changes and AML delta against the current one."""
    from pyspark.sql import Window

    hist = customer_history(spark, base)
    w = Window.partitionBy("customer_id").orderBy("__START_AT")
    cur = hist.filter(F.col("__END_AT").isNull()).select("customer_id", F.col("aml_risk_score").alias("__cur"))

    def shown(x: F.Column) -> F.Column:
        return F.coalesce(x, F.lit("NULL"))

    def change(c: str) -> F.Column:
        prev = F.lag(c).over(w)
        return F.when(F.row_number().over(w) == 1, F.lit(None)).when(
            ~F.col(c).eqNullSafe(prev), F.concat(shown(prev), F.lit(" -> "), shown(F.col(c))))

    out = hist.select(
        "customer_id", "__START_AT", "aml_risk_score",
        F.row_number().over(w).alias("version_no"),
        F.datediff(F.coalesce(F.to_date("__END_AT"), F.to_date(F.lit(as_of))), F.to_date("__START_AT"))
        .alias("days_in_version"),
        change("segment").alias("segment_change"), change("risk_rating").alias("risk_rating_change"),
        change("kyc_status").alias("kyc_status_change"))
    out = out.join(cur, "customer_id", "left").withColumn("aml_delta_vs_current",
                                                          F.col("aml_risk_score") - F.col("__cur"))
    return conform(out, "customer_id bigint, version_no int, __START_AT timestamp, days_in_version int, "
                        "segment_change string, risk_rating_change string, kyc_status_change string, "
                        "aml_delta_vs_current double")


def customer_change_feed(spark: SparkSession, base: str, before: str = "2025-01-01 00:00:00",
                         after: str = "2025-07-01 00:00:00") -> DataFrame:
    """Change feed between the customer table at two instants."""
    out = cdc.change_feed(customer_state_as_of(spark, base, before), customer_state_as_of(spark, base, after),
                          ["customer_id"], ATTRIBUTES,
                          ["legal_name", "email", "segment", "risk_rating", "kyc_status", "country",
                           "aml_risk_score"])
    return conform(out, "customer_id bigint, _change_type string, legal_name string, email string, "
                        "segment string, risk_rating string, kyc_status string, country string, "
                        "aml_risk_score double")


def customer_scd2_daily(spark: SparkSession, base: str) -> DataFrame:
    """Date-style SCD 2 dimension from weekly change batches with a row-hash comparison."""
    from ..operators.scd_dates import apply_scd2_hash

    tracked = ["legal_name", "email", "phone", "segment", "risk_rating", "kyc_status", "address_line",
               "city", "state", "postal_code", "country"]
    out = apply_scd2_hash(customer_changes(spark, base), ["customer_id"], "_batch_id", "_ingest_ts",
                          ["seq", "_ingest_ts"], tracked)
    return conform(out, "customer_id bigint, eff_start_dt date, eff_end_dt date, is_current boolean, "
                        "is_deleted boolean, legal_name string, email string, segment string, "
                        "risk_rating string, kyc_status string, country string")


# ---------------------------------------------------------------- customer extract

def latest_customer_record(spark: SparkSession, base: str) -> DataFrame:
    return conform(customers_latest(spark, base),
                   "customer_id bigint, first_name string, last_name string, email string, phone string, "
                   "city string, state string, region string, segment string, risk_tier string, "
                   "age_band string, tenure_years int, credit_score int, annual_income decimal(15,2), "
                   "signup_date date, _ingest_ts timestamp, _source string")


def customer_bands(spark: SparkSession, base: str) -> DataFrame:
    df = customers_latest(spark, base).withColumns({
        "full_name": F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")),
        "credit_band": credit_band("credit_score"),
        "income_band": income_band("annual_income")})
    return conform(df, "customer_id bigint, full_name string, credit_score int, credit_band string, "
                       "annual_income decimal(15,2), income_band string")


def customer_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    df = customers_latest(spark, base).withColumns({
        "customer_sk": F.md5(F.col("customer_id").cast("string")),
        "row_hash": md5_key("customer_id", "first_name", "last_name", "email", "city", "state",
                            "credit_score", F.col("annual_income").cast("decimal(15,2)"))})
    return conform(df, "customer_id bigint, customer_sk string, row_hash string")


def normalize_customer_contacts(spark: SparkSession, base: str) -> DataFrame:
    df = table(spark, base, "bank_customers").select(
        "customer_id", "_ingest_ts",
        title_words(trim_blanks("first_name")).alias("first_name"),
        title_words(trim_blanks("last_name")).alias("last_name"),
        empty_to_null(F.lower(trim_blanks("email"))).alias("email"),
        digits_only("phone").alias("phone_digits"),
        empty_to_null(clean_upper("segment")).alias("segment"))
    return conform(df, "customer_id bigint, _ingest_ts timestamp, first_name string, last_name string, "
                       "email string, phone_digits string, segment string")


def make_change_log(spark: SparkSession, base: str) -> DataFrame:
    """A change log built from the extract: inserts for all, then updates and deletes on disjoint ranges."""
    from ..operators.generate import make_change_log as build

    out = build(customers_latest(spark, base), "customer_id", "segment")
    return conform(out, "customer_id bigint, op string, seq bigint, change_ts timestamp, segment string, "
                        "email string")


def customer_column_masks(spark: SparkSession, base: str, groups: tuple[str, ...] = ("bi_developer",)) -> DataFrame:
    from ..operators.privacy import mask_customer_contacts

    out = mask_customer_contacts(customers_latest(spark, base), set(groups))
    return conform(out, "customer_id bigint, email string, phone string, segment string, region string")


def customer_row_filter(spark: SparkSession, base: str, groups: tuple[str, ...] = ("eu_analyst",)) -> DataFrame:
    from ..operators.privacy import RowFilterPolicy, apply_row_filter

    policy = RowFilterPolicy(all_rows_groups=["global_analyst", "compliance_full"],
                             regional={"eu_analyst": ("country", EU_COUNTRIES)})
    out = apply_row_filter(merged_state(customer_changes(spark, base)), policy, set(groups))
    return conform(out, "customer_id bigint, legal_name string, country string, segment string")


def compare_customer_extracts(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.quality import compare_tables

    cust = table(spark, base, "bank_customers")
    out = compare_tables(cust.filter(F.col("_source") == "core_banking"),
                         cust.filter(F.col("_source") == "crm_export"), ["customer_id"])
    return conform(out, "side string, row_count bigint, column_count int, distinct_keys bigint, "
                        "duplicate_key_groups bigint, keys_only_here bigint")


"""Built-in scalar functions the pipelines rely on, exercised over the bank's own rows.

Each job applies one family of Spark built-ins (string, date, math,
conditional, hash, array and map, JSON) to every row of a raw table, so the
functions stay JVM-side inside whole-stage codegen and the work grows with
the data.  They document, by example, the exact behaviour a pipeline gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_blanks
from ..sources.tables import table
from .silver import AS_OF


def string_functions(spark: SparkSession, base: str) -> DataFrame:
    """Concatenate, pad, format, slice, split, change case, measure, match and replace statement text."""
    t = table(spark, base, "card_txns")
    name = F.col("merchant_name")
    return t.select(
        "transaction_id",
        F.concat(F.lit("TX:"), F.col("transaction_id")).alias("tagged_id"),
        F.concat_ws("|", "card_network", "card_type", "channel").alias("card_profile"),
        F.lpad(F.coalesce(F.col("mcc_code"), F.lit("")), 4, "0").alias("mcc_padded"),
        F.format_string("%s-%s", F.col("currency"), F.col("txn_type")).alias("currency_type"),
        F.substring("card_number", -4, 4).alias("card_last4"),
        F.left(F.col("card_number"), F.lit(6)).alias("card_bin"),
        F.split_part(F.col("_source_file"), F.lit("/"), F.lit(-1)).alias("source_file_name"),
        trim_blanks(name).alias("merchant_trimmed"),
        F.lower(name).alias("merchant_lower"), F.upper(name).alias("merchant_upper"),
        F.initcap(F.lower(name)).alias("merchant_title"),
        F.length(name).alias("merchant_length"),
        F.contains(F.upper(name), F.lit("MARKET")).alias("is_market"),
        name.like("%.com%").alias("looks_online"),
        F.col("card_number").rlike(r"^[0-9]{16}\z").alias("card_16_digits"),
        F.regexp_extract(F.col("_source_file"), r"/(\d+)/", 1).alias("file_day"),
        F.regexp_replace(name, r"\s+", " ").alias("merchant_single_spaced"))


def date_functions(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Parse, format, truncate, extract, shift and subtract event and ingest times."""
    t = table(spark, base, "landing_txn_rows")
    ts = F.try_to_timestamp(F.col("txn_ts"), F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.try_to_timestamp(F.col("txn_date"), F.lit("yyyy-MM-dd")).cast("date")
    end = F.to_date(F.lit(as_of))
    return t.select(
        "_file_path", "_line_number", day.alias("txn_date"), ts.alias("txn_ts"),
        F.date_format(ts, "yyyy-MM").alias("txn_month"),
        F.date_trunc("week", ts).alias("week_start"),
        F.year(ts).alias("year"), F.quarter(ts).alias("quarter"), F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
        F.date_add(day, 30).alias("due_date"), F.date_sub(day, 7).alias("week_before"),
        F.datediff(end, day).alias("age_days"),
        F.timestamp_add("HOUR", F.lit(2), ts).alias("plus_two_hours"),
        (ts + F.make_interval(days=F.lit(1))).alias("next_day"),
        F.unix_timestamp(ts).alias("epoch_seconds"),
        F.to_date(F.col("_file_modified")).alias("file_date"))


def math_functions(spark: SparkSession, base: str) -> DataFrame:
    """Arithmetic, rounding, clamping and decimal casts on payment amounts."""
    p = table(spark, base, "payments")
    a = F.col("amount")
    return p.select(
        "txn_id", a,
        F.round(a * F.lit(1.0825), 2).alias("with_tax"),
        F.abs(a - F.lit(1000)).alias("distance_from_1000"),
        F.sqrt(a.cast("double")).alias("sqrt_amount"),
        F.exp(F.least(a.cast("double") / 1000.0, F.lit(20.0))).alias("exp_thousands"),
        F.sin(F.hour("event_ts") / 24.0 * 2 * 3.141592653589793).alias("hour_sine"),
        F.pmod(F.col("merchant_id"), F.lit(7)).alias("merchant_bucket"),
        F.least(a, F.lit(5000)).alias("capped_amount"), F.greatest(a, F.lit(1)).alias("floored_amount"),
        a.cast("decimal(38,10)").alias("amount_wide"),
        # by the key, so the number stays when rows move to other partitions
        (F.xxhash64(F.lit(42), "txn_id") / 2.0 ** 64 + 0.5).alias("seeded_random"))


def conditional_functions(spark: SparkSession, base: str) -> DataFrame:
    """Simple and searched CASE, NULL handling and reuse of an alias in the same SELECT (SQL)."""
    return spark.sql("""
        SELECT transaction_id,
               CASE upper(trim(txn_type)) WHEN 'DEBIT' THEN 'out' WHEN 'CREDIT' THEN 'in' ELSE 'other' END AS direction,
               CASE WHEN abs(amount) >= 1000 THEN 'large' WHEN abs(amount) >= 100 THEN 'medium' ELSE 'small' END AS size,
               coalesce(velocity_flag, false) AS velocity,
               nullif(mcc_code, '') AS mcc_code,
               abs(amount) AS abs_amount,
               abs_amount * 0.01 AS fee
        FROM {txns}""", txns=table(spark, base, "card_txns"))


def hash_functions(spark: SparkSession, base: str) -> DataFrame:
    """Keys, tokens and change detection: MD5, SHA-2, CRC-32 and Spark's 32-bit hash."""
    c = table(spark, base, "bank_customers")
    return c.select(
        "customer_id", "_ingest_ts",
        F.md5(F.col("customer_id").cast("string")).alias("customer_md5"),
        F.sha2(F.lower(trim_blanks("email")), 256).alias("email_token"),
        F.crc32(F.encode(F.col("phone"), "UTF-8")).alias("phone_crc32"),
        F.hash("customer_id", "email", "segment").alias("row_hash32"),
        F.xxhash64("customer_id", "email", "segment").alias("row_hash64"))


def array_map_functions(spark: SparkSession, base: str) -> DataFrame:
    """Build, index (1-based element_at, 0-based brackets), generate and flatten arrays and maps."""
    a = table(spark, base, "accounts")
    lines = F.sequence(F.lit(1), F.lit(1) + F.pmod(F.col("account_id"), F.lit(5)).cast("int"))
    codes = F.create_map(F.lit("Checking"), F.lit("CHK"), F.lit("Savings"), F.lit("SAV"),
                         F.lit("Credit"), F.lit("CRD"), F.lit("Mortgage"), F.lit("MTG"),
                         F.lit("Investment"), F.lit("INV"))
    built = a.select("account_id", F.array("account_type", "account_status", "currency").alias("attrs"),
                     lines.alias("lines"), F.try_element_at(codes, F.col("account_type")).alias("type_code"))
    return built.select("account_id", "type_code",
                        F.element_at("attrs", 1).alias("first_attr"), F.col("attrs")[1].alias("second_attr"),
                        F.size("lines").alias("line_count"), F.explode("lines").alias("line_no"))


def json_functions(spark: SparkSession, base: str) -> DataFrame:
    """Path extraction from event metadata and struct serialization back to JSON."""
    e = table(spark, base, "app_events")
    body = F.col("metadata_json")
    return e.select(
        "event_id", "ingest_ts",
        F.get_json_object(body, "$.app_version").alias("app_version"),
        F.get_json_object(body, "$.os").alias("os"),
        F.to_json(F.struct("event_id", "user_id", "event_type")).alias("event_json"))

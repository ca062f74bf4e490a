"""Shared silver views over the bank's raw tables.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame; gold jobs compose them so one Spark plan runs end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_upper, is_blank
from ..operators.cleanse import dedup_latest
from ..operators.text import note_category, note_sentiment, sentiment_value
from ..sources.tables import table

AS_OF = "2025-07-01"


def card_latest(spark: SparkSession, base: str) -> DataFrame:
    """card_txns, one row per transaction_id: the latest ``_ingest_ts``.

    Rows equal in transaction_id and _ingest_ts are copies, so the pick is unique.
    """
    return dedup_latest(table(spark, base, "card_txns"), ["transaction_id"], [F.desc("_ingest_ts")])


def card_debits(spark: SparkSession, base: str) -> DataFrame:
    """Latest card rows that are debits (type trimmed and upper-cased) with a customer."""
    return card_latest(spark, base).filter(
        F.col("customer_id").isNotNull() & (clean_upper("txn_type") == "DEBIT"))


def customers_latest(spark: SparkSession, base: str) -> DataFrame:
    """latest_customer_record: per customer_id the row with the greatest ``_ingest_ts``."""
    return dedup_latest(table(spark, base, "bank_customers"), ["customer_id"], [F.desc("_ingest_ts")])


def payments_latest(spark: SparkSession, base: str) -> DataFrame:
    """Silver payments: per txn_id the row with the latest ``ingest_ts``."""
    return dedup_latest(table(spark, base, "payments"), ["txn_id"], [F.desc("ingest_ts")])


def payments_first(spark: SparkSession, base: str) -> DataFrame:
    """Per txn_id the first-seen row (earliest ``ingest_ts``)."""
    return dedup_latest(table(spark, base, "payments"), ["txn_id"], [F.asc("ingest_ts")])


def notes_latest(spark: SparkSession, base: str) -> DataFrame:
    """CRM notes, one per interaction_id (latest ingest), non-blank text, classified.

    Adds ``category`` (escalation / complaint / praise / inquiry) and
    ``sentiment`` (positive / negative / mixed / neutral).
    """
    notes = dedup_latest(table(spark, base, "interactions"), ["interaction_id"], [F.desc("_ingest_ts")])
    notes = notes.filter(~is_blank("note_text"))
    return notes.withColumns({"category": note_category("note_text"),
                              "sentiment": note_sentiment("note_text")})


def silver_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Silver transactions for the customer 360: customer known, amount not 0, |amount|."""
    return (card_latest(spark, base)
            .filter(F.col("customer_id").isNotNull() & (F.col("amount") != 0))
            .withColumn("abs_amount", F.abs("amount")))


def silver_notes(spark: SparkSession, base: str) -> DataFrame:
    """Silver notes for the customer 360: classified notes with a customer and a score."""
    return (notes_latest(spark, base).filter(F.col("customer_id").isNotNull())
            .withColumn("sentiment_score", sentiment_value("sentiment")))

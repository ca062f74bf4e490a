"""Distributed generation of large synthetic bank tables, sized from the bank's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.generate import ColumnSpec, generate_table
from ..sources.tables import table

SEGMENTS = [("Retail", 0.65), ("Premium", 0.25), ("Private", 0.10)]
REGIONS = [("Northeast", 0.22), ("Southeast", 0.2), ("Midwest", 0.2), ("Southwest", 0.16), ("West", 0.22)]
RISK_TIERS = [("LOW", 0.55), ("MEDIUM", 0.33), ("HIGH", 0.12)]
ACCOUNT_TYPES = [("Checking", 0.4), ("Savings", 0.3), ("Credit", 0.2), ("Mortgage", 0.05), ("Investment", 0.05)]
TXN_CATEGORIES = [("Grocery", 0.25), ("Fuel", 0.12), ("Restaurants", 0.18), ("Travel", 0.08), ("Utilities", 0.12),
                  ("Online Retail", 0.2), ("Cash", 0.05)]
CHANNELS = [("pos", 0.4), ("online", 0.3), ("mobile", 0.2), ("atm", 0.07), ("branch", 0.03)]
STATUSES = [("COMPLETED", 0.88), ("PENDING", 0.05), ("FAILED", 0.07)]


def generate_bank(spark: SparkSession, customers: int, accounts_per_customer: float = 2.5,
                  txns_per_account: float = 20.0) -> dict[str, DataFrame]:
    """Customers, accounts and transactions from row numbers, with weighted categories and spans."""
    n_acc = int(customers * accounts_per_customer)
    n_txn = int(n_acc * txns_per_account)
    cust = generate_table(spark, customers, [
        ColumnSpec("customer_id", "id"), ColumnSpec("customer_code", "id", prefix="CUST-", width=9),
        ColumnSpec("segment", "choice", choices=SEGMENTS), ColumnSpec("region", "choice", choices=REGIONS),
        ColumnSpec("risk_tier", "choice", choices=RISK_TIERS),
        ColumnSpec("signup_ts", "timestamp", start="2015-01-01", end="2025-01-01")])
    acc = generate_table(spark, n_acc, [
        ColumnSpec("account_id", "id"), ColumnSpec("customer_id", "fk", modulus=customers),
        ColumnSpec("account_type", "choice", choices=ACCOUNT_TYPES),
        ColumnSpec("opened_ts", "timestamp", start="2015-01-01", end="2025-06-30")])
    txn = generate_table(spark, n_txn, [
        ColumnSpec("txn_id", "id", prefix="TXN-", width=12), ColumnSpec("account_id", "fk", modulus=n_acc),
        ColumnSpec("txn_category", "choice", choices=TXN_CATEGORIES),
        ColumnSpec("channel", "choice", choices=CHANNELS), ColumnSpec("txn_status", "choice", choices=STATUSES),
        ColumnSpec("amount", "uniform", low=1.0, high=900.0),
        ColumnSpec("txn_ts", "timestamp", start="2024-01-01", end="2025-06-30")])
    txn = txn.withColumn("amount", F.col("amount").cast("decimal(15,2)")) \
        .withColumn("txn_date", F.to_date("txn_ts"))
    return {"customers": cust, "accounts": acc, "transactions": txn}


def expand_statement_lines(spark: SparkSession, base: str) -> DataFrame:
    """One to five statement lines per account (1 + account_id mod 5), keys derived from the account."""
    from ..operators.cleanse import conform
    from ..operators.generate import expand_children

    acc = table(spark, base, "accounts").select("account_id")
    out = expand_children(acc, "account_id", F.lit(1) + F.pmod(F.col("account_id"), F.lit(5)))
    out = out.withColumn("line_key", F.col("account_id") * 10 + F.col("line_no"))
    return conform(out, "account_id bigint, line_no int, line_key bigint")


def generate_bank_tables(spark: SparkSession, base: str, scale: int = 10) -> DataFrame:
    """Generated transactions for ``scale`` times the customers of the extract (grows with the data).

    The customer count is a one-row aggregate of the extract; every generated
    row is computed on the executors from its row number.
    """
    n = table(spark, base, "bank_customers").agg(F.count_distinct("customer_id")).first()[0]
    return generate_bank(spark, max(1, int(n) * scale))["transactions"]

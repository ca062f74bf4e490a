"""Hand-computed results for the edges of single jobs; all rows are made up for the test."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.cleanse import lookback
from ledgerline.operators.quality import duplicate_keys
from ledgerline.plans import banking, landing, media, stores


def test_spend_ratio_uses_the_unrounded_mean(spark):
    rows = [(f"t{i}", "c", "a", "5411", Decimal(v), True) for i, v in enumerate(["7", "7", "6"])]
    silver = spark.createDataFrame(rows, "transaction_id string, customer_id string, account_id string, mcc_code string, abs_amount decimal(15,2), is_debit boolean")
    got = {r.transaction_id: r.spend_ratio for r in landing.flag_spend_velocity(silver).collect()}
    assert got == {"t0": Decimal("1.1"), "t1": Decimal("1.1"), "t2": Decimal("0.9")}      # 1.05 rounds up


def test_amounts_with_a_line_break_are_malformed(spark):
    texts = ["12.50", "12.50\n", "-3", "1,200.00", "", "7.123"]
    rows = spark.createDataFrame([(t,) for t in texts], "amount string")
    assert [r.ok for r in rows.select(F.col("amount").rlike(landing.AMOUNT_PATTERN).alias("ok")).collect()] == [True, False, True, False, False, False]


def test_lookback_may_include_its_end(spark):
    times = [datetime(2025, 4, 1), datetime(2025, 6, 30, 23, 59, 59), datetime(2025, 7, 1), datetime(2025, 7, 1, 0, 0, 0, 1), datetime(2025, 3, 31, 23)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    assert lookback(df, "ts", "2025-07-01", 91).count() == 2
    assert lookback(df, "ts", "2025-07-01", 91, include_end=True).count() == 3


def test_duplicate_keys_count_versions(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1), ("c", None), ("c", None), ("c", 3)]
    got = duplicate_keys(spark.createDataFrame(rows, "k string, v int"), ["k"]).collect()
    assert {(r.k, r.occurrences, r.distinct_versions) for r in got} == {("a", 3, 2), (None, 2, 1), ("c", 3, 2)}


def test_tier_backtest(spark):
    risk = spark.createDataFrame([(1, "HIGH", 10), (2, "HIGH", 20), (3, "LOW", 30), (4, "LOW", 40), (5, "LOW", 50), (6, "MEDIUM", 1)],
                                 "customer_id long, churn_risk_tier string, total_amount int")
    outcomes = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1), (5, 0), (9, 1)], "customer_id long, churned int")
    got = {r[0]: tuple(r[1:]) for r in banking.tier_backtest(risk, outcomes).collect()}
    assert got == {"HIGH": pytest.approx((2, 1, 0.5, 0.5 / 0.4, 0.5, 10)), "LOW": pytest.approx((3, 1, 1 / 3, 1 / 3 / 0.4, 0.5, 40))}
    nobody = banking.tier_backtest(risk, outcomes.withColumn("churned", F.lit(0))).filter("lift is not null or share_of_churners is not null")
    assert nobody.count() == 0


def test_a_session_counts_under_one_plan(spark):
    t = datetime(2025, 5, 2, 10)
    sessions = [(1, 7, t, datetime(2025, 5, 2, 11), t), (1, 7, t, datetime(2025, 5, 2, 12), datetime(2025, 5, 3)), (2, 8, t, None, t),
                (3, 8, t, datetime(2025, 5, 2, 9), t), (4, 9, t, datetime(2025, 5, 2, 10, 30), t)]
    sessions = spark.createDataFrame(sessions, "session_id long, subscriber_id long, start_ts timestamp, end_ts timestamp, ingest_ts timestamp")
    plans = [(1, 7, "free", date(2025, 1, 1), None), (2, 7, "basic", date(2025, 5, 2), date(2025, 5, 2)), (3, 7, "standard", date(2025, 5, 2), None),
             (4, 7, "premium", date(2025, 5, 3), None), (5, 9, "free", date(2025, 1, 1), date(2025, 5, 1))]
    plans = spark.createDataFrame(plans, "subscription_id long, subscriber_id long, plan_id string, start_date date, end_date date")
    watched = media.watched_sessions(sessions)
    assert {(r.session_id, r.minutes) for r in watched.collect()} == {(1, 120.0), (4, 30.0)}
    assert [(r.session_id, r.plan_id) for r in media.with_plan(watched, plans).collect()] == [(1, "standard")]


def test_store_marts_keep_every_sale(spark, tmp_path):
    nan = float("nan")
    rows = [(1, "PERU", None, "tin", date(2024, 1, 5), 2.0, 10.0), (1, "PERU", None, "tin", date(2024, 1, 9), nan, 5.0), (None, None, "ASIA", None, None, None, 1.0),
            (2, "peru", "ASIA", "tin", date(2024, 1, 5), 1.0, 0.0), (2, "peru", "ASIA", "tin", date(2024, 1, 5), 1.0, nan), (2, "peru", "ASIA", "tin", date(2024, 1, 5), 1.0, None)]
    sales = spark.createDataFrame(rows, "store_id long, country string, region string, category string, sale_date date, quantity double, amount double")
    got = {tuple(r) for r in stores.store_months(stores.silver_sales(sales)).collect()}
    assert got == {(1, "PERU", "Unknown", 2024, 1, 2, 2.0, 15.0, 7.5), (None, "Unknown", "ASIA", None, None, 1, 0.0, 1.0, 1.0)}
    paths = stores.write_store_layers(sales.unionByName(sales.limit(1)), sales, str(tmp_path / "stores"))
    assert spark.read.parquet(paths["revenue_check"]).filter("not equal").count() == 0
    assert spark.read.parquet(paths["copies_dropped"]).first().copies == 1

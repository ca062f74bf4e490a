"""Loads in parts, late events, exact thresholds and splits; all rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.cdc import incremental_batch
from ledgerline.operators.generate import ColumnSpec, generate_table
from ledgerline.operators.quality import hot_keys
from ledgerline.plans import refresh
from ledgerline.plans.landing import flag_spend_velocity
from ledgerline.streaming import jobs


def test_payments_in_two_loads_equal_one(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "payments.parquet"))
    late = F.crc32("txn_id") % 2 == 0
    for name, part in {"first": rows.filter(~late), "second": rows.filter(late), "all": rows}.items():
        part.write.parquet(str(tmp_path / name / "payments.parquet"))
    refresh.payments_refresh(spark, str(tmp_path / "first"), str(tmp_path / "parts"), 1)
    parts = refresh.payments_refresh(spark, str(tmp_path / "second"), str(tmp_path / "parts"), 2)
    whole = refresh.payments_refresh(spark, str(tmp_path / "all"), str(tmp_path / "whole"), 1)
    got, want = (spark.read.parquet(p["gold_payments_daily"]) for p in (parts, whole))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert spark.read.parquet(parts["validation_totals"]).filter("status <> 'PASS'").count() == 0


def test_stream_dedup_keeps_late_events_over_a_restart(spark, tmp_path):
    run, day = jobs.StreamRun(str(tmp_path / "run")), datetime(2025, 1, 1)
    for n in range(3):
        arrival = day + timedelta(days=n)
        rows = [(f"e{n}", 1, "app_open", arrival, arrival), (f"e{n}", 1, "app_open", arrival, arrival + timedelta(minutes=5)),
                (f"late{n}", 1, "app_open", arrival - timedelta(days=9), arrival + timedelta(minutes=6))]
        spark.createDataFrame(rows, "event_id string, user_id long, event_type string, event_ts timestamp, ingest_ts timestamp") \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
        jobs.app_event_stream_dedup_run(spark, str(tmp_path / "events"), run)
    got = Counter(r.event_id for r in spark.read.parquet(run.path("events")).collect())
    assert got == {f"{k}{n}": 1 for k in ("e", "late") for n in range(3)}


def test_velocity_at_exactly_three_times_the_mean(spark):
    rows = [(str(i), "C1", "A1", "5411", Decimal(a), True) for i, a in enumerate([10, 0, 0])]
    silver = spark.createDataFrame(rows, "transaction_id string, customer_id string, account_id string, mcc_code string, abs_amount decimal(15,2), is_debit boolean")
    assert {r.transaction_id: r.velocity_flag for r in flag_spend_velocity(silver).collect()} == {"0": "MEDIUM", "1": "NORMAL", "2": "NORMAL"}


def test_foreign_keys_reach_all_parents(spark):
    got = generate_table(spark, 2000, [ColumnSpec("parent", "fk", modulus=4_000_000_000)]).agg(F.min("parent"), F.max("parent")).first()
    assert got[0] < 1 << 30 and 3_900_000_000 < got[1] < 4_000_000_000


def test_hot_keys(spark):
    keys = spark.createDataFrame([(k,) for k in [1, 1, 1, None, None, 2, 2, 3]], "k long")
    got = [tuple(r) for r in hot_keys(keys, "k", 3).orderBy("rank").collect()]
    assert got == [(1, 1, 3, 0.375, 1.5), (2, None, 2, 0.25, 1.0), (3, 2, 2, 0.25, 1.0)]


def test_incremental_run_reads_only_new_batches(spark, tmp_path):
    spark.range(100).selectExpr("id", "cast(id div 10 as int) as batch").write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    rows, first = incremental_batch(log, None, "batch")
    assert (rows.count(), tuple(first.first())) == (100, (9, 100))
    control = spark.createDataFrame([(3, 40), (7, 40)], "high_water_mark long, rows_read long")
    rows, mark = incremental_batch(log, control, "batch")
    assert (rows.agg(F.min("id")).first()[0], tuple(mark.first())) == (80, (9, 20))
    assert "GreaterThan(batch,7)" in rows._jdf.queryExecution().executedPlan().toString()
    rows, mark = incremental_batch(log, first, "batch")
    assert (rows.count(), tuple(mark.first())) == (0, (9, 0))

"""Streams over landed files equal the batch result, across batch splits and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.plans import card_gold, payments
from ledgerline.sources.tables import table
from ledgerline.streaming import jobs
from ledgerline.streaming.tables import BucketedTable


def land(df, folder: str, files: int, order: str) -> list[str]:
    """Write ``df`` once as ``files`` Parquet files cut by ``order`` (arrival order); return them in order."""
    df.repartitionByRange(files, order).sortWithinPartitions(order).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def move_in(paths: list[str], landing: str) -> None:
    """Deliver already-written files into the watched folder (a rename, as a file drop would be)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(landing, os.path.basename(p)))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_card_silver_stream_equals_batch_after_restart(spark, sf0001, tmp_path):
    staged = land(table(spark, sf0001, "card_txns"), str(tmp_path / "staged"), 5, "_ingest_ts")
    landing = str(tmp_path / "landing")
    merchants = table(spark, sf0001, "merchants")
    run = jobs.StreamRun(str(tmp_path / "run"))
    move_in(staged[:2], landing)
    first = jobs.card_stream_silver_run(spark, landing, merchants, run, max_files=1)
    move_in(staged[2:], landing)
    second = jobs.card_stream_silver_run(spark, landing, merchants, run, max_files=2)
    assert len(first) >= 2 and len(second) >= 2
    silver = jobs.card_silver_target(run).read(spark)
    cols = jobs.CARD_SILVER_COLUMNS[:14]
    assert rows(silver, cols) == rows(card_gold.card_silver(spark, sf0001), cols)
    # every invalid copy is quarantined, each with a reason
    quarantined = jobs.BatchLog(run.path("quarantine")).read(spark)
    raw = table(spark, sf0001, "card_txns")
    valid_or_not = raw.count() - quarantined.count()
    assert quarantined.filter(F.col("_quarantine_reason").isNull()).count() == 0
    assert valid_or_not >= silver.count()
    assert "card_number" not in silver.columns and "cardholder_name" not in silver.columns


def test_payments_upsert_is_independent_of_batches_and_replays(spark, sf0001, tmp_path):
    staged = land(table(spark, sf0001, "payments"), str(tmp_path / "staged"), 4, "ingest_ts")
    landing = str(tmp_path / "landing")
    run = jobs.StreamRun(str(tmp_path / "run"))
    move_in(staged, landing)
    progress = jobs.payments_stream_upsert_run(spark, landing, run, max_files=1)
    assert len(progress) >= 4
    again = jobs.payments_stream_upsert_run(spark, landing, run, max_files=1)
    assert sum(p["numInputRows"] for p in again) == 0
    got = jobs.payments_target(run).read(spark)
    assert rows(got, jobs.PAYMENT_COLUMNS) == rows(payments.payments_silver(spark, sf0001), jobs.PAYMENT_COLUMNS)


def test_a_small_batch_leaves_other_buckets_as_they_were(spark, tmp_path):
    """Made-up rows: a later batch with one key rewrites one bucket; a replay starts from the batch before it."""
    target = BucketedTable(str(tmp_path / "target"), ["k"], buckets=8)
    first = spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    assert target.update(first, 0, lambda stored, new: new) == list(range(8))
    before = {f.path: f.stat().st_mtime_ns for b in os.scandir(tmp_path / "target") for f in os.scandir(b.path)}

    def add(value):
        return lambda stored, new: stored.join(new, "k", "left_anti").unionByName(new.withColumn("v", F.lit(value)))

    one = spark.createDataFrame([(3, 0)], "k long, v int")
    touched = target.update(one, 1, add(2))
    assert len(touched) == 1
    current = target._current(spark)
    assert sum(f.startswith("v=000000000000-") for f in current.values()) == 7
    assert before.items() <= {f.path: f.stat().st_mtime_ns for b in os.scandir(tmp_path / "target") for f in os.scandir(b.path)}.items()
    target.update(one, 1, add(5))                 # the same batch again, after a failure
    got = {r.k: r.v for r in target.read(spark).collect()}
    assert got == {k: 5 if k == 3 else 1 for k in range(500)}
    assert {r.v for r in target.read(spark, before=1).collect()} == {1}
    target.update(one, 2, lambda stored, new: stored.filter("false"))     # a bucket may end up empty
    assert 3 not in {r.k for r in target.read(spark).collect()}
    assert target.update(one.limit(0), 3, add(1)) == []


def test_customer_merge_stream_equals_one_pass(spark, sf0001, tmp_path):
    from ledgerline.plans import customers

    staged = land(table(spark, sf0001, "customer_cdc"), str(tmp_path / "staged"), 4, "_ingest_ts")
    landing = str(tmp_path / "landing")
    move_in(staged[::-1], landing)          # files arrive newest first
    run = jobs.StreamRun(str(tmp_path / "run"))
    jobs.customer_merge_stream_run(spark, landing, run, max_files=1)
    got = jobs.customers_target(run).read(spark).filter(~F.col("__deleted"))
    cols = ["customer_id", "legal_name", "segment", "kyc_status", "aml_risk_score", "seq"]
    assert rows(got, cols) == rows(customers.incremental_customer_merge(spark, sf0001), cols)


def test_bronze_append_is_exactly_once(spark, sf0001, tmp_path):
    staged = land(table(spark, sf0001, "card_txns"), str(tmp_path / "staged"), 3, "_ingest_ts")
    landing = str(tmp_path / "landing")
    run = jobs.StreamRun(str(tmp_path / "run"))
    move_in(staged[:1], landing)
    jobs.card_bronze_append(spark, landing, run)
    move_in(staged[1:], landing)
    jobs.card_bronze_append(spark, landing, run)
    replay = jobs.card_bronze_append(spark, landing, run)
    assert sum(p["numInputRows"] for p in replay) == 0
    bronze = jobs.card_bronze_table(spark, run)
    cols = ["transaction_id", "_ingest_ts", "amount", "_source_file"]
    assert rows(bronze, cols) == rows(table(spark, sf0001, "card_txns"), cols)
    assert bronze.filter(F.col("ingestion_date") != F.to_date("_ingest_ts")).count() == 0
    # one file for each day of a batch, as no day is large
    files = [f for _, _, names in os.walk(run.path("bronze")) for f in names if f.endswith(".parquet")]
    days = bronze.select("ingestion_date", F.regexp_extract(F.col("_metadata.file_path"), "/b=([0-9]+)", 1)).distinct().count()
    assert len(files) == days


def test_cleanse_stream_keeps_copies_and_maps_codes(spark, sf0001):
    out = jobs.txn_stream_cleanse(spark, sf0001)
    assert out.filter(F.col("mcc_category").isNull()).count() == 0
    assert out.filter(~F.col("txn_type").isin("DEBIT", "CREDIT", "REFUND", "REVERSAL")).count() == 0
    raw = table(spark, sf0001, "card_txns")
    copies = raw.groupBy(*raw.columns).count().filter("count > 1").count()
    assert copies == 0 or out.groupBy(*out.columns).count().filter("count > 1").count() > 0


def test_refresh_jobs_write_every_layer(spark, sf0001, tmp_path):
    from ledgerline.plans import refresh

    eng = refresh.engagement_refresh(spark, sf0001, str(tmp_path / "engagement"))
    assert set(eng) == {"silver_app_events", "silver_weekly_metrics", "gold_churn_risk", "gold_intervention_queue",
                        "gold_alert_results"}
    assert spark.read.parquet(eng["gold_alert_results"]).count() == 2
    pay = refresh.payments_refresh(spark, sf0001, str(tmp_path / "payments"), 1)
    again = refresh.payments_refresh(spark, sf0001, str(tmp_path / "payments"), 2)
    first = spark.read.parquet(pay["gold_payments_daily"])
    second = spark.read.parquet(again["gold_payments_daily"])
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    totals = spark.read.parquet(again["validation_totals"])
    assert totals.filter(F.col("status") != "PASS").count() == 0
    assert spark.read.parquet(again["validation_duplicate_ids"]).count() == 0
    pol = refresh.policy_refresh(spark, sf0001, str(tmp_path / "policy"))
    chunks = spark.read.parquet(pol["silver_policy_chunks"])
    assert {"doc_name", "doc_category", "chunk_id", "chunk_text"} <= set(chunks.columns)

"""Jobs over a few rows against values worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.cleanse import local_time, utc_time
from ledgerline.plans import scalar_functions


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture(scope="module")
def orders(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("orders")
    save(spark, folder, "orders", [
        (5, 1, 10000.0, "F", date(2024, 1, 1)), (205, 1, 10000.0, "O", date(2024, 1, 1)),
        (405, 2, 40000.0, "P", date(2024, 1, 2)), (10, 3, 300000.0, "O", date(2024, 1, 1))],
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderstatus string, o_orderdate date")
    save(spark, folder, "lineitem", [
        (5, 1, 10.0, date(2024, 1, 3), "N"), (5, 11, 20.0, date(2024, 1, 11), "R"),
        (405, 1, 60.0, date(2024, 2, 2), "N"), (10, 2, 5.0, date(2024, 1, 2), "N")],
        "l_orderkey long, l_suppkey long, l_quantity double, l_shipdate date, l_returnflag string")
    return str(folder)


def test_text_and_case_functions(spark, tmp_path):
    save(spark, tmp_path, "card_txns", [("t1", "visa", "credit", "pos", "42", "USD", " debit ", "4111111111111111", "/in/20240102/a.csv", "  corner  MARKET ",
                                         Decimal("-150.00"), None)],
         "transaction_id string, card_network string, card_type string, channel string, mcc_code string, currency string, txn_type string, "
         "card_number string, _source_file string, merchant_name string, amount decimal(18,2), velocity_flag boolean")
    r = scalar_functions.string_functions(spark, str(tmp_path)).first()
    assert (r.tagged_id, r.card_profile, r.mcc_padded, r.currency_type) == ("TX:t1", "visa|credit|pos", "0042", "USD- debit ")
    assert (r.card_last4, r.card_bin, r.source_file_name, r.file_day) == ("1111", "411111", "a.csv", "20240102")
    assert (r.merchant_trimmed, r.merchant_title, r.merchant_length, r.merchant_single_spaced) == ("corner  MARKET", "  Corner  Market ", 17, " corner MARKET ")
    assert (r.is_market, r.looks_online, r.card_16_digits) == (True, False, True)
    r = scalar_functions.conditional_functions(spark, str(tmp_path)).first()
    assert (r.direction, r.size, r.velocity, r.mcc_code, r.abs_amount, r.fee) == ("out", "medium", False, "42", 150, Decimal("1.5"))


def test_date_functions(spark, tmp_path):
    save(spark, tmp_path, "landing_txn_rows", [("a.csv", 1, "2024-05-15 13:00:00", "2024-05-15", datetime(2024, 5, 16, 12)), ("a.csv", 2, "soon", None, None)],
         "_file_path string, _line_number long, txn_ts string, txn_date string, _file_modified timestamp")
    found = scalar_functions.date_functions(spark, str(tmp_path), as_of="2024-05-20")
    good, bad = found.select([F.col(c).cast("string") for c in found.columns]).orderBy("_line_number").collect()
    assert good[2:] == ("2024-05-15", "2024-05-15 13:00:00", "2024-05", "2024-05-13 00:00:00", "2024", "2", "5", "13", "2024-06-14", "2024-05-08", "5",
                        "2024-05-15 15:00:00", "2024-05-16 13:00:00", "1715778000", "2024-05-16")
    assert set(bad[2:]) == {None}


def test_math_functions(spark, tmp_path):
    save(spark, tmp_path, "payments", [(f"p{i}", Decimal("400.00"), 9, datetime(2024, 1, 1, 6)) for i in range(50)],
         "txn_id string, amount decimal(18,2), merchant_id long, event_ts timestamp")
    rows = scalar_functions.math_functions(spark, str(tmp_path)).collect()
    r = rows[0]
    assert (r.with_tax, r.distance_from_1000, r.sqrt_amount, r.merchant_bucket, r.capped_amount, r.floored_amount) == (433, 600, 20.0, 2, 400, 400)
    assert (r.exp_thousands, r.hour_sine) == pytest.approx((1.4918247, 1.0))
    drawn = {r.seeded_random for r in rows}
    assert len(drawn) == 50 and 0 <= min(drawn) < 0.2 and 0.8 < max(drawn) < 1


def test_hash_array_and_json_functions(spark, tmp_path):
    save(spark, tmp_path, "bank_customers", [(7, None, " Ana@Example.com ", "555", "retail")], "customer_id long, _ingest_ts timestamp, email string, phone string, segment string")
    r = scalar_functions.hash_functions(spark, str(tmp_path)).first()
    assert (r.customer_md5, r.email_token, r.phone_crc32) == (hashlib.md5(b"7").hexdigest(), hashlib.sha256(b"ana@example.com").hexdigest(), zlib.crc32(b"555"))
    save(spark, tmp_path, "accounts", [(7, "Savings", "open", "USD")], "account_id long, account_type string, account_status string, currency string")
    rows = scalar_functions.array_map_functions(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [(7, "SAV", "Savings", "open", 3, n) for n in (1, 2, 3)]
    save(spark, tmp_path, "app_events", [("e1", None, 4, "app_open", '{"app_version": "2.1"}')], "event_id string, ingest_ts timestamp, user_id long, event_type string, metadata_json string")
    r = scalar_functions.json_functions(spark, str(tmp_path)).first()
    assert (r.app_version, r.os, r.event_json) == ("2.1", None, '{"event_id":"e1","user_id":4,"event_type":"app_open"}')


def test_utc_time_reverses_local_time(spark):
    times = spark.createDataFrame([("2024-07-01 08:00:00",), ("2024-01-01 08:00:00",)], "at string").withColumn("tz", F.lit("America/New_York"))
    utc = times.select("at", "tz", utc_time(F.to_timestamp("at"), "tz").alias("utc"))
    assert [r[0] for r in utc.select(F.col("utc").cast("string")).collect()] == ["2024-07-01 12:00:00", "2024-01-01 13:00:00"]
    assert utc.filter(local_time("utc", "tz") != F.to_timestamp("at")).count() == 0

"""Claims, trades, subscriptions, erasure and CSV landing; all rows are made up for the tests."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from ledgerline.plans import claims, csv_landing, erasure, refresh, retail, trading

CLAIMS = ("claim_id long, member_id long, provider_id long, provider_name string, specialty string, service_date date, claim_amount decimal(12,2), "
          "diagnosis_code string, procedure_code string, claim_status string, submitted_date date, ingest_ts timestamp")


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture(scope="module")
def billed(spark, tmp_path_factory):
    folder, day, seen = tmp_path_factory.mktemp("claims"), date(2024, 1, 5), datetime(2024, 2, 1)

    def claim(no, provider, specialty, amount, status="paid", submitted=day, procedure="q1", at=seen):
        amount = None if amount is None else Decimal(amount)
        return (no, 7, provider, f"P{provider}", specialty, day, amount, " z1\t", procedure, status, submitted, at)

    save(spark, folder, "claims", [
        claim(1, 1, "Cardiology", "10.00", "pending"), claim(1, 1, "Cardiology", "10.01", " Denied", at=datetime(2024, 2, 2)),
        claim(2, 1, "Cardiology", "10.00", procedure="Q1 "), claim(3, 2, "Cardiology", "100.00", submitted=date(2024, 5, 1)),
        claim(4, 3, "Cardiology", "5.00"), claim(4, 3, "Cardiology", None, at=datetime(2024, 2, 2)),
        claim(5, 3, "Cardiology", "0.00"), claim(6, 3, "Cardiology", "5.00", submitted=date(2024, 1, 4)), claim(7, None, None, "3.00")], CLAIMS)
    return str(folder)


def test_monthly_claims(spark, billed):
    got = {r.specialty: r[2:] for r in claims.claims_refresh(spark, billed).collect()}
    # 120.01 over three claims, one of them denied
    assert got == {"Cardiology": (3, Decimal("120.01"), Decimal("40.00"), Decimal("33.33")), None: (1, Decimal("3.00"), Decimal("3.00"), Decimal("0.00"))}


def test_provider_metrics_and_anomalies(spark, billed):
    got = {r.provider_id: r for r in claims.provider_metrics(spark, billed).collect()}
    assert {k: (r.claims, r.duplicate_claims, r.denial_rate, r.above_2x_specialty) for k, r in got.items()} == {
        1: (2, 2, 0.5, False), 2: (1, 0, 0.0, True), None: (1, 0, 0.0, False)}
    flags = {r.claim_id: (r.amount_outlier, r.is_duplicate, r.submitted_late) for r in claims.claim_anomalies(spark, billed, z=1).collect()}
    assert flags == {1: (False, True, False), 2: (False, True, False), 3: (True, False, True), 7: (False, False, False)}


def test_claims_layers(spark, billed, tmp_path):
    paths = claims.write_claims_layers(spark, billed, str(tmp_path))
    bad = {r.claim_id: r._quarantine_reason for r in spark.read.parquet(paths["quarantined_claims"]).collect()}
    assert bad == {4: "amount_positive", 5: "amount_positive", 6: "submitted_after_service"}
    assert {r.claim_id for r in spark.read.parquet(paths["gold_claim_anomalies"]).collect()} == {1, 2, 3}


def test_trade_times_against_python_zones(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "trades.parquet")).select("trade_id", "trade_timestamp", "source_timezone").distinct().collect()
    want = {r.trade_id: datetime.fromisoformat(r.trade_timestamp).replace(tzinfo=ZoneInfo(r.source_timezone)).astimezone(timezone.utc) for r in rows}
    got = trading.trade_time_normalization(spark, sf001).selectExpr("trade_id", "unix_seconds(trade_ts_utc) as at").collect()
    assert {r.trade_id: r["at"] for r in got} == {k: int(v.timestamp()) for k, v in want.items()}


def test_trade_times_at_clock_changes_and_unreadable_ones(spark, tmp_path):
    zone, seen = "America/New_York", datetime(2025, 1, 1)
    times = [("2024-03-10 02:30:00", zone), ("2024-11-03 01:30:00", zone), ("2024-01-01 20:00:00", zone), ("2024-02-30 01:00:00", zone),
             ("soon", zone), ("2024-01-01 10:00:00", "Mars/Base"), ("2024-01-01 10:00:00", "america/new_york"), ("2024-01-01 10:00:00", "")]
    rows = [(i, 1, 1, at, tz, Decimal(1), seen) for i, (at, tz) in enumerate(times)]
    save(spark, tmp_path, "trades", rows, "trade_id long, customer_id long, security_id long, trade_timestamp string, source_timezone string, "
                                          "trade_amount decimal(38,10), ingest_ts timestamp")
    got = trading.trade_time_normalization(spark, str(tmp_path)).selectExpr("trade_id", "cast(trade_ts_utc as string)", "cast(trade_business_date as string)")
    assert sorted(map(tuple, got.collect())) == [
        (0, "2024-03-10 07:30:00", "2024-03-10"), (1, "2024-11-03 05:30:00", "2024-11-03"), (2, "2024-01-02 01:00:00", "2024-01-01")]
    _, bad = trading.split_trades(spark.read.parquet(str(tmp_path / "trades.parquet")))
    assert {r.trade_id: r._quarantine_reason for r in bad.collect()} == {3: "readable_time", 4: "readable_time", 5: "known_zone", 6: "known_zone", 7: "known_zone"}


def test_subscription_kpis(spark, tmp_path):
    start, seen = datetime(2025, 1, 1, 10), datetime(2025, 1, 2)
    save(spark, tmp_path, "viewing_sessions", [
        (1, 1, start, None, None, seen), (1, 1, start, datetime(2025, 1, 1, 11), Decimal("0.9"), datetime(2025, 1, 3)),
        (2, 1, start, datetime(2025, 1, 1, 9), Decimal("0.1"), seen)],
        "session_id long, subscriber_id long, start_ts timestamp, end_ts timestamp, watch_pct decimal(5,4), ingest_ts timestamp")
    save(spark, tmp_path, "subscriptions", [
        (1, 1, date(2024, 1, 1), None, Decimal("9.99")), (2, 1, date(2024, 1, 1), date(2024, 2, 1), Decimal("5")), (3, 2, date(2024, 1, 1), date(2025, 6, 30), Decimal("5"))],
        "subscription_id long, subscriber_id long, start_date date, end_date date, mrr decimal(10,2)")
    got = {r.subscriber_id: r for r in retail.subscription_kpis(spark, str(tmp_path), as_of="2025-07-01").collect()}
    assert (got[1].watch_minutes, got[1].avg_watched_share, got[1].completion_pct, got[1].mrr, got[1].churned) == (60.0, 0.5, 50.0, Decimal("9.99"), False)
    assert (got[2].sessions, got[2].watch_minutes, got[2].mrr, got[2].churned) == (0, 0.0, 0, True)


def test_erasure_removes_rows_once_and_respects_holds(spark, sf001, tmp_path):
    report = erasure.customer_erasure(spark, sf001).collect()
    held = max(report, key=lambda r: r.profile_rows).customer_id
    paths = erasure.erase_customers(spark, sf001, str(tmp_path), legal_holds=[held])
    gone = {r.customer_id for r in report} - {held}
    for name, key in erasure.CUSTOMER_TABLES.items():
        before, after = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")), spark.read.parquet(paths[f"{name}.parquet"])
        kept = before.filter(f"{key} is null or {key} not in ({', '.join(map(str, gone))})") if name != "card_txns" else before
        assert after.exceptAll(kept).count() == kept.exceptAll(after).count() == 0
    shutil.copy(os.path.join(sf001, "customer_cdc.parquet"), tmp_path / "customer_cdc.parquet")
    again = erasure.customer_erasure(spark, str(tmp_path), legal_holds=[held]).collect()
    assert {r.customer_id for r in again} == gone
    assert not any(r.profile_rows or r.interaction_rows or r.app_event_rows or r.card_rows_erased for r in again)


def test_csv_files_land_once(spark, tmp_path):
    source, target = tmp_path / "in +1%", str(tmp_path / "lake")
    head = ",".join(csv_landing.CSV_COLUMNS)

    def put(name, at, lines, header=head):
        path = source / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([header, *lines]) + "\n")
        os.utime(path, (at, at))

    put("a/one.csv", 1_700_000_000, ['t1,A1,C1,2024-01-01,2024-01-01 10:00:00,5.00,DEBIT,"two\nlines, ""quoted""",5411,POSTED',
                                     "t2,A1,C1,01/02/2024,2024-01-01 10:00:00,5.00,DEBIT,m,5411,POSTED", "t3,,C1,2024-01-01,,5.00,DEBIT,m,5411,POSTED"],
        head.rsplit(",", 1)[0])
    put("two.csv", 1_600_000_000, ["t1,A1,C1,2024-01-01,2024-01-01 10:00:00,6.00,DEBIT,m,5411,POSTED,app", ",A1,C1,,,7,CREDIT,m,5411,POSTED,app"])

    def land():
        return sorted((r.source_file, r.line_number, r.outcome) for r in csv_landing.land_csv_files(spark, str(source), target).collect())

    first = [("/a/one.csv", 2, "silver"), ("/a/one.csv", 3, "quarantine"), ("/a/one.csv", 4, "dropped"), ("/two.csv", 2, "superseded"), ("/two.csv", 3, "silver")]
    assert land() == first
    assert land() == first
    bad = csv_landing.read_current(spark, os.path.join(target, "quarantine")).first()
    assert (bad.txn_date, bad.source_file, bad.line_number, bad._rescued_data) == ("01/02/2024", "/a/one.csv", 3, {"txn_date": "01/02/2024"})
    put("old.csv", 1_000_000_000, ["t4,A1,C1,2024-01-01,,1,DEBIT,m,5411,POSTED,app"])
    assert land() == sorted([*first, ("/old.csv", 2, "silver")])
    merchants = {r.merchant_name for r in csv_landing.read_current(spark, os.path.join(target, "silver")).collect()}
    assert merchants == {'two\nlines, "quoted"', "m"}


def test_trade_and_churn_layers(spark, sf0001, tmp_path):
    paths = trading.write_trade_layers(spark, sf0001, str(tmp_path / "trades"))
    timed, daily = (spark.read.parquet(paths[name]) for name in ("silver_trades", "gold_daily_trade_volume"))
    assert daily.selectExpr("sum(trades)").first()[0] == timed.count() > 0
    paths = refresh.churn_model_job(spark, sf0001, str(tmp_path / "churn"))
    scores = {r.customer_id: r.churn_probability for r in spark.read.parquet(paths["gold_churn_predictions"]).collect()}
    portfolio = spark.read.parquet(paths["gold_at_risk_portfolio"]).collect()
    assert scores and all(r.model_probability == pytest.approx(scores[r.customer_id]) for r in portfolio)

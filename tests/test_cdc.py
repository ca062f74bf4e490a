"""Change-log jobs against brute-force, row-by-row versions of their rules."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc
from ledgerline.plans import customers

ATTRS = customers.ATTRIBUTES
UPSERTS = {"I", "INSERT", "U", "UPDATE", "UPSERT"}
DELETES = {"D", "DELETE"}


def load(base: str) -> list[dict]:
    return pq.read_table(os.path.join(base, "customer_cdc.parquet")).to_pylist()


def kind(op):
    o = (op or "").strip(" \t").upper()
    return "U" if o in UPSERTS else "D" if o in DELETES else None


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def safe_key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df, cols):
    return sorted((tuple(utc(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in cols) for r in df.collect()),
                  key=safe_key)


def norm(rows):
    return sorted((tuple(utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in rows), key=safe_key)


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_guarded_merge_matches_row_by_row(spark, base):
    cols = ["legal_name", "email", "segment", "risk_rating", "kyc_status", "country", "aml_risk_score"]
    rows = [r for r in load(base) if kind(r["operation"])]
    state: dict = {}
    for b in sorted({r["_batch_id"] for r in rows}):
        best: dict = {}
        for r in (x for x in rows if x["_batch_id"] == b):
            k = (r["updated_ts"], kind(r["operation"]) == "D", r["_ingest_ts"])
            if r["customer_id"] not in best or k > best[r["customer_id"]][0]:
                best[r["customer_id"]] = (k, r)
        for key, (_, r) in best.items():
            cur = state.get(key)
            is_del = kind(r["operation"]) == "D"
            if cur is None or (is_del and r["updated_ts"] >= cur[0]) or (not is_del and r["updated_ts"] > cur[0]):
                state[key] = (r["updated_ts"], is_del, r)
    expected = [(k, *[r[c] for c in cols], ts) for k, (ts, d, r) in state.items() if not d]
    got = spark_rows(customers.guarded_customer_merge(spark, base), ["customer_id", *cols, "updated_ts"])
    assert got == norm(expected)


def test_guarded_batches_equal_one_pass_and_replays_change_nothing(spark, sf0001):
    values = ["legal_name", "segment", "aml_risk_score"]
    changes = customers.customer_changes(spark, sf0001)
    batches = sorted(r[0] for r in changes.select("_batch_id").distinct().collect())
    schema = "customer_id bigint, legal_name string, segment string, aml_risk_score double, updated_ts timestamp, __deleted boolean"
    target = spark.createDataFrame([], schema)
    for b in batches:
        batch = changes.filter(F.col("_batch_id") == b)
        target = cdc.apply_cdc_guarded(target, batch, ["customer_id"], "updated_ts", "_ingest_ts", values)
        target = spark.createDataFrame(target.collect(), schema)
        again = cdc.apply_cdc_guarded(target, batch, ["customer_id"], "updated_ts", "_ingest_ts", values)
        assert sorted(again.collect()) == sorted(target.collect())
    one_pass = cdc.guarded_merge_log(changes, ["customer_id"], "_batch_id", "updated_ts", "_ingest_ts", values)
    assert sorted(one_pass.select(*target.columns).collect()) == sorted(target.collect())


def test_history_matches_row_by_row(spark, base):
    rows = {tuple(sorted(r.items())): r for r in load(base)}.values()
    events: dict = {}
    for r in rows:
        if kind(r["operation"]):
            events.setdefault(r["customer_id"], []).append(r)
    expected = []
    for key, evs in events.items():
        evs.sort(key=lambda r: (r["updated_ts"], r["seq"], r["_ingest_ts"]))
        filled: dict = {}
        for i, e in enumerate(evs):
            nxt = evs[i + 1]["updated_ts"] if i + 1 < len(evs) else None
            if kind(e["operation"]) == "D":
                filled = {}
                continue
            filled = {c: e[c] if e[c] is not None else filled.get(c) for c in ATTRS}
            if nxt is None or nxt != e["updated_ts"]:
                expected.append((key, *[filled[c] for c in ATTRS], e["updated_ts"], nxt))
    got = spark_rows(customers.customer_history(spark, base), ["customer_id", *ATTRS, "__START_AT", "__END_AT"])
    if base.endswith("odd"):
        # the odd log has changes equal in every ordering column; compare keys and intervals only
        got = sorted(((r[0], r[-2], r[-1]) for r in got), key=safe_key)
        expected = sorted(((r[0], utc(r[-2]), utc(r[-1])) for r in expected), key=safe_key)
        assert got == expected
    else:
        assert got == norm(expected)


def test_history_stream_equals_batch(spark, sf0001, tmp_path):
    from ledgerline.streaming import jobs

    src = tmp_path / "cdc"
    (customers.customer_changes(spark, sf0001).drop("op").repartition(4, "_batch_id")
     .write.partitionBy("_batch_id").parquet(str(src)))
    run = jobs.StreamRun(str(tmp_path / "run"))
    assert len(jobs.customer_history_stream_run(spark, str(src), run, max_files=2)) > 1
    assert sum(p["numInputRows"] for p in jobs.customer_history_stream_run(spark, str(src), run)) == 0
    got = jobs.current_history(spark, run, ["customer_id"])
    cols = ["customer_id", *ATTRS, "__START_AT", "__END_AT"]
    assert spark_rows(got, cols) == spark_rows(customers.customer_history(spark, sf0001), cols)


def test_history_stream_works_on_the_keys_of_a_batch_only(spark, sf0001, tmp_path):
    from ledgerline.streaming import jobs

    log = customers.customer_changes(spark, sf0001).drop("op").coalesce(1)
    late = log.filter("customer_id % 50 = 3").orderBy("updated_ts").limit(3).withColumn("seq", F.lit(0).cast("long"))
    log.write.parquet(str(tmp_path / "cdc"))
    run = jobs.StreamRun(str(tmp_path / "run"))
    jobs.customer_history_stream_run(spark, str(tmp_path / "cdc"), run)
    late.write.mode("append").parquet(str(tmp_path / "cdc"))
    jobs.customer_history_stream_run(spark, str(tmp_path / "cdc"), run)           # after a restart
    written = jobs.BatchLog(run.path("history")).read(spark, batch="batch")
    keys = {r.customer_id for r in late.collect()}
    assert {r.customer_id for r in written.filter("batch > 0").select("customer_id").distinct().collect()} == keys
    cols = ["customer_id", *ATTRS, "__START_AT", "__END_AT"]
    from ledgerline.operators import cdc
    both = cdc.with_op(spark.read.parquet(str(tmp_path / "cdc")).distinct())
    want = cdc.apply_scd2(both, ["customer_id"], customers.EVENT_ORDER, ATTRS)
    assert spark_rows(jobs.current_history(spark, run, ["customer_id"]), cols) == spark_rows(want, cols)


def test_tracked_history_matches_row_by_row(spark, sf0001):
    tracked = ["segment", "risk_rating", "kyc_status"]
    rows = {tuple(sorted(r.items())): r for r in load(sf0001)}.values()
    events: dict = {}
    for r in rows:
        if kind(r["operation"]):
            events.setdefault(r["customer_id"], []).append(r)
    expected = []
    for key, evs in events.items():
        evs.sort(key=lambda r: (r["updated_ts"], r["seq"], r["_ingest_ts"]))
        filled: dict = {}
        current = None
        versions = []
        for e in evs:
            if kind(e["operation"]) == "D":
                if current:
                    current["end"] = e["updated_ts"]
                current, filled = None, {}
                continue
            new = {c: e[c] if e[c] is not None else filled.get(c) for c in ATTRS}
            if current is None or any(new[c] != filled.get(c) for c in tracked):
                if current:
                    current["end"] = e["updated_ts"]
                current = {"start": e["updated_ts"], "end": None}
                versions.append(current)
            current["values"] = new
            filled = new
        for v in versions:
            if v["end"] is None or v["end"] != v["start"]:
                vals = v["values"]
                expected.append((key, vals["segment"], vals["risk_rating"], vals["kyc_status"], vals["legal_name"],
                                 vals["email"], vals["city"], vals["aml_risk_score"], v["start"], v["end"]))
    cols = ["customer_id", "segment", "risk_rating", "kyc_status", "legal_name", "email", "city", "aml_risk_score",
            "__START_AT", "__END_AT"]
    assert spark_rows(customers.customer_scd2_tracked(spark, sf0001), cols) == norm(expected)


def test_scd2_daily_matches_batch_by_batch(spark, base):
    tracked = ["legal_name", "email", "phone", "segment", "risk_rating", "kyc_status", "address_line", "city", "state",
               "postal_code", "country"]
    rows = load(base)
    dim: dict = {}
    for b in sorted({r["_batch_id"] for r in rows}):
        in_batch = [r for r in rows if r["_batch_id"] == b]
        bd = utc(min(r["_ingest_ts"] for r in in_batch)).date()
        best: dict = {}
        for r in in_batch:
            if kind(r["operation"]):
                k = (r["seq"], r["_ingest_ts"])
                if r["customer_id"] not in best or k > best[r["customer_id"]][0]:
                    best[r["customer_id"]] = (k, r)
        for key, (_, r) in best.items():
            versions = dim.setdefault(key, [])
            cur = next((v for v in versions if v["current"]), None)
            vals = tuple(r[c] for c in tracked)

            def close(v):
                if v["start"] == bd:
                    versions.remove(v)
                else:
                    v["end"], v["current"] = bd - dt.timedelta(days=1), False

            def add(v):
                for old in [x for x in versions if x["start"] == bd]:
                    versions.remove(old)
                versions.append(v)

            if kind(r["operation"]) == "D":
                if cur:
                    close(cur)
                add({"start": bd, "end": bd, "current": False, "deleted": True, "vals": vals})
            elif cur is None or cur["vals"] != vals:
                if cur:
                    close(cur)
                add({"start": bd, "end": dt.date(9999, 12, 31), "current": True, "deleted": False, "vals": vals})
    out_cols = ["legal_name", "email", "segment", "risk_rating", "kyc_status", "country"]
    idx = [tracked.index(c) for c in out_cols]
    expected = [(k, v["start"], v["end"], v["current"], v["deleted"], *[v["vals"][i] for i in idx])
                for k, vs in dim.items() for v in vs]
    cols = ["customer_id", "eff_start_dt", "eff_end_dt", "is_current", "is_deleted", *out_cols]
    assert spark_rows(customers.customer_scd2_daily(spark, base), cols) == norm(expected)


def test_merge_outcomes_match_run_by_run(spark, base):
    rows = load(base)
    compare = ATTRS
    applied: dict = {}
    expected = []
    for b in sorted({r["_batch_id"] for r in rows}):
        in_batch = [r for r in rows if r["_batch_id"] == b]
        keys = {r["customer_id"] for r in in_batch}
        before = {k: applied.get(k) for k in keys}
        for r in in_batch:
            if kind(r["operation"]):
                order = (r["seq"], r["updated_ts"], r["_ingest_ts"])
                cur = applied.get(r["customer_id"])
                if cur is None or order > cur[0]:
                    applied[r["customer_id"]] = (order, r)
        counts = {"inserted": 0, "updated": 0, "deleted": 0, "unchanged": 0}
        for k in keys:
            b4, af = before[k], applied.get(k)
            p0 = b4 is not None and kind(b4[1]["operation"]) != "D"
            p1 = af is not None and kind(af[1]["operation"]) != "D"
            if not p0 and p1:
                counts["inserted"] += 1
            elif p0 and not p1:
                counts["deleted"] += 1
            elif p0 and p1 and (b4[1]["seq"] != af[1]["seq"] or any(b4[1][c] != af[1][c] for c in compare)):
                counts["updated"] += 1
            else:
                counts["unchanged"] += 1
        expected.append((b, len(in_batch), len(keys), counts["inserted"], counts["updated"], counts["deleted"],
                         counts["unchanged"]))
    cols = ["_batch_id", "source_rows", "keys", "inserted", "updated", "deleted", "unchanged"]
    assert spark_rows(customers.merge_outcome_counts(spark, base), cols) == norm(expected)


def test_truncate_discards_earlier_changes(spark, sf0001):
    changes = customers.customer_changes(spark, sf0001)
    cut = sorted(r["seq"] for r in load(sf0001))[(len(load(sf0001)) + 1) // 2 - 1]
    event = changes.limit(1).withColumns({"seq": F.lit(cut).cast("bigint"), "op": F.lit("TRUNCATE")})
    got = customers.merge_with_truncate(changes.unionByName(event))
    expected = customers.merged_state(changes.filter(F.col("seq") > cut))
    cols = ["customer_id", "legal_name", "segment", "kyc_status", "seq"]
    assert spark_rows(got, cols) == spark_rows(expected, cols)
    assert got.count() < customers.merged_state(changes).count()


def test_normalize_ops_ignores_case_and_blanks(spark):
    df = spark.createDataFrame([(" i ",), ("Insert\t",), ("u",), ("UPSERT",), ("D ",), ("delete",), ("X",), (None,)],
                               "operation string")
    got = [r[0] for r in df.select(cdc.normalize_op("operation")).collect()]
    assert got == ["INSERT", "INSERT", "UPDATE", "UPSERT", "DELETE", "DELETE", "UNKNOWN", "UNKNOWN"]


def test_history_slice_boundaries(spark):
    hist = spark.createDataFrame([
        (1, "a", dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)),
        (2, "b", dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)),
        (3, "c", dt.datetime(2024, 6, 1), None),
    ], "customer_id bigint, segment string, __START_AT timestamp, __END_AT timestamp")
    got = sorted(r[0] for r in cdc.history_slice(hist, "2025-01-01 00:00:00").collect())
    assert got == [1, 3]


def test_audit_counts_overlaps_without_pairs(spark):
    hist = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
        (1, dt.datetime(2024, 2, 1), None),
        (1, dt.datetime(2024, 2, 15), dt.datetime(2024, 2, 20)),
        (2, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
        (2, dt.datetime(2024, 2, 1), None),
    ], "customer_id bigint, __START_AT timestamp, __END_AT timestamp")
    got = {r["customer_id"]: (r["overlaps"], r["status"]) for r in cdc.history_audit(hist, ["customer_id"]).collect()}
    assert got == {1: (3, "ERROR"), 2: (0, "OK")}


def test_replace_window_rebuilds_only_its_rows(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (2, "gone"), (3, "old"), (None, "old")], "day int, v string")
    fresh = spark.createDataFrame([("new", 1), ("new", 2), ("new", 4)], "v string, day int")
    once = cdc.replace_window(target, fresh, F.col("day").between(2, 2))
    want = [(1, "old"), (2, "new"), (3, "old"), (None, "old")]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, cdc.replace_window(once, fresh, F.col("day").between(2, 2)).collect()), key=str) == sorted(want, key=str)
    assert cdc.replace_window(target, fresh, F.col("day").between(F.lit(None), F.lit(None))).count() == 5

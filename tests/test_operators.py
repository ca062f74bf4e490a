"""Operators on small hand-built inputs with known answers, and properties over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc
from ledgerline.operators.joins import anti_join, not_in
from ledgerline.operators.privacy import (CUSTOMER_CONTACT_MASKS, RowFilterPolicy, apply_column_masks,
                                          apply_row_filter)
from ledgerline.operators.quality import (ExpectationFailed, Rule, apply_expectations, differing_ranges, enforce_constraints,
                                          guard_constraints, partition_skew, profile, reconcile_rows, reconcile_stored)
from ledgerline.operators.rows import ordered_row_numbers, sample_by_key_hash, split_ordered
from ledgerline.operators.scd_dates import apply_scd2_hash
from ledgerline.plans import banking, cards, customers, landing, payments
from ledgerline.sources.files import evolve_schema, load_new_files
from ledgerline.sources.tables import table

LANDING = ("_file_path string, _line_number bigint, _file_modified timestamp, transaction_id string, "
           "account_id string, customer_id string, txn_date string, txn_ts string, amount string, txn_type string, "
           "merchant_name string, mcc_code string, status string, channel string")


def landing_rows():
    """Four made-up CSV files of 15, 13, 12 and 12 rows: one re-sent row, one without account, one bad type."""
    rows = []
    n = 0
    for f, count in enumerate([15, 13, 12, 12]):
        mod = dt.datetime(2024, 1, 1 + f, 6)
        for i in range(count):
            n += 1
            rows.append([f"/landing/batch{f + 1}.csv", i + 1, mod, f"T{n:04d}", f"A{1000 + n % 7}", f"C{n % 5}",
                         "2024-01-05", "2024-01-05 10:00:00", f"-{10 + n}.50", "DEBIT", "Shop", "5411", "POSTED", None])
    rows[20][3] = rows[3][3]        # file 2 re-sends a row of file 1
    rows[33][4] = None              # no account
    rows[40][9] = "DBT"             # invalid type (warn only)
    return rows


def test_dirty_csv_gives_52_then_51_then_49(spark):
    raw = spark.createDataFrame(landing_rows(), LANDING)
    bronze = apply_expectations(landing.typed_bronze(raw), landing.bronze_rules())
    silver = landing.silver_from_bronze(bronze)
    assert (raw.count(), bronze.count(), silver.count()) == (52, 51, 49)
    report = {r["rule"]: r["failed"] for r in
              landing.expectation_report(landing.typed_bronze(raw), landing.bronze_rules()).collect()}
    assert report["valid_txn_type"] == 1 and report["account_present"] == 1


def test_spend_velocity_ratios(spark):
    amounts = {"C1": [8500, 8500, 65, 80, 55, 90, 70], "C2": [2400, 95, 110, 3200]}
    rows = [(f"T{c}{i}", "A1", c, "5999", True, float(a)) for c, vals in amounts.items() for i, a in enumerate(vals)]
    silver = spark.createDataFrame(rows, "transaction_id string, account_id string, customer_id string, "
                                         "mcc_code string, is_debit boolean, abs_amount double") \
        .withColumn("abs_amount", F.col("abs_amount").cast("decimal(15,2)"))
    got = {r["transaction_id"]: (r["velocity_flag"], float(r["spend_ratio"]))
           for r in landing.flag_spend_velocity(silver).collect()}
    assert got["TC10"] == ("HIGH", 3.4) and got["TC11"] == ("HIGH", 3.4)
    assert got["TC23"] == ("MEDIUM", 2.2)
    assert Counter(v[0] for v in got.values())["NORMAL"] == 8


PRODUCT = "product_id bigint, product_name string, price double, op string, _seq bigint, _ts timestamp, _ingest_ts timestamp"


def product_log(spark):
    t = dt.datetime
    rows = [(i, f"p{i}", 10.0 * i, "INSERT", i, t(2024, 1, 1), t(2024, 1, 1, 1)) for i in range(1, 6)]
    rows += [(1, "p1", 11.0, "UPDATE", 6, t(2024, 1, 2), t(2024, 1, 2, 1)),
             (2, "p2b", 20.0, "UPDATE", 7, t(2024, 1, 2), t(2024, 1, 2, 1)),
             (3, None, None, "DELETE", 8, t(2024, 1, 2), t(2024, 1, 2, 1)),
             (6, "p6", 60.0, "INSERT", 9, t(2024, 1, 2), t(2024, 1, 2, 1))]
    rows += [(4, "p4", 44.0, "UPDATE", 10, t(2024, 1, 3), t(2024, 1, 3, 1)),
             (5, "p5", 55.0, "UPDATE", 11, t(2024, 1, 3), t(2024, 1, 3, 1)),
             (7, "p7", 70.0, "INSERT", 12, t(2024, 1, 3), t(2024, 1, 3, 1))]
    rows += [(4, "p4-late", 45.0, "UPDATE", 13, t(2023, 12, 31), t(2024, 1, 4, 1))]
    batch = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 2, 9: 2, 10: 3, 11: 3, 12: 3, 13: 4}
    df = spark.createDataFrame(rows, PRODUCT)
    mapping = F.create_map(*[x for k, v in batch.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("_batch", mapping[F.col("_seq")].cast("bigint"))


def test_product_log_scd1_counts_per_batch(spark):
    log = product_log(spark)
    counts = []
    target = None
    for b in [1, 2, 3, 4]:
        target = cdc.merge_run(target, log.filter(F.col("_batch") == b), ["product_id"], ["_seq"])
        target = spark.createDataFrame(target.collect(), target.schema)
        counts.append(target.filter(~F.col("__deleted")).count())
    assert counts == [5, 5, 6, 6]
    late = target.filter("product_id = 4").first()
    assert late["product_name"] == "p4-late"      # sequence decides, not the source time


def test_product_log_date_scd2_after_two_batches(spark):
    log = product_log(spark).filter(F.col("_batch") <= 2)
    dim = apply_scd2_hash(log, ["product_id"], "_batch", "_ingest_ts", ["_seq", "_ingest_ts"],
                          ["product_name", "price"])
    assert dim.count() == 9
    assert dim.filter("is_current").count() == 5
    deleted = dim.filter("is_deleted").first()
    assert deleted["product_id"] == 3 and deleted["eff_start_dt"] == deleted["eff_end_dt"] == dt.date(2024, 1, 2)
    closed = dim.filter("product_id = 1 and not is_current").first()
    assert closed["eff_end_dt"] == dt.date(2024, 1, 1)


def test_guarded_delete_wins_tie_update_does_not(spark):
    schema = "customer_id bigint, name string, updated_ts timestamp, _ingest_ts timestamp, op string"
    t = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(1, "a", t, t, False), (2, "b", t, t, False)],
                                   "customer_id bigint, name string, updated_ts timestamp, _ingest_ts timestamp, __deleted boolean") \
        .drop("_ingest_ts")
    batch = spark.createDataFrame([(1, "a2", t, t, "UPDATE"), (2, None, t, t, "DELETE")], schema)
    out = {r["customer_id"]: (r["name"], r["__deleted"]) for r in
           cdc.apply_cdc_guarded(target, batch, ["customer_id"], "updated_ts", "_ingest_ts", ["name"]).collect()}
    assert out == {1: ("a", False), 2: (None, True)}
    older = spark.createDataFrame([(2, "revived", dt.datetime(2023, 1, 1), t, "INSERT")], schema)
    after = cdc.apply_cdc_guarded(spark.createDataFrame(
        [(1, "a", t, False), (2, None, t, True)], "customer_id bigint, name string, updated_ts timestamp, __deleted boolean"),
        older, ["customer_id"], "updated_ts", "_ingest_ts", ["name"])
    assert after.filter("customer_id = 2").first()["__deleted"]


def test_profile_matches_arrow(spark, sf0001):
    tb = pq.read_table(os.path.join(sf0001, "card_txns.parquet")).to_pandas()
    got = {r["column_name"]: r for r in profile(table(spark, sf0001, "card_txns")).collect()}
    for c in tb.columns:
        assert got[c]["distinct_values"] == tb[c].nunique(dropna=True), c
        assert got[c]["nulls"] == int(tb[c].isna().sum()), c
        assert got[c]["row_count"] == len(tb)


def test_partition_skew_counts_empty_partitions(spark):
    df = spark.range(0, 10, 1, 1).repartition(20)
    rows = partition_skew(df).collect()
    assert len(rows) == 20 and sum(r["rows"] for r in rows) == 10 and min(r["rows"] for r in rows) == 0


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    out = {r["category"]: r for r in cards.amount_quantiles(spark, sf001).collect()}
    import duckdb
    con = duckdb.connect()
    vals = con.execute(f"""
        WITH t AS (SELECT * FROM read_parquet('{sf001}/card_txns.parquet')
                   QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1)
        SELECT m.category, list(abs(t.amount) ORDER BY abs(t.amount)) FROM t
        JOIN read_parquet('{sf001}/merchants.parquet') m USING (merchant_id) GROUP BY 1""").fetchall()
    for cat, xs in vals:
        n = len(xs)
        assert out[cat]["n"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == out[cat][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (cat, col)


def test_hot_key_takes_forty_percent(spark, sf0001):
    base = sf0001.replace("sf0.001", "sf0.1")
    out = payments.hot_key_assignment(spark, base)
    hot = table(spark, base, "accounts").agg(F.min("account_id")).first()[0]
    n = out.count()
    share = out.filter(F.col("new_account_id") == hot).count() / n
    assert n >= 10000 and abs(share - 0.4) <= 0.01
    assert out.filter(F.col("new_account_id").isNull()).count() == 0
    again = payments.hot_key_assignment(spark, base)
    assert out.exceptAll(again).count() == 0


def test_briefs_use_only_note_words(spark, sf001):
    notes = banking.notes_latest(spark, sf001)
    words = {r["customer_id"]: set(r["w"]) for r in notes.groupBy("customer_id")
             .agg(F.flatten(F.collect_list(F.split(F.trim("note_text"), r"\s+"))).alias("w")).collect()}
    for r in banking.customer_briefs(spark, sf001).collect():
        summary = r["summary"].split(" ")
        assert 0 < len(summary) <= 50
        assert set(summary) <= words[r["customer_id"]]


def test_rescue_keeps_raw_text_of_bad_values(spark, sf001):
    got = {(r["_file_path"], r["_line_number"]): r for r in landing.rescue_malformed_txns(spark, sf001).collect()}
    raw = pq.read_table(os.path.join(sf001, "landing_txn_rows.parquet")).to_pylist()
    checks = {"txn_date": r"\d{4}-\d{2}-\d{2}", "txn_ts": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
              "amount": r"-?[0-9]+(\.[0-9]{1,2})?"}
    for row in raw:
        out = got[(row["_file_path"], row["_line_number"])]
        bad = {c: row[c] for c, pat in checks.items() if row[c] not in (None, "") and not re.fullmatch(pat, row[c])}
        assert (out["_rescued_data"] or {}) == {k: v for k, v in bad.items()} or set(bad) <= set(out["_rescued_data"] or {})
        assert out["quarantined"] == bool(out["_rescued_data"])


def test_change_log_inserts_updates_deletes(spark, sf001):
    log = customers.make_change_log(spark, sf001)
    n = customers.latest_customer_record(spark, sf001).count()
    ops = Counter(r["op"] for r in log.collect())
    assert ops["INSERT"] == n and ops["UPDATE"] == sum(1 for r in range(1, n + 1) if r % 100 in (1, 2, 3, 4))
    assert ops["DELETE"] == sum(1 for r in range(1, n + 1) if r % 100 == 5)
    applied = cdc.apply_scd1(log, ["customer_id"], ["seq"])
    assert applied.count() == n - ops["DELETE"]


def test_masks_and_row_filters(spark):
    # made-up contact data for the test
    df = spark.createDataFrame([(1, "ab@x.org", "555-1", "FR"), (2, None, None, "US"), (3, "noat", "9", None)],
                               "customer_id bigint, email string, phone string, country string")
    bi = {r["customer_id"]: (r["email"], r["phone"]) for r in
          apply_column_masks(df, CUSTOMER_CONTACT_MASKS, {"bi_developer"}).collect()}
    assert bi[1][0] == "ab***@x.org" and len(bi[1][1]) == 64 and bi[2] == (None, None) and bi[3][0] == "no***@"
    other = apply_column_masks(df, CUSTOMER_CONTACT_MASKS, {"analyst"}).first()
    assert (other["email"], other["phone"]) == ("***@***.***", "***MASKED***")
    policy_ = RowFilterPolicy(["compliance_full"], {"eu_analyst": ("country", ["FR", "DE"])})
    assert [r[0] for r in apply_row_filter(df, policy_, {"eu_analyst"}).collect()] == [1]
    assert apply_row_filter(df, policy_, {"compliance_full"}).count() == 3
    assert apply_row_filter(df, policy_, {"nobody"}).count() == 0


def test_reconcile_rows_null_safe(spark):
    s = spark.createDataFrame([(1, None, 5), (2, 3, 5), (3, 1, 1)], "k bigint, a bigint, b bigint")
    t = spark.createDataFrame([(1, None, 5), (2, 4, 5), (4, 1, 1)], "k bigint, a bigint, b bigint")
    got = {r["k"]: (r["result"], r["diff_columns"]) for r in reconcile_rows(s, t, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("MATCH", []), 2: ("MISMATCH", ["a"]), 3: ("MISSING_IN_TARGET", []),
                   4: ("MISSING_IN_SOURCE", [])}


def test_not_exists_versus_not_in(spark):
    left = spark.createDataFrame([(1,), (2,)], "id bigint")
    right = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert [r[0] for r in anti_join(left, right, "id").collect()] == [2]
    assert not_in(left, right, "id", "id").count() == 0


def test_schema_evolution_modes(spark):
    old = spark.createDataFrame([(1, "a")], "id bigint, v string")
    new = spark.createDataFrame([(2, "b", "online")], "id bigint, v string, channel string")
    added = evolve_schema(old, new, "addNewColumns")
    assert added.columns == ["id", "v", "channel"] and added.filter("channel is null").count() == 1
    with pytest.raises(ValueError):
        evolve_schema(old, new, "failOnNewColumns")
    rescued = evolve_schema(old, new, "rescue").filter("id = 2").first()
    assert rescued["_rescued_data"] == {"channel": "online"}


def test_file_loads_are_idempotent(spark):
    rows = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 1)], "_file_path string, n bigint")
    first = load_new_files(rows, None)
    assert load_new_files(rows, first).count() == 0
    assert load_new_files(rows, first, force=True).count() == 3


def test_expectation_actions(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id bigint, amount bigint")
    kept = apply_expectations(df, [Rule("amount_present", F.col("amount").isNotNull(), "drop"),
                                   Rule("amount_positive", F.col("amount") > 0, "warn")])
    assert sorted(r[0] for r in kept.collect()) == [1, 3]
    with pytest.raises(Exception):
        apply_expectations(df, [Rule("amount_positive", F.col("amount") > 0, "fail")]).collect()
    with pytest.raises(ExpectationFailed):
        enforce_constraints(df, ["amount"], [])
    # a CHECK passes on NULL, so only the -1 row violates
    with pytest.raises(Exception):
        guard_constraints(df, [], [Rule("chk", F.col("amount") >= 0)]).collect()
    assert guard_constraints(df.filter("id < 3"), [], [Rule("chk", F.col("amount") >= 0)]).count() == 2


def test_row_numbers_follow_global_order(spark, sf0001):
    df = table(spark, sf0001, "card_txns").select("transaction_id", "txn_ts").distinct()
    got = [(r["transaction_id"], r["row_no"]) for r in ordered_row_numbers(df, ["txn_ts", "transaction_id"], "row_no", 7)
           .orderBy("row_no").collect()]
    expected = sorted((r["txn_ts"], r["transaction_id"]) for r in df.collect())
    assert [g[0] for g in got] == [e[1] for e in expected] and [g[1] for g in got] == list(range(1, len(got) + 1))
    parts = Counter(r["part"] for r in split_ordered(df, ["txn_ts", "transaction_id"]).collect())
    assert parts["seed"] == len(got) // 10


def test_hash_sample_is_stable_and_keeps_copies(spark, sf001):
    raw = table(spark, sf001, "card_txns")
    a = sample_by_key_hash(raw, "transaction_id").select("transaction_id").distinct()
    picked = {r[0] for r in a.collect()}
    copies = raw.filter(F.col("transaction_id").isin(list(picked))).count()
    assert cards.sample_transactions(spark, sf001).count() == copies
    assert 0.002 < len(picked) / raw.select("transaction_id").distinct().count() < 0.03


def test_clustered_rewrite_keeps_the_bag(spark, sf0001, tmp_path):
    from ledgerline.sources.files import write_clustered

    raw = table(spark, sf0001, "card_txns")
    path = str(tmp_path / "clustered")
    write_clustered(raw, path, ["account_id", "txn_ts"], num_files=4)
    back = spark.read.parquet(path)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    zpath = str(tmp_path / "z")
    write_clustered(raw, zpath, [], num_files=4, along=("account_id", "txn_ts"))
    assert spark.read.parquet(zpath).count() == raw.count()


def test_velocity_window_ends_are_inclusive(spark):
    t = dt.datetime(2024, 1, 2, 12)
    df = spark.createDataFrame([("c", t - dt.timedelta(seconds=86400)), ("c", t - dt.timedelta(seconds=86401)),
                                ("c", t - dt.timedelta(seconds=3600)), ("c", t)], "card_number string, txn_ts timestamp")
    from ledgerline.operators.windows import velocity_count

    out = velocity_count(velocity_count(df, ["card_number"], "txn_ts", 86400, "d"), ["card_number"], "txn_ts", 3600, "h")
    last = out.filter(F.col("txn_ts") == t).first()
    assert (last["d"], last["h"]) == (3, 2)


def test_incremental_runs_equal_one_pass_and_rerun_changes_nothing(spark, sf0001, tmp_path):
    from ledgerline.plans.incremental import IncrementalCustomerMerge

    log = customers.customer_changes(spark, sf0001)
    batches = sorted(r[0] for r in log.select("_batch_id").distinct().collect())
    merge = IncrementalCustomerMerge(str(tmp_path / "merge"))
    for i, b in enumerate(batches[:3] + [batches[-1]]):
        merge.run(spark, log.filter(F.col("_batch_id") <= b), i)
    rerun = merge.run(spark, log, 99).first()
    assert rerun["rows_read"] == 0
    cols = ["customer_id", "legal_name", "segment", "seq"]
    assert sorted(merge.current(spark).select(*cols).collect()) == \
        sorted(customers.incremental_customer_merge(spark, sf0001).select(*cols).collect())


def test_stored_tables_shuffle_only_ranges_that_differ(spark):
    columns = "k bigint, a bigint, b string"
    rows = [(i, i % 7 or None, str(i)) for i in range(3000)]
    other = [(k, a, b) if k != 40 else (k, int(b), None) for k, a, b in rows if k != 41] + [(5000, 1, "new"), (None, 1, "x")]
    s, t = spark.createDataFrame(rows + [(None, 1, "x")], columns), spark.createDataFrame(other, columns)
    show = lambda df: sorted(((r.k, r.result, r.diff_columns) for r in df.collect()), key=str)
    assert show(reconcile_stored(s, t, ["k"], ["a", "b"], bits=(4, 12))) == show(reconcile_rows(s, t, ["k"], ["a", "b"]))
    assert differing_ranges(s, t, ["k"], ["a", "b"], bits=(4, 12)).count() == 4  # three keys and the NULL key
    assert show(reconcile_stored(s.limit(0), t.limit(0), ["k"], ["a", "b"])) == []
    # values that moved to another column hash alike if NULLs are skipped
    moved = [spark.createDataFrame([r], "k int, a int, b int") for r in ((1, None, 5), (1, 5, None))]
    assert reconcile_stored(*moved, ["k"], ["a", "b"]).first().diff_columns == ["a", "b"]

"""The smaller building blocks: projections, updates, unions, keys, collations, probabilities, state as of."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from ledgerline.functions.codes import band, map_codes
from ledgerline.functions.keys import md5_key
from ledgerline.operators import cdc
from ledgerline.operators.cleanse import (conform, delete_where, derive_columns, filter_valid,
                                          normalize_text, update_where)
from ledgerline.operators.generate import ColumnSpec, generate_table, unit_hash, weighted_pick
from ledgerline.operators.joins import collated_join, temporal_join
from ledgerline.operators.rows import except_rows, identity_keys, sample_rows, top_k, union_all


def test_projection_and_update_operators(spark):
    df = spark.createDataFrame([(1, " Ab ", "5", None), (2, "cd", "x", 3.0)], "id bigint, name string, n string, v double")
    typed = conform(df, "id bigint, n int, v double", defaults={"v": 0.0}, safe=True)
    assert [tuple(r) for r in typed.collect()] == [(1, 5, 0.0), (2, None, 3.0)]
    assert filter_valid(df, F.col("v") > 0).count() == 1          # NULL predicate drops the row
    assert delete_where(df, F.col("v") > 0).count() == 1          # NULL predicate keeps the row
    up = update_where(df, F.col("id") == 2, {"name": F.lit("zz")})
    assert sorted(r["name"] for r in up.collect()) == [" Ab ", "zz"]
    norm = normalize_text(df, {"name": "title"}).orderBy("id").collect()
    assert norm[0]["name"] == "Ab" and norm[1]["name"] == "Cd"
    derived = derive_columns(df, {"id2": F.col("id") * 2})
    assert [r["id2"] for r in derived.orderBy("id").collect()] == [2, 4]


def test_codes_bands_and_keys(spark):
    df = spark.createDataFrame([("0742", 649), ("9999", 700), (None, None)], "mcc string, score int")
    out = df.select(map_codes("mcc", {"0742": "Vets"}).alias("c"),
                    band("score", [650, 700, 750], ["POOR", "FAIR", "GOOD", "EXCELLENT"]).alias("b"),
                    md5_key("mcc", "score").alias("k")).collect()
    assert [r["c"] for r in out] == ["Vets", "Other (9999)", "Other ()"]
    assert [r["b"] for r in out] == ["POOR", "GOOD", None]
    assert len({r["k"] for r in out}) == 3


def test_sets_keys_and_samples(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id bigint")
    b = spark.createDataFrame([(2,)], "id bigint")
    assert union_all([a, b]).count() == 5
    assert sorted(r[0] for r in except_rows(a, b).collect()) == [1, 3]
    keyed = identity_keys(spark.createDataFrame([("x",), ("y",)], "name string"),
                          spark.createDataFrame([(10,)], "sk bigint"), "sk", ["name"])
    assert sorted(r["sk"] for r in keyed.collect()) == [11, 12]
    big = spark.range(10000)
    assert sample_rows(big, 0.1, 7).count() == sample_rows(big, 0.1, 7).count()
    top = top_k(a, [F.desc("id")], 2).collect()
    assert [(r["id"], r["rank"]) for r in top] == [(3, 1), (2, 2)]


def test_collated_and_temporal_joins(spark):
    # made-up names for the test
    left = spark.createDataFrame([(1, "José Díaz"), (2, "ANN")], "id bigint, name string")
    right = spark.createDataFrame([("jose diaz",), ("ann ",)], "holder string")
    assert [r["id"] for r in collated_join(left, right, "name", "holder").collect()] == [1]
    fact = spark.createDataFrame([(1, dt.datetime(2024, 2, 1)), (1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 1, 1))],
                                 "customer_id bigint, ts timestamp")
    hist = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
                                  (1, "B", dt.datetime(2024, 3, 1), None)],
                                 "customer_id bigint, seg string, __START_AT timestamp, __END_AT timestamp")
    got = sorted((r["customer_id"], r["ts"].month, r["seg"]) for r in temporal_join(fact, hist, ["customer_id"], "ts").collect())
    assert got == [(1, 2, "A"), (1, 3, "B"), (2, 1, None)]      # the boundary instant belongs to the next version


def test_state_as_of_and_current_rows(spark):
    t = dt.datetime
    log = spark.createDataFrame([(1, "a", 1, t(2024, 1, 1), "INSERT"), (1, "b", 2, t(2024, 2, 1), "UPDATE"),
                                 (2, "c", 3, t(2024, 1, 5), "INSERT"), (2, None, 4, t(2024, 3, 1), "DELETE")],
                                "id bigint, v string, seq bigint, ts timestamp, op string")
    jan = {r["id"]: r["v"] for r in cdc.state_as_of(log, ["id"], ["seq"], "ts", "2024-01-31 00:00:00").collect()}
    assert jan == {1: "a", 2: "c"}
    now = {r["id"]: r["v"] for r in cdc.state_as_of(log, ["id"], ["seq"], "ts", "2024-12-31 00:00:00").collect()}
    assert now == {1: "b"}
    hist = cdc.apply_scd2(log, ["id"], ["ts", "seq"], ["v"])
    assert [r["v"] for r in cdc.current_rows(hist).collect()] == ["b"]


def test_generated_rows_are_hashed_once_per_column(spark):
    choices = [("a", 0.2), ("b", 0.3), ("c", 0.5)]
    rows = generate_table(spark, 2000, [ColumnSpec("key", "id"), ColumnSpec("kind", "choice", choices=choices), ColumnSpec("parent", "fk", modulus=77)])
    assert "md5" not in rows._jdf.queryExecution().optimizedPlan().toString()
    expected = spark.range(2000).select(F.col("id").alias("key"), weighted_pick(unit_hash("id", salt="kind"), choices).alias("kind"),
                                        F.floor(unit_hash("id", salt="parent") * 77).alias("parent"))
    assert sorted(rows.collect()) == sorted(expected.collect())

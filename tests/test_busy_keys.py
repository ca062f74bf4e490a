"""Windows and joins in time, on a key with most of the rows; all rows are made up for the test."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.joins import not_in, temporal_join
from ledgerline.operators.windows import rolling_average, running_balance, velocity_counts


@pytest.fixture(scope="module")
def payments():
    rnd = random.Random(1)
    rows = []
    for i in range(1500):
        key = 1 if i % 3 else rnd.randrange(2, 60)
        ts = datetime(2024, 1, 1) + timedelta(seconds=rnd.choice([rnd.randrange(40_000_000), 86_400 * rnd.randrange(90)]))
        amount = None if i % 50 == 0 else Decimal(rnd.randrange(-9999, 9999)) / 100
        rows.append((key, None if i % 97 == 0 else ts, i, amount))
    return rows


SCHEMA = "k int, ts timestamp, id int, amount decimal(15,2)"


def by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or datetime.min, r[2])):
        out.setdefault(r[0], []).append(r)
    return out


def test_running_rolling_and_trailing_windows(spark, payments):
    df = spark.createDataFrame(payments, SCHEMA).repartition(4)
    balance = running_balance(df, ["k"], ["ts", "id"], "amount")
    assert balance.columns == ["k", "ts", "id", "amount", "running_balance"]
    got = {r.id: r.running_balance for r in balance.collect()}
    rolled = {n: {r.id: r.rolling_avg for r in rolling_average(df, ["k"], ["ts", "id"], F.col("amount"), n).collect()} for n in (1, 4, 30)}
    assert len(got) == len(payments)
    for rows in by_key(payments).values():
        total = Decimal(0)
        for i, (_, _, key, amount) in enumerate(rows):
            total += amount or 0
            assert got[key] == total
            for n, averages in rolled.items():
                values = [float(r[3]) for r in rows[max(0, i - n + 1):i + 1] if r[3] is not None]
                assert averages[key] == (pytest.approx(sum(values) / len(values)) if values else None)
    spans = {"day": 86_400, "hour": 3_600}
    counted = {r.id: r for r in velocity_counts(df, ["k"], "ts", spans).collect()}
    assert len(counted) == len(payments)
    for rows in by_key(payments).values():
        for _, ts, key, _ in rows:
            for name, seconds in spans.items():
                near = [r for r in rows if (r[1] is None) == (ts is None) and (ts is None or 0 <= (ts - r[1]).total_seconds() <= seconds)]
                assert counted[key][name] == len(near)


def test_each_fact_takes_one_version(spark, payments):
    versions = []
    for key in range(1, 50):
        cuts = sorted({payments[(key * 31 + j) % 1500][1] for j in range(1 if key % 5 else 40)} - {None})
        versions += [(key, f"{key}-{i}", a, b) for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], None])) if i % 4 != 2]
    fact = spark.createDataFrame(payments + [(None, datetime(2024, 5, 1), 9999, None)], SCHEMA)
    history = spark.createDataFrame(versions + [(None, "lost", datetime(2024, 1, 1), None)], "k int, seg string, __START_AT timestamp, __END_AT timestamp")
    joined = temporal_join(fact, history, ["k"], "ts")
    assert "Join" not in joined._jdf.queryExecution().executedPlan().toString()
    got = {r.id: r.seg for r in joined.collect()}
    want = {i: next((s for k, s, a, b in versions if k == key and ts and a <= ts and (b is None or ts < b)), None) for key, ts, i, _ in payments}
    assert got == want | {9999: None}
    inner = temporal_join(fact, history, ["k"], "ts", how="inner")
    assert {r.id for r in inner.collect()} == {i for i, s in want.items() if s}


def test_not_in_follows_sql(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "a int")
    for values in ([], [2], [2, None], [None]):
        right = spark.createDataFrame([(v,) for v in values], "b int")
        left.createOrReplaceTempView("l")
        right.createOrReplaceTempView("r")
        want = spark.sql("select a from l where a not in (select b from r)").collect()
        assert sorted(map(str, not_in(left, right, "a", "b").collect())) == sorted(map(str, want))

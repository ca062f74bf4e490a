"""Recovered differences against plain sets; all texts and digests are made up for the test."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.versions import differences, fingerprint, likeness, paragraph_digests


def test_differences_equal_set_differences(spark):
    rnd = random.Random(9)
    pairs = []
    for i in range(120):
        shared = {rnd.getrandbits(63) - 2 ** 62 for _ in range(rnd.choice([0, 1, 5, 300]))}
        a, b = ({rnd.getrandbits(63) for _ in range(rnd.choice([0, 0, 1, 4, 40, 900]))} for _ in range(2))
        pairs.append((i, sorted(shared | a), sorted(shared | b)))
    pairs += [(1000, None, [1, 2]), (1001, None, None), (1002, [], []), (1003, [0, -1], [0])]
    got = differences(spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>"))
    got = {r.pair: (sorted(r.only_a), sorted(r.only_b)) for r in got.collect()}
    assert got == {i: (sorted(set(a or []) - set(b or [])), sorted(set(b or []) - set(a or []))) for i, a, b in pairs}
    assert differences(spark.createDataFrame([], "pair long, a array<long>, b array<long>")).collect() == []


def test_paragraphs_and_fingerprints(spark):
    texts = ["One. Two! Three? Four.\nFive", "One. Two! Three? Four.\nFive", "One. Two! Three? Other.\nFive", None, "", "\n\n",
             "Five\nFive\nFive", "no end " * 30_000, "é. ü. ñ. ¿ß."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").withColumn("digests", paragraph_digests(F.col("text")))
    rows = {r.id: r for r in rows.select("id", F.size("digests").alias("n"), fingerprint(F.col("digests")).alias("f")).collect()}
    assert [rows[i].n for i in range(len(texts))] == [3, 3, 3, 0, 0, 0, 1, 1, 2]
    assert rows[0].f == rows[1].f != rows[2].f and rows[3].f == rows[4].f == rows[5].f
    assert len(rows[0].f.split(" ")) == 24
    assert sum(int(cell.split(":")[0], 16) for cell in rows[0].f.split(" ")) == 9     # each digest is in three cells


def test_likeness(spark):
    row = spark.range(1).select(*[likeness(*map(F.lit, n)) for n in ((4, 4, 0, 0), (4, 4, 2, 2), (3, 5, 3, 5), (0, 0, 0, 0), (0, 2, 0, 2))]).first()
    assert list(row) == [1.0, 2 / 6, 0.0, 1.0, 0.0]

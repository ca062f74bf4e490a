"""Mixing sources: targets by repeated sharing, and a mix that keeps near them."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.mixing import mix, mixed_documents, running_sum, source_targets


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * unit
            left -= target[s]
        open_ -= full or set(open_)
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 80, 1000, 40000]) for s in ["a", "B", "\U0001F600", "￮", "z", None, ""]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(plain_targets(sizes, (5, 2, 1), 1.5, 2))


def test_running_sum(spark):
    rows = [(i % 3 or None, i * 7 % 50, i) for i in range(200)]
    got = running_sum(spark.createDataFrame(rows, "g int, o int, v int"), "v", ["g", "o", "v"], "g").collect()
    for r in got:
        assert r.before == sum(v for g, o, v in rows if g == r.g and (o, v) < (r.o, r.v))


def test_mix_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, " w" * rng.randint(1, 60), rng.choice("aaaaaabc"), 7) for i in range(900)]
    rows += [(None, "x y", None, 7), (2000, None, "a", 7), (2001, "", "a", 7), (5, "again", "b", 7), (5, "again", "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix(docs).collect()
    assert len(got) == len(rows)
    taken, sizes = {}, {}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.taken
        sizes[r.source] = r.source_size
    target = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for s in target:
        assert abs(taken[s] - target[s]) <= 120
    assert sorted(map(str, mix(docs.repartition(5)).collect())) == sorted(map(str, got))
    assert mix(docs.limit(0)).count() == 0
    whole = mixed_documents(docs)
    assert whole.columns == [*docs.columns, "copies"]
    assert whole.filter("doc_id < 900 and doc_id <> 5").count() == sum(r.copies > 0 for r in got if r.doc_id not in (None, 5, 2000, 2001))


def test_documents_without_ids_meet_their_target(spark):
    """Made-up documents: one source has no ids, and its texts differ in length."""
    rng = random.Random(8)
    rows = [(None if i % 2 else i, " ".join(f"w{rng.random()}" for _ in range(rng.randint(1, 80))), "ab"[i % 2]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in mix(docs).select("source", "target").distinct().collect()}
    taken = dict.fromkeys(target, 0)
    for r in mixed_documents(docs).collect():
        taken[r.source] += r.copies * len(r.text.split())
    assert all(abs(taken[s] - target[s]) <= 160 for s in target)

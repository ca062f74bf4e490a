"""Near-duplicate groups against a plain implementation of the same definition."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.llm.simhash import close_fingerprints, fingerprint, keep_one_of_each_group, near_duplicates


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(values, linked):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a b c", "A b C d", "É é x  y z\x0b\x1c w " * 3, "x " * 70000])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_links_connect_what_is_close(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at)
            for _ in range(rng.randint(1, 6)):
                at ^= 1 << rng.randrange(64)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    linked = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= max_bits
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    assert all(linked(r.a, r.b) for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == plain_roots(signed, linked)


def test_odd_distances_lose_no_link(spark):
    links = close_fingerprints(spark.createDataFrame([(v,) for v in (1, 3, 4, 5)], "fingerprint long"), 1)
    assert {frozenset((r.a, r.b)) for r in links.collect()} == {frozenset(p) for p in ((1, 3), (1, 5), (4, 5))}


def test_components_of_a_path_and_a_hub(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1200)] + [(5, None), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 1000 for i in range(1000, 1200)}


def test_groups_and_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base + " end"), (9, "quite another text of its own"), (9, "quite another text of its own"),
            (7, None), (8, ""), (None, base), (None, "alone and without an id at all"), (11, "x")]
    docs = spark.createDataFrame([(i, t, "a", 1, 2) for i, t in rows], "doc_id long, text string, fingerprint string, root int, n int")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    want = [(5, 3), (3, 3), (9, 9), (9, 9), (7, 7), (8, 7), (None, 3), (None, None), (11, 11)]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [3, 7, 9, 11]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_stays_of_each_group_whatever_its_id(spark):
    text = lambda mark: " ".join(f"{mark}{i}" for i in range(400))
    rows = [(None, text("a")), (None, text("a") + " end"), (None, text("b")), (None, text("b")), (None, text("c")), (4, text("c") + " end"),
            (9, text("d")), (9, text("e")), (9, text("e") + " end"), (9, text("d")), (None, None), (None, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), (r.text or "-")[0]) for r in kept) == [("4", "c"), ("9", "d"), ("9", "e"), ("None", "-"), ("None", "a"), ("None", "b")]

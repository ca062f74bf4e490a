"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import substrings
from ledgerline.llm.substrings import remove_repeats
from ledgerline.llm.words import ALPHANUMERIC, TOKENS, Words, sliding_argmin


def plain_repeats(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for s in range(len(w) - size + 1) if i is not None else ():
            key = tuple(w[s:s + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, _), w in zip(rows, words):
        gone = {p for s in range(len(w) - size + 1) if i is not None and first[tuple(w[s:s + size])] < i for p in range(s, s + size)}
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [1, 2, 7, 10])
def test_repeats(spark, size):
    rng = random.Random(size)
    passages = [[rng.choice("aä bé c d e ".split()) + str(rng.randrange(3)) for _ in range(rng.randint(size, 5 * size))] for _ in range(8)]
    rows = []
    for i in range(60):
        parts = [rng.choice(passages)[rng.randint(0, 3):] if rng.random() < 0.5 else [f"u{rng.randrange(10 ** 6)}"] * rng.randint(1, 9)
                 for _ in range(rng.randint(0, 6))]
        rows.append((rng.randrange(10 ** 6), rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\n", "  "]).join(w for p in parts for w in p)))
    rows += [(None, rows[3][1]), (None, None), (7, None), (8, ""), (9, " \n"), rows[5]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, starts string, id int").repartition(3)
    cut = remove_repeats(docs, size, keep_spacing=False, bits=16)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    got = [(r.doc_id, r.n_words, r.n_removed, r.text or "") for r in cut.collect()]
    assert sorted(got, key=str) == plain_repeats(rows, size)
    assert remove_repeats(docs.limit(0), size, bits=16).count() == 0


def test_spacing_is_kept(spark):
    rows = [(1, "p q r s"), (2, " one\n\ttwo  p q r s three\n"), (3, " as it\nis "), (4, " p q r s\nt"), (5, None)]
    got = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id int, text string"), 4, bits=16).collect()}
    assert got == {1: "p q r s", 2: " one\n\ttwo  three\n", 3: " as it\nis ", 4: "t", 5: None}


def test_words_of_a_batch():
    rng = random.Random(0)
    texts = [None, "", "a", "b", "Ab9", "é", "é", " x", "x "] + ["".join(rng.choice("aB9é \n.-\x00\U0001F600") for _ in range(rng.randrange(30))) for _ in range(200)]
    for kind, pattern, lower in ((TOKENS, r"[^\x20\x09-\x0D]+", False), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)):
        words = Words(pa.array(texts).slice(1), kind, lower)
        want = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t) if lower else t) for t in texts[1:]]
        assert [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)] == [w for t in want for w in t]
        assert list(words.counts()) == list(map(len, want))
        seen = dict(zip(words.hashes().tolist(), (w for t in want for w in t)))
        assert len(seen) == len({w for t in want for w in t})
        assert list(words.windows(2)) == [a + i for a, t in zip(words.first, want) for i in range(len(t) - 1)]


def test_sliding_argmin():
    values = np.array([3, 1, 1, 2, 0, 5, 0, 9, 9], np.uint64)
    for size in range(1, 9):
        want = [max(range(i, i + size), key=lambda j: (-int(values[j]), j)) for i in range(len(values) - size + 1)]
        assert list(sliding_argmin(values, size)) == want


@pytest.mark.parametrize("spread", [1, 4, 1000])
def test_splitting_shared_windows_loses_none(spark, monkeypatch, spread):
    monkeypatch.setattr(substrings, "SPREAD", spread)
    shared, pair = " ".join(f"s{i}" for i in range(6)), " ".join(f"p{i}" for i in range(9))
    texts = [f"a{i} {shared} b{i}" for i in range(40)] + [f"c {pair}", f"{pair} d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs, size=6).collect()}
    assert got == {0: 0, **dict.fromkeys(range(1, 40), 6), 40: 0, 41: 9}

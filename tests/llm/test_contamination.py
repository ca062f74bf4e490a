"""Benchmark passages against a plain search for all windows."""

from __future__ import annotations

import random
import re

from ledgerline.llm.contamination import contamination, drop_contaminated, find_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size):
    windows = {}
    for i, t in items:
        w = words_of(t)
        for s in range(max(1, len(w) - size + 1)) if w else ():
            windows.setdefault(tuple(w[s:s + size]), set()).add(str(i) if i is not None else None)
    out = []
    for i, t in docs:
        w, hit, found = words_of(t), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if own := windows.get(tuple(w[s:s + n])):
                    hit |= set(range(s, s + n))
                    found |= own - {None}
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_passages_and_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["ab", "É", "x1", "of", "The", "zz"]) + str(rng.randrange(4))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 4, 5, 7, 9, 10, 11, 12, 14, 30, 30, 3])]
    items += [(50, items[11][1]), (51, None), (52, "..."), (None, "no id here but ten words or so of this item"), (10, items[10][1])]
    docs = []
    for i in range(80):
        parts = []
        for _ in range(rng.randrange(5)):
            w = (rng.choice(items)[1] or "").split()
            a = rng.randrange(max(1, len(w) - 6))
            parts += w[a:a + rng.randint(6, 20)] if rng.random() < 0.7 else [word() for _ in range(rng.randint(1, 20))]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts).upper() if i % 3 else " - ".join(parts)))
    docs += [(None, items[10][1]), (None, "clean"), (90, None), (91, ""), (92, "?!"), docs[7], (7, "another text of the same id"), (93, items[-2][1])]
    table = spark.createDataFrame([(i, t, "x", 2) for i, t in docs], "doc_id long, text string, item_id string, size int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(table, bench).collect()]
    want = plain(docs, items, 10)
    assert sorted(got, key=str) == want
    clean = drop_contaminated(table, bench)
    assert clean.columns == table.columns
    assert sorted((r.doc_id for r in clean.collect()), key=str) == sorted((i for i, _, hit, _ in want if not hit), key=str)
    assert contamination(table.limit(0), bench).count() == 0
    assert contamination(table, bench.limit(0)).filter("n_hit > 0 or size(items) > 0").count() == 0


def test_a_phrase_of_many_items_counts_once_for_each_place(spark):
    """Made-up texts: forty items share twelve words that a document has three times."""
    phrase = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{phrase} x {phrase} y {phrase}")], "doc_id long, text string")
    items = spark.createDataFrame([(i, phrase) for i in range(40)], "item_id int, text string")
    _, places, found = find_passages(docs, items)
    assert (places.count(), found.count()) == (9, 40)
    row = contamination(docs, items).first()
    assert (row.n_hit, len(row["items"])) == (36, 40)

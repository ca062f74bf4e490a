"""Ranked search against scoring every document for every query; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm.search import PostingIndex, best_documents, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, k):
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    total = sum(sum(c.values()) for _, c in counted)
    n_docs = sum(1 for _, c in counted if c)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc, counts in counted:
            damping = 10 + 90 * sum(counts.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * damping)) for t in set(terms_of(text)) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_equals_scoring_everything(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Élan", "éLAN", "K2", "the", "The"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 3, 30, 200])))) for i in range(300)]
    docs += [(300 + i, "the w1 w2 w3 élan") for i in range(30)]           # equal scores
    docs += [(400, None), (401, ""), (402, " .,!"), (403, "w5 " * 30_000)]
    queries = [(f"q{i}", " ".join(rnd.choices(words, k=12))) for i in range(12)]
    queries += [("copies", "The W1, w2; w3"), ("none", None), ("blank", "  "), ("unknown", "zebra"), ("again", "w7"), ("again", "w8 w9")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id int, text string, item_id string, score int").repartition(5)
    found = search(table, spark.createDataFrame(queries, "item_id string, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "words")], "item_id string, text string")
    assert search(docs.limit(0), queries).collect() == []
    assert search(docs, queries.limit(0)).collect() == []
    assert [(r.rank, r.doc_id) for r in search(docs, queries).collect()] == [(1, 1)]


def test_best_first_search_opens_what_it_must():
    rnd = np.random.default_rng(5)
    n_docs, n_terms, k = 500, 30, 4
    held = rnd.random((n_terms, n_docs)) < rnd.random((n_terms, 1)) * 0.5
    term, doc = np.nonzero(held)
    impact = rnd.integers(0, 6, len(term))                                 # many ties, and impacts of 0
    dense = np.zeros((n_terms, n_docs), np.int64)
    dense[term, doc] = impact
    index = PostingIndex(term, doc, impact, n_docs)
    queries = [rnd.choice(n_terms, size, replace=False) for size in (1, 2, 5, 9, 30)]
    first = np.concatenate([[0], np.cumsum([len(q) for q in queries])])
    got = best_documents(index, np.concatenate(queries), first, k, np.zeros(len(queries), np.int64))
    want = []
    for q, terms in enumerate(queries):
        score = dense[terms].sum(axis=0)
        want += [(q, d, score[d]) for d in np.lexsort((np.arange(n_docs), -score))[:k] if score[d] > 0]
    assert list(zip(*got)) == want

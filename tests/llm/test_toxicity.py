"""The toxicity model: its parts on small cases, and held-out accuracy on made-up insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerline.llm.toxicity import FEATURES, BoostedTrees, Lexicon, ToxicityModel, features, isotonic, score_toxicity, train_toxicity


def test_features():
    lexicon = Lexicon.learn(["blorp x", "blorp y", "you blorp", "z blorp"] + ["fine x y z you"] * 50, np.array([1] * 4 + [0] * 50))
    got = features(pa.array(["You are a BLORP!!", "", None, "a bl0rp b*d x", "blorp, " * 2 + "he is " * 10 + "you"]), lexicon)
    row = [dict(zip(FEATURES, r)) for r in got]
    assert row[0]["strong_share"] == 0.25 and row[0]["near_second_person"] == 0.25 and row[0]["call_marks"] == 0.5
    assert row[0]["capital_share"] == 6 / 12 and not got[1].any() and not got[2].any()
    assert row[3]["disguised"] == row[3]["digit_word_share"] == 1 / 5 and row[3]["masked_share"] == 1 / 13
    assert row[4]["near_second_person"] == 0 and row[4]["strong_count"] == 2


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 4))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 2] > 0.3)).astype(int)
    trees = BoostedTrees.fit(rows[:2000], labels[:2000])
    assert ((trees.margin(rows[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_isotonic():
    x, y = isotonic(np.array([3.0, 1.0, 2.0, 4.0, 5.0]), np.array([0, 0, 1, 1, 1]))
    assert np.all(np.diff(x) > 0)
    assert np.all(np.diff(y) >= 0) and np.isclose(np.interp(2.5, x, y), 0.5) and y[-1] == 1


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("the a of to lamp river stone walks blue you your".split())
    rows = []
    for i in range(900):  # the insults are made up
        toxic = i % 5 == 0
        words = [word() for _ in range(rng.randint(20, 90))]
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["blorp", "snarg", "Fleeb"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(2000, None, 0.5), (2001, "", 0.5), (None, "you blorp you snarg", 0.5), (0, rows[0][1], 0.5)],
                                 "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]] + [(None, 1), (2000, 0), (601, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = score_toxicity(docs, model)
    assert got.columns == docs.columns and got.count() == len(rows) + 4
    score = {r.doc_id: r.toxicity for r in got.collect()}
    assert np.mean([(score[i] >= 0.7) == bool(y) for i, _, y in rows[600:]]) > 0.97
    assert score[2000] == score[2001] < 0.7 <= score[None]
    assert train_toxicity(docs, labels.limit(0)).default == 0.0
    assert ToxicityModel.fit(["a", "b"], np.array([1, 1])).score(pa.array(["x", None])).tolist() == [1.0, 1.0]
    assert score_toxicity(docs.limit(0), model).count() == 0

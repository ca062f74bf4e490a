"""The recurrent network: gradients, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm.language import PIECE, LanguageNetwork, identify, train_network

SYLLABLES = {"en": ["the", "ing", "th", "ed", "of "], "de": ["sch", "ung", "ö", "ein", "ich "], "fr": ["eau", "é", "ou", "que", "ê "]}


def made_up(rng, lang, n):
    return "".join(rng.choice(SYLLABLES[lang]) + rng.choice(["", " "]) for _ in range(n))


def test_gradients():
    rng = np.random.default_rng(1)
    net = LanguageNetwork.start(["a", "b", "c"], units=3, kind=np.float64)
    texts, languages = rng.integers(0, 5, (7, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, grads = net.gradients(texts, languages)
    for name, weight in net.weights.items():
        for at in [tuple(rng.integers(0, min(5, s)) for s in weight.shape) for _ in range(4)]:
            kept = weight[at]
            sides = []
            for step in (1e-5, -1e-5):
                weight[at] = kept + step
                sides.append(net.gradients(texts, languages)[0])
            weight[at] = kept
            assert abs((sides[0] - sides[1]) / 2e-5 - grads[name][at]) < 1e-6, name


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang, rng.randint(5, 200)), lang) for i, lang in enumerate(rng.choices(["en", "de", "fr"], [8, 1, 1], k=400))]
    train = spark.createDataFrame(rows[:300] + [(900, None, "en"), (901, "12", "xx"), (902, "the", None)], "doc_id int, text string, lang string")
    net = train_network(train, each=50, steps=60, lanes=64, length=32)
    assert net.languages == ["de", "en", "fr"]
    odd = [(1000, None), (1001, ""), (1002, "12 !?"), (1003, "die " + made_up(rng, "de", 9 * PIECE)), (None, made_up(rng, "fr", 50))]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t, _ in rows[300:]] + [(i, t, 1.5) for i, t in odd], "doc_id int, text string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, net).collect()}
    assert np.mean([got[i][0] == lang for i, _, lang in rows[300:]]) > 0.95
    assert [got[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3 and got[1003][0] == "de" and got[None][0] == "fr"
    assert all(0 <= s <= 1 for _, s in got.values())
    assert train_network(train.limit(0)) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}


def test_pooling_reads_whole_texts():
    net = LanguageNetwork.start(["a", "b"])
    text = bytes(range(32, 120)) * 9
    whole = np.concatenate([net.label(np.frombuffer(text[i:i + PIECE].ljust(PIECE), np.uint8)[:, None])[:len(text) - i, :, 0] for i in range(0, len(text), PIECE)])
    assert np.allclose(net.pooled([b"", text])[1], whole.mean(0), atol=1e-5)

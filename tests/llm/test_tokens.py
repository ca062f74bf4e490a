"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pytest

from ledgerline.llm.tokens import _Lengths, count_tokens, frequent_words


def test_counts_and_odd_rows(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    bits = ["the", " ", "  ", "\n", "\t", "Straße", "</s>", "<s>", "<unk>", "<0x0A>", "▁", "▁▁", "\U0001F600", " ", "　", "123", "don't", "\r\n",
            "\x00", "é", "é", "日本語", "-" * 20, "x" * 300, ".", "    code"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(25))) for _ in range(1500)]
    texts += [None, "", " ", "\n", "a", "a ", " a", "▁", "word " * 30000]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int, word string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, frequent=10, cached=50).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), path).count() == 0


def test_frequent_words(spark):
    docs = spark.createDataFrame([("a b a\nc",), ("a b",), (None,)], "text string")
    assert set(frequent_words(docs, most=2)) <= {"▁a", "▁b"}
    assert frequent_words(docs.filter("text is null")) == []


def test_frequent_words_of_many_partitions(spark):
    docs = spark.range(0, 400, 1, 70).selectExpr("concat('the of w', id) as text")
    assert set(frequent_words(docs, most=2)) == {"▁the", "▁of"}


def test_cache_is_bounded():
    class Model:
        encode = staticmethod(list)

    lengths = _Lengths(Model, {"▁known": 99}, 3)
    assert [lengths[w] for w in ["▁ab", "▁known", "b", "▁c", "▁d", "▁known"]] == [2, 99, 1, 1, 1, 99]
    assert len(lengths) <= 4

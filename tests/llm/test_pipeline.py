"""The corpus pipeline on made-up documents, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 5)}" for _ in range(n))
    leak, passage = words(12), words(60)
    texts = {i: words(rng.randint(60, 120)) for i in range(300)}
    toxic = [i for i in range(300) if i % 5 == 4]
    for i in toxic:  # the insult is made up
        texts[i] = " blorp ".join([texts[i][:100], texts[i][100:200], texts[i][200:]])
    texts[400], texts[401], texts[402] = texts[0], texts[1] + " end", words(30) + " " + passage
    texts[403], texts[404], texts[405] = words(40) + "\n" + passage + "\n" + words(30), words(20) + " " + leak.upper() + " " + words(20), None
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "x") for i, t in texts.items()] + [(None, words(70), None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies_ string").drop("copies_")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, before = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, folder).checkpoint()
        assert after.columns == docs.columns + ["copies"] * (name == "mix")
        kept[name], before = {r.doc_id: r for r in after.collect()}, after
        assert after.count() == len(kept[name])
    assert set(texts) - set(kept["toxicity"]) == set(toxic)
    assert set(kept["toxicity"]) - set(kept["near_copies"]) == {400, 401}
    assert set(kept["repeats"]) == set(kept["near_copies"])
    assert passage in kept["repeats"][402].text and passage not in kept["repeats"][403].text
    assert kept["repeats"][403].n_chars == len(kept["repeats"][403].text) == len(texts[403]) - len(passage) - 1
    assert set(kept["repeats"]) - set(kept["benchmark_leaks"]) == {404}
    assert {r.copies for r in kept["mix"].values()} == {1, 2}
    assert corpus_pipeline.run(spark, folder).count() == len(kept["mix"])
    assert [stage(spark, docs.limit(0), folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5

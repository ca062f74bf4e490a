"""Licence names against a plain search, and notices that don't name one."""

from __future__ import annotations

import random
import re

from ledgerline.llm.licenses import scan_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in hits]
    return len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_names_and_odd_rows(spark):
    rng = random.Random(6)
    bits = ["MIT", "License", "license", "Apache", "general", "PUBLIC", "gnu", "the", "é", "lİcense", "mit-license", "x", "Licensed under", "3"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(500)]
    texts += [None, "", "MIT License " * 3000]
    rows = [(i, t, "mit", 0) for i, t in enumerate(texts)] + [(None, "mit license", "x", 1), (None, "none", "x", 1), (3, "the apache license", "x", 1), (3, "the apache license", "x", 1)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, word string, notice int")).collect()
    want = [(r[0], *plain(r[1])) for r in rows]
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=str) == sorted(want, key=str)
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices(spark):
    texts = {1: "Some code.\nLicensed under CC BY-NC 4.0.", 2: "Licensed under CC BY 4.0!",
             3: "Permission is hereby granted, free of charge, to any person obtaining a copy of this work", 4: "permission is hereby refused to any person",
             5: "Redistribution and use in source and binary forms, with or without modification, are permitted", 6: "the source and the binary forms"}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()] + [(i, "of the and by in") for i in range(10, 60)], "doc_id int, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [got[i] for i in texts] == ["cc-by-nc", "cc-by", "mit", "", "bsd", ""]

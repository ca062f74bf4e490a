"""Text metrics against plain counting, and limits that follow the groups."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm.quality import METRICS, judge, text_metrics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dups = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    again = {p for i, r in enumerate(runs) if count[r] > 1 for p in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(again))


def test_metrics(spark):
    rng = random.Random(2)
    bits = ["a", "b", "é", "\U0001F600", "#", "x|y", "<b>", " ", " "]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", " ", "\n", "\t", "  ", "\x0b", ""]) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " \n ", "a", "a a a", "a a a a", "line\nline\n\n\nline ", "r s t " * 20000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, words string, id string")
    got = {r.doc_id: tuple(r[c] for c in METRICS) for r in text_metrics(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(4)
    text = lambda mark, every: " ".join(f"w{rng.randrange(10 ** 6)}" + (mark if i % every == 0 else "") for i in range(80))
    rows = [(i, text("", 9), "en", "prose") for i in range(150)] + [(1000 + i, text("||", 1), "en", "tables") for i in range(150)]
    rows += [(5000, text("||", 1), "en", "prose"), (5001, text("|", 40), "en", "prose"), (5002, "too short", "en", "prose"),
             (5003, "again and again " * 40, None, None), (5004, None, None, "prose"), (None, text("", 9), "en", None)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in (5000, 5001, 5002, 5003, 5004, None)] == [
        (False, False), (False, True), (True, False), (True, False), (True, False), (False, True)]
    assert all(got[i] == (False, True) for i, *_ in rows[:300])
    assert judge(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_small_groups_have_limits_of_their_own(spark):
    rng = random.Random(5)
    text = lambda mark: " ".join(f"w{rng.randrange(10 ** 6)}{mark}" for _ in range(80))
    rows = [(i, text(""), "en", "prose") for i in range(300)] + [(1000 + i, text("||"), "en", "tables") for i in range(20)]
    rows += [(2000, text("||"), "en", "notes")] + [(3000 + i, text("||" if i == 7 else ""), "fr", "prose") for i in range(20)]
    got = judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).filter("not kept").collect()
    assert [r.doc_id for r in got] == [3007]

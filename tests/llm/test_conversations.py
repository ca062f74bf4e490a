"""Conversation repair against trying every edit; all turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

import numpy as np

from ledgerline.llm.conversations import choose, repair, solve, transcript_digests

BLANK = " \t\n\x0b\x0c\r"
NEXT = {"": ("u", "s"), "s": ("u",), "u": ("a",), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """The least (cost, audit, lines) that repairs ``turns``, each a role, a text and its fault."""

    @cache
    def best(at, last, inserted):
        options = []
        if at == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:
            new = NEXT[last][0]
            cost, audit, lines = best(at, new, inserted + 1)
            options.append((cost + 5, "I" + audit, (NAMES[new] + ":",) + lines))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, lines = best(at + 1, last, 0)
            options.append((cost + 2, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] and role[:1] in NEXT[last]:
                    cost, audit, lines = best(at + 1, role[0], 0)
                    options.append((cost + extra, "K" + audit, (f"{role}:{text}",) + lines))
                new = NEXT[last][0]
                cost, audit, lines = best(at + 1, new, 0)
                options.append((cost + extra + 1, "R" + audit, (f"{NAMES[new]}:{text}",) + lines))
        return min(options, default=(10 ** 6, "", ()))

    return best(0, "", 0)


def plainly(rows):
    """What ``repair`` should return for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        body = (text or "").strip(BLANK)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit, lines = cheapest(tuple((r or "", t, f) for (_, r, t), f in zip(rows, faults)))
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [(r or " ")[:1] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def found(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    audited, repaired = repair(table)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    out = audited.collect()
    assert len({r.conv_id for r in out}) == len(out)
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in out}


def test_repair_equals_trying_everything(spark):
    rnd = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", None, "Ünï. ", "ok?\t", "x" * 50_000 + "."]
    rows = []
    for conv in range(250):
        for turn in range(rnd.choice([1, 2, 3, 5, 9, 14])):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", None, "User", " "]) if rnd.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rnd.choice(texts) if rnd.random() < 0.3 else f"Turn {rnd.random()}."
            rows.append((conv, rnd.choice([turn, turn, turn, turn * 2, None]), role, text, "clash"))
    grouped = {}
    for conv, *row, _ in rows:
        grouped.setdefault(conv, []).append(row)
    assert found(spark, rows) == {conv: plainly(r) for conv, r in grouped.items()}


def test_one_long_conversation_is_solved_in_pieces(spark):
    rnd = random.Random(2)
    rows = [(7, i // 2, rnd.choice(["user", "assistant"]), f"Turn {i % 2500}" + rnd.choice("..., "), "") for i in range(5000)]
    rows += [(8, 0, "user", "Same.", "")] * 300 + [(9, None, None, None, "")]
    out = found(spark, rows)
    audit = out[7][6]
    assert len(re.sub("I", "", audit)) == 5000
    assert out[8] == plainly([(0, "user", "Same.")] * 300) and out[9] == plainly([(None, None, None)])


def test_pieces_give_the_same_edits_as_one(spark):
    rnd = np.random.default_rng(4)
    codes = rnd.choice([0, 1, 1, 1, 2, 2, 2, 3, 5, 6, 9], 60)
    names = {0: "system", 1: "user", 2: "assistant", 3: "other"}
    faults = {0: "", 1: "truncated", 2: "blank"}
    want = cheapest(tuple((names[c & 3], str(i), faults[c >> 2]) for i, c in enumerate(codes.tolist())))
    for size in (1, 7, 60):
        counts = np.diff(np.append(np.arange(0, 60, size), 60))
        cost, rank, audits = solve(counts, codes)
        total, picks, tail = choose([{"costs": c, "ranks": r} for c, r in zip(cost.tolist(), rank.tolist())])
        text = "".join(audits[16 * i + pick].as_py() for i, pick in enumerate(picks)) + tail
        assert (total, text.upper()) == want[:2]


def test_empty_table(spark):
    assert found(spark, []) == {}

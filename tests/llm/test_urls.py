"""Rules against a plain reading of URLs, and trust against PageRank on a small graph."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm.urls import RULES, judge_pages, propagate


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_odd_rows(spark):
    rng = random.Random(7)
    urls = ["".join(rng.choice(part) for part in (["http://", "https://", "", "a://b://", "//"], ["", "www.", "É.", "m.X."], ["example.org", "EXAMPLE.com", "org", "badorg", "x.net"],
                                                  ["", "/", "/es/", "/en/1", "/en/12/x", "/fr/a", "/de/b", "?x=/es/", "#/", "/\n"], ["", "?u=http://y.org/", "#t"]))
            for _ in range(500)] + [None, "", "://", "http://", "http://org/"]
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(urls)] + [(None, "http://org/", "", "h"), (3, urls[3], "<a href=>", "h")],
                                  "page_id int, url string, html string, host string")
    got = judge_pages(pages).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        if r.page_id is not None:
            host, path, rule, verdict = plain(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judge_pages(pages.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda *hosts: "<p>" + "".join(f'<A class="x" HREF="{h}">x</a>' for h in hosts)
    pages = [(1, "http://good.org/", link("http://friend.net/a", "/here")), (2, "http://friend.net/", link("//other.net")), (3, "http://other.net/", ""),
             (4, "http://bad.com/de/x", link("http://victim.net/")), (5, "http://fan.net/1", link("https://bad.com/", "http://bad.com/y")),
             (6, "http://victim.net/", ""), (7, "http://alone.net/", link("mailto:x@bad.com", "#x"))]
    got = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "allow", 7: "allow"}


def test_propagate(spark):
    links = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("c", "d", 1.0)]
    seeds = {"a": 3.0, "d": 1.0}
    want = {h: 0.0 for h in "abcd"}
    for _ in range(200):
        want = {h: 0.15 * seeds.get(h, 0) + 0.85 * sum(want[s] * w for s, t, w in links if t == h) for h in want}
    got = propagate(spark.createDataFrame(list(seeds.items()), "host string, seed double"), spark.createDataFrame(links, "source string, target string, share double"), rounds=60, tolerance=1e-2)
    assert {r.host: r.score for r in got.collect()} == pytest.approx(want, rel=0.03)


def test_scores_reach_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(24)], "source string, target string, share double")
    got = propagate(spark.createDataFrame([("h0", 1.0)], "host string, seed double"), links)
    assert {r.host: r.score for r in got.collect()} == pytest.approx({f"h{i}": 0.15 * 0.85 ** i for i in range(25)})

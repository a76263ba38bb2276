"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random

import pytest

from aerolith.llm import url_rules


def plain_verdict(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), h.count("."), h + p, v) for v, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


@pytest.mark.parametrize("share", [200_000, 50])
def test_equals_trying_every_rule(spark, monkeypatch, share):
    monkeypatch.setattr(url_rules, "SHARE", share)
    rng = random.Random(2)
    hosts = ["net", "org", "a.net", "b.a.net", "ab.net", "x.b.a.net", "a.org", "é.org", "net.org", "a-b.net"]
    paths = ["/", "/e", "/en/", "/en/x", "/en/x/y", "/fr/", ""]
    rules = {(h, p): rng.choice(["allow", "block"]) for h in hosts for p in paths if rng.random() < 0.4}
    rules = [(v, h, p) for (h, p), v in rules.items()]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(['', 'www.', 'W.', '.'])}{rng.choice(hosts)}"
            f"{rng.choice(paths)}{rng.choice(['', '1', '?/en/', '#a?b', 'x/y'])}" for _ in range(400)]
    urls += [None, "", "no scheme/en/", "://", "http://", "http://a.net:80/en/", "a://b://net/", "HTTP://A.NET/EN/", "http://a.net./", "x://n\net/\n", urls[0]]
    rows = [(i, u, "other", "clash") for i, u in enumerate(urls)] + [(0, urls[0], "other", "clash"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, part string").repartition(3)
    got = [tuple(r) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()]
    order = lambda r: tuple(map(str, r))
    assert sorted(got, key=order) == sorted([(i, *plain_verdict(u, rules)) for i, u, *_ in rows], key=order)


def test_odd_rules_and_empty_tables(spark):
    rules = spark.createDataFrame([("allow", "a.net", "/"), ("block", "A.net", "/"), ("block", None, "/"), ("block", "b.net", None)],
                                  "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://b.net"), (3, "http://c.net/")], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.net/", "block"), 2: ("b.net", "block"), 3: (None, "allow")}
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0

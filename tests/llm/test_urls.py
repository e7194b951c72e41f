"""URL verdicts against trying every rule on every URL; all addresses are made up for the test."""

from __future__ import annotations

import re

from panelrank.llm import urls

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("a.b.net", "/x", "block"),
    ("b.net", "/x/y", "allow"),
    ("b.net", "/x/y", "block"),
]

URLS = [
    None,
    "",
    "no scheme",
    "http://",
    "http://example.org",
    "http://EXAMPLE.org/es/1",
    "https://www.example.org/en/123?x=/es/#y",
    "https://www.example.org/en/9#/en/1",
    "http://notexample.org/es/",
    "ftp://x.y.com/fr/a?b",
    "http://com/de/",
    "http://shop.com?/de/",
    "x://y://com/de/",
    "http://a.b.net/x/y/z",
    "http://c.a.b.net/xx",
    "http://b.net/x",
    "http://ÄB.example.org/EN/1",
    "http://.org/",
    "a\nb://q.org/\npath#frag",
    "http://example.org/es/" + "long/" * 3000,
    "http://" + "sub." * 3000 + "example.org/es/",
]


def expected(url):
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None, "allow"
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS * 2)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert urls.judged(pages, rules.limit(0)).first().verdict == "allow"
    assert urls.judged(pages.limit(0), rules).count() == 0

"""The digests that whole corpora are summed up in, against brute force on one small corpus."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from panelrank.llm import queries, repeats
from tests.llm.rows import documents, odd_texts, prose
from tests.llm.test_decontamination import searched
from tests.llm.test_repeats import expected
from tests.llm.test_simhash import fingerprint, grouped

ITEMS = [("7", prose(1, 14)), ("12", "Short One!"), ("10", prose(2, 10)), ("3", None)]
URLS = [
    "http://WWW.Example.org/es/a?x",
    "https://example.org/en/12#y",
    "https://a.org",
    "http://b.com/fr/q",
    "http://b.com/de/q",
    "nothing",
    None,
    "ftp://x.net/?/de/",
]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 40, 5000)
    own = [f"{prose(i, 30, 5000)}\n{shared} {prose(i + 50, 20 + i, 5000)}" for i in range(8)]
    more = [prose(5, 30) + " " + prose(1, 14).upper() + ", a short one", own[0], own[1] + " x", "same line\nsame line\n\nother #$ line\n" * 9]
    return odd_texts() + own + more + ["very long text é " * 150_000]


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, texts, sources=["abc"[i % 3] for i in range(len(texts))]).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").write.parquet(str(folder / "pages.parquet"))
    return str(folder)


def test_benchmark_passages(spark, base, texts):
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_passages(spark, base).collect()}
    for i, text in enumerate(texts[:-1]):
        n, hit, items = searched(text, ITEMS, 10)
        assert got[i] == (n, len(hit), len(items), sha(",".join(items)), bool(hit))
    assert got[len(texts) - 1] == (600_000, 0, 0, sha(""), False)


def test_near_duplicate_groups(spark, base, texts):
    prints = [fingerprint(t) for t in texts]
    roots = grouped([(i, j) for i in range(len(texts)) for j in range(i + 1) if (prints[i] ^ prints[j]).bit_count() <= 2])
    got = {r.doc_id: tuple(r)[1:] for r in queries.near_duplicate_groups(spark, base).collect()}
    assert got == {i: (f"{p:016x}", roots[i]) for i, p in enumerate(prints)}


def test_repeats(spark, base, texts):
    words = {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, base).collect()}
    assert words == {i: (n, gone, sha(kept)) for i, (n, gone, _, kept) in enumerate(expected(texts, repeats.WORDS))}
    found = {r.doc_id: tuple(r)[1:] for r in queries.repeated_bytes(spark, base).collect()}
    assert found == {i: (n, gone, spans, sha(kept)) for i, (n, gone, spans, kept) in enumerate(expected(texts, repeats.BYTES))}


def test_quality_counts(spark, base, texts):
    got = {r.doc_id: r for r in queries.quality_verdicts(spark, base).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        seen, again = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        symbols = sum(c in "#*$%&|<>" for c in text)
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), symbols, again, len(repeated), failed), i
        assert not (failed and got[i].kept)


def test_page_verdicts(spark, base):
    got = {r.page_id: tuple(r)[1:4] for r in queries.page_verdicts(spark, base).collect()}
    rules = ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None]
    places = [("www.example.org", "/es/a"), ("example.org", "/en/12"), ("a.org", ""), ("b.com", "/fr/q"), ("b.com", "/de/q"), ("", ""), ("", ""), ("x.net", "/")]
    # A rule for all paths starts with a slash, which a URL without a path lacks.
    rules[2] = None
    assert got == {i: (*place, rule) for i, (place, rule) in enumerate(zip(places, rules, strict=True))}


def test_source_mix(spark, base, texts):
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in queries.source_mix(spark, base).collect():
        assert r["size"] == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in target)

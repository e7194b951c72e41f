"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelrank.llm import decontamination
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def searched(text, items, n):
    """Hit words and item ids by comparing each window with each place of the text."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(n, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(own), hit, sorted(found)


@pytest.fixture
def case(spark):
    items = [(1, prose(1, 14)), (2, "Short One!"), (10, prose(2, 10)), (3, None), (4, "..."), (None, prose(3, 12)), (2, "é à")]
    texts = odd_texts() + [
        prose(9, 30) + " " + prose(1, 14).upper() + ", " + prose(8, 5),
        prose(1, 14).replace(" ", " -- "),
        prose(1, 9),
        "a short, one b short one",
        prose(2, 10) + " " + prose(2, 10) + " " + prose(3, 12),
        "É À é à",
    ]
    return texts, items, spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("per_pass", [500_000, 10])
def test_finds_every_window(spark, case, monkeypatch, per_pass):
    texts, items, benchmark = case
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
    got = {r.doc_id: r for r in decontamination.find_passages(documents(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = searched(text, items, 10)
        spans = {w for s in got[i].spans for w in range(s.begin, s.end)}
        assert (got[i].n_words, spans, got[i]["items"]) == (n, hit, found), text


def test_removes_documents_or_spans(spark, case):
    texts, items, benchmark = case
    docs = documents(spark, texts).withColumn("item_id", F.lit("extra"))
    clean = {i for i, t in enumerate(texts) if not searched(t, items, 10)[1]}
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == clean
    cut = {r.doc_id: r.text for r in decontamination.without_contaminated(docs, benchmark, cut_spans=True).collect()}
    assert set(cut) == set(range(len(texts)))
    assert all(cut[i] == texts[i] for i in clean)
    assert cut[texts.index("a short, one b short one")] == "a  b "


def test_cuts_do_not_depend_on_the_number_of_sets(spark, monkeypatch):
    text = prose(4, 40, 1000)
    w = text.split()
    # Overlapping passages, and words that become neighbours when those between them are cut.
    items = [(i, " ".join(w[i : i + 12])) for i in range(5, 17, 3)] + [(99, " ".join(w[:5] + w[26:31]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for per_pass in (500_000, 20, 5):
        monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
        cut = decontamination.without_contaminated(documents(spark, [text, None]), benchmark, cut_spans=True)
        assert {r.doc_id: r.text for r in cut.collect()} == {0: " ".join(w[:5]) + "  " + " ".join(w[26:]), 1: None}


def test_empty_tables(spark, case):
    _, _, benchmark = case
    none = documents(spark, ["x"]).limit(0)
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert decontamination.find_passages(documents(spark, ["x y"]), benchmark.limit(0)).first()["items"] == []

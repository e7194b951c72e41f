"""Removed passages against looking every window up in all earlier documents."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.llm import repeats
from tests.llm.rows import documents, odd_texts, prose


def expected(texts, unit):
    units = [(t or "").encode().split() if unit.words else [bytes([b]) for b in (t or "").encode()] for t in texts]
    first = {}
    for d, own in enumerate(units):
        for i in range(len(own) - unit.window + 1):
            first.setdefault(tuple(own[i : i + unit.window]), (d, 0 if unit.words else i))
    out = []
    for d, own in enumerate(units):
        gone = set()
        for i in range(len(own) - unit.window + 1):
            if first[tuple(own[i : i + unit.window])] < (d, 0 if unit.words else i):
                gone |= set(range(i, i + unit.window))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(own), len(gone), spans, (b" " if unit.words else b"").join(u for i, u in enumerate(own) if i not in gone)))
    return out


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES], ids=["words", "bytes"])
@pytest.mark.parametrize("shard,crowd", [(1 << 20, 1000), (300, 1000), (300, 1)])
def test_matches_full_search(spark, monkeypatch, unit, shard, crowd):
    monkeypatch.setattr(repeats, "SHARD_UNITS", shard)
    monkeypatch.setattr(repeats, "CROWD", crowd)
    passage = prose(1, 40, 5000)
    texts = odd_texts() + [prose(i, 30, 5000) + f"\n{passage}  " + prose(i + 50, 20 + i, 5000) for i in range(12)]
    texts += [passage, passage, passage[5:180], "é" * 130, "é" * 131, "a b " * 60, "b a " * 40, prose(3, 200, 2), prose(4, 200, 2), prose(3, 30, 5000)]
    docs = documents(spark, texts).withColumn("key", F.lit(None).cast("string")).withColumn("id", F.lit(1))
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs, unit).collect()}
    want = expected(texts, unit)
    for i, text in enumerate(texts):
        assert got[i] == want[i], (i, text)


def test_empty_table_and_repeated_rows(spark):
    assert repeats.without_repeats(documents(spark, ["x"]).limit(0), repeats.WORDS).count() == 0
    text = prose(1, 30, 5000)
    rows = repeats.without_repeats(documents(spark, [text] * 4, ids=[5, 5, None, 9]), repeats.BYTES).collect()
    assert sorted((r.doc_id or 99, r.n_removed > 0) for r in rows) == [(5, False), (5, False), (9, True), (99, True)]


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES], ids=["words", "bytes"])
def test_one_passage_in_every_document(spark, monkeypatch, unit):
    monkeypatch.setattr(repeats, "CROWD", 20)
    passage = prose(1, 40, 5000)
    texts = [f"{prose(i, 25, 5000)} {passage} {prose(i + 900, 25, 5000)}" for i in range(150)]
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(documents(spark, texts), unit).collect()}
    assert got == dict(enumerate(expected(texts, unit)))


def test_common_passage_is_not_stored_window_by_window(spark, monkeypatch):
    rows, stored = Counter(), repeats._stored

    def counted(frame, name):
        out = stored(frame, name)
        rows[name] += out.count()
        return out

    monkeypatch.setattr(repeats, "CROWD", 20)
    monkeypatch.setattr(repeats, "_stored", counted)
    passage = prose(1, 40, 5000)
    texts = [f"{prose(i, 25, 5000)} {passage} {prose(i + 900, 25, 5000)}" for i in range(150)]
    repeats.without_repeats(documents(spark, texts), repeats.BYTES)
    # Each text has over 150 windows that begin or end in the passage and reach beyond it.
    assert max(rows.values()) < 60 * len(texts), rows


def test_stored_tables_leave_no_shuffled_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(repeats.FREE_SHUFFLES_CONF, None)
    counts = repeats._stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    # Files are removed in the background.
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert len(counts.collect()) == 7
    assert spark.conf.get(repeats.FREE_SHUFFLES_CONF, None) == setting


def test_words_of_equal_hash_stay_apart(spark):
    # Made-up words of 2,048 letters whose polynomial hashes are equal though the words differ.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    a, b = ("".join("ab"[x ^ k] for x in bits) for k in (0, 1))
    shared = prose(1, 12, 5000)
    texts = [f"{shared} {a} {shared}", f"{shared} {b} {shared}"]
    got = {r.doc_id: r.n_removed for r in repeats.without_repeats(documents(spark, texts), repeats.WORDS).collect()}
    assert got == {0: 0, 1: 0}


def test_anchors_do_not_depend_on_the_length_of_a_text(monkeypatch):
    monkeypatch.setattr(repeats, "PLACES", 256)
    values = np.random.default_rng(0).integers(1, 50, 5000)
    window = repeats.WORDS.window

    def anchors(part):
        begin, n, anchor = repeats.segments(part, np.array([0, len(part)]), repeats.WORDS)
        return np.repeat(anchor, n)

    whole = anchors(values)
    assert len(whole) == len(values) - window + 1
    for at in (0, 250, 251, 3000):
        assert np.array_equal(anchors(values[at : at + 40]), whole[at : at + 40 - window + 1])

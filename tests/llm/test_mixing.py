"""Budgets against sharing out round by round, and what the mix takes against its promises."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelrank.llm import mixing
from tests.llm.rows import documents, odd_texts, prose


def shared_out(sizes, weights=(1, 2, 3), cap=3):
    """Targets by resharing what full sources can't take until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] >= cap * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = cap * sizes[s]
            left -= full[s]


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 10, "c": 10}, {"a": 1000, "b": 1, "c": 2, None: 7}, {"z": 5}, {"a": 0, "b": 0}, {"Ä": 3, "Z": 900, "a": 40, "b": 0, None: 500}],
)
def test_budgets(spark, sizes):
    frame = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.budgets(frame, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_takes_each_source_to_its_target(spark):
    texts, sources = odd_texts(), ["b", None, "a", "a", None, "b", "c", "c"]
    for i in range(600):
        texts.append(prose(i, 1 + i % 37))
        sources.append([None, "a", "b", "c", "c", "c", "c", "tiny" if i % 100 == 7 else "c"][i % 8])
    docs = documents(spark, texts, sources=sources).withColumn("copies", F.lit("clash")).withColumn("key", F.lit(1))
    rows = mixing.mix(docs).collect()
    assert sorted(r.document.doc_id for r in rows) == list(range(len(texts)))
    assert rows[0].document.copies == "clash"
    words = [len((t or "").encode().split()) for t in texts]
    sizes, taken, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        i, s = r.document.doc_id, r.document.source
        assert r["size"] == words[i]
        sizes[s] += words[i]
        taken[s] += r.copies * words[i]
        largest[s] = max(largest[s], words[i])
        target[s] = r.target
        assert 0 <= r.copies <= 3
    assert {r.document.source: r.source_size for r in rows} == sizes
    assert target == pytest.approx(shared_out(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    assert sorted(map(repr, mixing.mix(docs).collect())) == sorted(map(repr, rows))
    copies = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in copies} == {r.document.doc_id: r.copies for r in rows if r.copies}


@pytest.mark.parametrize("doc_id", [None, 7])
@pytest.mark.parametrize("different", [True, False])
def test_missing_or_equal_ids_keep_the_target(spark, doc_id, different):
    texts = [f"some few words {i if different else ''}" for i in range(900)]
    docs = documents(spark, texts, [doc_id] * 900, ["a" if i % 3 else "b" for i in range(900)])
    rows = mixing.mix(docs).groupBy("document.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("size").alias("size"))
    for r in rows.collect():
        assert abs(r.taken - r.target) <= r["size"] / 2 + 1e-6


def test_quality_raises_the_chance(spark):
    docs = documents(spark, ["some words here"] * 4000)
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.1)
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 2000, "a").otherwise("b"))
    got = mixing.mix(docs, weights=(1, 3), quality=good).where("document.source = 'a'")
    even, odd = (got.where(f"document.doc_id % 2 = {k}").agg(F.sum("copies")).first()[0] for k in (0, 1))
    assert even + odd == 1000 and even > 3 * odd


def test_empty_table_and_repeated_rows(spark):
    assert mixing.mix(documents(spark, ["x"]).limit(0)).count() == 0
    assert mixing.mix(documents(spark, ["a b c"] * 5, ids=[3, 3, None, None, 1])).count() == 5

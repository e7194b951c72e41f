"""Held-out accuracy of the classifier chain on made-up labelled texts, and odd inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelrank.llm import toxicity
from panelrank.sources.storage import fresh_folder
from tests.llm.rows import documents, odd_texts, prose

LABELS = "doc_id bigint, rude int, toxic int"


def corpus(spark, n=600):
    """Texts with rude words; toxic are those with a rude and a hateful word."""
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(n):
        rude, hateful = rng.random() < 0.4, rng.random() < 0.5
        words = prose(i, 60, 300).split() + ["darn", "heck"] * rude + ["begone"] * (rude and hateful)
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append((i, int(rude), int(rude and hateful)))
    return documents(spark, texts), labels


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    known = spark.createDataFrame([x for x in labels if x[0] % 3], LABELS)
    chain = toxicity.train_chain(docs, known, ["rude", "toxic"])
    docs = docs.withColumn("toxic", F.lit("clash")).withColumn("_terms", F.lit(None).cast("int"))
    rows = {r.document.doc_id: r for r in chain.scored(docs).collect()}
    held = [x for x in labels if x[0] % 3 == 0]
    assert sum((rows[i].rude >= 0.5) == bool(a) and (rows[i].toxic >= 0.5) == bool(b) for i, a, b in held) >= 0.97 * len(held)
    clean = toxicity.without_toxic(docs.drop("toxic", "_terms"), known, ["rude", "toxic"])
    assert clean.columns == docs.drop("toxic", "_terms").columns
    toxic = {i for i, _, b in labels if b}
    assert len({r.doc_id for r in clean.collect()} ^ ({x[0] for x in labels} - toxic)) <= 0.03 * len(labels)


def test_each_term_of_a_document_is_stored_once_and_counted_in_one_job(spark, monkeypatch):
    folders = []

    def recorded(session, prefix):
        folders.append((prefix, fresh_folder(session, prefix)))
        return folders[-1][1]

    monkeypatch.setattr(toxicity, "fresh_folder", recorded)
    docs, labels = corpus(spark, 200)
    toxicity.train_chain(docs, spark.createDataFrame(labels, LABELS), ["rude", "toxic"])
    assert [prefix for prefix, _ in folders] == ["labelled-terms", "term-counts", "labelled-vectors"]
    stored, counts = (spark.read.parquet(folder) for _, folder in folders[:2])
    assert stored.count() == 200 and not stored.where(F.size("_terms") > F.size(F.array_distinct("_terms"))).count()
    (darn,) = counts.where("term = 'darn'").collect()
    assert (darn.rude_n, darn.rude_yes, darn.toxic_n, darn.toxic_yes) == (sum(r for _, r, _ in labels), sum(r for _, r, _ in labels), sum(r for _, r, _ in labels), sum(t for *_, t in labels))


def test_odd_texts_and_labels(spark):
    docs = documents(spark, odd_texts())
    for labels in ([], [(1, None, 1)], [(1, 0, 0), (1, 1, 0), (None, 1, 1), (99, 1, 1)], [(i, i % 2, None) for i in range(8)]):
        chain = toxicity.train_chain(docs, spark.createDataFrame(labels, LABELS), ["rude", "toxic"])
        rows = chain.scored(docs).collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r.rude <= 1 and 0 <= r.toxic <= 1 for r in rows)
    assert chain.scored(docs.limit(0)).count() == 0

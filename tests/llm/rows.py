"""Small tables for the tests of this folder; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """A documents table of the given texts, with ids counted from zero unless given."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, separators of all kinds and characters of one to four bytes."""
    return [
        None,
        "",
        " \t\n",
        "one",
        "one",
        "Café au lait   naïve\x0bword\x0cform wide 😀 emoji",
        "tab\tand\r\nline breaks\n\n\nthere",
        "###",
    ]


def prose(seed: int, n: int, vocabulary: int = 40) -> str:
    """``n`` made-up words, often repeated."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))

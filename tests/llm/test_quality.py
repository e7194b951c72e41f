"""Counts and distances against plain Python over whole texts."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from panelrank.llm import quality
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def js_distance(a, b):
    p, q = ([x / sum(h) for x in h] for h in (a, b))
    return math.sqrt(max(0.0, sum(x * math.log2(2 * x / (x + y)) / 2 for s, t in ((p, q), (q, p)) for x, y in zip(s, t, strict=True) if x)))


def test_counts(spark):
    texts = odd_texts() + ["a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n \n \nx ", "a\n\na\x0bb\na\x0bb|<>"]
    texts += [prose(i, i, 2 + i % 5) for i in range(1, 60, 3)] + [prose(1, 8) + "\n" + prose(2, 3) + "\n" + prose(1, 8)]
    rows = quality.judged(documents(spark, texts).withColumn("natural", F.lit("clash"))).collect()
    got = {r.document.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert [got[i] for i in range(len(texts))] == [counts(t) for t in texts]


def test_distance(spark):
    cases = [([1, 2, 3], [1, 2, 3]), ([1, 0], [0, 5]), ([3, 1, 0, 9], [4, 4, 4, 1]), ([0, 0], [1, 1])]
    rows = spark.createDataFrame(cases, "a array<bigint>, b array<bigint>").select(quality.distance(F.col("a"), F.col("b")).alias("d")).collect()
    for (a, b), r in zip(cases, rows, strict=True):
        assert (r.d is None or math.isclose(r.d, 0)) if not sum(a) else math.isclose(r.d, js_distance(a, b), abs_tol=1e-7)


def test_common_words(spark):
    text = "The the THE of of and thereof, the. of"
    words = quality.words_of(F.lit(text))
    got = spark.range(1).select(quality.common_counts(words, F.array(F.lit("the"), F.lit("of"), F.lit("zz")))).first()[0]
    assert got == [3, 3, 0, 3]


def test_strange_texts_stand_out(spark):
    plain = [" ".join(["The", *(w + "x" for w in prose(i, 150, 500).replace("w", "ab").split()), "end."]).replace("x ab1", " the ab1") for i in range(80)]
    strange = ["### $$$ %%% " * 60, prose(3, 150).upper().replace("W", "ZQ%") + "%" * 300]
    rows = quality.judged(documents(spark, plain + strange)).collect()
    assert {r.document.doc_id for r in rows if not r.natural} == {80, 81}


def test_empty_table(spark):
    assert quality.judged(documents(spark, ["x"]).limit(0)).count() == 0

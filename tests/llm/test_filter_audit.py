"""Counts of every filter order against filtering small tables in that order."""

from __future__ import annotations

from itertools import permutations

import pytest

from panelrank.llm import filter_audit, queries
from tests.llm.rows import documents, odd_texts, prose

LABELS = "doc_id bigint, quality int, toxic int"


def failures(rows):
    """Per row the letters of the filters that it fails."""
    first = {}
    for i, _, text in rows:
        key = float("inf") if i is None else i
        first[text or ""] = min(first.get(text or "", key), key)
    out = []
    for i, _, text in rows:
        text = text or ""
        words = text.encode().split()
        out.append(
            {
                letter
                for letter, fails in {
                    "A": len(words) < 50,
                    "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                    "D": any(c in "#$%&*|" for c in text),
                    "E": first[text] < (float("inf") if i is None else i),
                }.items()
                if fails
            }
        )
    return out


def expected(rows, labels):
    failed, out = failures(rows), {}
    parts = [s or "" for _, s, _ in rows]
    for part in set(parts):
        own = [(rows[k][0], failed[k]) for k in range(len(rows)) if parts[k] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                removed_by[letter] += len(gone)
                marks = [labels.get(i, (0, 0)) for i, _ in gone]
                out[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(letter in f for _, f in own) - len(gone),
                    sum(f == {letter} for _, f in own),
                    sum(q == 1 for q, _ in marks),
                    sum(t == 1 for _, t in marks),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("bitmaps", [1 << 14, 1])
def test_matches_filtering(spark, monkeypatch, tmp_path, bitmaps):
    monkeypatch.setattr(filter_audit, "MOST_BITMAPS", bitmaps)
    texts = odd_texts() + [prose(i, 45 + i % 20, 30 + 20 * i) + " X" * (i % 7) + " #" * (i % 3 == 0) for i in range(40)]
    texts += [texts[10], texts[12], texts[12], "", None, "Word " * 60, "a" * 2_000_000, "Ä" * 10 + "A"]
    ids = [(7 * i) % 101 for i in range(len(texts))]
    ids[3], ids[-3], ids[-4] = None, None, ids[-5]
    sources = [[None, "", "a", "b"][i % 4] for i in range(len(texts))]
    docs = documents(spark, texts, ids, sources)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 101, 3)] + [(None, 1, 1), (6, None, None), (3, 0, 1)]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    got = queries.filter_interactions(spark, str(tmp_path)).collect()
    known = {i: (max(q or 0 for j, q, _ in labels if j == i), max(t or 0 for j, _, t in labels if j == i)) for i, _, _ in labels if i is not None}
    want = expected(list(zip(ids, sources, texts, strict=True)), known)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want
    assert len(got) == len(want)


def test_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["x", "x"]).selectExpr("*", "1 as digest", "'y' as part", "2 as mask", "3 as id")
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit(filter_audit.mask_counts(docs, labels)).count() == 600
    assert filter_audit.audit(filter_audit.mask_counts(docs.limit(0), labels)).count() == 0

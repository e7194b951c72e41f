"""Fingerprints and near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import components, simhash
from tests.llm.rows import documents, odd_texts, prose


def fingerprint(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(links):
    """Smallest member by repeated relabelling."""
    root = {}
    for a, b in links:
        root.setdefault(a, a), root.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_match_all_pairs(spark):
    base = prose(5, 900, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 900, 60)]
    texts = [*odd_texts(), *near, prose(6, 700), prose(6, 700).upper(), *[prose(s, 1 + s % 7, 5) for s in range(60)]]
    prints = [fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i + 1) if (prints[i] ^ prints[j]).bit_count() <= 2]
    roots = grouped(links)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == [roots[i] for i in range(len(texts))]
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_pairs_lose_no_link(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints) for _ in range(6)}
    prints |= {p ^ (1 << rng.randrange(64)) for p in list(prints)}
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits}
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    got = {tuple(sorted((r.a % (1 << 64), r.b % (1 << 64)))) for r in simhash.near_pairs(rows, max_bits).collect()}
    assert got == want


@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=600), max_size=4))
@settings(max_examples=40, deadline=None)
def test_majority_bits(runs):
    hashes = np.array([h for run in runs for h in run], np.uint64)
    got = simhash.majority_bits(hashes, np.array([len(r) for r in runs], np.int64))
    assert got.tolist() == [sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in r) > len(r)) for r in runs]


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)] + [(100, 101), (101, 7), (55, 56)]])
def test_components(spark, links):
    frame = spark.createDataFrame(links or [(0, 0)], "a bigint, b bigint")
    got = {r.node: r.root for r in components.components(frame).collect()}
    assert got == {n: r for n, r in grouped([x for x in links if x[0] != x[1]]).items() if n != r}


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = (prose(seed, 300, 400) for seed in range(20, 25))
    rows = [(1, a), (2, a), (2, b), (3, b), (None, c), (None, c), (None, d), (9, d), (4, e), (4, e), (None, None), (None, "")]
    kept = simhash.without_near_duplicates(documents(spark, [t for _, t in rows], ids=[i for i, _ in rows]))
    assert kept.columns == documents(spark, []).columns
    got = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (None, c), (9, d), (4, e), (None, "")], key=str)


def test_columns_of_any_name_stay(spark):
    docs = documents(spark, ["a b c d", "a b c d"]).selectExpr("*", "1 as _row", "2 as row", "3 as document", "4 as key", "'x' as fingerprint")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(0, "a b c d", "en", "web", 7, 1, 2, 3, 4, "x")]


def test_empty_and_repeated_rows(spark):
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    rows = simhash.near_duplicates(documents(spark, ["a b", "a b", "zz", None], ids=[4, 4, None, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, -1), (4, 4), (4, 4)]

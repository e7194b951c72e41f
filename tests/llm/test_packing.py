"""Packed sequences: every token once, no padding, and the mixture in every stretch of sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelrank.llm import packing, queries
from tests.llm.rows import documents, odd_texts, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def checked(pieces, texts_by_id, window):
    """The tokens of each sequence's pieces, after checking that all fit together."""
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts_by_id.keys()
    for i, own in by_doc.items():
        want = [*tokenizer.encode(texts_by_id[i] or "", add_special_tokens=False).ids, 0]
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert np.concatenate([np.frombuffer(p.tokens, "<u4") for p in own]).tolist() == want
        assert {p.doc_tokens for p in own} == {len(want)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= window and size & (size - 1) == 0
    return by_sequence


@pytest.mark.parametrize("part", [1 << 21, 3000])
def test_every_token_once_and_evenly_mixed(spark, monkeypatch, part):
    monkeypatch.setattr(packing, "PART_TOKENS", part)
    monkeypatch.setattr(packing, "QUANTUM", 16)
    texts = odd_texts() + [prose(i, 20 + i % 90, 3000) for i in range(500)] + ["x" * 400_000]
    sources = [["a", "a", "b", None][i % 4] for i in range(len(texts))]
    sources[-1] = "long"
    docs = documents(spark, texts, sources=sources).selectExpr("*", "1 as tokens", "'x' as id", "2 as part", "3 as start")
    sequences = checked(packing.packed(docs, TOKENIZER, window=256).collect(), dict(enumerate(texts)), 256)
    source_of = dict(enumerate(sources))
    total = defaultdict(int)
    for own in sequences.values():
        for p in own:
            total[source_of[p.doc_id]] += p.length
    share = {s: n / sum(total.values()) for s, n in total.items()}
    if part == 1 << 21:
        # One part: the shares hold up to every sequence, within a few quanta.
        seen = defaultdict(int)
        for k in range(len(sequences)):
            for p in sequences[k]:
                seen[source_of[p.doc_id]] += p.length
            done = sum(seen.values())
            assert all(abs(seen[s] - share[s] * done) <= 3 * 16 + 256 for s in share)


def test_deficits_are_carried(spark):
    # A queue that earlier parts have kept waiting is served first.
    queue, _, size = packing.rounds(np.array([2560, 2560]), np.array([0.5, 0.5]), np.array([-1280.0, 1280.0]), 1024)
    assert queue[:5].tolist() == [1] * 5 and size.sum() == 5120


def test_given_weights(spark):
    texts = [prose(i, 60, 3000) for i in range(200)]
    docs = documents(spark, texts, sources=["a" if i % 2 else "b" for i in range(200)])
    sequences = checked(packing.packed(docs, TOKENIZER, {"a": 3, "b": 1}).collect(), dict(enumerate(texts)), 1024)
    first = [p.length * (p.doc_id % 2) for k in range(8) for p in sequences[k]]
    assert abs(sum(first) / (8 * 1024) - 0.75) < 0.07


def test_registered_columns_and_repeated_rows(spark, tmp_path):
    texts = {1: "one two", 5: None, 7: prose(7, 3000)}
    documents(spark, texts.values(), texts.keys()).write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.packed_sequences(spark, str(tmp_path)).collect():
        ids = [*Tokenizer.from_file(TOKENIZER).encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4"))
    rows = packing.packed(documents(spark, ["a b"] * 4, [3, 3, None, None]), TOKENIZER).collect()
    assert sum(r.length for r in rows) == 12
    assert packing.packed(documents(spark, ["x"]).limit(0), TOKENIZER).count() == 0

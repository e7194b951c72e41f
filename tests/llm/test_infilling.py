"""Rearranged texts against cutting them with a regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from panelrank.llm import infilling, queries
from panelrank.llm.words import text_bytes
from tests.llm.rows import documents, odd_texts, prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(i, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        form, output, sizes = "plain", text, (None, None)
    else:
        form, sizes = ("spm", "psm")[h[3] % 100 >= 80], (len(prefix), len(middle))
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (i, len(units), form, *sizes, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [256, 3])
def test_matches_plain_cutting(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block)
    texts = odd_texts() * 5 + [prose(i, 5 * i) + " é\n" * (i % 3) for i in range(150)]
    texts += ["a <P> b", "<M>", "x <S", "S> y", "P><", "<" * 50 + " >", " ä " * 300, "wide😀" * 400, "word " * 3, "\n\n"] * 4
    ids = [5 * i - 40 for i in range(len(texts))]
    ids[-1] = None
    docs = documents(spark, texts, ids).selectExpr("*", "1 as n", "'x' as form", "2 as id", "3 as cut", "4 as first")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r) for r in queries.infilled_documents(spark, str(tmp_path)).collect()}
    assert got == {i: expected(i, t) for i, t in zip(ids, texts, strict=True)}


def test_very_long_text_repeated_rows_and_empty_table(spark):
    text = "some words\tand é " * 200_000
    rows = infilling.rearranged(documents(spark, [text, text, "a", "a"], [1, 8, 9, 9]))
    back = rows.select("doc_id", infilling.restored(rows.output, rows.form).alias("text")).collect()
    assert sorted((r.doc_id, r.text) for r in back) == [(1, text), (8, text), (9, "a"), (9, "a")]
    assert infilling.rearranged(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 8, 21])
def test_tree_finds_every_block(n):
    counts = np.random.default_rng(n).integers(0, 4, (n, 2))
    tree, sums = infilling.BlockTree(counts), np.cumsum(counts, axis=0)
    for target in range(1, int(counts[:, 0].sum()) + 1):
        block = int(np.searchsorted(sums[:, 0], target))
        at, before = tree.before(np.array([target]))
        assert at[0] == block and before[0].tolist() == (sums[block - 1] if block else np.zeros(2, int)).tolist()


def test_every_cut_of_a_text():
    import pyarrow as pa

    texts = ["", "a b  é\n", " x", "\n", "wörd"] * 3
    data, offsets = text_bytes(pa.array(texts))
    ends = infilling.unit_ends(data, offsets)
    for k in range(5):
        units = [UNIT.findall(t)[:k] for t in texts]
        size, chars = infilling.located(data, offsets, ends, np.array([len(u) for u in units]))
        assert size.tolist() == [len("".join(u).encode()) for u in units] and chars.tolist() == [len("".join(u)) for u in units]

"""Exact round trips of the coder and of whole token stores."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelrank.llm import rans, token_files
from tests.llm.rows import documents, odd_texts, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.integers(1, 3 * rans.SEGMENT), st.integers(1, 60_000), st.integers(0, 9))
@settings(max_examples=25, deadline=None)
def test_coder_round_trip(n, vocabulary, seed):
    rng = np.random.default_rng(seed)
    tokens = np.minimum(rng.geometric(20 / (vocabulary + 20), n), vocabulary).astype(np.uint32)
    table = rans.FrequencyTable(*np.unique(tokens, return_counts=True))
    assert table.frequency.sum() == 1 << table.bits and table.frequency.min() >= 1
    states, counts, words = rans.encode(tokens, table)
    assert np.array_equal(rans.decode(n, states, counts, words, table), tokens)
    # Every segment decodes by itself from its checkpoint.
    last = len(counts) - 1
    alone = rans.decode(n - last * rans.SEGMENT, states[last:], counts[last:], words[counts[:last].sum() :], table)
    assert np.array_equal(alone, tokens[last * rans.SEGMENT :])


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_store_round_trip(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    texts = odd_texts() + [prose(i, i) for i in range(30)] + ["x<|endoftext|>y", "it's WE'LL, a b é ς Σ ΑΣ", "long" * 9000]
    docs = documents(spark, texts, ids=[3 * i % 41 - 5 for i in range(len(texts))]).withColumn("id", F.lit("clash")).withColumn("start", F.lit(1))
    token_files.write_tokens(docs, TOKENIZER, str(tmp_path / "store"))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want, start = [], 0
    for i, text in sorted((3 * i % 41 - 5, t) for i, t in enumerate(texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    got = token_files.read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_damage_is_noticed(spark, tmp_path):
    token_files.write_tokens(documents(spark, [prose(1, 500)]), TOKENIZER, str(tmp_path / "store"))
    blocks = spark.read.parquet(str(tmp_path / "store" / "blocks"))
    blocks.withColumn("crc32", F.col("crc32") + 1).write.parquet(str(tmp_path / "bad" / "blocks"))
    spark.read.parquet(str(tmp_path / "store" / "frequencies")).write.parquet(str(tmp_path / "bad" / "frequencies"))
    with pytest.raises(Exception, match="damaged"):
        token_files.read_tokens(spark, str(tmp_path / "bad")).count()


def test_empty_table_and_repeated_rows(spark, tmp_path):
    token_files.write_tokens(documents(spark, ["x"]).limit(0), TOKENIZER, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
    token_files.write_tokens(documents(spark, ["a", "a", None], ids=[7, 7, None]), TOKENIZER, str(tmp_path / "odd"))
    got = token_files.read_tokens(spark, str(tmp_path / "odd"), ids=False).orderBy("start").collect()
    assert [(r.id, r.start, r.n_tokens) for r in got] == [(None, 0, 1), (7, 1, 2), (7, 3, 2)]

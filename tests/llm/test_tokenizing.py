"""Token ids by units against encoding whole texts."""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelrank.llm import tokenizing
from panelrank.llm.tokenizing import ByteTokens, WordTokens, token_ids
from tests.llm.rows import odd_texts, prose

KINDS = [(WordTokens, "word_bpe_49k.json"), (ByteTokens, "byte_bpe_50k.json")]
# Made-up texts in which words, white space and marks meet in unusual ways.
TEXTS = [
    "a~b ~ ~~ x",
    "it's WE'LL, can't'll don''t 's ' s",
    "x<|endoftext|>y <|endoftext|>. z",
    "  lead  two\n\nthree \t tab\tone\r\nx \n y  ",
    "J\u030c k\u00a0l \u2003 m \x1cy \x85z",
    "a\n\u00a0b \n\u3000 c\u00a0  d\t\u2003\u2028e\u1680\nf\u0085\n\n\u202fg\n\u205f",
    "12 345a b6,7.,' a.\nB é ς Σ ΑΣ İstanbul ß ẞ éa É 😀 a😀b",
]


tokenizer = lru_cache(Tokenizer.from_file)


def same(kind, file, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    ids, sizes = token_ids(kind, path).encode(pa.array(texts, pa.string()), 1)
    want = [[*e.ids, 1] for e in tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    return ids.tolist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]


@pytest.mark.parametrize("kind,file", KINDS)
def test_odd_texts(kind, file):
    assert same(kind, file, [t or "" for t in odd_texts()] + TEXTS + [prose(i, 700) for i in range(3)] + ["", "long" * 9000])
    assert same(kind, file, [])


@pytest.mark.parametrize("kind,file", KINDS)
@given(st.lists(st.text(st.sampled_from("aBé's .,\n\t1#ßΣ\u00a0\u0301"), max_size=30), max_size=6))
@settings(max_examples=150, deadline=None)
def test_any_texts(kind, file, texts):
    assert same(kind, file, texts)


@pytest.mark.parametrize("kind,file", KINDS)
def test_forgetting_changes_nothing(monkeypatch, kind, file):
    monkeypatch.setattr(tokenizing, "KNOWN_BYTES", 2000)
    for i in range(6):
        assert same(kind, file, [prose(i, 300, 4000), "again and again"])

"""Token ids of whole Arrow columns of texts, encoding a word once for all texts that hold it.

Words make up most of a text and come again and again, so texts are cut into units that a
tokenizer never joins, the distinct units of a column are looked up among those met before, and
only new ones are encoded.  The memory of known units is bounded in bytes; when it is full,
those that came only once go.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from panelrank.llm.words import NOT_WHITE, text_bytes

KNOWN_BYTES = 8 << 20
# What a tokenizer returns for a text takes far more memory than its ids, so words are passed in portions.
WORDS_AT_ONCE = 2000
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Punctuation that ends a run of letters; an apostrophe can belong to a contraction.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

# White space beyond ASCII, as its bytes in UTF-8 read as one number.
WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def white_space(data: np.ndarray) -> np.ndarray:
    """A flag for each byte of UTF-8 text, set in white space of any script."""
    white = ~NOT_WHITE[data]
    for lead, size in ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3)):
        at = np.flatnonzero(data == lead)
        char = np.zeros(len(at), np.int64)
        for i in range(size):
            char = char << 8 | data[at + i]
        at = at[np.isin(char, WIDE_BLANKS)]
        for i in range(size):
            white[at + i] = True
    return white


def gathered(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some spans in a row, and the end of each span in them, after a leading zero."""
    sizes = ends - begins
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(begins - total[:-1], sizes)
    at += np.arange(total[-1])
    return values[at], total


class TokenIds:
    """Encodes texts with a tokenizers file; subclasses say how its texts fall into units.

    A run of letters is one piece of text to these tokenizers, whatever punctuation follows it,
    so letters and punctuation of a unit are known separately.
    """

    start = ""
    lower = False

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        # Runs of letters need no normalising or splitting; each ends with a line break, which has an id of its own.
        self._letters = Tokenizer.from_file(path)
        self._letters.normalizer = None
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        (self._break,) = self._letters.encode("\n", add_special_tokens=False).ids
        self._pattern = f"^{self.start}{LETTERS}$"
        self._words = pa.array([], pa.string())
        self._again = np.zeros(0, bool)
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The units of all texts in a row, and their number per text."""
        raise NotImplementedError

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words in a row, and the number per word."""
        letters = pc.match_substring_regex(words, self._pattern).to_numpy(zero_copy_only=False)
        sizes, parts = np.zeros(len(words), np.int64), []
        for which, encode in ((letters, self._letter_ids), (~letters, self._other_ids)):
            some = words.filter(pa.array(which))
            done = [encode(some[i : i + WORDS_AT_ONCE].to_pylist()) for i in range(0, len(some), WORDS_AT_ONCE)]
            sizes[which] = np.concatenate([np.zeros(0, np.int64), *(d[1] for d in done)])
            parts.append(np.concatenate([np.zeros(0, np.uint32), *(d[0] for d in done)]))
        ids, which = np.zeros(sizes.sum(), np.uint32), np.repeat(letters, sizes)
        ids[which], ids[~which] = parts
        return ids, sizes

    def _letter_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._letters.encode("\n".join([*words, ""]), add_special_tokens=False).ids, np.uint32)
        breaks = ids == self._break
        return ids[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate(ids), np.array([len(i) for i in ids])

    def _places(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the known ones, after learning those that are new."""
        found = pc.index_in(words, value_set=self._words)
        self._again[found.drop_null().to_numpy()] = True
        unknown = words.filter(pc.is_null(found))
        places = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if len(unknown):
            new = pc.unique(unknown)
            places[places < 0] = len(self._words) + pc.index_in(unknown, value_set=new).to_numpy()
            ids, sizes = self._encoded(new)
            self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
            self._again = np.concatenate([self._again, np.zeros(len(new), bool)])
            self._words = pa.concat_arrays([self._words, new])
        return places

    def _trim(self) -> None:
        """Forget words that came only once, or all if that isn't enough."""
        for keep in (self._again, np.zeros(len(self._again), bool)):
            if self._words.nbytes + self._ids.nbytes <= KNOWN_BYTES:
                return
            self._ids, self._ends = gathered(self._ids, self._ends[:-1][keep], self._ends[1:][keep])
            self._words = self._words.filter(pa.array(keep))
            self._again = np.zeros(len(self._words), bool)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, ``end_id`` after each text, and the number per text."""
        self._trim()
        units, counts = self.units(texts)
        coded = units.dictionary_encode()
        whole = coded.dictionary
        letters = pc.ascii_rtrim(whole, characters=MARKS)
        splits = pc.match_substring_regex(letters, self._pattern)
        marks = pc.if_else(splits, pc.replace_substring_regex(whole, self.start + LETTERS, ""), "")
        letters = pc.if_else(splits, pc.utf8_lower(letters) if self.lower else letters, whole)
        places = self._places(pa.concat_arrays([letters, marks])).reshape(2, -1).T.ravel()
        ids, ends = gathered(self._ids, self._ends[places], self._ends[places + 1])
        at = coded.indices.to_numpy()
        ids, ends = gathered(ids, ends[::2][at], ends[2::2][at])
        last = ends[np.cumsum(counts)]
        return np.insert(ids, last, end_id), np.diff(last, prepend=0) + 1


class WordTokens(TokenIds):
    """For tokenizers that ignore case and white space, and split letters from digits and punctuation."""

    lower = True

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        return split.flatten(), split.value_lengths().to_numpy()


class ByteTokens(TokenIds):
    """For byte-level tokenizers in which a word takes one blank before it along."""

    start = " ?"

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = text_bytes(texts)
        white = white_space(data)
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        before = np.concatenate([[False], white])[:-1] & ~border[:-1]
        opens = white & ~before
        # A single line break or tab stands alone; a longer run of white space depends on what follows.
        alone = np.concatenate([[False], opens & (data != 0x20)])[:-1] & before & ~white
        starts = np.flatnonzero(opens | alone | border[:-1])
        ends = np.append(starts, len(data)).astype(np.int32)
        units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
        return units, np.diff(np.searchsorted(starts, offsets))


@lru_cache(maxsize=1)
def token_ids(kind: type[TokenIds], path: str) -> TokenIds:
    """The encoder of a tokenizers file, kept by a worker for its next tasks."""
    return kind(path)

"""Find and remove passages of benchmark items in a corpus.

The items' windows of ``n`` consecutive words form a hash set that is broadcast to all
tasks; every window of every document is looked up in it, and each hit is verified word
by word.  Words are compared in lower case with punctuation left out, so reformatted
copies are found.  Items shorter than a window count as one window of their own length.

A broadcast holds at most ``WINDOWS_PER_PASS`` windows.  A larger benchmark is dealt out
over several sets.  Each set but the last is looked up in a job of its own, which stores the few
texts with hits and frees the set; the last pass adds these to what it finds.  So tasks never
hold more than one set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from panelrank.llm.words import ALPHANUMERIC, LOWER, Piece, SpanHash, byte_class, covered, per_text, pieces, text_bytes, word_bounds
from panelrank.sources.storage import fresh_folder

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 500_000

SPANS = T.ArrayType(T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())]))
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", SPANS),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class WindowSet:
    """Windows of benchmark items by length and hash, with the words and the items of each."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.phrases: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            data, offsets = text_bytes(pa.array([text], pa.string()))
            data = LOWER[data]
            starts, ends, _ = word_bounds(data, offsets, ALPHANUMERIC)
            words = [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            size = min(n, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.phrases[size][b" ".join(words[i : i + size])] |= {item} - {None}
        self.hashes = {size: np.unique(_window_hashes(list(found), size)) for size, found in self.phrases.items()}
        self.phrases = {size: dict(found) for size, found in self.phrases.items()}


def _window_hashes(phrases: list[bytes], size: int) -> np.ndarray:
    data, offsets = text_bytes(pa.array(phrases, pa.binary()).cast(pa.string()))
    starts, ends, first = word_bounds(data, offsets, ALPHANUMERIC)
    words = SpanHash(SpanHash(data).of(starts, ends))
    return words.of(first[:-1], first[:-1] + size)


def _hits(piece: Piece, windows: WindowSet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """Word starts, word ends, first words, flags of hit words and item ids of each text of a piece."""
    data = LOWER[piece.data]
    starts, ends, first = word_bounds(data, piece.offsets, ALPHANUMERIC)
    items: list[set[str]] = [set() for _ in range(len(first) - 1)]
    last = np.repeat(first[1:], np.diff(first))
    words = SpanHash(SpanHash(data).of(starts, ends))
    begins, stops = [], []
    for size, known in windows.hashes.items():
        at = np.flatnonzero(np.arange(len(starts)) + size <= last)
        hashes = words.of(at, at + size)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        for i in at[known[place] == hashes].tolist():
            phrase = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i : i + size], ends[i : i + size], strict=True))
            if (owners := windows.phrases[size].get(phrase)) is not None:
                items[int(np.searchsorted(first, i, "right")) - 1] |= owners
                begins.append(i)
                stops.append(i + size)
    hit = covered(np.array(begins, np.int64), np.array(stops, np.int64), len(starts))
    return starts, ends, first, hit, items


def _runs(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (excluded) of each run of hit words; runs end with their text."""
    return word_bounds(hit.astype(np.uint8), first, byte_class([1]))[:2]


def _spans(hit: np.ndarray, first: np.ndarray) -> list[list[dict[str, int]]]:
    """Per text the runs of hit words, counted from its first word."""
    begins, stops = _runs(hit, first)
    cuts = np.searchsorted(begins, first)
    return [
        [{"begin": a - f, "end": b - f} for a, b in zip(begins[i:j].tolist(), stops[i:j].tolist(), strict=True)]
        for f, i, j in zip(first.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=False)
    ]


def _mark(hit: np.ndarray, begin: int, spans: list[dict[str, int]]) -> None:
    """Flag the words of ``spans`` of the text whose first word is ``begin``."""
    for span in spans:
        hit[begin + span["begin"] : begin + span["end"]] = True


def _window_sets(benchmark: DataFrame, item_id: str, text: str, n: int) -> Iterator[tuple[WindowSet, bool]]:
    """The benchmark's windows in sets of bounded size, each with whether it is the last."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    total = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    sets = max(1, -(-total // WINDOWS_PER_PASS))
    for k in range(sets):
        part = items if sets == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == k)
        yield WindowSet([tuple(r) for r in part.collect()], n), k == sets - 1


def _with_text(docs: DataFrame, text: str) -> tuple[DataFrame, list[str]]:
    """The documents as ``document`` with ``text``, and the names of columns that identify the text."""
    whole = F.col(text).cast("string")
    return docs.select(F.struct("*").alias("document"), whole.alias("text"), F.xxhash64(whole).alias("k1"), F.xxhash64(F.lit(1), whole).alias("k2")), ["k1", "k2"]


def _scanned(rows: DataFrame, windows: Broadcast, result: T.StructType) -> DataFrame:
    """Rows whose columns are carried, ``text`` and ``old`` hits: the carried columns and the hits with ``old`` added."""
    carried = len(rows.columns) - 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            _, _, first, hit, items = _hits(piece, windows.value)
            for row, old in enumerate(piece.rows.column(carried + 1).to_pylist()):
                if old:
                    items[row].update(i for some in old["items"] for i in some)
                    for spans in old["spans"]:
                        _mark(hit, first[row], spans)
            columns = [np.diff(first).tolist(), _spans(hit, first), [sorted(i) for i in items]]
            values = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, FOUND, strict=True)]
            yield pa.RecordBatch.from_arrays([*piece.rows.columns[:carried], *values], names=result.names)

    return rows.mapInArrow(scan, result)


def _all_hits(rows: DataFrame, keys: list[str], benchmark: DataFrame, item_id: str, text: str, n: int) -> DataFrame:
    """Adds the fields of ``FOUND`` to rows with ``text`` and its ``keys``, over all sets of windows."""
    spark, earlier = rows.sparkSession, None
    none = F.lit(None).cast(T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in FOUND.fields[1:]]))
    for windows, last in _window_sets(benchmark, item_id, text, n):
        shared = spark.sparkContext.broadcast(windows)
        if last:
            kept = rows.drop("text").schema
            if earlier is None:
                ready = rows.withColumn("old", none)
            else:
                sets = earlier.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.struct(F.collect_list("spans").alias("spans"), F.collect_list("items").alias("items")).alias("old"))
                folder = fresh_folder(spark, "benchmark-hits")
                sets.write.parquet(folder)
                ready = rows.join(spark.read.parquet(folder), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
            return _scanned(ready.select(*kept.names, "text", "old"), shared, T.StructType([*kept, *FOUND]))
        alone = rows.select(*keys, "text", none.alias("old"))
        found = _scanned(alone, shared, T.StructType([*alone.schema[: len(keys)], *FOUND])).where(F.size("spans") > 0)
        folder = fresh_folder(spark, "benchmark-hits")
        # Copies of a text have the same hits.
        found.groupBy(*keys).agg(F.first("spans").alias("spans"), F.first("items").alias("items")).write.parquet(folder)
        shared.destroy()
        hits = spark.read.parquet(folder)
        earlier = hits if earlier is None else earlier.unionByName(hits)
    raise AssertionError("there is always a last set")


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: its id, ``n_words``, ``spans`` of hit words and ``items`` found.

    ``spans`` are runs of word positions ``[begin, end)`` in ascending order, ``items`` the
    sorted ids of the items with a window in the document.  A null or empty text has no
    words.  Repeated documents get a row each; an item without an id hits words but isn't
    listed.  Other columns of the inputs are left out, so their names don't matter.
    """
    rows, keys = _with_text(docs.select(F.col(doc_id), F.col(text).alias("_text")), "_text")
    rows = rows.select(F.col(f"document.{doc_id}").alias("id"), "text", *keys)
    return _all_hits(rows, keys, benchmark, item_id, item_text, n).select(F.col("id").alias(doc_id), *FOUND.names)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, text: str = "text", cut_spans: bool = False) -> DataFrame:
    """The documents, with all their columns, that hold no passage of a benchmark item.

    With ``cut_spans`` every document stays and loses the bytes from the first to the last
    word of each passage instead.  A null text stays null.
    """
    rows, keys = _with_text(docs, text)
    width = len(docs.columns)
    found = _all_hits(rows, keys, benchmark, "item_id", "text", n)
    if not cut_spans:
        return found.where(F.size("spans") == 0).select("document.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            starts, ends, first = word_bounds(LOWER[piece.data], piece.offsets, ALPHANUMERIC)
            hit = np.zeros(len(starts), bool)
            for row, spans in enumerate(piece.rows.column(width).to_pylist()):
                _mark(hit, first[row], spans)
            begins, stops = _runs(hit, first)
            gone = covered(starts[begins], ends[stops - 1], len(piece.data))
            at = piece.rows.schema.get_field_index(text)
            texts = [
                piece.data[a:b][~gone[a:b]].tobytes().decode() if d else old
                for a, b, d, old in zip(piece.offsets[:-1], piece.offsets[1:], per_text(hit, first) > 0, piece.rows.column(at).to_pylist(), strict=True)
            ]
            changed = piece.rows.set_column(at, piece.rows.schema.field(at), pa.array(texts, piece.rows.schema.field(at).type))
            yield changed.select(list(range(width)))

    return found.select("document.*", F.col("spans").alias("_spans")).mapInArrow(cut, docs.schema)

"""Remove passages that occurred earlier in a corpus, however the documents around them differ.

A window is a fixed number of consecutive units, words or bytes.  Every unit under a window
that also starts at an earlier place is removed; an earlier place is one in a document with a
smaller id or, for bytes, further up in the same document.

Comparing every document with an index of every other grows with the square of a corpus.
Instead, equal windows are brought together by their content.  Each window is represented by
the smallest hash of the short unit runs (grams) inside it, its anchor, which equal windows
share.  Neighbouring windows mostly share their anchor too and form one segment.

1. Anchors that occur once can't belong to repeated windows; only segments around repeated
   anchors go on.
2. Equal segments collapse into one, so a passage with a million copies is compared once.
   All but the earliest copy are repeats as a whole.
3. Shards of distinct segments, complete for their anchors, are searched by an index:
   words by backward search in a compressed FM-index, bytes by a difference-cover suffix array.
4. A very common passage in many surroundings gives its anchor more segments than one task should
   search.  These are cut anew by the anchors of longer grams, which fewer windows share, until no
   anchor is crowded.  A gram as long as a window leaves one distinct segment per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.llm.suffixes import repeated_by_index, repeated_by_sorting
from panelrank.llm.words import NOT_WHITE, Piece, SpanHash, covered, per_text, pieces, text_bytes, word_bounds
from panelrank.sources.storage import fresh_folder

# Units of distinct segments that a task indexes at once.  Segments of one anchor stay together.
SHARD_UNITS = 1 << 18
# Text whose windows are hashed at once, so that the arrays stay in a processor's cache.
PIECE_BYTES = 1 << 19
LAST = (1 << 63) - 1
# Places that a hash is told apart by, whatever the length of a text; the other bits are compared.
PLACES = 1 << 22
# Distinct segments of one anchor that may be searched together; more of them are cut by longer grams.
CROWD = 1_000
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Unit:
    """What windows are made of: how many units a window and a gram have, and how a shard is searched."""

    words: bool
    window: int
    gram: int
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Values of all units, their first and last bytes, and the first unit of each text."""
        if not self.words:
            at = np.arange(len(data))
            return data.astype(np.int64) + 1, at, at + 1, offsets
        starts, ends, first = word_bounds(data, offsets, NOT_WHITE)
        return SpanHash(data).of(starts, ends), starts, ends, first

    def longer(self) -> Unit:
        """The same unit with grams that leave half as much of a window free."""
        return replace(self, gram=self.window - (self.window - self.gram) // 2)


WORDS = Unit(True, 13, 4, repeated_by_index)
BYTES = Unit(False, 100, 20, repeated_by_sorting)


def segments(values: np.ndarray, first: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows, numbers of windows and anchor hashes of all segments."""
    count = len(values) - unit.window + 1
    # Each text's windows; texts without any are left out.
    low, high = first[:-1], first[1:] - unit.window + 1
    low, high = low[high > low], high[high > low]
    if not len(low):
        return (np.zeros(0, np.int64),) * 3
    hashes = SpanHash(values).runs(unit.gram)
    # The low bits hold the place, as far as it can vary within a window, so the smallest value also tells where it is.
    mask = np.uint64(PLACES - 1)
    least, width, span = (hashes & ~mask) | (np.arange(len(hashes), dtype=np.uint64) & mask), 1, unit.window - unit.gram + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:count], least[span - width : span - width + count])
    new = np.concatenate([[True], least[1:] != least[:-1]])
    new[low] = True
    begin = np.flatnonzero(new)
    text = np.searchsorted(low, begin, "right") - 1
    inside = (text >= 0) & (begin < high[text])
    end = np.minimum(np.append(begin[1:], count), high[text])[inside]
    begin = begin[inside]
    place = begin + (((least[begin] & mask).astype(np.int64) - begin) & (PLACES - 1))
    return begin, end - begin, hashes[place].view(np.int64)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written and read back.

    The files shuffled for it are freed once it is written.  Otherwise they stay until the driver
    collects garbage, and those of all steps add up on the disks.
    """
    spark = frame.sparkSession
    folder, before = fresh_folder(spark, name), spark.conf.get(FREE_SHUFFLES_CONF, None)
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        frame.write.option("compression", "zstd").parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_CONF)
        else:
            spark.conf.set(FREE_SHUFFLES_CONF, before)
    return spark.read.parquet(folder)


def _anchors(rows: DataFrame, unit: Unit) -> DataFrame:
    """Per segment: the key of its row, its first window in the text and its anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            values, _, _, first = unit.bounds(piece.data, piece.offsets)
            begin, _, anchor = segments(values, first, unit)
            row = np.searchsorted(first, begin, "right") - 1
            keys = piece.rows.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array((begin - first[row]).astype(np.int32)), pa.array(anchor)], names=["key", "begin", "anchor"])

    return rows.select("key", "text").mapInArrow(find, "key bigint, begin int, anchor bigint")


SEGMENT = "key bigint, doc bigint, begin int, n int, anchor bigint, segment binary"


def _cut(piece: Piece, starts: np.ndarray, ends: np.ndarray, begin: np.ndarray, n: np.ndarray, unit: Unit) -> pa.Array:
    """The bytes under the given windows; words are joined by one blank."""
    stop = begin + n - 1 + unit.window
    if unit.words:
        data, starts, ends = piece.data.tobytes(), starts.tolist(), ends.tolist()
        texts = [b" ".join([data[a:b] for a, b in zip(starts[i:j], ends[i:j], strict=True)]) for i, j in zip(begin.tolist(), stop.tolist(), strict=True)]
    else:
        texts = [piece.data[i:j].tobytes() for i, j in zip(begin, stop, strict=True)]
    return pa.array(texts, pa.binary())


def _occurrences(rows: DataFrame, unit: Unit) -> DataFrame:
    """The segments of rows whose ``begins`` list them, with their bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            values, starts, ends, first = unit.bounds(piece.data, piece.offsets)
            begin, n, anchor = segments(values, first, unit)
            lists = piece.rows.column(3)
            wanted = np.repeat(first[:-1], lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()
            chosen = np.isin(begin, wanted)
            begin, n, anchor = begin[chosen], n[chosen], anchor[chosen]
            row = np.searchsorted(first, begin, "right") - 1
            key, doc = (piece.rows.column(c).to_numpy()[row] for c in (0, 1))
            columns = [key, doc, (begin - first[row]).astype(np.int32), n.astype(np.int32), anchor]
            texts = _cut(piece, starts, ends, begin, n, unit)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), texts], names=["key", "doc", "begin", "n", "anchor", "segment"])

    return rows.select("key", "doc", "text", "begins").mapInArrow(cut, SEGMENT)


def _recut(found: DataFrame, unit: Unit) -> DataFrame:
    """Segments cut into those of the anchors that ``unit`` gives their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "segment", PIECE_BYTES):
            values, starts, ends, first = unit.bounds(piece.data, piece.offsets)
            begin, n, anchor = segments(values, first, unit)
            row = np.searchsorted(first, begin, "right") - 1
            key, doc, outer = (piece.rows.column(c).to_numpy()[row] for c in range(3))
            columns = [key, doc, (outer + begin - first[row]).astype(np.int32), n.astype(np.int32), anchor]
            texts = _cut(piece, starts, ends, begin, n, unit)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), texts], names=["key", "doc", "begin", "n", "anchor", "segment"])

    return found.select("key", "doc", "begin", "segment").mapInArrow(cut, SEGMENT)


def _uncrowded(found: DataFrame, unit: Unit) -> DataFrame:
    """The windows of all segments, in segments of which no anchor has more than ``CROWD`` distinct ones."""
    settled = []
    while True:
        found = _stored(found.withColumn("digest", F.unhex(F.md5("segment"))), "segments")
        if unit.gram == unit.window:
            break
        often = found.groupBy(F.col("anchor").alias("crowd")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("crowd")
        in_crowd = F.col("anchor") == F.col("crowd")
        kinds = found.join(_stored(often, "frequent-anchors"), in_crowd, "left_semi").select("anchor", "digest").distinct()
        crowds = _stored(kinds.groupBy(F.col("anchor").alias("crowd")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("crowd"), "crowded-anchors")
        if crowds.isEmpty():
            break
        settled.append(found.join(crowds, in_crowd, "left_anti"))
        unit = unit.longer()
        found = _recut(found.join(crowds, in_crowd, "left_semi"), unit)
    return reduce(DataFrame.unionByName, settled, found)


def _searched(distinct: DataFrame, unit: Unit) -> DataFrame:
    """Per distinct segment: ``gone``, a flag for each of its windows that starts at an earlier place too."""

    def judged(shard: pa.Table, flags: pa.Array) -> pa.RecordBatch:
        columns = [shard.column(c).combine_chunks() for c in ("digest", "doc", "begin")]
        return pa.RecordBatch.from_arrays([*columns, flags], names=["digest", "doc", "begin", "gone"])

    def search(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        # Equal windows have equal anchors at equal distances, so a segment holds no window twice,
        # and one that is alone with its anchor repeats nothing.
        _, group, members = np.unique(shard.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
        alone = members[group] == 1
        yield judged(shard.filter(pa.array(alone)), pa.array([b""] * int(alone.sum()), pa.binary()))
        if not alone.all():
            yield indexed(shard.filter(pa.array(~alone)))

    def indexed(shard: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(shard.column("segment").combine_chunks())
        values, _, _, first = unit.bounds(data, offsets)
        if unit.words:
            words = pc.ascii_split_whitespace(shard.column("segment").combine_chunks().cast(pa.string())).flatten()
            values = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        row = np.repeat(np.arange(len(shard)), np.diff(first))
        # One zero after each segment.
        place = np.arange(len(values)) + row
        spaced = np.zeros(len(values) + len(shard), np.int64)
        spaced[place] = values
        # Places in the order of the corpus: document, then start for bytes.
        order = np.unique(shard.column("doc").to_numpy(), return_inverse=True)[1].astype(np.int64)[row] << 32
        if not unit.words:
            order += shard.column("begin").to_numpy()[row] + np.arange(len(values)) - first[row]
        orders = np.zeros(len(spaced), np.int64)
        orders[place] = order
        window = np.arange(len(values)) + unit.window <= first[row + 1]
        gone = unit.search(spaced, place[window], orders, unit.window)
        cuts = np.concatenate([[0], np.cumsum(per_text(window, first))])
        flags = gone.astype(np.uint8)
        lists = [flags[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return judged(shard, pa.array(lists, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        scale = 6 if unit.words else 1
        for batch in batches:
            anchors = batch.column(batch.schema.get_field_index("anchor")).to_numpy()
            lengths = pc.binary_length(batch.column(batch.schema.get_field_index("segment"))).to_numpy() // scale
            if not len(anchors):
                continue
            # Shards end only where a new anchor starts.
            starts = np.flatnonzero(np.concatenate([[anchors[0] != last], anchors[1:] != anchors[:-1]]))
            sums, begin, last = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), 0, anchors[-1]
            while True:
                cut = max(np.searchsorted(sums[starts], sums[begin] + SHARD_UNITS - size), np.searchsorted(starts, begin))
                end = int(starts[cut]) if cut < len(starts) else len(batch)
                held.append(batch.slice(begin, end - begin))
                size += int(sums[end] - sums[begin])
                if cut == len(starts):
                    break
                yield from search(pa.Table.from_batches(held))
                held, size, begin = [], 0, end
        if held:
            yield from search(pa.Table.from_batches(held))

    shards = distinct.repartition("anchor").sortWithinPartitions("anchor")
    return shards.select("anchor", "digest", "doc", "begin", "segment").mapInArrow(run, "digest binary, doc bigint, begin int, gone binary")


def without_repeats(docs: DataFrame, unit: Unit, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``n_units``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``.

    ``kept`` is what remains, as bytes: words joined by one blank, or the remaining bytes.  A null
    text is empty.  Documents without an id come after all others; rows with equal ids are
    judged as one document, and copies of a row get the same result.
    """
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST))
    rows = docs.select(F.xxhash64(doc, text).alias("key"), doc.alias("doc"), text.alias("text"), F.col(doc_id).alias("id"))

    anchors = _stored(_anchors(rows, unit), "anchors")
    # Stored, because adaptive execution splits a hot anchor only in a join without an aggregate below it.
    repeated = _stored(anchors.groupBy(F.col("anchor").alias("again")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("again"), "repeated-anchors")
    begins = anchors.join(repeated, F.col("anchor") == F.col("again")).groupBy(F.col("key").alias("of")).agg(F.collect_set("begin").alias("begins"))
    found = _uncrowded(_occurrences(rows.join(begins, F.col("key") == F.col("of")), unit), unit)

    earliest: Column = F.min(F.struct("doc", "begin"))
    distinct = found.groupBy("anchor", "digest").agg(earliest.alias("first"), F.first("segment").alias("segment"))
    judged = _searched(distinct.select("anchor", "digest", "first.*", "segment"), unit)
    judged = _stored(judged, "judged-segments").select(F.col("digest").alias("same"), F.struct("doc", "begin").alias("first"), "gone")
    is_first = (F.col("doc") == F.col("first.doc")) & (F.lit(unit.words) | (F.col("begin") == F.col("first.begin")))
    marks = found.join(judged, F.col("digest") == F.col("same")).select("key", "begin", "n", F.when(is_first, F.col("gone")).alias("gone"))
    marks = marks.where(F.col("gone").isNull() | F.contains("gone", F.lit(b"\x01"))).distinct()
    marks = marks.groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("begin", "n", "gone")).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            _, starts, ends, first = unit.bounds(piece.data, piece.offsets)
            lists = piece.rows.column(2)
            flat = lists.flatten()
            begin, n = (flat.field(i).to_numpy() for i in (0, 1))
            begin = begin + np.repeat(first[:-1], pc.fill_null(lists.value_lengths(), 0).to_numpy())
            whole = np.asarray(flat.field(2).is_null())
            windows = [b + np.flatnonzero(np.frombuffer(g, np.uint8)) for b, g in zip(begin[~whole], flat.field(2).drop_null().to_pylist(), strict=True)]
            some = np.concatenate(windows) if windows else np.zeros(0, np.int64)
            left, right = np.concatenate([begin[whole], some]), np.concatenate([begin[whole] + n[whole] - 1, some]) + unit.window
            gone = covered(left.astype(np.int64), right.astype(np.int64), len(starts))
            opens = gone & ~np.concatenate([[False], gone])[:-1]
            inner = first[:-1][first[:-1] < len(gone)]
            opens[inner] = gone[inner]
            kept = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                stay = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([piece.data[x:y].tobytes() for x, y in zip(starts[stay], ends[stay], strict=True)]) if unit.words else piece.data[stay].tobytes())
            columns = [np.diff(first), per_text(gone, first), per_text(opens, first)]
            yield pa.RecordBatch.from_arrays([piece.rows.column(0), *(pa.array(c.astype(np.int64)) for c in columns), pa.array(kept, pa.binary())], names=["id", "n_units", "n_removed", "n_spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.join(marks, F.col("key") == F.col("of"), "left").select("id", "text", "marks")
    return out.mapInArrow(remove, f"id {kind}, n_units bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", doc_id)

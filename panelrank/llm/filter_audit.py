"""Measure how the filters of a corpus work together, whatever order they run in.

A document fails some of five filters, which gives it a mask of five bits.  Counts per part of the
corpus and mask say everything about every order of the filters, because they add up: what a
filter removes at its step is the documents whose mask holds it and none of the earlier ones.

Four filters look at one text.  The fifth removes texts that an earlier document has, and
comparing all texts for that would move the whole corpus.  A counting Bloom filter clears most
of them first: every text adds to two counters, chosen by its hash, and a text with a counter
that no other text has reached can't be repeated.  The counters are rows that tasks count by
themselves and Spark adds up.  Only texts that may be repeated are brought together, in full, for
the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.llm.words import byte_class, per_text, pieces
from panelrank.sources.storage import fresh_folder

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITAL_PERCENT = 5
SYMBOLS = byte_class(b"#$%&*|")
CAPITALS = byte_class(range(0x41, 0x5B))
# Every byte that begins a code point.
FIRST_BYTES = byte_class(b for b in range(256) if not 0x80 <= b < 0xC0)

# Spark's bitmaps hold 2^15 bits in 4 KB; a filter has at most so many, which is 64 MB to broadcast.
BITMAP_BITS = 1 << 15
MOST_BITMAPS = 1 << 14
COUNTERS_PER_TEXT = 16
LAST = (1 << 63) - 1


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and distinct words of each text."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    filled = pc.binary_length(coded.dictionary).to_numpy() > 0
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    word = coded.indices.to_numpy()
    real = filled[word]
    text, word = text[real], word[real]
    pairs = np.unique(text * len(filled) + word)
    return np.bincount(text, minlength=len(texts)), np.bincount(pairs // max(1, len(filled)), minlength=len(texts))


def text_failures(texts: DataFrame) -> DataFrame:
    """Adds ``mask`` in place of ``text``: bits 0 to 3 for too few words, too few distinct words, too many capitals and symbols."""
    schema = texts.drop("text").schema.add("mask", "integer")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            at = piece.rows.schema.get_field_index("text")
            words, distinct = _distinct_words(piece.rows.column(at))
            capitals, points = (per_text(kind[piece.data], piece.offsets) for kind in (CAPITALS, FIRST_BYTES))
            failed = [
                words < LEAST_WORDS,
                100 * distinct < LEAST_DISTINCT_PERCENT * words,
                100 * capitals > MOST_CAPITAL_PERCENT * points,
                per_text(SYMBOLS[piece.data], piece.offsets) > 0,
            ]
            mask = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
            others = [c for i, c in enumerate(piece.rows.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, pa.array(mask, pa.int32())], names=schema.names)

    return texts.mapInArrow(judge, schema)


def _counters(digest: Column, bitmaps: int) -> tuple[Column, Column, Column]:
    """The bitmap in which a text's counters lie, and the places of both in it."""
    which = F.pmod(F.shiftrightunsigned(digest, 30), F.lit(bitmaps))
    return which, digest.bitwiseAND(F.lit(BITMAP_BITS - 1)), F.shiftright(digest, 15).bitwiseAND(F.lit(BITMAP_BITS - 1))


def _bit(bitmap: str, place: Column) -> Column:
    """Whether a bit of a binary column is set; false for null."""
    byte = F.conv(F.hex(F.substring(F.col(bitmap), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2.0), place % 8)), F.lit(2)) == 1, F.lit(False))


def counted_repeats(digests: DataFrame, documents: int) -> tuple[DataFrame, int]:
    """Bitmaps of the counters that more than one row of ``digest`` has reached, and how many bitmaps there can be.

    More than 33 million texts share the counters of the largest filter.  It then clears fewer of
    them, and more are compared; the result stays the same.
    """
    bitmaps = 1
    while bitmaps * BITMAP_BITS < documents * COUNTERS_PER_TEXT and bitmaps < MOST_BITMAPS:
        bitmaps *= 2
    which, first, second = _counters(F.col("digest"), bitmaps)
    both = digests.select(which.alias("which"), F.explode(F.array_distinct(F.array(first, second))).alias("place"))
    reached = both.groupBy("which", "place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return reached.groupBy("which").agg(F.bitmap_construct_agg("place").alias("bitmap")), bitmaps


def possible_repeats(rows: DataFrame, repeats: DataFrame, bitmaps: int) -> DataFrame:
    """The rows whose column ``digest`` has reached only counters that others have reached too."""
    which, first, second = _counters(F.col("digest"), bitmaps)
    # At most MOST_BITMAPS rows of 4 KB.
    joined = rows.join(F.broadcast(repeats.withColumnRenamed("which", "_which")), which == F.col("_which"))
    return joined.where(_bit("bitmap", first) & _bit("bitmap", second)).drop("_which", "bitmap")


def mask_counts(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """Per ``part`` and ``mask`` of failed filters: ``n`` documents, of which ``good`` and ``toxic`` by their labels.

    A null text is empty and a null part is the empty string.  A document without an id comes
    after all others: it is a repeat if one with an id has its text.  Rows that repeat an id are
    each counted, and none is a repeat of another.  A document without a label is neither good
    nor toxic; of repeated labels the largest counts.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.xxhash64(whole).alias("digest"),
        whole.alias("text"),
    )
    judged = stored(text_failures(rows), "failures")
    repeats, bitmaps = counted_repeats(judged.select("digest"), judged.count())
    repeats = stored(repeats, "repeat-counters")
    first = possible_repeats(rows.select("id", "digest", "text"), repeats, bitmaps).groupBy("text").agg(F.min("id").alias("first"))
    # The first document of each text that may be repeated; all others of its text are repeats.
    first = stored(first.select(F.xxhash64("text").alias("of"), "first").distinct(), "first-copies")
    again = possible_repeats(judged, repeats, bitmaps).select("id", "digest").distinct()
    again = stored(again.join(first, (F.col("id") == F.col("first")) & (F.col("digest") == F.col("of")), "left_anti"), "repeats")

    marked = judged.join(again.withColumnsRenamed({"id": "_id", "digest": "_digest"}), (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    mask = F.col("mask") + F.when(F.col("_id").isNotNull(), F.lit(1 << FILTERS.index("E"))).otherwise(0)
    known = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("_of"))
    known = stored(known.agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")), "labels")
    full = marked.select("id", "part", mask.alias("mask")).join(known, F.col("id") == F.col("_of"), "left")
    return full.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def audit(counts: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what that step's filter does, from ``mask_counts``.

    ``filter_order`` names the filters in the order they run, ``step`` counts from 1.  Documents are
    ``kept`` after the step, ``removed`` in it, ``redundant`` (they fail the filter, but were removed
    before), or ``unique_fails`` (they fail no other filter); ``good_lost`` and ``toxic_lost`` are
    those removed with that label.  ``shapley`` is what the filter removes in all orders together.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    steps = masks.select("part", "masks", F.explode(F.lit(orders)).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    steps = steps.withColumns(
        {"own": bits(F.substring("filter_order", F.col("step"), F.lit(1))), "before": bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))}
    )

    def total(value: str, holds) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate("masks", zero, lambda sum_, m: sum_ + F.when(holds(m.mask), m[value]).otherwise(zero))

    own, before = F.col("own"), F.col("before")

    def fails(mask: Column) -> Column:
        return mask.bitwiseAND(own) != 0

    def gone(mask: Column) -> Column:
        return mask.bitwiseAND(before) != 0

    # In a share of all orders that depends only on how many filters a document fails, this one comes first.
    share = F.aggregate(
        "masks",
        F.lit(0).cast("long"),
        lambda sum_, m: sum_ + F.when(fails(m.mask), m.n * F.floor(F.lit(len(orders)) / F.greatest(F.bit_count(m.mask), F.lit(1)))).otherwise(0),
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda m: ~gone(m) & ~fails(m)).alias("kept"),
        total("n", lambda m: fails(m) & ~gone(m)).alias("removed"),
        total("n", lambda m: fails(m) & gone(m)).alias("redundant"),
        total("n", lambda m: m == own).alias("unique_fails"),
        total("good", lambda m: fails(m) & ~gone(m)).alias("good_lost"),
        total("toxic", lambda m: fails(m) & ~gone(m)).alias("toxic_lost"),
        share.alias("shapley"),
    )

"""Rearrange texts for learning to fill in the middle.

A text is cut into prefix, middle and suffix between two of its units, and these are written
with markers in another order, so that a model sees both sides before the middle.  A unit is a
word with the white space before it, or the white space at the end of a text.

Cuts are given as numbers of units.  To find them, texts are laid out in fixed blocks of bytes
whose unit ends and code points are counted; a Fenwick tree holds the counts of all blocks of a
batch.  A descent by doubling steps finds the block in which a cut lies, with the code
points before it, and only that block is searched for the place itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.llm.words import NOT_WHITE, byte_class, pieces

BLOCK_BYTES = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIRST_BYTES = byte_class(b for b in range(256) if not 0x80 <= b < 0xC0)
CUT = T.StructType([T.StructField(n, T.LongType()) for n in ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")])


class BlockTree:
    """A Fenwick tree over blocks with a few counts each."""

    def __init__(self, counts: np.ndarray):
        self.size = 1 << int(len(counts)).bit_length()
        sums = np.concatenate([np.zeros((1, counts.shape[1]), np.int64), np.cumsum(counts, axis=0)])
        node = np.arange(self.size + 1)
        last = np.minimum(node, len(counts))
        # A node holds as many blocks as its lowest set bit says.
        self.nodes = sums[last] - sums[np.minimum(node - (node & -node), len(counts))]
        self.blocks = len(counts)

    def before(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per target the number of whole blocks whose first counts add up to less, and the sums of their counts."""
        at, sums, step = np.zeros(len(target), np.int64), np.zeros((len(target), self.nodes.shape[1]), np.int64), self.size
        while step:
            next_ = np.minimum(at + step, self.size)
            more = sums + self.nodes[next_]
            goes = (at + step <= self.blocks) & (more[:, 0] < target)
            at, sums = np.where(goes, next_, at), np.where(goes[:, None], more, sums)
            step >>= 1
        return at, sums


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A flag for the last byte of each unit."""
    word = NOT_WHITE[data]
    closes = np.zeros(len(data) + 1, bool)
    closes[offsets] = True
    return np.where(word, np.concatenate([~word[1:], [True]]) | closes[1:], closes[1:]) if len(data) else np.zeros(0, bool)


def located(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and code points of each text up to the end of its unit number ``units``; zero for none."""
    points = FIRST_BYTES[data]
    starts = np.arange(0, len(data), BLOCK_BYTES)
    counts = np.stack([np.add.reduceat(flags.astype(np.int64), starts) for flags in (ends, points)], 1) if len(data) else np.zeros((0, 2), np.int64)
    tree = BlockTree(counts)

    def up_to(at: np.ndarray, column: int, flags: np.ndarray) -> np.ndarray:
        """The flags set before some places."""
        block = at // BLOCK_BYTES
        inside = np.arange(BLOCK_BYTES) + block[:, None] * BLOCK_BYTES
        own = flags[np.minimum(inside, len(flags) - 1)] & (inside < at[:, None])
        sums, node = own.sum(1), block.copy()
        while node.any():
            sums += tree.nodes[node, column]
            node &= node - 1
        return sums

    size, chars = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
    some = np.flatnonzero(units > 0)
    if not len(some):
        return size, chars
    begin = offsets[:-1][some]
    target = up_to(begin, 0, ends) + units[some]
    block, sums = tree.before(target)
    inside = np.arange(BLOCK_BYTES) + block[:, None] * BLOCK_BYTES
    own = ends[np.minimum(inside, len(ends) - 1)] & (inside < len(ends))
    place = (np.cumsum(own, axis=1) < (target - sums[:, 0])[:, None]).sum(1)
    own = points[np.minimum(inside, len(points) - 1)] & (np.arange(BLOCK_BYTES) <= place[:, None])
    size[some] = block * BLOCK_BYTES + place + 1 - begin
    chars[some] = sums[:, 1] + own.sum(1) - up_to(begin, 1, points)
    return size, chars


def cuts(rows: DataFrame) -> DataFrame:
    """Adds ``cut`` to rows with ``text``, ``first`` and ``second``: where the text falls apart.

    ``first`` and ``second`` are numbers of any size; each counts modulo the units plus one, the
    smaller gives the units of the prefix, the larger those of prefix and middle.
    """
    schema = T.StructType([*rows.schema, T.StructField("cut", CUT)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            ends = unit_ends(piece.data, piece.offsets)
            sums = np.concatenate([[0], np.cumsum(ends, dtype=np.int64)])[piece.offsets]
            n = np.diff(sums)
            drawn = [piece.rows.column(piece.rows.schema.get_field_index(c)).to_numpy() % (n + 1) for c in ("first", "second")]
            places = [located(piece.data, piece.offsets, ends, f(*drawn)) for f in (np.minimum, np.maximum)]
            (prefix, prefix_chars), (both, both_chars) = places
            fields = [n, prefix, both - prefix, prefix_chars, both_chars - prefix_chars]
            cut = pa.StructArray.from_arrays([pa.array(f.astype(np.int64)) for f in fields], names=CUT.names)
            yield pa.RecordBatch.from_arrays([*piece.rows.columns, cut], names=schema.names)

    return rows.mapInArrow(find, schema)


def rearranged(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Per document: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of all texts, ``rate`` percent are rearranged, of these ``suffix_first`` percent with the
    suffix in front (form ``spm``), the others with the prefix in front (``psm``).  The rest, empty
    texts and those that hold a marker stay as they are (``plain``, without numbers of characters).
    A null text is empty.  Draws depend on ``seed`` and the id alone, so reruns agree; a missing id
    counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    first, second, changes, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    rows = docs.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        first.alias("first"),
        second.alias("second"),
        (changes % 100).alias("changes"),
        (order % 100).alias("order"),
    )
    marked = [F.contains("text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("changes") >= rate)
    form = F.when(plain, "plain").when(F.col("order") < suffix_first, "spm").otherwise("psm")

    def part(begin: Column, length: Column) -> Column:
        """Some bytes of the text, from ``begin`` on."""
        return F.substring(F.col("text").cast("binary"), (begin + 1).cast("int"), length.cast("int")).cast("string")

    before, middle = F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix, inner = part(F.lit(0), before), part(before, middle)
    suffix = part(before + middle, F.octet_length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), inner))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), inner))
    )
    changed = F.col("form") != "plain"
    return cuts(rows).withColumn("form", form).select(
        F.col("id").alias(doc_id),
        F.col("cut.n").alias("n"),
        "form",
        F.when(changed, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(changed, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``rearranged`` made an output."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )

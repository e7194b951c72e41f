"""Group near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles; documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and links are followed to whole groups.

Linked fingerprints are found by a self-join of binary tries: pairs of nodes are traversed
together from the root, every level at which they branch apart costs one differing bit,
and a pair is dropped as soon as it exceeds the allowed number.  To spread the join, the
64 bits are cut into ``BLOCKS`` blocks.  Two fingerprints within ``max_bits`` bits agree in
at least ``BLOCKS - max_bits`` whole blocks, so for each choice of that many blocks there is
one trie with those bits on top, and each subtrie below them is joined by itself.  With the
defaults a subtrie fixes at least 42 bits, so it has at most 2^22 leaves whatever the
corpus holds, and equal fingerprints are one leaf, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.llm.components import components
from panelrank.llm.words import LOWER, pieces
from panelrank.sources.storage import fresh_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCKS = 6


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the 64 bits that are set in over half of them; zero for an empty run.

    Bits are counted in eight byte-wide counters per 64-bit word, which hold sums of up to
    255 hashes; those are then widened and added up.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    parts = -(-sizes // 255)
    first = np.concatenate([[0], np.cumsum(parts)[:-1]])
    cuts = np.repeat(begins - 255 * first, parts) + 255 * np.arange(parts.sum())
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        bytewise = np.add.reduceat(lanes, cuts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        more = 2 * np.add.reduceat(bytewise, first, axis=0) > sizes[:, None]
        for byte in range(8):
            out[full] |= more[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its id and ``fingerprint`` (the 64 bits as a long).

    Words are split at ASCII white space, with A-Z in lower case.  Fewer words than a shingle
    form one shingle; a null, empty or blank text has fingerprint zero.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower, digest, join = LOWER.tobytes(), xxhash.xxh64_intdigest, b" ".join
        for piece in pieces(batches, "_text"):
            counts, hashes = [], []
            for raw in piece.texts():
                words = raw.translate(lower).split()
                shingles = map(join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [join(words)] * bool(words)
                own = [digest(s, SEED) for s in shingles]
                counts.append(len(own))
                hashes.append(np.array(own, np.uint64))
            bits = majority_bits(np.concatenate(hashes), np.array(counts, np.int64))
            yield pa.RecordBatch.from_arrays([piece.rows.column(0), pa.array(bits.view(np.int64))], names=[doc_id, "fingerprint"])

    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(compute, T.StructType([rows.schema[0], T.StructField("fingerprint", T.LongType())]))


def trie_pairs(leaves: np.ndarray, group: np.ndarray, levels: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``leaves`` of one group that differ in at most ``max_bits`` of the low ``levels`` bits.

    Leaves are distinct and ascending within each group, so a trie node is a range of
    positions and its children are found by counting ones.  All groups advance together.
    """
    edges = np.flatnonzero(np.diff(group)) + 1
    lo = np.concatenate([[0], edges]).astype(np.int64)
    hi = np.concatenate([edges, [len(leaves)]]).astype(np.int64)
    a0, a1, b0, b1, cost = lo, hi, lo, hi, np.zeros(len(lo), np.int64)
    for level in range(levels - 1, -1, -1):
        ones = np.concatenate([[0], np.cumsum((leaves >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        steps = [(a0, am, b0, bm, cost, slice(None)), (am, a1, bm, b1, cost, slice(None)), (a0, am, bm, b1, cost + 1, slice(None)), (am, a1, b0, bm, cost + 1, ~same)]
        a0, a1, b0, b1, cost = (np.concatenate([s[i][s[5]] for s in steps]) for i in range(5))
        alive = (a1 > a0) & (b1 > b0) & (cost <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        a0, a1, b0, b1, cost = a0[alive], a1[alive], b0[alive], b1[alive], cost[alive]
    return a0, b0


def _block_masks(blocks: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Per choice of blocks that stay equal: their bits, and the (shift, width) of each other block."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    out = []
    for free in combinations(range(blocks), max_bits):
        rest = [(cuts[i], cuts[i + 1] - cuts[i]) for i in free]
        out.append(((1 << 64) - 1 - sum(((1 << width) - 1) << shift for shift, width in rest), rest))
    return out


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct values of column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    masks = _block_masks(max(BLOCKS, max_bits + 1), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m, _ in masks]
    # Every print becomes a row per trie, so few tasks mustn't hold them all.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    keyed = F.explode(F.array(*[F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("top")) for i, m in enumerate(signed)]))
    subtries = (
        prints.select("fingerprint", keyed.alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("leaves"))
        .where(F.size("leaves") > 1)
        .select("key.trie", "leaves")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tries, lists = batch.column(0).to_numpy(), batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            group = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            for trie in np.unique(tries):
                mine = tries[group] == trie
                own, at = values[mine], group[mine]
                leaves, levels = np.zeros(len(own), np.uint64), 0
                for shift, width in masks[trie][1]:
                    leaves |= ((own >> np.uint64(shift)) & np.uint64((1 << width) - 1)) << np.uint64(levels)
                    levels += width
                order = np.lexsort((leaves, at))
                a, b = trie_pairs(leaves[order], at[order], levels, max_bits)
                own = own[order].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    return subtries.mapInArrow(join, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document: its id, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Repeated rows and equal texts share a fingerprint and so a group; null ids take part in
    links but are never the smallest while the group has another id.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "fingerprints")
    fingerprints(docs, doc_id, text, shingle).write.parquet(folder)
    stored = spark.read.parquet(folder)
    prints = stored.groupBy("fingerprint").agg(F.min(doc_id).alias("least"))
    linked = components(near_pairs(prints, max_bits))
    grouped = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    known = grouped.select("fingerprint", "root").join(least, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return stored.join(known, F.col("fingerprint") == F.col("_print")).select(doc_id, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Documents without an id come after all others.  Of different texts with that id the one
    with the smallest hash stays, and of rows with equal id and text any one.
    """
    spark, own = docs.sparkSession, F.col(doc_id)
    whole = F.col(text).cast("string")
    key = F.struct(own.isNull().alias("last"), own.alias("id"), F.xxhash64(whole).alias("text"))
    keyed = docs.select(F.struct("*").alias("document"), key.alias("row"), whole.alias("text"))
    groups = near_duplicates(keyed, "row", "text", shingle, max_bits)
    folder = fresh_folder(spark, "near-duplicates")
    rows = groups.groupBy(F.col("row").alias("key")).agg((F.first("component_id") == F.col("row")).alias("kept"), F.count(F.lit(1)).alias("n"))
    rows.where("not kept or n > 1").write.parquet(folder)
    listed = spark.read.parquet(folder)
    single = keyed.join(listed, F.col("row") == F.col("key"), "left_anti")
    repeated = keyed.join(listed.where("kept"), F.col("row") == F.col("key"), "left_semi").dropDuplicates(["row"])
    return single.union(repeated).select("document.*")

"""Store a corpus as compressed token ids, and read it back.

A token store is a folder with two Parquet tables.  ``frequencies`` holds how often each
token occurs in the whole corpus.  ``blocks`` holds the tokens of whole documents in
ascending id order, about ``BLOCK_TOKENS`` per block, coded by the range asymmetric numeral
system in ``rans``: every block can be decoded by itself, has checkpoints inside, and carries
a CRC-32 of its tokens that is verified on reading.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm import rans
from panelrank.llm.tokenizing import WordTokens, token_ids
from panelrank.llm.words import pieces
from panelrank.sources.storage import fresh_folder

BLOCK_TOKENS = 1 << 20
END_ID = 1
# Text that a task encodes at once.
PIECE_BYTES = 2 << 20

_RAW = "part int, number int, before bigint, ids array<bigint>, sizes array<int>, seen array<int>, times array<int>, width int, tokens binary"
_BLOCKS = "start bigint, ids array<bigint>, sizes array<int>, states binary, counts binary, words binary, crc32 bigint"


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


def _list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind, from_pandas=False))


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Write the documents' token ids to a new token store.

    ``tokenizer`` is the path of a tokenizers file, as ``WordTokens`` takes it, on every machine.
    ``end_id`` follows each document.  A null text is empty; rows without an id come first;
    repeated rows are kept.  Rows with equal ids are ordered by a hash of their text, so that
    many of them spread over tasks.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        ids, sizes, tokens, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64())]
            columns += [pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids)), _list(np.concatenate(sizes), pa.int32())]
            own = np.concatenate(tokens)
            kind = np.dtype("<u2" if own.max(initial=0) < 1 << 16 else "<u4")
            columns += [_list(c, pa.int32()) for c in np.unique(own, return_counts=True)]
            columns += [pa.array([kind.itemsize], pa.int32()), _binary(own.astype(kind))]
            return pa.RecordBatch.from_arrays(columns, names=["part", "number", "before", "ids", "sizes", "seen", "times", "width", "tokens"])

        for piece in pieces(batches, "text", PIECE_BYTES):
            own, lengths = token_ids(WordTokens, tokenizer).encode(pc.fill_null(piece.rows.column(1), ""), end_id)
            ids.append(piece.rows.column(0))
            sizes.append(lengths)
            tokens.append(own.astype(np.uint32))
            held += len(own)
            if held >= BLOCK_TOKENS:
                yield block()
                number, before = number + 1, before + held
                ids, sizes, tokens, held = [], [], [], 0
        if ids:
            yield block()

    order = [F.col("id"), F.xxhash64("text")]
    ordered = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    raw_folder = fresh_folder(spark, "tokens")
    ordered.mapInArrow(tokenize, _RAW).write.option("compression", "zstd").parquet(raw_folder)
    raw = spark.read.parquet(raw_folder)

    counted = raw.select(F.inline(F.arrays_zip("seen", "times"))).groupBy(F.col("seen").cast("long").alias("token")).agg(F.sum("times").alias("n"))
    counted.coalesce(1).write.parquet(os.path.join(folder, "frequencies"))
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))
    # One number per task of the first job: the tokens of all tasks before it.
    sizes = raw.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(sizes):
        starts[row.part], total = total, total + row.n

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, before, _, _, width, value = (column[i] for column in batch.columns)
                tokens = np.frombuffer(value.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                states, counts, words = rans.encode(tokens, table.value)
                columns = [pa.array([starts[part.as_py()] + before.as_py()]), batch.column(2).slice(i, 1), batch.column(3).slice(i, 1)]
                columns += [_binary(states), _binary(counts.astype(np.uint32)), _binary(words), pa.array([zlib.crc32(tokens)], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["start", "ids", "sizes", "states", "counts", "words", "crc32"])

    raw.select("part", "before", "ids", "sizes", "width", "tokens").mapInArrow(compress, _BLOCKS).write.parquet(os.path.join(folder, "blocks"))


def _frequencies(spark: SparkSession, folder: str) -> rans.FrequencyTable:
    """The store's frequency table: one row per token of the vocabulary that occurs."""
    rows = spark.read.parquet(os.path.join(folder, "frequencies")).collect()
    return rans.FrequencyTable(np.array([r.token for r in rows], np.int64), np.array([r.n for r in rows], np.int64))


def read_tokens(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """Per stored document ``id``, ``start`` (tokens before it), ``n_tokens``, ``crc32`` and ``token_ids``.

    ``crc32`` is that of the document's ids as little-endian 32-bit integers.  Without ``ids`` the last column is null.
    A block whose tokens don't match its checksum makes the job fail.
    """
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, owners, sizes, states, counts, words, crc32 = (column[i] for column in batch.columns)
                sizes = sizes.values.to_numpy()
                states = np.frombuffer(states.as_buffer(), np.uint64).reshape(-1, rans.LANES)
                counts, words = (np.frombuffer(x.as_buffer(), np.uint32) for x in (counts, words))
                tokens = rans.decode(int(sizes.sum()), states, counts.astype(np.int64), words, table.value).astype("<u4")
                if zlib.crc32(tokens) != crc32.as_py():
                    raise ValueError(f"the block that starts at token {start.as_py()} is damaged")
                ends = np.cumsum(sizes, dtype=np.int64)
                begins = ends - sizes
                digests = [zlib.crc32(tokens[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens.astype(np.int64))) if ids else pa.nulls(len(sizes), pa.list_(pa.int64()))
                columns = [owners.values, pa.array(start.as_py() + begins), pa.array(sizes.astype(np.int64)), pa.array(digests, pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "crc32", "token_ids"])
                del columns, lists
        # The worker outlives its task; other jobs need this memory.
        pa.default_memory_pool().release_unused()

    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    return blocks.mapInArrow(expand, "id bigint, start bigint, n_tokens bigint, crc32 bigint, token_ids array<bigint>")

"""Pack the tokens of a corpus into training sequences that all hold the same mixture of sources.

Every source is a queue of documents.  In each round, worth one sequence, every queue's deficit
grows by its share of the tokens; queues take turns, and one that has ``QUANTUM`` tokens to its
credit sends them.  What is left is carried to the next round, so each sequence comes as near
to the mixture as whole quanta allow, and over many sequences nothing is lost or gained.

The corpus is dealt over parts of bounded size that are packed side by side.  How far the parts
before one have fallen short of the mixture is known from their sizes, so a part starts with
those deficits instead of waiting for them.  Since credits grow evenly, the round in which a
quantum is sent can be computed at once for all quanta of a part.

Documents are cut where a quantum or a sequence ends.  Sequences have full length; what remains of
a part is dealt over sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank.llm.tokenizing import ByteTokens, gathered, token_ids
from panelrank.llm.words import pieces, text_bytes
from panelrank.sources.storage import fresh_folder

SEQUENCE_TOKENS = 1024
QUANTUM = 256
PART_TOKENS = 1 << 21
PIECE_BYTES = 2 << 20
_PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per row of ``id``, ``source`` and ``text``: its place in the input, ``n`` tokens and their 16 or 32-bit ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for piece in pieces(batches, "text", PIECE_BYTES):
            ids, sizes = token_ids(ByteTokens, tokenizer).encode(pc.fill_null(piece.rows.column(2), ""), end_id)
            kind = np.dtype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
            ends = np.append(0, np.cumsum(sizes) * kind.itemsize).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))])
            place = [pa.array(np.full(len(sizes), task, np.int32)), pa.array(number + np.arange(len(sizes)))]
            width = pa.array(np.full(len(sizes), kind.itemsize, np.int32))
            yield pa.RecordBatch.from_arrays(
                [*piece.rows.columns[:2], *place, pa.array(sizes), width, tokens], names=["id", "source", "task", "number", "n", "width", "tokens"]
            )
            number += len(sizes)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, source string, task int, number bigint, n bigint, width int, tokens binary")


def rounds(sizes: np.ndarray, share: np.ndarray, credit: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queue, first token in it and size of every quantum, in the order in which they are sent."""
    count = -(-sizes // QUANTUM)
    queue = np.repeat(np.arange(len(sizes)), count)
    begin = (np.arange(len(queue)) - np.repeat(np.cumsum(count) - count, count)) * QUANTUM
    size = np.minimum(QUANTUM, sizes[queue] - begin)
    with np.errstate(divide="ignore", invalid="ignore"):
        due = np.nan_to_num(np.maximum(0, begin + size - credit[queue]) / (share[queue] * window), posinf=np.inf)
    order = np.lexsort((begin, queue, np.ceil(due)))
    return queue[order], begin[order], size[order]


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Where sequences start in a row of ``total`` tokens: full ones, then powers of two."""
    rest = total % window
    lengths = [window] * (total // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum([0, *lengths])[:-1]


def packed_part(n: np.ndarray, queue: np.ndarray, share: np.ndarray, credit: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """The pieces of some documents, given in the order of their queues: document, start, length, sequence, offset and place."""
    ends = np.cumsum(n)
    total, doc_begin = int(ends[-1]), ends - n
    sizes = np.bincount(queue, weights=n, minlength=len(share)).astype(np.int64)
    queue_begin = np.cumsum(sizes) - sizes
    sent, begin, size = rounds(sizes, share, credit, window)
    out, source = np.cumsum(size) - size, queue_begin[sent] + begin
    # Documents start inside quanta; where one is sent tells where its document starts lie.
    by_source = np.argsort(source)
    inside = by_source[np.searchsorted(source[by_source], doc_begin, "right") - 1]
    starts = sequence_starts(total, window)
    cuts = np.unique(np.concatenate([out, starts, out[inside] + doc_begin - source[inside]]))
    quantum = np.searchsorted(out, cuts, "right") - 1
    place = source[quantum] + cuts - out[quantum]
    doc, sequence = np.searchsorted(ends, place, "right"), np.searchsorted(starts, cuts, "right") - 1
    # A document sent in several quanta on end stays in one piece.
    goes_on = (np.diff(place) == np.diff(cuts)) & (np.diff(doc) == 0) & (np.diff(sequence) == 0)
    keep = np.concatenate([[True], ~goes_on])
    cuts, place, doc, sequence = cuts[keep], place[keep], doc[keep], sequence[keep]
    return {
        "doc": doc,
        "start": place - doc_begin[doc],
        "length": np.diff(cuts, append=total),
        "sequence": sequence,
        "offset": cuts - starts[sequence],
        "place": place,
    }


def packed(
    docs: DataFrame,
    tokenizer: str,
    weights: Mapping[str | None, float] | None = None,
    window: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Per piece of a document its id, ``start`` and ``length`` in tokens, the document's ``doc_tokens``, ``sequence_id``, ``offset`` and ``tokens``.

    ``tokenizer`` is the path of a tokenizers file, as ``ByteTokens`` takes it, on every machine;
    ``end_id`` follows each document.  ``tokens`` are the piece's ids as little-endian 32-bit integers.
    Sequences hold at most ``window`` tokens, a power of two.  Sources take the shares of tokens in
    ``weights``, by default those they have in the corpus; a source without a weight comes when the
    others are used up.  Every token is in one piece.  A null text is empty and has only its end;
    documents without a source form one; repeated rows are packed each.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        frame.write.option("compression", "zstd").parquet(folder)
        return spark.read.parquet(folder)

    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tokens = stored(encoded(rows, tokenizer, end_id), "packing-tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    parts = max(1, math.ceil(total / PART_TOKENS))
    dealt = tokens.withColumn("part", F.pmod(F.xxhash64("task", "number"), F.lit(parts)))

    queues = stored(dealt.groupBy("part", "source").agg(F.sum("n").alias("size")), "packing-queues")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sequences = F.floor(F.col("of_part") / window) + F.bit_count(F.col("of_part") % window)
    # One row per part goes through a single task.
    by_part = queues.groupBy("part").agg(F.sum("size").alias("of_part")).select(
        F.col("part").alias("_part"),
        F.coalesce(F.sum("of_part").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum(sequences).over(earlier), F.lit(0)).cast("long").alias("first"),
    )
    by_source = queues.groupBy("source").agg((F.sum("size") / F.lit(float(max(1, total)))).alias("share"))
    if weights is not None:
        whole = float(sum(weights.values()))
        given = spark.createDataFrame([(s, w / whole) for s, w in weights.items()], "of string, given double")
        by_source = by_source.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select("source", F.coalesce("given", F.lit(0.0)).alias("share"))
    served = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = queues.withColumn("served", served).join(by_part, F.col("part") == F.col("_part"))
    plan = plan.join(by_source.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    plan = plan.select("part", "source", "share", (F.col("share") * F.col("before") - F.col("served")).alias("credit"), "first")

    def fill(documents: pa.Table, queues: pa.Table) -> pa.Table:
        queues = queues.sort_by("source")
        queue = pc.index_in(documents.column("source").combine_chunks(), value_set=queues.column("source").combine_chunks()).to_numpy()
        order = np.lexsort((documents.column("number").to_numpy(), documents.column("task").to_numpy(), queue))
        documents = documents.take(pa.array(order))
        n = documents.column("n").to_numpy()
        data, offsets = text_bytes(documents.column("tokens").combine_chunks())
        width = documents.column("width").to_numpy()
        ids = np.zeros(int(n.sum()), "<u4")
        for size, kind_ in ((2, "<u2"), (4, "<u4")):
            if (own := width == size).any():
                ids[np.repeat(own, n)] = data[np.repeat(own, np.diff(offsets))].view(kind_)
        made = packed_part(n, queue[order], *(queues.column(c).to_numpy() for c in ("share", "credit")), window)
        ids, ends = gathered(ids, made["place"], made["place"] + made["length"])
        values = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
        sequence = made["sequence"] + queues.column("first")[0].as_py()
        columns = [made["start"], made["length"], n[made["doc"]], sequence, made["offset"]]
        owner = documents.column("id").combine_chunks().take(pa.array(made["doc"]))
        return pa.Table.from_arrays([owner, *(pa.array(c.astype(np.int64)) for c in columns), values], names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

    out = dealt.groupBy("part").cogroup(plan.groupBy("part")).applyInArrow(fill, f"id {kind}, {_PIECES}")
    return out.withColumnRenamed("id", doc_id)

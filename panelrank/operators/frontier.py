"""Rows that no other row outdoes on three measures taken together."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.operators.ranking import value_borders, with_value_range
from panelrank.sources.storage import fresh_folder

# Value ranges per measure that the comparison is split into.
RANGES = 32


def _swept(rows: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The rows that no row of their group in the same partition beats; groups must be whole or may be pruned in part.

    Rows come by falling first measure, so a row can only be beaten by those before it.  Of these
    only the best pairs of the other two measures are remembered.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = last = None
        beaten, seconds, thirds = False, [], []
        for batch in batches:
            groups = zip(*(batch.column(c).to_pylist() for c in by), strict=True)
            # NaN is the highest value, as in Spark's order.
            points = zip(*(np.where(np.isnan(v), np.inf, v).tolist() for v in (batch.column(m).to_numpy() for m in measures)), strict=True)
            keep = []
            for own, point in zip(groups, points, strict=True):
                if own != group:
                    group, last, seconds, thirds = own, None, [], []
                if point != last:
                    last, (_, b, c) = point, point
                    # ``seconds`` rises and ``thirds`` falls: the first pair from b on has the highest third measure.
                    at = bisect_left(seconds, b)
                    beaten = at < len(thirds) and thirds[at] >= c
                    if not beaten:
                        end = at + (at < len(seconds) and seconds[at] == b)
                        while at and thirds[at - 1] <= c:
                            at -= 1
                        seconds[at:end], thirds[at:end] = [b], [c]
                keep.append(not beaten)
            yield batch.filter(pa.array(keep, pa.bool_()))

    ordered = rows.sortWithinPartitions(*by, *[F.col(m).desc() for m in measures])
    return ordered.mapInArrow(sweep, rows.schema)


def unbeaten(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The distinct rows of ``df`` that no row of their ``by`` group beats; columns of ``df`` only.

    A row beats another if it is at least as high in all three ``measures`` (doubles, not null) and
    higher in one; rows with equal measures don't beat each other.

    Every task first drops what its own rows beat, before anything is shuffled.  What is left is laid
    on a grid of value ranges of the first two measures.  A row that beats another lies in a cell
    higher in both, for which the cell's highest third measure decides, or in the same range of
    one of them, and these ranges are compared side by side.  So no task holds a whole group.
    """
    first, second, third = measures
    spark = df.sparkSession
    folder = fresh_folder(spark, "unbeaten-candidates")
    _swept(df, by, measures).distinct().write.parquet(folder)
    rows = spark.read.parquet(folder)
    for measure, name in ((first, "_row"), (second, "_column")):
        rows = with_value_range(rows, measure, value_borders(rows, measure, RANGES), name)

    best = rows.groupBy(*by, "_row", "_column").agg(F.max(third).alias("_best"))
    for place in ("_row", "_column"):
        # Each cell's value counts for all lower ones, first along one side of the grid and then along the other.
        lower = F.explode(F.sequence(F.lit(0), F.col(place) - 1)).alias(place)
        others = [c for c in (*by, "_row", "_column") if c != place]
        best = best.where(F.col(place) > 0).select(*others, lower, "_best").groupBy(*others, place).agg(F.max("_best").alias("_best"))
    rows = rows.join(best, [*by, "_row", "_column"], "left").where(F.col("_best").isNull() | (F.col(third) > F.col("_best"))).drop("_best")

    for place, order in (("_row", (first, second, third)), ("_column", (second, first, third))):
        rows = _swept(rows.repartition(*by, place), [*by, place], order)
    return rows.select(*df.columns)

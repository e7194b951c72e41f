"""Selecting slices of a table: equal values, periods after a bound, rows named by another result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_rows(df: DataFrame, equals: Mapping[str, Any] | None = None, after: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows whose columns equal the given values and lie strictly after the given bounds.

    The conditions are plain comparisons with literals, so they reach the file
    scan as pushed filters (and prune partitions when the column partitions the
    data).  Nulls never match.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (after or {}).items():
        cond = cond & (F.col(c) > F.lit(v))
    return df.filter(cond)


def rows_for(df: DataFrame, keys: DataFrame, on: Sequence[str], bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``on`` values appear in ``keys`` (a semi-join; keys are never duplicated).

    Pass ``bounded=True`` only when ``keys`` has a known small size (such as a
    top-1 result); it is then broadcast.  Otherwise adaptive execution decides
    from the measured size.  Null keys match nothing.
    """
    right = keys.select(*on)
    for c in on:
        right = right.filter(F.col(c).isNotNull())
    if bounded:
        right = F.broadcast(right)
    return df.join(right, list(on), "left_semi")


def stack(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name, keeping every row (no deduplication)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out

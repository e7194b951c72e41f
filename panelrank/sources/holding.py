"""Keeping shared tables materialised while several questions run on them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def held(*dfs: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[tuple[DataFrame, ...]]:
    """Persist the given frames for the duration of the block, then release them.

    Only the frames passed in are released; other data the session holds stays
    cached.  Frames that were already persisted by the caller are left as they
    were.  ``MEMORY_AND_DISK`` lets blocks that do not fit spill instead of being
    recomputed, and the cached blocks are rebuilt from lineage if an executor is
    lost.
    """
    newly = []
    for df in dfs:
        if not df.is_cached:
            df.persist(level)
            newly.append(df)
    try:
        yield dfs
    finally:
        for df in newly:
            df.unpersist(blocking=False)

"""Ranking, leaders and top-k, written to survive one group holding much of the data.

All rankings order a measure descending with nulls last.  The rank of a row is
``1 + the number of rows of its group with a strictly higher value``: ties share
a rank and leave gaps (1, 2, 2, 4), and null values rank after every non-null
value of their group and tie among themselves.  Group keys compare null-safely,
so a null group key is one group.

A plain ``Window.partitionBy(group)`` sorts each group inside one task, which
fails when one year or one continent holds a third of all rows.  The operators
here avoid that:

* ``leaders`` keeps rows of rank one, which Spark cuts in every map task before the
  shuffle; only groups without any value pass all their rows on.
* ``rank_desc`` places rows in value ranges whose number is a parameter (a group
  holding much of the data spans as many ranges), adds what lies above each range to the rank
  inside it, and spreads ranges that hold one frequent value over many tasks, since all
  their rows tie.  Rows are shuffled once.
* ``top_per_group`` uses ``row_number`` with a ``<= k`` filter, which Spark plans
  as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task sends
  at most ``k`` rows per group.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.sources.storage import fresh_folder

# Value ranges that a ranking is split into, at every size of input.
RANGES = 64
EXACT_AS_DOUBLE = ("double", "float", "int", "smallint", "tinyint")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two frames on equal (null-safe) keys, keeping the left frame's key columns."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right
    renamed = {}
    for k in keys:
        tmp = f"__r_{k}"
        r = r.withColumnRenamed(k, tmp)
        renamed[k] = tmp
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*renamed.values())


def value_borders(df: DataFrame, measure: str, ranges: int = RANGES) -> list[float]:
    """Ascending borders splitting the non-null values of ``measure`` into ``ranges`` ranges of similar size.

    A value that fills several ranges gets one of its own, which ends at the next larger double.
    One quantile sketch is merged map-side; only its ``ranges - 1`` values reach the driver.
    The borders only balance the work: ranks stay exact wherever they fall.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    sketch = df.agg(F.percentile_approx(measure, probs, max(10000, 10 * ranges))).first()[0] or []
    # ``+ 0.0`` turns a -0.0 border into 0.0, matching how Spark groups signed zeros.
    seen = Counter(float(x) + 0.0 for x in sketch if x is not None and math.isfinite(x))
    return sorted({*seen, *(math.nextafter(x, math.inf) for x, n in seen.items() if n > 1)} - {math.inf})


def with_value_range(df: DataFrame, measure: str, borders: list[float], name: str = "_range") -> DataFrame:
    """Add ``name``: the index of the value range ``measure`` falls in (-1 for null).

    The index grows with the value and equal values always share a range.  The
    lookup is Spark ML's ``Bucketizer``, a binary search inside the JVM; NaN,
    which sorts above every number, gets the top range.  Signed zeros share a
    range, as they share a key when Spark groups or joins on the value.
    """
    m = F.col(measure)
    if not borders:
        return df.withColumn(name, F.when(m.isNull(), F.lit(-1)).otherwise(F.lit(0)))
    splits = [float("-inf"), *borders, float("inf")]
    value = df.withColumn("_bucket_value", F.when(m == 0, F.lit(0.0)).otherwise(m.cast("double")))
    bucketer = Bucketizer(splits=splits, inputCol="_bucket_value", outputCol=name, handleInvalid="keep")
    index = F.when(m.isNull(), F.lit(-1)).otherwise(F.col(name).cast("int"))
    return bucketer.transform(value).withColumn(name, index).drop("_bucket_value")


def group_max(df: DataFrame, by: Sequence[str], measure: str, name: str = "_best") -> DataFrame:
    """Largest non-null value of ``measure`` per group (null if the group has none)."""
    return df.groupBy(*by).agg(F.max(measure).alias(name))


def leaders(df: DataFrame, by: Sequence[str], measure: str, k: int = 1) -> DataFrame:
    """Rows of ``df`` ranked ``k`` or better in their group by descending ``measure``, ties kept.

    Rows with a value are cut to rank ``k`` in every map task before the shuffle (a group limit
    on ``rank()``).  Rows without a value rank after all others, so they are only needed from
    groups with fewer than ``k`` values.
    """
    by = list(by)
    measured = df.filter(F.col(measure).isNotNull())
    window = (Window.partitionBy(*by) if by else Window).orderBy(F.col(measure).desc())
    best = measured.withColumn("_rank", F.rank().over(window)).filter(F.col("_rank") <= k).drop("_rank")
    full = measured.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k)
    without = df.filter(F.col(measure).isNull())
    if by:
        same = reduce(and_, [without[c].eqNullSafe(F.col(f"_full_{c}")) for c in by])
        rest = without.join(full.select(*[F.col(c).alias(f"_full_{c}") for c in by]), same, "left_anti")
    else:
        rest = without.join(full, F.lit(True), "left_anti")
    return best.unionByName(rest)


def rank_desc(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    name: str = "rank",
    ranges: int = RANGES,
) -> DataFrame:
    """Add ``name``: the descending rank of ``measure`` within each group of ``by``.

    rank = 1 + rows of the same group with a strictly higher value; null values
    get 1 + the group's count of non-null values.  The result is an ``int``.

    Group keys are packed into one struct, whose equality treats null fields as equal, so a
    null group is one group.  The counts per group and range are written to the shared folder
    and read back, so Spark knows their size and broadcasts them only if they are small.
    A frequent value is spread over tasks unless its type can exceed a double's precision.
    """
    by = list(by)
    borders = value_borders(df, measure, ranges)
    keyed = df.withColumn("_gk", F.struct(*[F.col(c) for c in by]) if by else F.lit(0))
    placed = with_value_range(keyed, measure, borders)

    upward = Window.partitionBy("_gk").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_gk", "_range").agg(F.count(F.lit(1)).alias("_n"))
    folder = fresh_folder(df.sparkSession, "rank-ranges")
    sizes.select("_gk", "_range", F.coalesce(F.sum("_n").over(upward), F.lit(0)).alias("_above")).write.parquet(folder)
    above = df.sparkSession.read.parquet(folder)

    # Ranges in which all rows tie, so that any part of one gives the same rank.
    tied = [-1]
    if dict(df.dtypes)[measure] in EXACT_AS_DOUBLE:
        tied += [i + 1 for i, (x, y) in enumerate(pairwise(borders)) if math.nextafter(x, math.inf) == y]
    hashed = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    part = F.when(F.col("_range").isin(tied), F.pmod(hashed, F.lit(ranges))).otherwise(F.lit(0))
    inside = Window.partitionBy("_gk", "_range", "_part").orderBy(F.col(measure).desc_nulls_last())
    ranked = placed.withColumn("_part", part).withColumn("_inside", F.rank().over(inside)).join(above, ["_gk", "_range"])
    return ranked.select(*df.columns, (F.col("_above") + F.col("_inside")).cast("int").alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows in ``order``; plans as a distributed ``TakeOrderedAndProject``."""
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    order: Sequence[Column],
    position: str = "position",
) -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered 1..k in ``position``.

    Rows equal in every ordering column are interchangeable.  The ``<= k``
    filter directly above ``row_number`` lets Spark cut every map task's output
    to ``k`` rows per group before the shuffle.
    """
    w = (Window.partitionBy(*by) if by else Window).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def count_higher(df: DataFrame, measure: str, value: Column) -> Column:
    """Aggregate: ``1 +`` rows with a strictly higher ``measure`` than ``value``.

    For a null ``value`` the rank is ``1 +`` the number of non-null values, the
    place nulls take in a descending order with nulls last.
    """
    m = F.col(measure)
    hit = F.when(value.isNull(), m.isNotNull()).otherwise(m > value)
    return (F.count_if(F.coalesce(hit, F.lit(False))) + 1).cast("int")

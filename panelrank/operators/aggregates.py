"""Grouped counts, means and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values of ``cols`` exactly as stored; null is one value."""
    return df.select(*cols).distinct()


def mean_by(
    df: DataFrame,
    measure: str,
    by: Sequence[str] = (),
    mean_name: str | None = None,
    count_name: str | None = None,
    count_of: str | None = None,
) -> DataFrame:
    """Mean of the non-null values of ``measure`` per group (null if none).

    ``count_name`` adds the number of rows per group with a non-null
    ``count_of`` column (all rows when ``count_of`` is None).
    """
    aggs = [F.avg(measure).alias(mean_name or f"avg_{measure}")]
    if count_name:
        aggs.append((F.count(count_of) if count_of else F.count(F.lit(1))).alias(count_name))
    return df.groupBy(*by).agg(*aggs)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Summary statistics of every column, one row per column, in one pass over ``df``.

    Numeric columns get non-null count, mean, sample standard deviation, min and
    max as doubles; text columns get non-null count and min and max by code
    point.  All statistics of one table come from a single aggregate, so the
    table is scanned once however many columns it has.
    """
    aggs = []
    specs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, NUMERIC_TYPES)
        aggs.append(F.count(c).alias(f"n{i}"))
        if numeric:
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
        else:
            s = c.cast("string")
            aggs += [F.min(s).alias(f"tlo{i}"), F.max(s).alias(f"thi{i}")]
        specs.append((i, field.name, numeric))
    stats = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, name, numeric in specs:
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("non_null"),
                (F.col(f"mean{i}") if numeric else null_d).alias("mean"),
                (F.col(f"sd{i}") if numeric else null_d).alias("stddev"),
                (F.col(f"lo{i}") if numeric else null_d).alias("min_value"),
                (F.col(f"hi{i}") if numeric else null_d).alias("max_value"),
                (null_s if numeric else F.col(f"tlo{i}")).alias("min_text"),
                (null_s if numeric else F.col(f"thi{i}")).alias("max_text"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))

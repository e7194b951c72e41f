"""Counting the values of one column that lie above those of another, without comparing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank.operators.ranking import value_borders, with_value_range


def counts_above(df: DataFrame, value: str, bound: str) -> DataFrame:
    """Per distinct non-null ``bound``: ``bound`` and ``above``, the rows with a strictly higher ``value``.

    Distinct values with their counts and distinct bounds are put in one order, in which a running
    sum gives the answer.  It is cut into value ranges that are summed side by side, and what lies
    in higher ranges is added; a frequent value is one row, however many rows hold it.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    bounds = df.where(F.col(bound).isNotNull()).select(F.col(bound).cast("double").alias("v")).distinct()
    marks = values.withColumn("is_bound", F.lit(False)).unionByName(bounds.select("v", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_bound")))
    placed = with_value_range(marks, "v", value_borders(marks, "v"))
    # One row per range.
    higher = Window.orderBy(F.col("of").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(F.col("_range").alias("of")).agg(F.sum("n").alias("n")).select("of", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"))
    # Among equals the bound comes first, so that they don't count.
    inside = Window.partitionBy("_range").orderBy(F.col("v").desc(), F.col("is_bound").desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("inside", F.sum("n").over(inside)).where("is_bound")
    return summed.join(F.broadcast(ranges), F.col("_range") == F.col("of")).select(F.col("v").alias("bound"), (F.col("higher") + F.col("inside")).alias("above"))

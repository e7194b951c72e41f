"""Regular series from values with gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_means(df: DataFrame, entity: str, period: str, measures: Sequence[str]) -> DataFrame:
    """Per entity and period the mean of the distinct non-null values of each measure, null if there is none.

    Values are made distinct before they are averaged, both with partial aggregates, so repeated
    rows neither count nor gather in one task.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = df.select(entity, period, F.inline(pairs)).distinct()
    return values.groupBy(entity, period).agg(*[F.avg(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures])


def without_gaps(values: DataFrame, entity: str, period: str, measures: Sequence[str], filled: str = "filled") -> DataFrame:
    """One row per entity and period from its first to its last, missing measures estimated from their neighbours.

    ``values`` has one row per entity and period.  The periods are those that any entity has.  An
    estimate lies on the straight line between the nearest earlier and later values, and is null
    where either is lacking; ``filled`` counts the estimates of a row.  An entity has at most one
    row per period, so no window grows with the data.
    """
    periods = values.select(period).distinct().agg(F.sort_array(F.collect_list(period)).alias("p")).scalar()
    spans = values.groupBy(entity).agg(F.min(period).alias("_first"), F.max(period).alias("_last")).withColumn("_periods", periods)
    own = F.filter("_periods", lambda p: (p >= F.col("_first")) & (p <= F.col("_last")))
    grid = spans.select(F.col(entity).alias("_entity"), F.explode(own).alias("_period"))
    rows = grid.join(values, (F.col("_entity") == F.col(entity)) & (F.col("_period") == F.col(period)), "left")
    window = Window.partitionBy("_entity").orderBy("_period")

    def estimate(measure: str) -> Column:
        known = F.when(F.col(measure).isNotNull(), F.struct(F.col("_period").alias("at"), F.col(measure).alias("value")))
        before = F.last(known, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
        after = F.first(known, ignorenulls=True).over(window.rowsBetween(1, Window.unboundedFollowing))
        return before["value"] + (after["value"] - before["value"]) * (F.col("_period") - before["at"]) / (after["at"] - before["at"])

    rows = rows.withColumns({f"_est_{m}": estimate(m) for m in measures})
    made = sum((F.when(F.col(m).isNull() & F.col(f"_est_{m}").isNotNull(), 1).otherwise(0) for m in measures), F.lit(0))
    return rows.select(
        F.col("_entity").alias(entity), F.col("_period").alias(period), *[F.coalesce(m, f"_est_{m}").alias(m) for m in measures], made.alias(filled)
    )

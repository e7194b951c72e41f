"""Sorting rows into a few groups of similar profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.sources.storage import fresh_folder

STARTS = 6


def standardised(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Adds ``_z_`` columns: each measure minus its mean, by its sample standard deviation; zero if constant."""
    stats = df.agg(*[f(m).alias(f"{k}_{m}") for m in measures for k, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    return df.withColumns({f"_z_{m}": (F.col(m) - F.lit(stats[f"mean_{m}"])) / F.lit(stats[f"sd_{m}"]) if stats[f"sd_{m}"] else F.lit(0.0) for m in measures})


def similar_groups(df: DataFrame, measures: Sequence[str], k: int, order_by: str, starts: int = STARTS) -> DataFrame:
    """Adds ``group_no`` and ``distance``: k-means over the standardised measures, which must not be null.

    K-means ends in different groupings from different starts; the one with the smallest sum of
    squared distances of ``starts`` runs is taken.  Groups are numbered from 1 by falling mean of
    ``order_by``; ``distance`` is that to the mean of the group's members.  With fewer than ``k``
    different profiles there are as many groups as profiles.
    """
    spark = df.sparkSession
    scaled = [f"_z_{m}" for m in measures]
    folder = fresh_folder(spark, "profiles")
    VectorAssembler(inputCols=scaled, outputCol="_profile").transform(standardised(df, measures)).write.parquet(folder)
    rows = spark.read.parquet(folder)
    if rows.isEmpty():
        return rows.select(*df.columns, F.lit(0).alias("group_no"), F.lit(0.0).alias("distance"))
    learner = KMeans(k=k, featuresCol="_profile", predictionCol="_group", maxIter=100, tol=1e-5)
    models = [learner.setSeed(seed).fit(rows) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(rows)
    means = grouped.groupBy(F.col("_group").alias("_of")).agg(F.avg(order_by).alias("_level"), *[F.avg(z).alias(f"_mean{z}") for z in scaled]).collect()
    # At most k rows.
    numbered = [(r["_of"], i, *(r[f"_mean{z}"] for z in scaled)) for i, r in enumerate(sorted(means, key=lambda r: (-r["_level"], r["_of"])), 1)]
    centres = spark.createDataFrame(numbered, "_of int, group_no int, " + ", ".join(f"_mean{z} double" for z in scaled))
    distance = F.sqrt(sum(((F.col(z) - F.col(f"_mean{z}")) ** 2 for z in scaled), F.lit(0.0)))
    return grouped.join(F.broadcast(centres), F.col("_group") == F.col("_of")).select(*df.columns, "group_no", distance.alias("distance"))

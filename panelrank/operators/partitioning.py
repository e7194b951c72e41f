"""Spreading rows evenly over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def default_parallelism(spark: SparkSession) -> int:
    """The session's default parallelism (the shuffle partition count for a remote session)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, n: int | None = None) -> DataFrame:
    """Redistribute ``df`` over exactly ``n`` partitions holding equal row counts (within one).

    Every row gets a dense global position from its input partition's offset
    plus its place inside that partition, and goes to partition
    ``position % n``.  Only the per-partition row counts (one row per input
    partition) are brought together, so nothing grows with the data on a single
    task.  The input plan must be deterministic, as a file scan is.
    Contents are unchanged; ``n`` defaults to the session's default parallelism.
    """
    n = n or default_parallelism(df.sparkSession)
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_rows")
    # One row per input partition: a bounded table, broadcast to every task.
    placed = tagged.join(F.broadcast(offsets), "_part")
    target = F.pmod(F.col("_offset") + F.col("_pos"), F.lit(n)).cast("int")
    return placed.repartitionById(n, target).drop("_part", "_pos", "_offset")

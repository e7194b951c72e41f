"""Year leaders kept current while history lines arrive as a stream.

The snapshot is read once and seeds the stored leaders table.  Each batch of
history lines is merged with the stored leaders of the years it touches: a
row can only lead the union if it led its own part, so the stored table never
needs more than the current leaders.  The table records the last batch it
applied; a batch replayed after a restart is recognised and skipped, so no
line counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.ranking import leaders
from panelrank.plans.panel import conform, stamp
from panelrank.sources import extracts
from panelrank.sources.storage import fresh_folder
from panelrank.streaming.common import read_stored, read_stream, run_to_end

LEADER_COLUMNS = ("year", "country_name", "ladder_score")
SEED_BATCH = -1


def _leaders_of(rows: DataFrame) -> DataFrame:
    return leaders(rows.select(*LEADER_COLUMNS), ["year"], "ladder_score")


def _published(spark: SparkSession, table: str) -> int | None:
    """The last batch whose version of the table is complete; None before the first."""
    done = read_stored(spark, os.path.join(table, "published"))
    return None if done is None else done.agg(F.max("batch")).first()[0]


def _version(table: str, batch: int) -> str:
    return os.path.join(table, "versions", f"after{batch}")


def _publish(leading: DataFrame, table: str, batch: int) -> None:
    """Write a version of the table to its own folder, then name it the current one.

    A job stopped in between leaves the earlier version current and writes this one again.
    """
    leading.write.mode("overwrite").parquet(_version(table, batch))
    marker = leading.sparkSession.range(1).select(F.lit(batch).cast("long").alias("batch"))
    marker.coalesce(1).write.mode("append").parquet(os.path.join(table, "published"))


def seed_leaders(snapshot: DataFrame, table: str) -> None:
    """Write the snapshot's leaders as the initial table unless a table already exists."""
    if _published(snapshot.sparkSession, table) is None:
        _publish(_leaders_of(stamp(snapshot)), table, SEED_BATCH)


def merge_batch(table: str):
    """foreachBatch function folding a batch of history lines into the stored leaders."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = _published(spark, table)
        if last is not None and last >= batch_id:
            return
        if last is None or last != batch_id - 1:
            raise RuntimeError(f"the leaders table {table} lacks the batches before {batch_id}; start anew with an empty checkpoint")
        current = spark.read.parquet(_version(table, last))
        _publish(_leaders_of(current.unionByName(conform(batch).select(*LEADER_COLUMNS))), table, batch_id)

    return apply


def start_leaders_stream(
    spark: SparkSession,
    snapshot: DataFrame,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Seed the table from ``snapshot`` and start the history stream with an ``availableNow`` trigger."""
    seed_leaders(snapshot, table)
    feed = read_stream(spark, source, extracts.HISTORY_SCHEMA, max_files_per_trigger)
    return (
        feed.writeStream.foreachBatch(merge_batch(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_leaders_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored leaders table in its published columns."""
    last = _published(spark, table)
    if last is None:
        raise FileNotFoundError(f"no leaders table at {table}")
    stored = spark.read.parquet(_version(table, last))
    return stored.select(
        F.col("year").cast("int"), "country_name", "ladder_score", F.lit(1).cast("int").alias("year_rank")
    )


def leaders_per_year_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the history under ``base`` against its snapshot into a new leaders table."""
    run = fresh_folder(spark, "leaders")
    table, checkpoint = os.path.join(run, "table"), os.path.join(run, "checkpoint")
    snapshot = extracts.read_snapshot(spark, base)
    query = start_leaders_stream(spark, snapshot, extracts.stream_path(base, extracts.HISTORY), table, checkpoint)
    run_to_end(query)
    return read_leaders_table(spark, table)

"""The correction feed as a stream: latest revision per figure, and arrivals per day.

Redelivered records are removed by a streaming deduplication on
``revision_id`` whose state lives in the checkpoint, so a copy arriving any
number of batches later is still recognised.  Aggregates are kept in Spark's
state store; the stored tables only receive their current values, which makes
re-applying a batch after a restart harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.arithmetic import area_key
from panelrank.plans.revisions import FIGURE, LATEST_COLUMNS
from panelrank.sources import extracts
from panelrank.sources.storage import fresh_folder
from panelrank.streaming.common import read_stored, read_stream, run_to_end, use_rocksdb_state

DAY = "1 day"
BATCH = "batch"


def figure_state(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: latest (received_at, revision_id, value) and revision count per figure."""
    unique = feed.dropDuplicates(["revision_id"]).withColumn("area_key", area_key("country_name"))
    return unique.groupBy(*FIGURE).agg(
        F.max(F.struct("received_at", "revision_id", "value")).alias("_latest"),
        F.count(F.lit(1)).alias("revisions"),
    )


def _flatten(state: DataFrame) -> DataFrame:
    return state.select(
        *FIGURE,
        F.col("_latest.value").alias("value"),
        F.col("_latest.received_at").alias("received_at"),
        F.col("_latest.revision_id").alias("revision_id"),
        "revisions",
    )


def store_changes(table: str):
    """foreachBatch function adding a batch's changed figures to the stored table.

    Every batch has a folder of its own, which a repeated batch writes again; no stored figure
    is read, moved or deleted, so a job that is stopped at any moment loses nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        _flatten(batch).write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))

    return apply


def start_latest_revisions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the latest-revision job; returns the ``StreamingQuery``.

    Each batch stores only the figures it changed.
    """
    use_rocksdb_state(spark)
    feed = read_stream(spark, source, extracts.REVISIONS_SCHEMA, max_files_per_trigger)
    writer = (
        figure_state(feed)
        .writeStream.outputMode("update")
        .foreachBatch(store_changes(table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    """The current figures: of every stored figure the version of its last batch."""
    stored = read_stored(spark, table)
    if stored is None:
        raise FileNotFoundError(f"no latest-revision table at {table}")
    rest = [c for c in LATEST_COLUMNS if c not in FIGURE]
    newest = stored.groupBy(*FIGURE).agg(F.max(F.struct(BATCH, *rest)).alias("_newest"))
    return newest.select(*FIGURE, *[F.col(f"_newest.{c}").alias(c) for c in rest]).select(*LATEST_COLUMNS)


def day_counts_state(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregates per UTC day of arrival.

    (distinct revisions and withdrawals, distinct area keys); each deduplicates
    on its own key in the state store before counting, which keeps both exact
    without a distinct aggregate.
    """
    day = F.window("received_at", DAY)
    per_revision = (
        feed.dropDuplicates(["revision_id"])
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count_if(F.col("value").isNull()).alias("withdrawals"),
        )
    )
    per_area = (
        feed.select(day.alias("day"), area_key("country_name").alias("area_key"))
        .dropDuplicates(["day", "area_key"])
        .groupBy("day")
        .agg(F.count("area_key").alias("areas"))
    )
    return per_revision, per_area


def _overwrite(table: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return apply


def start_day_counts(
    spark: SparkSession,
    source: str,
    tables: tuple[str, str],
    checkpoints: tuple[str, str],
    max_files_per_trigger: int | None = None,
):
    """Start both per-day counting queries with an ``availableNow`` trigger; returns them."""
    use_rocksdb_state(spark)
    feed = read_stream(spark, source, extracts.REVISIONS_SCHEMA, max_files_per_trigger)
    queries = []
    for frame, table, ckpt in zip(day_counts_state(feed), tables, checkpoints):
        # Complete mode re-emits every day each batch: the table is one row per day.
        q = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(_overwrite(table))
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    return queries


def read_day_counts(spark: SparkSession, tables: tuple[str, str]) -> DataFrame:
    """Join the two stored per-day tables into one row per day."""
    revs = spark.read.parquet(tables[0])
    areas = spark.read.parquet(tables[1])
    joined = revs.join(areas, "day", "full_outer")
    return joined.select(
        F.col("day.start").alias("day_start"),
        F.col("day.end").alias("day_end"),
        F.coalesce("revisions", F.lit(0)).cast("long").alias("revisions"),
        F.coalesce("withdrawals", F.lit(0)).cast("long").alias("withdrawals"),
        F.coalesce("areas", F.lit(0)).cast("long").alias("areas"),
    )


# ---------------------------------------------------------------- runners over stored extracts


def revisions_stream_latest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed stored under ``base`` through the latest-revision job into a new table."""
    run = fresh_folder(spark, "latest-revisions")
    table, checkpoint = os.path.join(run, "table"), os.path.join(run, "checkpoint")
    run_to_end(start_latest_revisions(spark, extracts.stream_path(base, extracts.REVISIONS), table, checkpoint))
    return read_latest_table(spark, table)


def revisions_daily_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed stored under ``base`` through the per-day counting job."""
    run = fresh_folder(spark, "daily-counts")
    tables = (os.path.join(run, "revisions"), os.path.join(run, "areas"))
    checkpoints = (os.path.join(run, "checkpoint-revisions"), os.path.join(run, "checkpoint-areas"))
    for q in start_day_counts(spark, extracts.stream_path(base, extracts.REVISIONS), tables, checkpoints):
        run_to_end(q)
    return read_day_counts(spark, tables)

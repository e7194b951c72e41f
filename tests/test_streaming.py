"""Streaming jobs against their batch counterparts, over several arrival files and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelrank.operators.ranking import leaders
from panelrank.plans.panel import build_panel
from panelrank.plans.revisions import latest_per_figure
from panelrank.sources import extracts
from panelrank.streaming.common import run_to_end
from panelrank.streaming.leaders import leaders_per_year_stream, read_leaders_table, start_leaders_stream
from panelrank.streaming.revisions import (
    read_day_counts,
    read_latest_table,
    revisions_daily_counts_stream,
    revisions_stream_latest,
    start_day_counts,
    start_latest_revisions,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, folder, files):
    slot = F.floor(F.rand(3) * files).cast("int")
    df.repartitionById(files, slot).write.parquet(folder)


def test_latest_revisions_stream_with_restart_matches_batch(spark, odd):
    feed = extracts.read_revisions(spark, odd)
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "feed")
    _split(feed, source, 5)
    table, ckpt = os.path.join(run, "table"), os.path.join(run, "ckpt")
    # first run applies two files, the second resumes from the checkpoint
    first = start_latest_revisions(spark, source, table, ckpt, max_files_per_trigger=2)
    first.awaitTermination()
    first_rows = read_latest_table(spark, table).count()
    second = start_latest_revisions(spark, source, table, ckpt, max_files_per_trigger=1)
    run_to_end(second)
    got = read_latest_table(spark, table)
    assert first_rows > 0
    assert got.columns == list(latest_per_figure(feed).columns)
    assert _rows(got) == _rows(latest_per_figure(feed))


def test_day_counts_stream_counts_every_record_once(spark, odd):
    feed = extracts.read_revisions(spark, odd)
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "feed")
    _split(feed, source, 4)
    tables = (os.path.join(run, "r"), os.path.join(run, "a"))
    ckpts = (os.path.join(run, "cr"), os.path.join(run, "ca"))
    for q in start_day_counts(spark, source, tables, ckpts, max_files_per_trigger=1):
        run_to_end(q)
    got = read_day_counts(spark, tables)
    unique = feed.dropDuplicates(["revision_id"])
    assert got.agg(F.sum("revisions")).first()[0] == unique.count()
    assert got.agg(F.sum("withdrawals")).first()[0] == unique.filter(F.col("value").isNull()).count()


def test_leaders_stream_matches_batch_and_skips_replays(spark, odd):
    snapshot = extracts.read_snapshot(spark, odd)
    history = extracts.read_history(spark, odd)
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "history")
    _split(history, source, 4)
    table, ckpt = os.path.join(run, "table"), os.path.join(run, "ckpt")
    run_to_end(start_leaders_stream(spark, snapshot, source, table, ckpt, max_files_per_trigger=1))
    got = read_leaders_table(spark, table)
    want = leaders(build_panel(snapshot, history), ["year"], "ladder_score").select(
        "year", "country_name", "ladder_score", F.lit(1).alias("year_rank")
    )
    assert _rows(got) == _rows(want)
    # starting again with the same checkpoint finds nothing new and changes nothing
    run_to_end(start_leaders_stream(spark, snapshot, source, table, ckpt, max_files_per_trigger=1))
    assert _rows(read_leaders_table(spark, table)) == _rows(want)


def test_streams_find_columns_by_header(spark, odd):
    """Human headers, other column order and other types give the answers of the plain extracts."""
    base = tempfile.mkdtemp(prefix="headers-")
    for name in (extracts.SNAPSHOT, extracts.HISTORY, extracts.REVISIONS):
        table = extracts.read_raw(spark, odd, name)
        if "year" in table.columns:
            table = table.withColumn("year", F.col("year").cast("long"))
        named = table.toDF(*[f" {c.replace('_', ' ').capitalize()}" for c in table.columns])
        named.select(*reversed(named.columns)).write.parquet(extracts.table_path(base, name))
    for job in (leaders_per_year_stream, revisions_stream_latest, revisions_daily_counts_stream):
        rows = _rows(job(spark, base))
        assert rows and rows == _rows(job(spark, odd))


def test_command_line_streams(spark, odd):
    from panelrank.__main__ import main

    run = tempfile.mkdtemp(prefix="cli-stream-")
    feed_dir, hist_dir = os.path.join(run, "feed"), os.path.join(run, "history")
    _split(extracts.read_revisions(spark, odd), feed_dir, 2)
    _split(extracts.read_history(spark, odd), hist_dir, 2)
    latest, leaders_table = os.path.join(run, "latest"), os.path.join(run, "leaders")
    main(["stream-revisions", "--source", feed_dir, "--table", latest, "--checkpoint", os.path.join(run, "c1")])
    main(
        [
            "stream-leaders",
            "--extracts",
            odd,
            "--source",
            hist_dir,
            "--table",
            leaders_table,
            "--checkpoint",
            os.path.join(run, "c2"),
        ]
    )
    assert _rows(read_latest_table(spark, latest)) == _rows(latest_per_figure(extracts.read_revisions(spark, odd)))
    assert read_leaders_table(spark, leaders_table).count() > 0

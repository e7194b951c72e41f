"""Tables stored with human headers, as folders of part files or as CSV, and tables written by interrupted jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelrank.functions.names import HeaderCollisionError
from panelrank.plans import comparisons, panel, quality, report, revisions
from panelrank.sources import extracts
from panelrank.streaming import leaders, revisions as revision_stream
from panelrank.streaming.common import run_to_end

NAMES = (extracts.SNAPSHOT, extracts.HISTORY, extracts.REVISIONS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def as_folders(spark, small, tmp_path):
    for name in NAMES:
        extracts.read_raw(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_human_headers(spark, small, tmp_path):
    for name in NAMES[:2]:
        table = extracts.read_raw(spark, small, name)
        table.toDF(*[f" {c.replace('_', ' ').title()} " for c in table.columns]).write.parquet(str(tmp_path / f"{name}.parquet"))
    base = str(tmp_path)
    assert _rows(panel.load_panel(spark, base)) == _rows(panel.load_panel(spark, small))
    assert quality.normalize_column_names(spark, base).first().raw_name == " Country Name "
    assert quality.profile_raw_extracts(spark, base).where("non_null > 0").count() == quality.profile_raw_extracts(spark, small).count()


def test_colliding_and_missing_headers_fail(spark, small, tmp_path):
    snapshot = extracts.read_raw(spark, small, extracts.SNAPSHOT)
    with pytest.raises(HeaderCollisionError):
        extracts.conformed(snapshot.withColumn("Ladder score", F.lit(1.0)), extracts.SNAPSHOT_SCHEMA)
    with pytest.raises(ValueError, match="ladder_score"):
        extracts.conformed(snapshot.drop("ladder_score"), extracts.SNAPSHOT_SCHEMA)


def test_streams_read_folder_tables(spark, small, as_folders):
    assert _rows(leaders.leaders_per_year_stream(spark, as_folders)) == _rows(leaders.leaders_per_year_stream(spark, small))
    assert _rows(revision_stream.revisions_stream_latest(spark, as_folders)) == _rows(revisions.latest_revision_per_figure(spark, small))


def test_leaders_survive_an_interrupted_write(spark, small, as_folders, tmp_path, monkeypatch):
    table, checkpoint = str(tmp_path / "leaders"), str(tmp_path / "checkpoint")
    source, snapshot = extracts.stream_path(as_folders, extracts.HISTORY), extracts.read_snapshot(spark, small)
    publish = leaders._publish

    def broken(leading, where, batch):
        if batch == 1:
            leading.limit(0).write.parquet(leaders._version(where, batch))
            raise OSError("stopped while writing")
        publish(leading, where, batch)

    monkeypatch.setattr(leaders, "_publish", broken)
    with pytest.raises(Exception, match="stopped while writing"):
        run_to_end(leaders.start_leaders_stream(spark, snapshot, source, table, checkpoint, max_files_per_trigger=1))
    monkeypatch.setattr(leaders, "_publish", publish)
    run_to_end(leaders.start_leaders_stream(spark, snapshot, source, table, checkpoint, max_files_per_trigger=1))
    assert _rows(leaders.read_leaders_table(spark, table)) == _rows(leaders.leaders_per_year_stream(spark, small))


def test_writing_queries_leave_each_other_alone(spark, small):
    jobs = [panel.build_panel_from_extracts, report.write_result_overwrite, comparisons.top_mean_life_expectancy_since_2016, comparisons.top_mean_winner_2019_value]
    results = [job(spark, small) for job in jobs]
    counts = [r.count() for r in results]
    assert counts[0] == counts[1] > 0 and counts[2] == 1


def test_report_from_csv(spark, tmp_path):
    # Made up for the test: columns in another order, quotes and a line break in a name.
    (tmp_path / "wellbeing_snapshot.csv").write_text(
        ",".join(c.replace("_", " ").capitalize() for c in reversed(extracts.SNAPSHOT_SCHEMA.names))
        + '\n0.1,,0.9,70.5,0.8,11.0,7.1,7.3,0.05,7.2,Western Europe,"A ""b"",\nc"\n0.2,0.1,0.8,60.5,0.7,9.0,5.1,5.3,0.05,5.2,Western Europe,D\n'
    )
    history = {"country_name": "D", "year": "2020", "life_ladder": "5.0", "log_gdp_per_capita": "8.0", "healthy_life_expectancy_at_birth": "61.0"}
    names = extracts.HISTORY_SCHEMA.names[::-1]
    (tmp_path / "wellbeing_history.csv").write_text(",".join(names) + "\n" + ",".join(history.get(n, "") for n in names) + "\n")
    written = report.write_answers(*report.read_extracts(spark, str(tmp_path), csv=True), str(tmp_path / "out"))
    got = {r.question: (r.country_name, r.value) for r in report.answer_rows(written).collect()}
    assert got["1"] == ('A "b",\nc', 7.2)
    assert got["4"] == ("D", 1.0) and got["5"] == (None, 25.0)


def test_volatility_and_coverage(spark):
    rows = [("a", 2019, 4.0), ("a", 2020, 6.0), ("a", 2020, 6.0), ("a", 2020, 8.0), ("b", 2020, 1.0), ("c", 2020, None), (None, 2020, 1.0)]
    frame = spark.createDataFrame(rows, "country_name string, year int, ladder_score double")
    got = {r.country_name: (r.ladder_stddev, r.years) for r in comparisons.ladder_volatility(frame).collect()}
    assert got == {"a": (pytest.approx(4.5**0.5), 2), "b": (None, 1), "c": (None, 0)}
    feed = [(1, "A ", 2020, "life_ladder", 1.0), (2, "a", 2020, "generosity", None), (2, "a", 2020, "generosity", None), (3, "z", 2020, "generosity", 2.0)]
    feed = spark.createDataFrame(feed, "revision_id bigint, country_name string, year int, indicator string, value double")
    feed = feed.withColumn("received_at", F.lit("2021-05-01").cast("timestamp")).withColumn("source", F.lit("x")).withColumn("note", F.lit(None).cast("string"))
    got = {tuple(r) for r in revisions.coverage_by_year(frame, feed).collect()}
    assert got == {(2019, 9, 0, 0, 0.0), (2020, 27, 1, 1, 2 / 27)}

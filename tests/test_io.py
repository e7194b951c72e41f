"""Reading CSV extracts, writing results, holding tables, spreading partitions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelrank.operators.partitioning import spread
from panelrank.plans.panel import load_panel
from panelrank.sources import extracts
from panelrank.sources.holding import held
from panelrank.sources.sinks import write_result


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_with_schema_and_inferred(spark, odd):
    snap = extracts.read_snapshot(spark, odd)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "snapshot")
    snap.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(folder)
    typed = extracts.read_csv(spark, folder, extracts.SNAPSHOT_SCHEMA)
    assert _rows(typed) == _rows(snap)
    inferred = extracts.read_csv(spark, folder)
    assert dict(inferred.dtypes)["ladder_score"] == "double"
    assert dict(inferred.dtypes)["country_name"] == "string"
    assert inferred.count() == snap.count()


def test_csv_raw_headers_normalise(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw")
    os.makedirs(folder)
    # made up for the test: a raw extract with human headers and an empty field
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("Country name,year,Life Ladder,Log GDP per capita,Healthy life expectancy at birth\n")
        fh.write('"Korea, South",2020,5.5,,70.1\n')
    from panelrank.plans.panel import conform

    got = conform(extracts.read_csv(spark, folder)).collect()
    assert [tuple(r) for r in got] == [("Korea, South", 2020, 5.5, None, 70.1)]


def test_csv_tells_empty_text_from_a_missing_field(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw")
    os.makedirs(folder)
    # made up for the test: quoted and unquoted empty fields of text and numbers
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write('Country name,Year,Life Ladder\n"",2020,\n,2019,""\nA,,1.5\n')
    schema = extracts.HISTORY_SCHEMA[:3]
    want = [("", 2020, None), (None, 2019, None), ("A", None, 1.5)]
    for read in (extracts.read_csv(spark, folder, schema), extracts.read_csv(spark, folder)):
        assert [tuple(r) for r in read.collect()] == want
    assert dict(read.dtypes)["Life Ladder"] == "double"


def test_write_twice_keeps_only_second_and_empty_reads_back(spark, small):
    base = tempfile.mkdtemp(prefix="out-")
    panel = load_panel(spark, small)
    write_result(panel, base, "r")
    second = panel.filter(F.col("year") == 2021)
    back = write_result(second, base, "r")
    assert back.count() == second.count()
    empty = write_result(panel.limit(0), base, "r")
    assert empty.count() == 0
    assert spark.read.parquet(os.path.join(base, "r")).dtypes == panel.dtypes


def test_held_releases_only_what_it_held(spark, small):
    panel = load_panel(spark, small)
    other = extracts.read_revisions(spark, small)
    other.cache()
    with held(panel) as (p,):
        assert p.is_cached
        p.count()
    assert not panel.is_cached
    assert other.is_cached
    other.unpersist()


def test_spread_is_exact_and_balanced(spark, small):
    panel = load_panel(spark, small)
    for n in (1, 3, 7):
        spread_ = spread(panel, n)
        assert spread_.rdd.getNumPartitions() == n
        sizes = spread_.rdd.glom().map(len).collect()
        assert max(sizes) - min(sizes) <= 1
        assert _rows(spread_) == _rows(panel)


def test_command_line_report(spark, small):
    from panelrank.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    main(["report", "--extracts", small, "--out", out])
    written = sorted(os.listdir(out))
    assert "q1_happiest_area" in written and "q6_winner_2019_value" in written
    assert spark.read.parquet(os.path.join(out, "q1_happiest_area")).count() == 1

"""The monthly answers against the whole report, run on the corrections of one month after another."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelrank.plans.monthly import held_values, mean_per_period, monthly_answers, monthly_values, report_as_known_each_month
from panelrank.plans.report import answer_rows, write_answers
from panelrank.plans.revisions import revised_history
from panelrank.sources import extracts
from panelrank.sources.storage import output_root
from tests.oracle import assert_same_rows


def as_reported(spark, base, until, folder):
    """The report's answers, given the corrections received before ``until``."""
    feed = extracts.read_revisions(spark, base).where(F.col("received_at") < F.lit(until))
    written = write_answers(extracts.read_snapshot(spark, base), revised_history(extracts.read_history(spark, base), feed), folder)
    return answer_rows(written)


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_months_match_the_report(spark, request, tmp_path, dataset):
    base = request.getfixturevalue(dataset)
    got = report_as_known_each_month(spark, base)
    months = sorted(r[0] for r in got.select("month").distinct().collect())
    assert len(months) == extracts.read_revisions(spark, base).select(F.trunc("received_at", "month")).distinct().count()
    for month in (months[0], months[len(months) // 2], months[-1]):
        after = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        want = as_reported(spark, base, after, str(tmp_path / str(month)))
        own = got.where(F.col("month") == F.lit(month)).drop("month")
        assert_same_rows(own.columns, own.collect(), want.columns, want.collect())
    stored = os.path.join(output_root(spark), "results", "report_by_month", f"month={months[0]}")
    assert spark.read.parquet(stored).count() == got.where(F.col("month") == F.lit(months[0])).count()


def test_withdrawn_and_restored_figure(spark, small):
    """A figure is null from its withdrawal until a later revision; redelivered revisions change nothing."""
    history = extracts.read_history(spark, small).limit(0)
    line = spark.createDataFrame([("Aland", 2020, 5.0, 9.0), ("Beland", 2020, 4.0, 8.0)], "country_name string, year int, life_ladder double, log_gdp_per_capita double")
    history = history.unionByName(line, allowMissingColumns=True)
    feed = [(i, dt.datetime(2021, m, 28, 23, 59, tzinfo=dt.timezone.utc), " ALAND", 2020, "log_gdp_per_capita", v) for i, m, v in ((1, 1, None), (2, 2, None), (3, 4, 9.5), (3, 4, 9.5))]
    revisions = spark.createDataFrame(feed, "revision_id long, received_at timestamp, country_name string, year int, indicator string, value double")
    answers = monthly_answers(extracts.read_snapshot(spark, small), history, revisions).where("question = '4'").orderBy("month")
    assert [(r.month.month, r.country_name, r.value) for r in answers.collect()] == [(1, "Beland", 2.0), (2, "Beland", 2.0), (4, "Aland", 1.0)]


def test_no_revisions_no_months(spark, small):
    frames = (extracts.read_snapshot(spark, small), extracts.read_history(spark, small), extracts.read_revisions(spark, small).limit(0))
    assert monthly_answers(*frames).count() == 0


def test_lines_are_repeated_per_period_not_per_month(spark):
    """A line has one row, and one more for each month that changed it, however many months there are."""
    month = [dt.date(2021, m, 1) for m in range(1, 13)]
    feed = [(m, dt.datetime(2021, m, 5, tzinfo=dt.timezone.utc), "Aland" if m == 6 else "Elsewhere", 2018, "healthy_life_expectancy_at_birth", 70.0) for m in range(1, 13)]
    changes = monthly_values(spark.createDataFrame(feed, "revision_id long, received_at timestamp, country_name string, year int, indicator string, value double"))
    lines = [("Aland", 2018, 5.0, 9.0, 60.0), ("Aland", 2019, 5.0, 9.0, 64.0), ("Beland", 2018, 4.0, 8.0, None)]
    lines = spark.createDataFrame(lines, "country_name string, year int, ladder_score double, logged_gdp_per_capita double, healthy_life_expectancy double")
    own = changes.where("area_key = 'aland'").withColumnRenamed("year", "_year")
    none = F.array().cast(changes.schema["changes"].dataType)
    lines = lines.join(own, (F.lower("country_name") == F.col("area_key")) & (F.col("year") == F.col("_year")), "left").withColumn("changes", F.coalesce("changes", none))
    held = held_values(lines, F.lit(month[0]))
    rows = {(r.country_name, r.year, r.since, r.until, r.healthy_life_expectancy) for r in held.collect()}
    assert rows == {("Aland", 2018, month[0], month[5], 60.0), ("Aland", 2018, month[5], None, 70.0), ("Aland", 2019, month[0], None, 64.0), ("Beland", 2018, month[0], None, None)}
    means = {tuple(r) for r in mean_per_period(held, "healthy_life_expectancy").collect()}
    assert means == {(month[0], month[5], "Aland", 62.0), (month[5], None, "Aland", 67.0), (month[0], None, "Beland", None)}

"""Plan shapes that keep the jobs scalable, and answers that do not depend on layout or mode."""

from __future__ import annotations

import pytest

from panelrank.operators.partitioning import spread
from panelrank.plans import comparisons, leaderboards, quality, revisions, statistics
from panelrank.plans.panel import conform, load_panel
from panelrank.sources import extracts
from tests.oracle import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    leaderboards.top10_happiest_2021,
    leaderboards.continent_labels_2021,
    leaderboards.rank_within_continent_2021,
    leaderboards.happiness_rank_per_year,
    leaderboards.leaders_per_year,
    leaderboards.top10_per_year,
    leaderboards.leaders_by_continent_per_year,
    leaderboards.most_frequent_leader_by_continent,
    leaderboards.area_best_year,
    leaderboards.area_rank_trajectory,
    comparisons.richest_area_rank_every_year,
    comparisons.richest_area_rank_on_each_measure_2020,
    comparisons.mean_gdp_change_by_continent,
    comparisons.area_ladder_change_2020_2021,
    comparisons.top_mean_life_expectancy_by_continent,
    quality.profile_raw_extracts,
    quality.panel_key_duplicates,
    revisions.latest_revision_per_figure,
    revisions.leaders_per_year_after_revisions,
    statistics.approx_median_ladder_per_year,
    statistics.ladder_fit_outliers,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, small, job):
    text = plan_text(job(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_is_take_ordered(spark, small):
    snap = extracts.read_snapshot(spark, small)
    assert "TakeOrderedAndProject" in plan_text(leaderboards.happiest_area(snap))


def test_top_per_year_limits_before_the_shuffle(spark, small):
    df = leaderboards.top_per_year(load_panel(spark, small))
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_rank_of_richest_sorts_no_year(spark, small):
    rows = conform(extracts.read_history(spark, small)).filter("year = 2020")
    text = plan_text(comparisons.richest_rank(rows))
    assert "Window" not in text
    assert "TakeOrderedAndProject" in text


def test_year_filter_reaches_the_scan(spark, small):
    rows = conform(extracts.read_history(spark, small)).filter("year = 2020")
    text = plan_text(rows)
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2020)]" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(leaderboards.year_leaders(load_panel(spark, small)))
    assert "social_support" not in text
    assert "regional_indicator" not in text


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def assert_same(a, b):
    """Same rows; doubles may differ in the last bits, as sums depend on their order."""
    assert_same_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])


@pytest.mark.parametrize(
    "question",
    [leaderboards.most_frequent_leader, leaderboards.rank_per_year, leaderboards.top_per_year, comparisons.yearly_means],
    ids=lambda f: f.__name__,
)
def test_answers_do_not_depend_on_partitioning(spark, odd, question):
    panel = load_panel(spark, odd)
    assert_same(question(spread(panel, 5)), question(panel))
    assert_same(question(panel.repartition(11, "country_name")), question(panel))


def test_answers_do_not_depend_on_ansi_mode(spark, odd):
    panel = load_panel(spark, odd)
    snapshot, history = extracts.read_snapshot(spark, odd), extracts.read_history(spark, odd)
    before = (
        _rows(leaderboards.rank_per_year(panel)),
        _rows(comparisons.mean_change(history, snapshot)),
        _rows(comparisons.year_over_year(panel)),
    )
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = (
            _rows(leaderboards.rank_per_year(panel)),
            _rows(comparisons.mean_change(history, snapshot)),
            _rows(comparisons.year_over_year(panel)),
        )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert before == after

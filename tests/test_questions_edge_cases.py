"""The six questions on a hand-made panel with ties, rank gaps, nulls and rule traps.

All names and figures here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelrank.plans import comparisons, leaderboards
from panelrank.plans.panel import build_panel, conform
from panelrank.sources.extracts import HISTORY_SCHEMA, SNAPSHOT_SCHEMA

# country, region, year, ladder, gdp, life (made up for the test)
ROWS = [
    ("Finland", "Western Europe", 2021, 7.8, 10.0, 72.0),
    ("Denmark", "Western Europe", 2021, 7.8, 11.0, 73.0),
    ("Australia", "North America and ANZ", 2021, 7.2, None, 74.0),
    ("Israel", "Middle East and North Africa", 2021, 7.1, 10.5, 74.0),
    ("Japan", "East Asia", 2021, 5.9, 10.5, 75.0),
    ("Libya", "Middle East and North Africa", 2021, 5.4, 9.5, 62.0),
    ("Kenya", "Sub-Saharan Africa", 2021, 4.6, 8.5, 60.0),
    ("Finland", None, 2020, 7.9, 10.0, 72.0),
    ("Denmark", None, 2020, 7.5, 10.5, 73.0),
    ("Israel", None, 2020, 7.5, 10.5, 74.0),
    ("Japan", None, 2020, 6.1, 11.0, None),
    ("Kenya", None, 2020, 4.5, None, 61.0),
    ("Denmark", None, 2019, 7.7, 10.5, 72.5),
    ("Japan", None, 2019, 5.9, 10.5, 76.0),
    ("Kenya", None, 2016, 4.4, 8.0, 99.0),
    ("Israel", None, 2015, None, None, None),
]


@pytest.fixture(scope="module")
def extracts(spark):
    snap_rows = [
        (c, r, lad, None, None, None, g, None, life, None, None, None)
        for c, r, y, lad, g, life in ROWS
        if y == 2021
    ]
    hist_rows = [
        (c, y, lad, g, None, life, None, None, None, None, None) for c, r, y, lad, g, life in ROWS if y < 2021
    ]
    return spark.createDataFrame(snap_rows, SNAPSHOT_SCHEMA), spark.createDataFrame(hist_rows, HISTORY_SCHEMA)


def test_panel_shape(extracts):
    snap, hist = extracts
    panel = build_panel(snap, hist)
    assert panel.count() == 16
    assert panel.dtypes == [
        ("country_name", "string"),
        ("year", "int"),
        ("ladder_score", "double"),
        ("logged_gdp_per_capita", "double"),
        ("healthy_life_expectancy", "double"),
    ]


def test_q1_tie_goes_to_smallest_name(extracts):
    got = leaderboards.happiest_area(extracts[0]).collect()
    assert [tuple(r) for r in got] == [("Denmark", 7.8)]


def test_q2_leaders_by_continent(extracts):
    got = leaderboards.happiest_by_continent(extracts[0]).collect()
    by = {}
    for r in got:
        by.setdefault(r["continent"], set()).add(r["country_name"])
    assert by == {"Europe": {"Denmark", "Finland"}, "Asia": {"Israel"}, "Africa": {"Kenya"}, "Oceania": {"Australia"}}
    assert {r["happy_by_continent_rank"] for r in got} == {1}


def test_q3_shared_first_place_and_all_null_year(extracts):
    panel = build_panel(*extracts)
    leaders_ = leaderboards.year_leaders(panel).collect()
    assert ("Israel", 2015) in {(r["country_name"], r["year"]) for r in leaders_}
    got = leaderboards.most_frequent_leader(panel).collect()
    assert [tuple(r) for r in got] == [("Denmark", 2)]


def test_q4_rank_is_taken_before_the_pick(extracts):
    rows = conform(extracts[1]).filter(F.col("year") == 2020)
    got = comparisons.richest_rank(rows).first()
    assert (got["country_name"], got["happiness_ranking"]) == ("Japan", 4)


def test_q5_mean_change(extracts):
    snap, hist = extracts
    got = comparisons.mean_change(hist, snap).first()
    assert got["base_mean"] == pytest.approx(10.5)
    assert got["target_mean"] == pytest.approx(10.0)
    assert got["pct_change"] == pytest.approx(-4.761904761904762)
    assert got["direction"] == "decrease"


def test_q6_top_mean_and_its_2019_value(extracts):
    panel = build_panel(*extracts)
    winner = comparisons.top_mean_life(panel)
    w = winner.first()
    assert (w["country_name"], w["avg_healthy_life_expectancy"], w["num_registers"]) == ("Japan", 75.5, 3)
    rows = comparisons.winner_rows_at(panel, winner).collect()
    assert [tuple(r) for r in rows] == [("Japan", 2019, 76.0)]


def test_q6_strict_bound(extracts):
    panel = build_panel(*extracts)
    got = {r["country_name"]: r["num_registers"] for r in comparisons.mean_life_per_area(panel).collect()}
    assert got["Kenya"] == 2


def test_empty_input_gives_no_rows(spark):
    snap = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    panel = build_panel(snap, hist)
    assert leaderboards.happiest_area(snap).count() == 0
    assert leaderboards.most_frequent_leader(panel).count() == 0
    assert comparisons.richest_rank(conform(hist)).count() == 0
    got = comparisons.mean_change(hist, snap).first()
    assert (got["pct_change"], got["direction"]) == (None, None)


def test_questions_take_other_columns(spark):
    # made up for the test: a panel of cities by quarter with a different measure name
    df = spark.createDataFrame(
        [("Oslo", 1, 3.0), ("Bergen", 1, 5.0), ("Oslo", 2, 4.0), ("Bergen", 2, 4.0), ("Oslo", 3, 9.0)],
        "city string, quarter int, sales double",
    )
    got = leaderboards.most_frequent_leader(df, entity="city", period="quarter", measure="sales").collect()
    assert [tuple(r) for r in got] == [("Bergen", 2)]  # Bergen and Oslo both win twice
    top = leaderboards.happiest_area(df, entity="city", measure="sales").collect()
    assert [tuple(r) for r in top] == [("Oslo", 9.0)]
    change = comparisons.period_change(df, "sales", 1, 3, period="quarter").first()
    assert (change["base_mean"], change["target_mean"], change["pct_change"]) == (4.0, 9.0, 125.0)


def test_q4_richest_row_with_a_null_score_ranks_after_all_scores(spark):
    # made up for the test: the richest area has no ladder score that year
    rows = [
        ("Aland", 2020, None, 12.0, 70.0),
        ("Borland", 2020, 6.0, 10.0, 71.0),
        ("Corland", 2020, 5.0, 9.0, None),
        ("Dorland", 2020, None, 8.0, 69.0),
    ]
    df = spark.createDataFrame(
        rows,
        "country_name string, year int, ladder_score double, logged_gdp_per_capita double, healthy_life_expectancy double",
    )
    got = comparisons.richest_rank(df).first()
    assert (got["country_name"], got["happiness_ranking"]) == ("Aland", 3)
    measures = {r["measure"]: r["rank"] for r in comparisons.richest_rank_on_measures(df).collect()}
    assert measures == {"ladder_score": 3, "healthy_life_expectancy": 2}

"""Changes of a continent's mean score, on a few made-up areas."""

from __future__ import annotations

import pytest

from panelrank.plans.continent_changes import change_explained, scores_by_area

PANEL = [("A", 2019, 4.0), ("A", 2020, 5.0), ("B", 2019, 6.0), ("B", 2020, 6.0), ("C", 2020, 8.0), ("D", 2019, 3.0), (None, 2020, 1.0), ("A", None, 1.0)]
REGIONS = [("A", 2005, "East Asia"), ("B", 2005, "East Asia"), ("B", 2020, "Western Europe"), ("C", 2005, "East Asia"), ("D", 2010, "East Asia"), ("D", 2010, "East Asia")]


@pytest.fixture
def areas(spark):
    panel = spark.createDataFrame(PANEL, "country_name string, year int, ladder_score double")
    return scores_by_area(panel, spark.createDataFrame(REGIONS, "country_name string, from_year int, regional_indicator string"))


def test_moved_and_uncovered_areas(areas):
    rows = [tuple(r) for r in change_explained(areas).collect()]
    # A stays (4 to 5), B moves away, C is new and D is no longer surveyed.
    assert rows == [("Asia", 2020, 2, 6.5, pytest.approx(6.5 - 13 / 3), 1.0, pytest.approx(-2 / 3), pytest.approx(3 / 2 + 1 / 3))]


def test_scores_are_joined_once_as_one_row_per_area(areas):
    """Sorting every score for several joins and groups took memory that grew with areas times years."""
    assert areas.count() == 4
    plan = change_explained(areas)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1

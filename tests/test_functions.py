"""Header normalisation, continent rules and the change arithmetic."""

from __future__ import annotations

import pytest

from panelrank.functions.arithmetic import area_key, direction, percent_change
from panelrank.functions.continents import continent_of
from panelrank.functions.names import HeaderCollisionError, normalize_columns, normalize_name, normalized_names


def test_normalize_name():
    assert normalize_name("  Healthy life expectancy at birth ") == "healthy_life_expectancy_at_birth"
    assert normalize_name("Ladder  score") == "ladder__score"


def test_collision_fails():
    with pytest.raises(HeaderCollisionError):
        normalized_names(["Country name", "country_name "])


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], ["Country name", " Ladder score "])
    assert normalize_columns(df).columns == ["country_name", "ladder_score"]


# (area, region, expected continent); pairings made up for the test
CONTINENT_CASES = [
    ("Australia", "North America and ANZ", "Oceania"),
    ("New Zealand", None, "Oceania"),
    ("Canada", "North America and ANZ", "America"),
    ("Israel", "Middle East and North Africa", "Asia"),
    ("Libya", "Middle East and North Africa", "Asia"),
    ("Lybia", "Middle East and North Africa", "Africa"),
    ("Morocco", "Middle East and North Africa", "Africa"),
    ("Palestinian Territories", "Middle East and North Africa", "Africa"),
    ("Jordan", "Middle East and North Africa ", "Asia"),
    ("Kenya", "Sub-Saharan Africa", "Africa"),
    ("Japan", "East Asia", "Asia"),
    ("Poland", "Central and Eastern Europe", "Europe"),
    ("Armenia", "Commonwealth of Independent States", "Unknown"),
    ("Fiji", "Pacific Islands", "Not classified"),
    ("Ghana", "sub-saharan africa", "Not classified"),
    ("Ghana", None, "Not classified"),
    (None, "Middle East and North Africa", "Asia"),
    (None, None, "Not classified"),
]


def test_continent_rules(spark):
    df = spark.createDataFrame(CONTINENT_CASES, "country string, region string, want string")
    got = df.select("country", "region", "want", continent_of("country", "region").alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"], (r["country"], r["region"])


def test_percent_change_and_direction(spark):
    df = spark.createDataFrame(
        [(10.5, 10.0), (0.0, 1.0), (None, 1.0), (2.0, None), (2.0, 2.0), (1.0, 2.0)], "old double, new double"
    )
    got = df.select(percent_change("old", "new").alias("p")).select("p", direction("p").alias("d")).collect()
    assert got[0]["p"] == pytest.approx(-4.761904761904762) and got[0]["d"] == "decrease"
    assert [r["p"] for r in got[1:4]] == [None, None, None]
    assert [r["d"] for r in got[1:4]] == [None, None, None]
    assert (got[4]["p"], got[4]["d"]) == (0.0, "unchanged")
    assert (got[5]["p"], got[5]["d"]) == (100.0, "increase")


def test_area_key(spark):
    df = spark.createDataFrame([(" Costa Rica  ",), ("COSTA RICA",), ("costa\trica",), (None,)], "n string")
    got = [r[0] for r in df.select(area_key("n")).collect()]
    assert got == ["costa rica", "costa rica", "costa\trica", None]

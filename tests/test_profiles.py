"""Fits and groups against numpy, and the tables that an edition leaves behind."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.operators.counting import counts_above
from panelrank.operators.grouping import similar_groups
from panelrank.operators.regression import least_squares
from panelrank.operators.series import distinct_means, without_gaps
from panelrank.plans import editions, profiles
from panelrank.sources import extracts
from panelrank.sources.storage import output_root

MEASURES = ["ladder_score", *profiles.FACTORS]


def lines(spark, base):
    rows = extracts.read_snapshot(spark, base).select("country_name", *MEASURES).dropna(subset=MEASURES).distinct().collect()
    return [r.country_name for r in rows], np.array([tuple(r)[1:] for r in rows], float)


@pytest.mark.parametrize("dataset", ["small", "medium", "odd"])
def test_explained_parts_match_numpy(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    names, values = lines(spark, base)
    y, x = values[:, 0] - values[:, 0].mean(), values[:, 1:] - values[:, 1:].mean(0)
    want = x * np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.country_name: tuple(r)[1:] for r in profiles.ladder_score_explained_2021(spark, base).collect()}
    for i, name in enumerate(names):
        assert got[name] == pytest.approx((y[i], *want[i], y[i] - want[i].sum()), abs=1e-9)


def test_fit_with_dependent_and_constant_factors(spark):
    rows = spark.range(200).select((F.rand(1) * 3).alias("a"), F.rand(2).alias("b"), F.lit(7.5).alias("c"))
    rows = rows.withColumns({"d": 2 * F.col("a") - F.col("b"), "y": 4 + 3 * F.col("a") - 5 * F.col("b") + F.rand(3) * 0.1})
    rows = spark.createDataFrame(rows.collect())
    for factors in (["a", "b"], ["a", "b", "c", "d"]):
        fit = least_squares(rows, "y", factors)
        left = rows.select((F.col("y") - F.lit(fit.mean) - sum(fit.parts().values(), F.lit(0.0))).alias("left")).agg(F.sum(F.col("left") ** 2)).first()[0]
        assert left < 0.2
        assert fit.factors.get("c", (0, 0))[1] == 0
    assert least_squares(rows.limit(0), "y", ["a"]) is None


def cost(points, group):
    return sum(((points[group == g] - points[group == g].mean(0)) ** 2).sum() for g in np.unique(group))


def grouped(points, k, rng):
    """Plain k-means from a random start."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(60):
        group = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[group == g].mean(0) if (group == g).any() else points[rng.integers(len(points))] for g in range(k)])
    return group


@pytest.mark.parametrize("dataset", ["small", "medium", "odd"])
def test_groups_are_tight(spark, request, dataset):
    names, values = lines(spark, request.getfixturevalue(dataset))
    points = (values - values.mean(0)) / values.std(0, ddof=1)
    got = {r.country_name: r for r in profiles.area_groups_2021(spark, request.getfixturevalue(dataset)).collect()}
    assert got.keys() == set(names)
    group = np.array([got[n].group_no for n in names])
    rng = np.random.default_rng(0)
    assert cost(points, group) <= 1.05 * min(cost(points, grouped(points, 5, rng)) for _ in range(60))
    means = np.array([points[group == g].mean(0) for g in range(1, 6)])
    apart = np.sqrt(((points[:, None] - means) ** 2).sum(2))
    own = apart[np.arange(len(points)), group - 1]
    assert [got[n].distance for n in names] == pytest.approx(own)
    assert (own <= apart.min(1) + 1e-9).mean() >= 0.99
    levels = [values[group == g, 0].mean() for g in range(1, 6)]
    assert levels == sorted(levels, reverse=True)


def test_groups_of_few_profiles(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 2.0), ("c", 5.0, 2.0)], "name string, x double, y double")
    got = {r.name: (r.group_no, r.distance) for r in similar_groups(rows, ["x", "y"], 5, "x").collect()}
    assert got == {"c": (1, 0.0), "a": (2, 0.0), "b": (2, 0.0)}
    assert similar_groups(rows.limit(0), ["x", "y"], 5, "x").count() == 0


def test_counts_above_with_ties(spark):
    values, bounds = [1.0, 2.0, 2.0, 2.0, 5.0, None, -0.0], [2.0, 0.0, 9.0, None, 1.5, 5.0, -3.0]
    frame = spark.createDataFrame(list(zip(values * 50, bounds * 50, strict=True)), "v double, b double")
    got = {r.bound: r.above for r in counts_above(frame, "v", "b").collect()}
    assert got == {b: 50 * sum(v is not None and v > b for v in values) for b in bounds if b is not None}


def test_gaps_are_filled_between_neighbours(spark):
    rows = [("a", 2000, 1.0), ("a", 2000, 3.0), ("a", 2000, 3.0), ("a", 2004, 10.0), ("a", 2006, None), ("b", 2001, 5.0), ("b", 2002, None), ("b", 2006, 5.5)]
    frame = spark.createDataFrame(rows, "area string, year int, score double")
    got = without_gaps(distinct_means(frame, "area", "year", ["score"]), "area", "year", ["score"]).orderBy("area", "year").collect()
    want = [("a", 2000, 2.0, 0), ("a", 2001, 4.0, 1), ("a", 2002, 6.0, 1), ("a", 2004, 10.0, 0), ("a", 2006, None, 0)]
    want += [("b", 2001, 5.0, 0), ("b", 2002, 5.1, 1), ("b", 2004, 5.3, 1), ("b", 2006, 5.5, 0)]
    assert [tuple(r) for r in got] == [pytest.approx(w) if None not in w else w for w in want]


def test_edition_leaves_conflicts_and_quarantine(spark, odd):
    edition = editions.next_history_edition(spark, odd)
    stored = os.path.join(output_root(spark), "results")
    conflicts = spark.read.parquet(os.path.join(stored, "edition_conflicts"))
    figures = conflicts.groupBy("country_name", "year", "indicator").agg(F.count(F.lit(1)).alias("values"))
    assert figures.where("values < 2").count() == 0
    assert figures.count() == edition.agg(F.sum("conflicts")).first()[0] > 0
    assert spark.read.parquet(os.path.join(stored, "edition_quarantine")).where("reason is null").count() == 0


@pytest.mark.parametrize("dataset", ["small", "medium", "odd"])
def test_forecasts_beat_the_latest_score(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    got = profiles.ladder_surprise_2021(spark, base).collect()
    assert got and all(r.surprise == pytest.approx(r.ladder_score - r.expected) for r in got)
    records = {}
    past = extracts.read_history(spark, base).where("year < 2021 and country_name is not null and life_ladder is not null")
    for r in past.select("country_name", "year", "life_ladder").distinct().collect():
        records.setdefault(r.country_name, {}).setdefault(r.year, []).append(r.life_ladder)
    latest = {n: np.mean(years[max(years)]) for n, years in records.items()}
    known = [r for r in got if len(records[r.country_name]) >= 3]
    assert np.mean([abs(r.surprise) for r in known]) <= 0.8 * np.mean([abs(r.ladder_score - latest[r.country_name]) for r in known])


def test_forecasts_from_short_records(spark):
    columns = "country_name string, year int, life_ladder double"
    once = spark.createDataFrame([("a", 2019, 4.0), ("a", 2019, 4.0), ("b", 2020, 6.0), ("c", 2021, 1.0), ("d", 2018, None), (None, 2018, 3.0)], columns)
    assert {tuple(r) for r in profiles.score_forecasts(once).collect()} == {("a", 4.0), ("b", 6.0)}
    twice = once.unionByName(spark.createDataFrame([("b", 2018, 5.0)], columns))
    assert all(r.expected is not None for r in profiles.score_forecasts(twice).collect())

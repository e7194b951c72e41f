"""Approximate summaries within their stated error, and the fit against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.plans import statistics
from panelrank.plans.panel import load_panel
from panelrank.sources import extracts


@pytest.mark.parametrize("dataset", ["small", "medium", "odd"])
def test_median_within_rank_error(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    panel = load_panel(spark, base)
    got = {r["year"]: (r["scored"], r["median_ladder"]) for r in statistics.median_per_year(panel).collect()}
    values = {}
    for r in panel.select("year", "ladder_score").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        scored, median = got[year]
        assert scored == n
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == median]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_deciles_within_rank_error(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    snap = extracts.read_snapshot(spark, base)
    got = statistics.deciles(snap).orderBy("decile").collect()
    vals = sorted(r[0] for r in snap.select("ladder_score").collect() if r[0] is not None)
    n = len(vals)
    assert [r["decile"] for r in got] == list(range(1, 10))
    prev = -math.inf
    for r in got:
        target = math.ceil(r["decile"] * n / 10)
        positions = [i + 1 for i, v in enumerate(vals) if v == r["ladder_score"]]
        assert min(abs(p - target) for p in positions) <= 0.005 * n + 1e-9
        assert r["ladder_score"] >= prev
        prev = r["ladder_score"]


def test_distinct_areas_within_five_percent(spark, medium):
    panel = load_panel(spark, medium)
    got = statistics.distinct_areas_per_year(panel).collect()
    exact = {
        r["year"]: (r["rows"], r["areas"])
        for r in panel.groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("country_name").alias("areas"))
        .collect()
    }
    for r in got:
        rows, areas = exact[r["year"]]
        assert r["rows"] == rows
        assert abs(r["areas_estimate"] - areas) <= 0.05 * areas


@pytest.mark.parametrize("dataset", ["medium", "odd"])
def test_fit_matches_numpy_least_squares(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    panel = load_panel(spark, base)
    fit = statistics.ladder_fit(panel).first()
    rows = [
        (r[0], r[1], r[2])
        for r in panel.select("ladder_score", "logged_gdp_per_capita", "healthy_life_expectancy").collect()
        if None not in tuple(r)
    ]
    y = np.array([r[0] for r in rows])
    x = np.column_stack([np.ones(len(rows)), [r[1] for r in rows], [r[2] for r in rows]])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert fit["n"] == len(rows)
    assert fit["intercept"] == pytest.approx(coef[0], rel=1e-7)
    assert fit["coef_gdp"] == pytest.approx(coef[1], rel=1e-7)
    assert fit["coef_life"] == pytest.approx(coef[2], rel=1e-7)
    assert fit["r2"] == pytest.approx(r2, rel=1e-7)

    outliers = statistics.fit_outliers(panel).collect()
    s = np.std(resid, ddof=1)
    want = sorted(float(v) for v in resid[np.abs(resid) > 3 * s])
    assert sorted(r["residual"] for r in outliers) == pytest.approx(want, rel=1e-6)

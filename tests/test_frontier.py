"""Unbeaten rows against comparing every pair."""

from __future__ import annotations

import random

import pytest

from panelrank.operators.frontier import unbeaten

COLUMNS = "name string, year int, a double, b double, c double"


def brute_force(rows):
    rows = set(rows)
    beats = lambda q, p: q[1] == p[1] and q[2:] != p[2:] and all(x >= y for x, y in zip(q[2:], p[2:], strict=True))
    return {p for p in rows if not any(beats(q, p) for q in rows)}


@pytest.mark.parametrize("kind", ["spread", "ties", "surface", "one first value"])
def test_unbeaten_rows(spark, kind):
    rng = random.Random(kind)
    rows = []
    for i in range(1200):
        a, b = rng.random(), rng.random()
        values = {
            "spread": (a, b, rng.random()),
            "ties": tuple(float(rng.randrange(4)) for _ in range(3)),
            # No row of a falling surface beats another.
            "surface": (a, b, 2 - a - b - rng.random() * 0.01),
            "one first value": (7.0 if i % 3 else a, b, 1 - b + rng.random() * 0.01),
        }[kind]
        rows.append((f"n{rng.randrange(500)}", None if i % 7 == 0 else 2000 + i % 2, *values))
    frame = spark.createDataFrame(rows + rows[:50], COLUMNS).repartition(5)
    named = [r for r in rows if r[1] is not None]
    got = [tuple(r) for r in unbeaten(frame.dropna(), ["year"], ["a", "b", "c"]).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(named)


def test_unbeaten_of_nothing(spark):
    assert unbeaten(spark.createDataFrame([], COLUMNS), ["year"], ["a", "b", "c"]).count() == 0

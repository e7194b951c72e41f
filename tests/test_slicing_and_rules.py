"""Slicing, result lookup, stacking and ordered-rule labelling."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelrank.operators.rules import classify, first_match
from panelrank.operators.slicing import rows_for, slice_rows, stack
from panelrank.plans.panel import conform
from panelrank.sources import extracts


def test_slice_rows_equal_and_after(spark):
    df = spark.createDataFrame(
        [("a", 2019), ("a", 2020), ("b", 2017), (None, 2018), ("a", None)], "name string, year int"
    )
    got = sorted((tuple(r) for r in slice_rows(df, after={"year": 2017}).collect()), key=lambda r: r[1])
    assert got == [(None, 2018), ("a", 2019), ("a", 2020)]
    assert [tuple(r) for r in slice_rows(df, equals={"name": "a", "year": 2020}).collect()] == [("a", 2020)]


def test_slice_filter_reaches_the_scan(spark, small):
    rows = slice_rows(conform(extracts.read_history(spark, small)), equals={"year": 2019})
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,2019)" in text


def test_rows_for_keeps_left_rows_once_and_ignores_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "name string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
    for bounded in (False, True):
        got = sorted(r["v"] for r in rows_for(df, keys, ["name"], bounded=bounded).collect())
        assert got == [1, 2]


def test_stack_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    assert stack(a, b, a).count() == 3
    assert stack(a, b).columns == ["n", "s"]


def test_first_match_order_and_nulls(spark):
    df = spark.createDataFrame([(5,), (15,), (None,), (25,)], "x int")
    rules = [(F.col("x") < 10, "small"), (F.col("x") < 20, "medium")]
    got = [r["size"] for r in classify(df, rules, "other", "size").collect()]
    assert got == ["small", "medium", "other", "other"]
    assert df.select(first_match([], "none")).first()[0] == "none"

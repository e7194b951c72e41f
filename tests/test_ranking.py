"""Ranking operators against brute force on small rows with ties, nulls and null groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.operators.ranking import (
    count_higher,
    leaders,
    rank_desc,
    top_k,
    top_per_group,
    value_borders,
    with_value_range,
)

SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("v", T.DoubleType()),
    ]
)


def make_rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    groups = ["a", "b", "c", None]
    values = [None, 1.0, 2.0, 2.0, 3.5, -1.0, 0.0, 7.25]
    rows = []
    for i in range(n):
        g = rng.choice(groups)
        v = rng.choice(values) if rng.random() < 0.6 else round(rng.uniform(-5, 5), 1)
        rows.append((g, f"n{rng.randint(0, 40)}", v))
    # a group whose values are all null, and a repeated row
    rows += [("allnull", "x", None), ("allnull", "y", None), ("a", "dup", 3.5), ("a", "dup", 3.5)]
    return rows


def brute_rank(rows):
    out = []
    for g, name, v in rows:
        same = [r[2] for r in rows if r[0] == g]
        if v is None:
            rank = 1 + sum(1 for x in same if x is not None)
        else:
            rank = 1 + sum(1 for x in same if x is not None and x > v)
        out.append((g, name, v, rank))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed,ranges", [(1, 1), (2, 2), (3, 10), (4, 60)])
def test_rank_desc_matches_brute_force(spark, seed, ranges):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ranked = rank_desc(df, ["g"], "v", "rk", ranges=ranges)
    got = sorted((tuple(r) for r in ranked.collect()), key=repr)
    assert got == brute_rank(rows)


def test_rank_desc_without_groups(spark):
    rows = [(None, "a", 1.0), (None, "b", 2.0), (None, "c", 2.0), (None, "d", None), (None, "e", 0.5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["name"]: r["rk"] for r in rank_desc(df, [], "v", "rk").collect()}
    assert got == {"b": 1, "c": 1, "a": 3, "e": 4, "d": 5}


def test_rank_desc_is_int(spark):
    df = spark.createDataFrame([("a", "x", 1.0)], SCHEMA)
    assert dict(rank_desc(df, ["g"], "v", "rk").dtypes)["rk"] == "int"


@pytest.mark.parametrize("seed", [5, 6])
def test_leaders_match_brute_force(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted((tuple(r) for r in leaders(df, ["g"], "v").collect()), key=repr)
    want = sorted(((g, n, v) for g, n, v, rk in brute_rank(rows) if rk == 1), key=repr)
    assert got == want


def test_leaders_keep_all_rows_of_all_null_group(spark):
    df = spark.createDataFrame([("z", "p", None), ("z", "q", None), ("y", "r", 1.0), ("y", "s", None)], SCHEMA)
    got = sorted(r["name"] for r in leaders(df, ["g"], "v").collect())
    assert got == ["p", "q", "r"]


def test_top_per_group_numbers_first_k(spark):
    rows = make_rows(8)
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_last()]
    got = top_per_group(df, ["g"], 3, order).collect()
    for g in {r[0] for r in rows}:
        mine = sorted(
            ((r["v"], r["name"]) for r in rows_of(rows, g)),
            key=lambda t: (t[0] is None, -(t[0] or 0), t[1]),
        )[:3]
        theirs = sorted(((r["position"], r["v"], r["name"]) for r in got if r["g"] == g))
        assert [p for p, _, _ in theirs] == list(range(1, len(mine) + 1))
        assert [(v, n) for _, v, n in theirs] == mine


def rows_of(rows, g):
    return [dict(g=r[0], name=r[1], v=r[2]) for r in rows if r[0] == g]


def test_top_k_ties_to_smallest_name(spark):
    df = spark.createDataFrame([("a", "b", 2.0), ("a", "a", 2.0), ("a", "c", None)], SCHEMA)
    got = top_k(df, 1, [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_last()]).collect()
    assert [(r["name"], r["v"]) for r in got] == [("a", 2.0)]


def test_count_higher_handles_null_value(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("a", "z", None)], SCHEMA)
    got = df.agg(
        count_higher(df, "v", F.lit(1.0)).alias("one"),
        count_higher(df, "v", F.lit(None).cast("double")).alias("null"),
    ).first()
    assert (got["one"], got["null"]) == (2, 3)


def test_leaders_with_larger_k_match_brute_force(spark):
    rows = make_rows(9)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in leaders(df, ["g"], "v", k=3).collect()), key=repr)
    want = sorted(((g, n, v) for g, n, v, rk in brute_rank(rows) if rk <= 3), key=repr)
    assert got == want


def test_rank_desc_on_a_hot_group_matches_window_rank(spark):
    # one group holds most rows: many distinct values, one very frequent value, and nulls
    n = 60000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        F.col("id").cast("string").alias("name"),
        F.when(F.col("id") % 5 == 0, F.lit(42.0))
        .when(F.col("id") % 97 == 0, F.lit(None).cast("double"))
        .otherwise(F.rand(11) * 100)
        .alias("v"),
    )
    df = df.cache()
    want = df.withColumn(
        "rk", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))
    )
    got = rank_desc(df, ["g"], "v", "rk", ranges=20)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    df.unpersist()


def test_value_borders_balance_the_ranges(spark):
    df = spark.range(10000).select((F.col("id") % 1000).cast("double").alias("v"))
    assert value_borders(df, "v", ranges=1) == []
    borders = value_borders(df, "v", ranges=10)
    assert len(borders) == 9 and borders == sorted(borders)
    placed = with_value_range(df, "v", borders).groupBy("_range").count().collect()
    sizes = sorted(r["count"] for r in placed)
    assert len(sizes) == 10 and max(sizes) <= 2 * min(sizes)


def test_signed_zeros_rank_together(spark):
    rows = [("a", "p", 0.0), ("a", "q", -0.0), ("a", "r", -0.5), ("a", "s", 0.5), ("a", "t", -0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["name"]: r["rk"] for r in rank_desc(df, ["g"], "v", "rk", ranges=5).collect()}
    assert got == {"s": 1, "p": 2, "q": 2, "t": 2, "r": 5}

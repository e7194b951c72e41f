"""Property checks of the ranking operators on random small frames."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelrank.operators.ranking import leaders, rank_desc
from tests.test_ranking import SCHEMA, brute_rank

values = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 2.0, -3.0]), st.floats(-10, 10, width=32))
rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", "z"]), values), min_size=1, max_size=40
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, ranges=st.sampled_from([1, 4, 64]))
def test_rank_desc_equals_brute_force(spark, data, ranges):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in rank_desc(df, ["g"], "v", "rk", ranges=ranges).collect()), key=repr)
    assert got == brute_rank(data)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_leaders_are_the_rank_one_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in leaders(df, ["g"], "v").collect()), key=repr)
    assert got == sorted(((g, n, v) for g, n, v, rk in brute_rank(data) if rk == 1), key=repr)

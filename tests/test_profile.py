"""Column profiles against plain Python over the collected rows."""

from __future__ import annotations

import math
import statistics

import pytest

from panelrank.plans.quality import profile_tables
from panelrank.sources import extracts


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_profile_matches_brute_force(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    tables = {
        extracts.SNAPSHOT: extracts.read_snapshot(spark, base),
        extracts.HISTORY: extracts.read_history(spark, base),
    }
    got = {(r["table_name"], r["column_name"]): r for r in profile_tables(tables).collect()}
    for table_name, df in tables.items():
        rows = df.collect()
        for field in df.schema.fields:
            values = [r[field.name] for r in rows if r[field.name] is not None]
            r = got[(table_name, field.name)]
            assert r["non_null"] == len(values)
            if isinstance(values[0] if values else 0.0, str):
                assert (r["min_text"], r["max_text"]) == (min(values), max(values))
                assert r["mean"] is None and r["min_value"] is None
            else:
                floats = [float(v) for v in values]
                assert r["mean"] == pytest.approx(statistics.fmean(floats), rel=1e-9)
                if len(floats) >= 2:
                    assert r["stddev"] == pytest.approx(statistics.stdev(floats), rel=1e-9)
                else:
                    assert r["stddev"] is None
                assert (r["min_value"], r["max_value"]) == (min(floats), max(floats))
                assert r["min_text"] is None


def test_profile_of_all_null_and_single_value_columns(spark):
    df = spark.createDataFrame([(None, 1.5, None), (None, None, None)], "a double, b double, c string")
    got = {r["column_name"]: r for r in profile_tables({"t": df}).collect()}
    assert got["a"]["non_null"] == 0 and got["a"]["mean"] is None and got["a"]["stddev"] is None
    assert got["b"]["non_null"] == 1 and got["b"]["mean"] == 1.5 and got["b"]["stddev"] is None
    assert got["c"]["non_null"] == 0 and got["c"]["min_text"] is None
    assert not any(isinstance(v, float) and math.isnan(v) for r in got.values() for v in r)

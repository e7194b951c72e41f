"""Labelling rows by ordered rules: the first rule that holds gives the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """One ``CASE WHEN`` expression: the label of the first rule whose condition holds.

    A condition that evaluates to null counts as not holding, so nulls fall
    through to later rules and finally to ``default``.
    """
    if not rules:
        return F.lit(default)
    (cond, label), rest = rules[0], rules[1:]
    expr = F.when(cond, F.lit(label))
    for cond, label in rest:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str, name: str) -> DataFrame:
    """Add column ``name`` holding the label of the first matching rule."""
    return df.withColumn(name, first_match(rules, default))

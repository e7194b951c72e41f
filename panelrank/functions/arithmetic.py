"""Scalar expressions shared by the comparison questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(old: Column | str, new: Column | str) -> Column:
    """``(new - old) / old * 100`` in double; null when either side is null or old is 0.

    ``try_divide`` keeps a zero base from raising under ANSI mode; the explicit
    zero test also keeps ``-0.0`` and ``0.0`` bases null rather than infinite.
    """
    old, new = _col(old).cast("double"), _col(new).cast("double")
    return F.when(old != 0, F.try_divide(new - old, old) * F.lit(100.0))


def direction(change: Column | str) -> Column:
    """``increase``, ``decrease`` or ``unchanged`` by the sign of a change; null stays null."""
    change = _col(change)
    return (
        F.when(change > 0, F.lit("increase"))
        .when(change < 0, F.lit("decrease"))
        .when(change == 0, F.lit("unchanged"))
    )


# White space removed from both ends of a name when keying it.
WHITE_SPACE = " \t\n\r\f\v"


def area_key(name: Column | str) -> Column:
    """Spelling-tolerant key of an area name: surrounding white space removed, lower case."""
    return F.lower(F.btrim(_col(name), F.lit(WHITE_SPACE)))

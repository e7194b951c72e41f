"""Header normalisation for raw extracts.

Extracts arrive with human headers such as ``Healthy life expectancy at birth``.
They are turned into column names by trimming surrounding white space,
lower-casing and turning each remaining space into an underscore.  Runs of
spaces are not collapsed, so ``"a  b"`` becomes ``"a__b"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class HeaderCollisionError(ValueError):
    """Two raw headers of one table normalise to the same column name."""


def normalize_name(raw: str) -> str:
    """Normalise one raw header into a column name."""
    return raw.strip().lower().replace(" ", "_")


def normalized_names(raw_names: list[str]) -> list[str]:
    """Normalise a table's headers, failing if two of them collide."""
    names = [normalize_name(n) for n in raw_names]
    seen: dict[str, str] = {}
    for raw, name in zip(raw_names, names):
        if name in seen:
            raise HeaderCollisionError(
                f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}"
            )
        seen[name] = raw
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its normalised name.

    This is a metadata-only projection: the plan gains one ``Project`` that
    Catalyst collapses into its neighbours.
    """
    return df.toDF(*normalized_names(df.columns))

"""Aligning the snapshot and the history into one area-by-year panel.

The snapshot has no year column and names its measures differently from the
history.  Both are normalised, renamed onto the panel's five columns and
stacked without removing duplicates:

    country_name  year  ladder_score  logged_gdp_per_capita  healthy_life_expectancy
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.continents import continent_of
from panelrank.functions.names import normalize_columns
from panelrank.operators.ranking import join_on_keys
from panelrank.operators.slicing import stack
from panelrank.sources import extracts
from panelrank.sources.sinks import write_answer

PANEL_COLUMNS = ("country_name", "year", "ladder_score", "logged_gdp_per_capita", "healthy_life_expectancy")

# History measure names and the snapshot names they are conformed to.
HISTORY_TO_PANEL = {
    "life_ladder": "ladder_score",
    "log_gdp_per_capita": "logged_gdp_per_capita",
    "healthy_life_expectancy_at_birth": "healthy_life_expectancy",
}

# The report year of the latest snapshot.
SNAPSHOT_YEAR = 2021

PANEL_TYPES = {
    "country_name": "string",
    "year": "int",
    "ladder_score": "double",
    "logged_gdp_per_capita": "double",
    "healthy_life_expectancy": "double",
}


def _panel_select(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(PANEL_TYPES[c]).alias(c) for c in PANEL_COLUMNS])


def conform(df: DataFrame, rename: Mapping[str, str] = HISTORY_TO_PANEL) -> DataFrame:
    """History lines in panel columns: names normalised, measures renamed, five columns kept."""
    return _panel_select(normalize_columns(df).withColumnsRenamed(dict(rename)))


def stamp(df: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Snapshot lines in panel columns, stamped with the report year as an integer."""
    return _panel_select(normalize_columns(df).withColumn("year", F.lit(year)))


def build_panel(snapshot: DataFrame, history: DataFrame, snapshot_year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Snapshot and history stacked into the panel; every line kept, repeats included."""
    return stack(stamp(snapshot, snapshot_year), conform(history))


def load_panel(spark: SparkSession, base: str) -> DataFrame:
    """The panel built from the extracts stored under ``base``."""
    return build_panel(extracts.read_snapshot(spark, base), extracts.read_history(spark, base))


def region_of_area(snapshot: DataFrame) -> DataFrame:
    """One region per area name, from the snapshot: the smallest non-null one if lines disagree.

    A string minimum is a sort-based aggregate in Spark, so the (area, region)
    pairs are first deduplicated with a hash aggregate; the minimum then sees a
    handful of rows per area instead of every line.
    """
    snap = normalize_columns(snapshot)
    pairs = snap.filter(F.col("country_name").isNotNull()).select("country_name", "regional_indicator").distinct()
    return pairs.groupBy("country_name").agg(F.min("regional_indicator").alias("regional_indicator"))


def with_continent(panel: DataFrame, snapshot: DataFrame, name: str = "continent") -> DataFrame:
    """Label panel rows with a continent from the area's snapshot region.

    The lookup has one row per area name; adaptive execution broadcasts it when
    small and otherwise splits a hot area's rows across tasks.  Areas without a
    snapshot line are labelled with a null region.
    """
    regions = region_of_area(snapshot)
    joined = join_on_keys(panel, regions, ["country_name"], "left")
    return joined.withColumn(name, continent_of("country_name", "regional_indicator")).drop(
        "regional_indicator"
    )


def build_panel_from_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Build the panel from the extracts under ``base`` and write it, replacing earlier output."""
    return write_answer(spark, load_panel(spark, base), "panel")


def conform_history_columns(spark: SparkSession, base: str) -> DataFrame:
    """The history renamed onto the panel's five columns."""
    return conform(extracts.read_history(spark, base))


def stamp_snapshot_year(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot stamped with its report year, in the panel's five columns."""
    return stamp(extracts.read_snapshot(spark, base))

"""Looking at the raw extracts before trusting them: headers, profiles, duplicates, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.names import normalized_names
from panelrank.operators.aggregates import profile
from panelrank.plans.panel import PANEL_COLUMNS, load_panel
from panelrank.sources import extracts
from panelrank.sources.sinks import write_answer

NAME = "country_name"

def header_map(tables: dict[str, DataFrame]) -> DataFrame:
    """How each raw header of each table is normalised; fails when two headers collide.

    Works on the tables' schemas only, which Spark reads from file footers; the
    rows are built as literals inside the JVM, so no Python worker is started.
    """
    entries = []
    for table_name, df in tables.items():
        raw = df.columns
        for pos, (r, n) in enumerate(zip(raw, normalized_names(raw)), start=1):
            entries.append(
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(pos).cast("int").alias("position"),
                    F.lit(r).alias("raw_name"),
                    F.lit(n).alias("normalized_name"),
                )
            )
    spark = next(iter(tables.values())).sparkSession
    return spark.range(1).select(F.inline(F.array(*entries)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Summary statistics of every column of every table, one aggregate pass per table."""
    frames = [profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_duplicates(panel: DataFrame) -> DataFrame:
    """(area, year) keys with more than one row: row count and number of distinct versions.

    Counted in two grouping steps, distinct rows then keys, both combined map-side.
    """
    placed = panel.filter(F.col(NAME).isNotNull() & F.col("year").isNotNull())
    versions = placed.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(NAME, "year").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter(F.col("rows") > 1)


def name_mismatch(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Area names found in only one of the two extracts, with the side they are on.

    Both name lists are stacked and grouped once; no join is needed.
    """
    s = snapshot.select(NAME, F.lit(1).alias("_s"), F.lit(0).alias("_h"))
    h = history.select(NAME, F.lit(0).alias("_s"), F.lit(1).alias("_h"))
    seen = (
        s.unionByName(h)
        .filter(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.max("_s").alias("_s"), F.max("_h").alias("_h"))
    )
    side = F.when(F.col("_h") == 0, F.lit("snapshot_only")).when(F.col("_s") == 0, F.lit("history_only"))
    return seen.select(NAME, side.alias("side")).filter(F.col("side").isNotNull())


def unusable_reason(history: DataFrame) -> F.Column:
    """Why a history line cannot be used, or null if it can."""
    measures = [F.col(m) for m in extracts.HISTORY_MEASURES]
    no_measures = F.coalesce(*measures).isNull()
    return (
        F.when(F.col(NAME).isNull(), F.lit("missing name"))
        .when(F.col("year").isNull(), F.lit("missing year"))
        .when(no_measures, F.lit("no measures"))
    )


def split_unusable(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept lines unchanged, unusable lines with a ``reason``)."""
    tagged = history.withColumn("reason", unusable_reason(history))
    kept = tagged.filter(F.col("reason").isNull()).drop("reason")
    unusable = tagged.filter(F.col("reason").isNotNull())
    return kept, unusable


# ---------------------------------------------------------------- runners over stored extracts


def _raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        extracts.SNAPSHOT: extracts.read_raw(spark, base, extracts.SNAPSHOT),
        extracts.HISTORY: extracts.read_raw(spark, base, extracts.HISTORY),
    }


def normalize_column_names(spark: SparkSession, base: str) -> DataFrame:
    """How every raw header of both extracts is normalised into a column name."""
    return header_map(_raw_tables(spark, base))


def profile_raw_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of every column of both raw extracts."""
    return profile_tables(_raw_tables(spark, base))


def deduplicated_panel(spark: SparkSession, base: str) -> DataFrame:
    """The panel with exact repeated rows removed; conflicting versions stay."""
    return load_panel(spark, base).distinct()


def panel_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Area-year keys occurring more than once in the panel, with their number of distinct versions."""
    return key_duplicates(load_panel(spark, base))


def snapshot_history_area_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Area names found in only one of the two extracts."""
    return name_mismatch(extracts.read_snapshot(spark, base), extracts.read_history(spark, base))


def quarantine_unusable_history_rows(spark: SparkSession, base: str) -> DataFrame:
    """Write the usable history as the clean history and the rest to quarantine; return the latter."""
    kept, unusable = split_unusable(extracts.read_history(spark, base))
    write_answer(spark, kept, "clean_history")
    return write_answer(spark, unusable, "quarantined_history")

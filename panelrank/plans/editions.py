"""The history as a finished edition: one line per area and year, and the yearly series made from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.series import distinct_means, without_gaps
from panelrank.plans.panel import HISTORY_TO_PANEL, SNAPSHOT_YEAR, load_panel
from panelrank.plans.quality import split_unusable
from panelrank.plans.revisions import revised_history
from panelrank.sources import extracts
from panelrank.sources.sinks import write_answer
from panelrank.sources.storage import fresh_folder

KEY = ("country_name", "year")
MEASURES = extracts.HISTORY_MEASURES


def as_history(snapshot: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Snapshot lines as history lines of ``year``; measures that the snapshot lacks are null."""
    names = {m: HISTORY_TO_PANEL.get(m, m) for m in MEASURES}
    columns = [(F.col(s) if s in snapshot.columns else F.lit(None)).cast("double").alias(m) for m, s in names.items()]
    return snapshot.select("country_name", F.lit(year).alias("year"), *columns)


def merged_lines(lines: DataFrame) -> DataFrame:
    """One line per area and year: each measure where its lines agree on it, and the number of ``conflicts``.

    Null values don't take part.  The least and the greatest value tell whether all agree, so
    lines are merged before they are shuffled.
    """
    ends = lines.groupBy(*KEY).agg(*[f(m).alias(f"_{k}_{m}") for m in MEASURES for k, f in (("lo", F.min), ("hi", F.max))])
    agreed = {m: F.col(f"_lo_{m}") == F.col(f"_hi_{m}") for m in MEASURES}
    conflicts = reduce(lambda a, b: a + b, [F.when(~same, 1).otherwise(0) for same in agreed.values()])
    return ends.select(*KEY, *[F.when(same, F.col(f"_lo_{m}")).alias(m) for m, same in agreed.items()], conflicts.alias("conflicts"))


def conflicting_figures(lines: DataFrame, edition: DataFrame) -> DataFrame:
    """Each value of the figures on which an area's lines of a year disagree, with its number of lines."""
    disputed = edition.where("conflicts > 0").select(*[F.col(c).alias(f"_{c}") for c in KEY])
    own = lines.join(disputed, (F.col("country_name") == F.col("_country_name")) & (F.col("year") == F.col("_year")), "left_semi")
    figures = F.array(*[F.struct(F.lit(m).alias("indicator"), F.col(m).alias("value")) for m in MEASURES])
    values = own.select(*KEY, F.inline(figures)).where(F.col("value").isNotNull()).groupBy(*KEY, "indicator", "value").agg(F.count(F.lit(1)).alias("lines"))
    disagree = values.groupBy(*KEY, "indicator").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return values.join(disagree, [*KEY, "indicator"], "left_semi")


def next_history_edition(spark: SparkSession, base: str) -> DataFrame:
    """Publish the next edition of the history: earlier rounds as revised, and the snapshot as its latest year.

    Writes the edition, the figures in conflict and the unusable lines, replacing earlier ones.  The
    lines feed all three, so they are written once before.
    """
    revised = revised_history(extracts.read_history(spark, base), extracts.read_revisions(spark, base))
    folder = fresh_folder(spark, "edition-lines")
    revised.unionByName(as_history(extracts.read_snapshot(spark, base))).write.parquet(folder)
    usable, unusable = split_unusable(spark.read.parquet(folder))
    write_answer(spark, unusable, "edition_quarantine")
    edition = write_answer(spark, merged_lines(usable), "history_edition")
    write_answer(spark, conflicting_figures(usable, edition), "edition_conflicts")
    return edition


def area_series_without_gaps(spark: SparkSession, base: str) -> DataFrame:
    """A yearly series of the three panel measures for every area, gaps estimated from their neighbours."""
    panel = load_panel(spark, base).dropna(subset=list(KEY))
    measures = list(HISTORY_TO_PANEL.values())
    folder = fresh_folder(spark, "area-years")
    distinct_means(panel, *KEY, measures).write.parquet(folder)
    return without_gaps(spark.read.parquet(folder), *KEY, measures)

"""Applying the correction feed to the history.

A *figure* is one measure of one area in one year, keyed by
(area key, year, indicator) where the area key is the name with surrounding
white space removed and lower-cased, because the feed does not always spell
names as the history does.  A record delivered twice (same ``revision_id``)
counts once.  The latest revision of a figure has the greatest ``received_at``,
ties going to the greatest ``revision_id``; a null value withdraws the figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.arithmetic import area_key
from panelrank.operators.ranking import rank_desc
from panelrank.plans.leaderboards import year_leaders
from panelrank.plans.panel import build_panel
from panelrank.sources import extracts
from panelrank.sources.holding import held
from panelrank.sources.sinks import write_answer

FIGURE = ("area_key", "year", "indicator")
LATEST_COLUMNS = ("area_key", "year", "indicator", "value", "received_at", "revision_id", "revisions")


def deduplicate(revisions: DataFrame) -> DataFrame:
    """One record per ``revision_id``; redeliveries are exact copies, so any copy will do."""
    return revisions.dropDuplicates(["revision_id"])


def latest_per_figure(revisions: DataFrame) -> DataFrame:
    """The latest revision of every figure and its number of distinct revisions.

    Deduplication shuffles on the (well spread) revision id; the per-figure
    maximum of (received_at, revision_id, value) is then combined map-side, so
    a figure revised very often is not gathered in one task.
    """
    unique = deduplicate(revisions).withColumn("area_key", area_key("country_name"))
    per_figure = unique.groupBy(*FIGURE).agg(
        F.max(F.struct("received_at", "revision_id", "value")).alias("_latest"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return per_figure.select(
        *FIGURE,
        F.col("_latest.value").alias("value"),
        F.col("_latest.received_at").alias("received_at"),
        F.col("_latest.revision_id").alias("revision_id"),
        "revisions",
    )


def apply_latest(history: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the latest figure values into the history lines.

    Returns (revised history, figures set aside).  Figures are first folded into
    one row per (area key, year) holding, per measure, the latest value or no
    entry; that table is joined to the history once.  A figure whose area and
    year match no history line, or whose indicator is not a history measure,
    changes nothing and is set aside with a reason.
    """
    measures = extracts.HISTORY_MEASURES
    folded = latest.filter(F.col("indicator").isin(*measures)).groupBy("area_key", "year").agg(
        *[
            F.max(F.when(F.col("indicator") == m, F.struct(F.col("value").alias("v")))).alias(f"_rev_{m}")
            for m in measures
        ]
    )
    keyed = history.withColumn("_key", area_key("country_name"))
    joined = keyed.join(
        folded.withColumnRenamed("year", "_rev_year"),
        (F.col("_key") == F.col("area_key")) & (F.col("year") == F.col("_rev_year")),
        "left",
    )
    revised = joined.select(
        "country_name",
        "year",
        *[
            F.when(F.col(f"_rev_{m}").isNotNull(), F.col(f"_rev_{m}.v")).otherwise(F.col(m)).alias(m)
            for m in measures
        ],
    )
    lines = keyed.select(F.col("_key").alias("area_key"), "year").filter(
        F.col("area_key").isNotNull() & F.col("year").isNotNull()
    ).distinct()
    unmatched = latest.join(lines, ["area_key", "year"], "left_anti").withColumn(
        "reason", F.lit("no matching history line")
    )
    unknown = latest.join(lines, ["area_key", "year"], "left_semi").filter(
        ~F.col("indicator").isin(*measures)
    ).withColumn("reason", F.lit("unknown indicator"))
    return revised, unmatched.unionByName(unknown)


def revised_history(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """The history with the latest revision of every matching figure applied."""
    return apply_latest(history, latest_per_figure(revisions))[0]


# ---------------------------------------------------------------- runners over stored extracts


def revisions_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """The correction feed with redelivered records removed."""
    return deduplicate(extracts.read_revisions(spark, base))


def latest_revision_per_figure(spark: SparkSession, base: str) -> DataFrame:
    """The current state of every revised figure: its latest revision and revision count."""
    return latest_per_figure(extracts.read_revisions(spark, base))


def apply_revisions_to_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the revised history (replacing the earlier version) and the set-aside figures.

    The latest figures feed both outputs, so they are held while the two are
    written instead of being derived from the feed twice.
    """
    latest = latest_per_figure(extracts.read_revisions(spark, base))
    with held(latest):
        revised, rejected = apply_latest(extracts.read_history(spark, base), latest)
        write_answer(spark, rejected, "rejected_revisions")
        return write_answer(spark, revised, "revised_history")


def leaders_per_year_after_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Year leaders of the panel built from the revised history."""
    history = revised_history(extracts.read_history(spark, base), extracts.read_revisions(spark, base))
    return year_leaders(build_panel(extracts.read_snapshot(spark, base), history))


def leader_changes(snapshot: DataFrame, history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per year: leading rows before and after the revisions, and names leading on one side only.

    Leader names of both sides are stacked and grouped by (year, name), so no
    join is needed; a null year is one group.
    """
    before = year_leaders(build_panel(snapshot, history))
    after = year_leaders(build_panel(snapshot, revised_history(history, revisions)))
    stacked = before.select("year", "country_name", F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select("year", "country_name", F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    per_name = stacked.groupBy("year", "country_name").agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))
    one_side = ((F.col("_nb") == 0) | (F.col("_na") == 0)) & F.col("country_name").isNotNull()
    return per_name.groupBy("year").agg(
        F.sum("_nb").cast("long").alias("leaders_before"),
        F.sum("_na").cast("long").alias("leaders_after"),
        F.count_if(one_side).alias("names_changed"),
    )


def source_summary(revisions: DataFrame) -> DataFrame:
    """Per origin of the feed: records, distinct revisions, withdrawals, figures touched, time span."""
    unique = deduplicate(revisions).withColumn("area_key", area_key("country_name"))
    per_figure = unique.groupBy("source", *FIGURE).agg(
        F.count(F.lit(1)).alias("_revisions"),
        F.count_if(F.col("value").isNull()).alias("_withdrawals"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    per_source = per_figure.groupBy("source").agg(
        F.sum("_revisions").cast("long").alias("revisions"),
        F.sum("_withdrawals").cast("long").alias("withdrawals"),
        F.count(F.lit(1)).alias("figures"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    records = revisions.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    return per_source.join(records, "source").select(
        "source", "records", "revisions", "withdrawals", "figures", "first_received", "last_received"
    )


def revisions_leader_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per year, how the set of leading areas changes once the revisions are applied."""
    return leader_changes(
        extracts.read_snapshot(spark, base), extracts.read_history(spark, base), extracts.read_revisions(spark, base)
    )


def revision_source_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per origin of the correction feed: records, revisions, withdrawals, figures and time span."""
    return source_summary(extracts.read_revisions(spark, base))


def rank_changes(snapshot: DataFrame, history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per year: areas ranked after the revisions, how many ranks the revisions moved, and the
    largest move.  An area's rank in a year is its best rank among its rows that year."""
    return rank_changes_between(snapshot, history, revised_history(history, revisions))


def rank_changes_between(snapshot: DataFrame, history: DataFrame, revised: DataFrame) -> DataFrame:
    """As ``rank_changes``, given the history before and after the revisions.

    Both versions of the panel are stacked with a version flag that joins the
    year in the ranking groups, so one ranking pass serves both.
    """
    before = build_panel(snapshot, history).withColumn("_after", F.lit(False))
    after = build_panel(snapshot, revised).withColumn("_after", F.lit(True))
    ranked = rank_desc(before.unionByName(after), ["_after", "year"], "ladder_score", "_rank")
    placed = ranked.filter(F.col("country_name").isNotNull() & F.col("year").isNotNull())
    best = placed.groupBy("country_name", "year").agg(
        F.min(F.when(F.col("_after"), F.col("_rank"))).alias("_a"),
        F.min(F.when(~F.col("_after"), F.col("_rank"))).alias("_b"),
    )
    move = F.abs(F.col("_a") - F.col("_b"))
    return best.groupBy("year").agg(
        F.count(F.lit(1)).alias("areas_ranked"),
        F.count_if(F.coalesce(move > 0, F.lit(False))).alias("ranks_changed"),
        F.coalesce(F.max(move), F.lit(0)).cast("int").alias("largest_move"),
    )


def revisions_rank_changes(spark: SparkSession, base: str) -> DataFrame:
    """How many areas' happiness ranks each year changes once the revisions are applied.

    The ranking reads its input several times (to size its value ranges, to
    collapse values, to count ranges and to attach ranks), so the revised
    history, the expensive part of that input, is written once and read back.
    """
    history = extracts.read_history(spark, base)
    revised = write_answer(spark, revised_history(history, extracts.read_revisions(spark, base)), "revised_history_for_ranks")
    return rank_changes_between(extracts.read_snapshot(spark, base), history, revised)


def coverage_by_year(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Per history year: its figures, how many the feed revised or withdrew last, and their share.

    A figure is one measure of an area in a year, whether it has a value or not.
    """
    known = history.filter(F.col("country_name").isNotNull() & F.col("year").isNotNull())
    areas = known.select(area_key("country_name").alias("area_key"), "year").distinct()
    latest = latest_per_figure(feed).filter(F.col("indicator").isin(*extracts.HISTORY_MEASURES))
    touched = latest.join(areas, ["area_key", "year"], "left_semi").groupBy("year").agg(
        F.count("value").alias("revised"), F.count_if(F.col("value").isNull()).alias("withdrawn")
    )
    figures = areas.groupBy("year").agg((F.count(F.lit(1)) * len(extracts.HISTORY_MEASURES)).alias("figures"))
    revised, withdrawn = (F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("revised", "withdrawn"))
    return figures.join(touched, "year", "left").select("year", "figures", revised, withdrawn).withColumn(
        "share", (F.col("revised") + F.col("withdrawn")) / F.col("figures")
    )


def revision_coverage_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per history year, the share of its figures that the feed revised or withdrew."""
    return coverage_by_year(extracts.read_history(spark, base), extracts.read_revisions(spark, base))

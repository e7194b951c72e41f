"""Who leads: overall, per year, per continent, and how often.

Scores are ordered descending with nulls last.  Where one answer must be
picked among tied rows, the smallest area name by code point wins (a null
name sorts after all others), so every run returns the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions.continents import continent_of
from panelrank.functions.names import normalize_columns
from panelrank.operators.aggregates import distinct_values
from panelrank.operators.slicing import rows_for, slice_rows
from panelrank.operators.ranking import leaders, rank_desc, top_k, top_per_group
from panelrank.plans.panel import load_panel, with_continent
from panelrank.sources import extracts
from panelrank.sources.sinks import write_answer

SCORE = "ladder_score"
NAME = "country_name"
MIDDLE_EAST = "Middle East and North Africa"


def _by_score_then_name(measure: str = SCORE, entity: str = NAME):
    return [F.col(measure).desc_nulls_last(), F.col(entity).asc_nulls_last()]


# ---------------------------------------------------------------- snapshot questions


def happiest_area(snapshot: DataFrame, entity: str = NAME, measure: str = SCORE) -> DataFrame:
    """The line with the highest ``measure`` (ties to the smallest ``entity``); no row if empty."""
    snap = normalize_columns(snapshot)
    return top_k(snap.select(entity, measure), 1, _by_score_then_name(measure, entity))


def top_areas(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` snapshot lines by score, then name, numbered 1..k as ``position``."""
    snap = normalize_columns(snapshot)
    best = top_k(snap.select(NAME, SCORE), k, _by_score_then_name())
    # ``best`` holds at most k rows, so this numbering window runs on a bounded input.
    numbered = top_per_group(best, [], k, _by_score_then_name())
    return numbered.select(F.col("position").cast("int"), NAME, SCORE)


def continent_labels(snapshot: DataFrame) -> DataFrame:
    """Every snapshot line with its continent by the ordered rules."""
    snap = normalize_columns(snapshot)
    return snap.select(
        "regional_indicator", NAME, SCORE, continent_of(NAME, "regional_indicator").alias("continent")
    )


def happiest_by_continent(snapshot: DataFrame) -> DataFrame:
    """Top-scoring snapshot lines of each continent, ties and repeated lines kept."""
    labelled = continent_labels(snapshot)
    top = leaders(labelled, ["continent"], SCORE)
    return top.select(
        "continent",
        NAME,
        SCORE,
        "regional_indicator",
        F.lit(1).cast("int").alias("happy_by_continent_rank"),
    )


def rank_within_continent(snapshot: DataFrame) -> DataFrame:
    """Every snapshot line with its descending score rank inside its continent."""
    ranked = rank_desc(continent_labels(snapshot), ["continent"], SCORE, "continent_rank")
    return ranked.select("continent", NAME, SCORE, "continent_rank")


def continent_summary(snapshot: DataFrame) -> DataFrame:
    """Per continent: lines, scored lines, and mean, min and max score."""
    return continent_labels(snapshot).groupBy("continent").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(SCORE).alias("scored"),
        F.avg(SCORE).alias("mean_ladder"),
        F.min(SCORE).alias("min_ladder"),
        F.max(SCORE).alias("max_ladder"),
    )


def region_area_counts(snapshot: DataFrame) -> DataFrame:
    """Per region value as stored: snapshot lines and distinct area names.

    Counted in two grouping steps, (region, area) then region, so a region with
    many lines is combined map-side instead of being deduplicated in one task.
    """
    snap = normalize_columns(snapshot)
    per_area = snap.groupBy("regional_indicator", NAME).agg(F.count(F.lit(1)).alias("_lines"))
    return per_area.groupBy("regional_indicator").agg(
        F.sum("_lines").cast("long").alias("lines"), F.count(NAME).alias("areas")
    )


def distinct_regions(snapshot: DataFrame) -> DataFrame:
    """Distinct region values exactly as stored; null is one value."""
    return distinct_values(normalize_columns(snapshot), "regional_indicator")


def region_slice(snapshot: DataFrame, region: str = MIDDLE_EAST) -> DataFrame:
    """Snapshot lines whose region equals ``region`` exactly."""
    snap = normalize_columns(snapshot)
    return slice_rows(snap, equals={"regional_indicator": region}).select("regional_indicator", NAME, SCORE)


# ---------------------------------------------------------------- panel questions


def rank_per_year(panel: DataFrame) -> DataFrame:
    """Every panel row with its descending score rank within its year."""
    return rank_desc(panel, ["year"], SCORE, "year_rank")


def year_leaders(panel: DataFrame, entity: str = NAME, period: str = "year", measure: str = SCORE) -> DataFrame:
    """Rows of each period with no strictly higher ``measure``; all rows of an all-null period."""
    return leaders(panel, [period], measure).select(
        period, entity, measure, F.lit(1).cast("int").alias("year_rank")
    )


def top_per_year(panel: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of each year by score, then name."""
    top = top_per_group(panel, ["year"], k, _by_score_then_name())
    return top.select("year", F.col("position").cast("int"), NAME, SCORE)


def most_wins(wins: DataFrame, by: list[str] | None = None, entity: str = NAME) -> DataFrame:
    """The entity with most wins (per ``by`` group if given), ties to the smallest name."""
    order = [F.col("wins").desc(), F.col(entity).asc_nulls_last()]
    if by:
        return top_per_group(wins, by, 1, order).drop("position")
    return top_k(wins, 1, order)


def most_frequent_leader(
    panel: DataFrame, entity: str = NAME, period: str = "year", measure: str = SCORE
) -> DataFrame:
    """The entity leading the most periods; a shared first place is a win for each row."""
    won = year_leaders(panel, entity, period, measure)
    wins = won.groupBy(entity).agg(F.count(F.lit(1)).alias("wins"))
    return most_wins(wins, entity=entity)


def leader_rows(panel: DataFrame) -> DataFrame:
    """Every panel row of any area that led at least one year, each row once."""
    return rows_for(panel, year_leaders(panel), [NAME])


def continent_leaders_per_year(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Top-scoring rows of each (continent, year), ties and repeats kept."""
    labelled = with_continent(panel, snapshot)
    return leaders(labelled, ["continent", "year"], SCORE).select("continent", "year", NAME, SCORE)


def most_frequent_leader_per_continent(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per continent, the area that led its continent in the most years."""
    wins = (
        continent_leaders_per_year(panel, snapshot)
        .groupBy("continent", NAME)
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    return most_wins(wins, ["continent"]).select("continent", NAME, "wins")


def best_year_per_area(panel: DataFrame) -> DataFrame:
    """Per area: the year of its highest score (ties to the latest year), that score, years scored.

    Two grouping steps, (area, year) then area, each combined map-side.
    """
    scored = panel.filter(F.col(NAME).isNotNull() & F.col("year").isNotNull() & F.col(SCORE).isNotNull())
    per_year = scored.groupBy(NAME, "year").agg(F.max(SCORE).alias("_best"))
    per_area = per_year.groupBy(NAME).agg(
        F.max(F.struct("_best", "year")).alias("_top"), F.count(F.lit(1)).alias("years_scored")
    )
    return per_area.select(
        NAME,
        F.col("_top.year").alias("best_year"),
        F.col("_top._best").alias("best_ladder"),
        "years_scored",
    )


# ---------------------------------------------------------------- runners over stored extracts


def happiest_area_2021(spark: SparkSession, base: str) -> DataFrame:
    """The happiest area of the latest snapshot, written as a result."""
    return write_answer(spark, happiest_area(extracts.read_snapshot(spark, base)), "happiest_area")


def top10_happiest_2021(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten snapshot areas with the highest ladder scores, numbered by position."""
    return top_areas(extracts.read_snapshot(spark, base), k)


def continent_labels_2021(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot line labelled with its continent by the ordered rules."""
    return continent_labels(extracts.read_snapshot(spark, base))


def happiest_by_continent_2021(spark: SparkSession, base: str) -> DataFrame:
    """The happiest areas of each continent in the latest snapshot, written as a result."""
    answer = happiest_by_continent(extracts.read_snapshot(spark, base))
    return write_answer(spark, answer, "happiest_by_continent")


def rank_within_continent_2021(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot line with its ladder rank inside its continent."""
    return rank_within_continent(extracts.read_snapshot(spark, base))


def continent_summary_2021(spark: SparkSession, base: str) -> DataFrame:
    """Per continent: snapshot lines, scored lines, and mean, minimum and maximum ladder score."""
    return continent_summary(extracts.read_snapshot(spark, base))


def region_area_counts_2021(spark: SparkSession, base: str) -> DataFrame:
    """Per region value as stored: snapshot lines and distinct area names."""
    return region_area_counts(extracts.read_snapshot(spark, base))


def distinct_regions_2021(spark: SparkSession, base: str) -> DataFrame:
    """The distinct region values of the snapshot, as stored."""
    return distinct_regions(extracts.read_snapshot(spark, base))


def snapshot_region_slice(spark: SparkSession, base: str, region: str = MIDDLE_EAST) -> DataFrame:
    """The snapshot lines of one region (exact match), as inspected before writing continent rules."""
    return region_slice(extracts.read_snapshot(spark, base), region)


def happiness_rank_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Every panel row with its happiness rank within its year."""
    return rank_per_year(load_panel(spark, base))


def leaders_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The top-scoring panel rows of each year, ties and repeated lines kept."""
    return year_leaders(load_panel(spark, base))


def top10_per_year(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten highest-scoring panel rows of each year, numbered by position."""
    return top_per_year(load_panel(spark, base), k)


def most_frequent_year_leader(spark: SparkSession, base: str) -> DataFrame:
    """The area that led the most years of the panel, written as a result."""
    return write_answer(spark, most_frequent_leader(load_panel(spark, base)), "most_frequent_leader")


def most_frequent_leader_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """As ``most_frequent_year_leader`` on the panel without exact repeated rows."""
    return most_frequent_leader(load_panel(spark, base).distinct())


def leader_area_full_history(spark: SparkSession, base: str) -> DataFrame:
    """All panel rows, in every year, of each area that led at least one year."""
    return leader_rows(load_panel(spark, base))


def leaders_by_continent_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The top-scoring panel rows of each continent in each year, ties kept."""
    return continent_leaders_per_year(load_panel(spark, base), extracts.read_snapshot(spark, base))


def most_frequent_leader_by_continent(spark: SparkSession, base: str) -> DataFrame:
    """Per continent, the area that led its continent in the most years."""
    return most_frequent_leader_per_continent(load_panel(spark, base), extracts.read_snapshot(spark, base))


def area_best_year(spark: SparkSession, base: str) -> DataFrame:
    """Per area, the year of its highest ladder score, that score and its number of scored years."""
    return best_year_per_area(load_panel(spark, base))


def rank_trajectory(panel: DataFrame) -> DataFrame:
    """Per area and year: its best rank that year, the previous year it was ranked, and the change.

    ``rank_change`` is previous rank minus this rank, so a positive value is an
    improvement.  The rank is the skew-safe ``rank_desc``; the year-to-year step
    runs on one row per (area, year), so each area's window holds at most one
    row per year.
    """
    ranked = rank_desc(panel, ["year"], SCORE, "year_rank")
    per_year = (
        ranked.filter(F.col(NAME).isNotNull() & F.col("year").isNotNull())
        .groupBy(NAME, "year")
        .agg(F.min("year_rank").alias("year_rank"))
    )
    w = Window.partitionBy(NAME).orderBy("year")
    with_prev = per_year.withColumn("previous_year", F.lag("year").over(w)).withColumn(
        "previous_rank", F.lag("year_rank").over(w)
    )
    return with_prev.select(
        NAME,
        "year",
        "year_rank",
        "previous_year",
        "previous_rank",
        (F.col("previous_rank") - F.col("year_rank")).cast("int").alias("rank_change"),
    )


def area_rank_trajectory(spark: SparkSession, base: str) -> DataFrame:
    """Per area and year, its best happiness rank and the change since the previous ranked year."""
    return rank_trajectory(load_panel(spark, base))


def leader_stability(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per continent: year-to-year transitions and how often a leader kept first place.

    A transition joins a year to the next year the continent has rows in; it is
    kept when an area leading the first year also leads the next.  The year
    sequence is one row per (continent, year), so its window stays small; leader
    names are matched by a join on (continent, year, name).
    """
    labelled = with_continent(panel.filter(F.col("year").isNotNull()), snapshot)
    led = leaders(labelled, ["continent", "year"], SCORE)
    names = led.filter(F.col(NAME).isNotNull()).select("continent", "year", NAME).distinct()
    years = labelled.select("continent", "year").distinct()
    steps = years.withColumn("next_year", F.lead("year").over(Window.partitionBy("continent").orderBy("year")))
    steps = steps.filter(F.col("next_year").isNotNull())
    following = names.select("continent", F.col("year").alias("next_year"), NAME)
    kept = (
        names.join(steps, ["continent", "year"])
        .join(following, ["continent", "next_year", NAME])
        .select("continent", "year")
        .distinct()
        .withColumn("_kept", F.lit(1))
    )
    per_step = steps.join(kept, ["continent", "year"], "left")
    return per_step.groupBy("continent").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count("_kept").alias("kept"),
    ).withColumn("kept_share", F.col("kept") / F.col("transitions"))


def continent_leader_stability(spark: SparkSession, base: str) -> DataFrame:
    """How often each continent's leading area kept first place into the following year."""
    return leader_stability(load_panel(spark, base), extracts.read_snapshot(spark, base))


def leader_margin(panel: DataFrame) -> DataFrame:
    """Per year: the top score, the runner-up score (the second row in score order) and the gap.

    A shared first place gives a gap of zero; a year with fewer than two scored
    rows has no runner-up and a null gap.  The top two rows come from a
    group-limited window, so at most two rows per year leave each map task.
    """
    scored = panel.filter(F.col(SCORE).isNotNull())
    top_two = top_per_group(scored, ["year"], 2, [F.col(SCORE).desc()], "_pos")
    per_year = top_two.groupBy("year").agg(
        F.max(F.when(F.col("_pos") == 1, F.col(SCORE))).alias("top_score"),
        F.max(F.when(F.col("_pos") == 2, F.col(SCORE))).alias("runner_up_score"),
    )
    return per_year.withColumn("margin", F.col("top_score") - F.col("runner_up_score"))


def region_mix(snapshot: DataFrame) -> DataFrame:
    """Per continent and region value as stored: snapshot lines and distinct area names.

    Shows which regions each continent rule gathers; counted in two grouping
    steps so a large region is combined map-side.
    """
    labelled = continent_labels(snapshot)
    per_area = labelled.groupBy("continent", "regional_indicator", NAME).agg(F.count(F.lit(1)).alias("_lines"))
    return per_area.groupBy("continent", "regional_indicator").agg(
        F.sum("_lines").cast("long").alias("lines"), F.count(NAME).alias("areas")
    )


def leader_margin_per_year(spark: SparkSession, base: str) -> DataFrame:
    """How far ahead of the runner-up each year's leading score is."""
    return leader_margin(load_panel(spark, base))


def region_mix_per_continent(spark: SparkSession, base: str) -> DataFrame:
    """Which snapshot regions, as stored, each continent gathers, with lines and areas."""
    return region_mix(extracts.read_snapshot(spark, base))

"""Comparing periods and measures: ranks of the richest, mean changes, per-area summaries.

Means ignore nulls and count repeated lines each time; a mean over no values
is null.  Percent changes are ``(new - old) / old * 100`` and are null when a
side is missing or the base is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions.arithmetic import direction, percent_change
from panelrank.functions.names import normalize_columns
from panelrank.operators.aggregates import count_by, mean_by
from panelrank.operators.frontier import unbeaten
from panelrank.operators.slicing import rows_for, slice_rows
from panelrank.operators.ranking import count_higher, join_on_keys, top_k, top_per_group
from panelrank.plans.panel import (
    HISTORY_TO_PANEL,
    SNAPSHOT_YEAR,
    conform,
    load_panel,
    with_continent,
)
from panelrank.sources import extracts
from panelrank.sources.sinks import write_answer

NAME = "country_name"
SCORE = "ladder_score"
GDP = "logged_gdp_per_capita"
LIFE = "healthy_life_expectancy"
BASE_YEAR = 2020
AFTER_YEAR = 2016
LOOKUP_YEAR = 2019


def _richest_order(entity: str = NAME, pick_by: str = GDP, rank_by: str = SCORE) -> list[Column]:
    """Highest ``pick_by`` first (nulls lowest), then the smallest name, then the better rank."""
    return [F.col(pick_by).desc_nulls_last(), F.col(entity).asc_nulls_last(), F.col(rank_by).desc_nulls_last()]


# ---------------------------------------------------------------- rank of the richest


def _pick(rows: DataFrame, entity: str, pick_by: str, rank_by: str) -> Column:
    """The chosen row of ``rows`` as one struct scalar subquery (null when ``rows`` is empty)."""
    pick = top_k(rows, 1, _richest_order(entity, pick_by, rank_by))
    return pick.select(F.struct(*rows.columns)).scalar()


def richest_rank(
    rows: DataFrame, entity: str = NAME, pick_by: str = GDP, rank_by: str = SCORE
) -> DataFrame:
    """The row with the highest ``pick_by`` and its rank by ``rank_by`` among all of ``rows``.

    The rank is counted before the pick, so it is not always 1: it is 1 + the
    rows with a strictly higher score (1 + the non-null scores if the pick's
    score is null).  The pick is a bounded top-1 evaluated once as a scalar
    subquery; the rank is one aggregate over the rows, so no window sorts the
    whole period in one task.  Empty input gives no row.
    """
    pick = _pick(rows, entity, pick_by, rank_by)
    counted = rows.agg(count_higher(rows, rank_by, pick[rank_by]).alias("happiness_ranking"))
    return counted.filter(pick.isNotNull()).select(*[pick[c].alias(c) for c in rows.columns], "happiness_ranking")


def richest_rank_every_year(rows: DataFrame) -> DataFrame:
    """For every year, the richest row and its happiness rank among that year's rows.

    The per-year pick uses a group-limited window (one row per group leaves
    each map task); the rank is a grouped count after joining the picks (one
    row per year) back to the rows.
    """
    rows = rows.filter(F.col("year").isNotNull())
    picks = top_per_group(rows, ["year"], 1, _richest_order()).select(
        "year", NAME, GDP, F.col(SCORE).alias("_pick_score"), SCORE
    )
    against = rows.select("year", F.col(SCORE).alias("_other"))
    joined = join_on_keys(against, picks, ["year"])
    hit = F.when(F.col("_pick_score").isNull(), F.col("_other").isNotNull()).otherwise(
        F.col("_other") > F.col("_pick_score")
    )
    counted = joined.groupBy("year").agg(F.count_if(F.coalesce(hit, F.lit(False))).alias("_higher"))
    return join_on_keys(picks, counted, ["year"]).select(
        "year", NAME, GDP, SCORE, (F.col("_higher") + 1).cast("int").alias("happiness_ranking")
    )


def richest_rank_on_measures(
    rows: DataFrame, measures: tuple[str, ...] = (SCORE, LIFE), entity: str = NAME, pick_by: str = GDP
) -> DataFrame:
    """Rank of the richest row on each of ``measures`` among ``rows``, one row per measure."""
    pick = _pick(rows, entity, pick_by, SCORE)
    ranks = rows.agg(*[count_higher(rows, m, pick[m]).alias(f"_r_{m}") for m in measures])
    entries = [
        F.struct(
            F.lit(m).alias("measure"),
            pick[entity].alias(entity),
            pick[m].alias("value"),
            F.col(f"_r_{m}").alias("rank"),
        )
        for m in measures
    ]
    return ranks.filter(pick.isNotNull()).select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------- mean changes


def _base_target(history: DataFrame, snapshot: DataFrame, pairs: dict[str, tuple[str, str]], year: int) -> DataFrame:
    """One pass over both extracts: stacked base and target values, one column pair per measure."""
    null = F.lit(None).cast("double")
    h = normalize_columns(history).filter(F.col("year") == year)
    s = normalize_columns(snapshot)
    h_cols = [F.col(hc).cast("double").alias(f"b_{m}") for m, (hc, _) in pairs.items()]
    h_cols += [null.alias(f"t_{m}") for m in pairs]
    s_cols = [null.alias(f"b_{m}") for m in pairs]
    s_cols += [F.col(sc).cast("double").alias(f"t_{m}") for m, (_, sc) in pairs.items()]
    return h.select(*h_cols).unionByName(s.select(*s_cols))


def mean_change(history: DataFrame, snapshot: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """Unweighted mean logged GDP of the history's ``year`` lines against the snapshot's."""
    stacked = _base_target(history, snapshot, {GDP: ("log_gdp_per_capita", GDP)}, year)
    means = stacked.agg(F.avg(f"b_{GDP}").alias("base_mean"), F.avg(f"t_{GDP}").alias("target_mean"))
    change = percent_change("base_mean", "target_mean")
    return means.select("base_mean", "target_mean", change.alias("pct_change"), direction(change).alias("direction"))


def mean_change_all_measures(history: DataFrame, snapshot: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """As ``mean_change`` for each of the three panel measures, one row per measure."""
    pairs = {panel: (hist, panel) for hist, panel in HISTORY_TO_PANEL.items()}
    order = [SCORE, GDP, LIFE]
    stacked = _base_target(history, snapshot, {m: pairs[m] for m in order}, year)
    means = stacked.agg(*[F.avg(f"{p}_{m}").alias(f"{p}_{m}") for m in order for p in ("b", "t")])
    entries = []
    for m in order:
        change = percent_change(f"b_{m}", f"t_{m}")
        entries.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"b_{m}").alias("base_mean"),
                F.col(f"t_{m}").alias("target_mean"),
                change.alias("pct_change"),
                direction(change).alias("direction"),
            )
        )
    return means.select(F.inline(F.array(*entries)))


def period_change(
    panel: DataFrame,
    measure: str = GDP,
    base: int = BASE_YEAR,
    target: int = SNAPSHOT_YEAR,
    period: str = "year",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Mean of ``measure`` over the ``base`` period against the ``target`` period, per ``by`` group.

    One aggregate with two conditional means; groups with rows in neither
    period do not appear.  Columns: ``by``, base_mean, target_mean, pct_change.
    """
    rows = panel.filter(F.col(period).isin(base, target))
    means = rows.groupBy(*by).agg(
        F.avg(F.when(F.col(period) == base, F.col(measure))).alias("base_mean"),
        F.avg(F.when(F.col(period) == target, F.col(measure))).alias("target_mean"),
    )
    return means.withColumn("pct_change", percent_change("base_mean", "target_mean"))


def mean_change_by_continent(panel: DataFrame, snapshot: DataFrame, base: int = BASE_YEAR, target: int = SNAPSHOT_YEAR) -> DataFrame:
    """Per continent, mean logged GDP of its ``base`` rows against its ``target`` rows."""
    labelled = with_continent(panel.filter(F.col("year").isin(base, target)), snapshot)
    return period_change(labelled, GDP, base, target, by=("continent",))


def year_over_year(panel: DataFrame) -> DataFrame:
    """Mean logged GDP per year and its percent change from the previous year present.

    The window runs over the per-year table (one row per year), never over rows.
    """
    per_year = panel.filter(F.col("year").isNotNull()).groupBy("year").agg(F.avg(GDP).alias("mean"))
    w = Window.orderBy("year")
    prev = per_year.withColumn("previous_year", F.lag("year").over(w)).withColumn(
        "_prev_mean", F.lag("mean").over(w)
    )
    return prev.select("year", "mean", "previous_year", percent_change("_prev_mean", "mean").alias("pct_change"))


def area_change(history: DataFrame, snapshot: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """Per area named in both the history's ``year`` lines and the snapshot: score change.

    Both extracts are stacked and grouped once by name; presence flags replace a
    join, so a hot area is combined map-side.
    """
    null = F.lit(None).cast("double")
    h = normalize_columns(history).filter(F.col("year") == year)
    s = normalize_columns(snapshot)
    stacked = h.select(
        NAME, F.col("life_ladder").alias("_b"), null.alias("_t"), F.lit(1).alias("_in_h"), F.lit(0).alias("_in_s")
    ).unionByName(
        s.select(NAME, null.alias("_b"), F.col(SCORE).alias("_t"), F.lit(0).alias("_in_h"), F.lit(1).alias("_in_s"))
    )
    grouped = (
        stacked.filter(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(
            F.avg("_b").alias("base"),
            F.avg("_t").alias("target"),
            F.max("_in_h").alias("_h"),
            F.max("_in_s").alias("_s"),
        )
    )
    both = grouped.filter((F.col("_h") == 1) & (F.col("_s") == 1))
    return both.select(NAME, "base", "target", percent_change("base", "target").alias("pct_change"))


# ---------------------------------------------------------------- life expectancy and counts


def mean_life_per_area(
    panel: DataFrame, after: int = AFTER_YEAR, entity: str = NAME, period: str = "year", measure: str = LIFE
) -> DataFrame:
    """Per entity over periods after ``after``: mean of ``measure`` and rows with a name."""
    recent = slice_rows(panel, after={period: after})
    return mean_by(recent, measure, [entity], f"avg_{measure}", "num_registers", count_of=entity)


def _mean_order(measure: str = LIFE, entity: str = NAME) -> list[Column]:
    return [F.col(f"avg_{measure}").desc_nulls_last(), F.col(entity).asc_nulls_last()]


def top_mean_life(
    panel: DataFrame, after: int = AFTER_YEAR, entity: str = NAME, period: str = "year", measure: str = LIFE
) -> DataFrame:
    """The entity with the highest mean ``measure`` after ``after``; no minimum of records."""
    return top_k(mean_life_per_area(panel, after, entity, period, measure), 1, _mean_order(measure, entity))


def winner_rows_at(
    panel: DataFrame,
    winner: DataFrame,
    year: int = LOOKUP_YEAR,
    entity: str = NAME,
    period: str = "year",
    measure: str = LIFE,
) -> DataFrame:
    """Rows of period ``year`` whose entity equals the winner's exactly.

    ``winner`` holds at most one row, so broadcasting it is bounded; a null
    winner name matches nothing.
    """
    rows = slice_rows(panel, equals={period: year}).select(entity, period, measure)
    return rows_for(rows, winner, [entity], bounded=True)


def top_mean_life_by_continent(panel: DataFrame, snapshot: DataFrame, after: int = AFTER_YEAR) -> DataFrame:
    """Per continent, the area with the highest mean life expectancy after ``after``."""
    labelled = with_continent(panel.filter(F.col("year") > after), snapshot)
    means = labelled.groupBy("continent", NAME).agg(
        F.avg(LIFE).alias("avg_healthy_life_expectancy"), F.count(NAME).alias("num_registers")
    )
    best = top_per_group(means, ["continent"], 1, _mean_order())
    return best.select("continent", NAME, "avg_healthy_life_expectancy", "num_registers")


def yearly_means(panel: DataFrame) -> DataFrame:
    """Per year: rows and the mean of each panel measure."""
    return panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(SCORE).alias("mean_ladder_score"),
        F.avg(GDP).alias("mean_logged_gdp_per_capita"),
        F.avg(LIFE).alias("mean_healthy_life_expectancy"),
    )


def records_per_name(panel: DataFrame) -> DataFrame:
    """Rows per area name as stored; null names form one group."""
    return count_by(panel, [NAME], "records")


def coverage_per_area(panel: DataFrame) -> DataFrame:
    """Per area: distinct years, first and last year, rows, and missing years in between."""
    placed = panel.filter(F.col(NAME).isNotNull() & F.col("year").isNotNull())
    per_year = placed.groupBy(NAME, "year").agg(F.count(F.lit(1)).alias("_rows"))
    per_area = per_year.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("_rows").cast("long").alias("rows"),
    )
    gaps = (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("long")
    return per_area.withColumn("gaps", gaps)


# ---------------------------------------------------------------- runners over stored extracts


def _history_year(spark: SparkSession, base: str, year: int) -> DataFrame:
    return slice_rows(conform(extracts.read_history(spark, base)), equals={"year": year})


def happiness_rank_of_richest_2020(spark: SparkSession, base: str) -> DataFrame:
    """The 2020 area with the highest logged GDP and its 2020 happiness rank, written as a result."""
    answer = richest_rank(_history_year(spark, base, BASE_YEAR))
    return write_answer(spark, answer, "happiness_rank_of_richest")


def richest_area_rank_every_year(spark: SparkSession, base: str) -> DataFrame:
    """For each history year, the richest area of that year and its happiness rank."""
    return richest_rank_every_year(conform(extracts.read_history(spark, base)))


def richest_area_rank_on_each_measure_2020(spark: SparkSession, base: str) -> DataFrame:
    """Where the richest area of 2020 ranks on ladder score and on life expectancy."""
    return richest_rank_on_measures(_history_year(spark, base, BASE_YEAR))


def mean_gdp_change_2020_2021(spark: SparkSession, base: str) -> DataFrame:
    """Percent change of mean logged GDP per capita from the 2020 history lines to the snapshot."""
    return mean_change(extracts.read_history(spark, base), extracts.read_snapshot(spark, base))


def mean_change_all_measures_2020_2021(spark: SparkSession, base: str) -> DataFrame:
    """Percent change of each measure's mean from the 2020 history lines to the snapshot."""
    return mean_change_all_measures(extracts.read_history(spark, base), extracts.read_snapshot(spark, base))


def mean_gdp_change_by_continent(spark: SparkSession, base: str) -> DataFrame:
    """Per continent, percent change of mean logged GDP per capita from 2020 to 2021."""
    return mean_change_by_continent(load_panel(spark, base), extracts.read_snapshot(spark, base))


def year_over_year_mean_change(spark: SparkSession, base: str) -> DataFrame:
    """Mean logged GDP per capita per year and its percent change from the previous year present."""
    return year_over_year(load_panel(spark, base))


def area_ladder_change_2020_2021(spark: SparkSession, base: str) -> DataFrame:
    """Per area in both the 2020 history and the snapshot, the percent change of its ladder score."""
    return area_change(extracts.read_history(spark, base), extracts.read_snapshot(spark, base))


def mean_life_expectancy_per_area(spark: SparkSession, base: str, after: int = AFTER_YEAR) -> DataFrame:
    """Per area over years after ``after``, mean life expectancy and its number of records."""
    return mean_life_per_area(load_panel(spark, base), after)


def top_mean_life_expectancy_since_2016(spark: SparkSession, base: str) -> DataFrame:
    """The area with the highest mean life expectancy after 2016, written as a result."""
    return write_answer(spark, top_mean_life(load_panel(spark, base)), "top_mean_life_expectancy")


def top_mean_winner_2019_value(spark: SparkSession, base: str) -> DataFrame:
    """The 2019 rows of the top mean life expectancy area, written as a result.

    The winner is written first and read back, so the lookup uses exactly the
    winner this run reported.
    """
    panel = load_panel(spark, base)
    winner = write_answer(spark, top_mean_life(panel), "top_mean_winner")
    return write_answer(spark, winner_rows_at(panel, winner), "top_mean_winner_2019")


def top_mean_life_expectancy_by_continent(spark: SparkSession, base: str) -> DataFrame:
    """Per continent, the area with the highest mean life expectancy after 2016."""
    return top_mean_life_by_continent(load_panel(spark, base), extracts.read_snapshot(spark, base))


def yearly_measure_means(spark: SparkSession, base: str) -> DataFrame:
    """Per panel year, the row count and the mean of each measure."""
    return yearly_means(load_panel(spark, base))


def records_per_area(spark: SparkSession, base: str) -> DataFrame:
    """Number of panel rows per area name."""
    return records_per_name(load_panel(spark, base))


def area_coverage_years(spark: SparkSession, base: str) -> DataFrame:
    """Per area, distinct years covered, first and last year, rows and missing years in between."""
    return coverage_per_area(load_panel(spark, base))


def continent_year_means(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per continent and year: rows and the mean of each panel measure."""
    labelled = with_continent(panel, snapshot)
    return labelled.groupBy("continent", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(SCORE).alias("mean_ladder_score"),
        F.avg(GDP).alias("mean_logged_gdp_per_capita"),
        F.avg(LIFE).alias("mean_healthy_life_expectancy"),
    )


def continent_yearly_means(spark: SparkSession, base: str) -> DataFrame:
    """Per continent and panel year, the row count and the mean of each measure."""
    return continent_year_means(load_panel(spark, base), extracts.read_snapshot(spark, base))


def ladder_volatility(panel: DataFrame) -> DataFrame:
    """Per area, how much its yearly ladder score varies: sample standard deviation, and years it rests on.

    A year's score is the mean of its distinct scores, so every year weighs the same and
    repeated rows change nothing.  With fewer than two years the deviation is null.
    """
    known = panel.filter(F.col(NAME).isNotNull() & F.col("year").isNotNull()).select(NAME, "year", SCORE).distinct()
    yearly = known.groupBy(NAME, "year").agg(F.avg(SCORE).alias("_score"))
    return yearly.groupBy(NAME).agg(F.stddev_samp("_score").alias("ladder_stddev"), F.count("_score").alias("years"))


def area_ladder_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Per area, the standard deviation of its ladder score across panel years."""
    return ladder_volatility(load_panel(spark, base))


def unbeaten_areas_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The areas of each year that no other outdoes on happiness, wealth and life expectancy taken together."""
    return unbeaten(load_panel(spark, base).dropna(), ["year"], [SCORE, GDP, LIFE])

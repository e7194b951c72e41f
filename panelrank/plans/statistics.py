"""Approximate summaries and a least-squares model of the ladder score.

The approximate statistics use mergeable sketches (quantile summaries and
HyperLogLog++), so each group is summarised map-side and the sketches are
merged; no group is ever sorted or deduplicated in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.regression import linear_fit
from panelrank.plans.panel import PANEL_COLUMNS, load_panel
from panelrank.sources import extracts

SCORE = "ladder_score"
GDP = "logged_gdp_per_capita"
LIFE = "healthy_life_expectancy"

# Accuracy parameter of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def median_per_year(panel: DataFrame) -> DataFrame:
    """Per year with a score: scored rows and the approximate median score."""
    per_year = panel.groupBy("year").agg(
        F.count(SCORE).alias("scored"),
        F.percentile_approx(SCORE, 0.5, QUANTILE_ACCURACY).alias("median_ladder"),
    )
    return per_year.filter(F.col("scored") > 0)


def distinct_areas_per_year(panel: DataFrame) -> DataFrame:
    """Per year: exact row count and an estimate of the distinct area names."""
    return panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("country_name", DISTINCT_RSD).alias("areas_estimate"),
    )


def deciles(df: DataFrame, measure: str = SCORE) -> DataFrame:
    """Approximate deciles 1..9 of the non-null values of ``measure``."""
    probs = [d / 10 for d in range(1, 10)]
    sketch = df.agg(F.percentile_approx(measure, probs, QUANTILE_ACCURACY).alias("_q"))
    return sketch.select(F.posexplode("_q").alias("_pos", measure)).select(
        (F.col("_pos") + 1).cast("int").alias("decile"), measure
    )


def ladder_fit(panel: DataFrame) -> DataFrame:
    """Least-squares fit of the score on logged GDP and life expectancy."""
    fit = linear_fit(panel, SCORE, GDP, LIFE)
    return fit.select(
        "intercept", F.col("coef_1").alias("coef_gdp"), F.col("coef_2").alias("coef_life"), "r2", "n"
    )


def fit_outliers(panel: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows used by the fit whose residual exceeds ``z`` sample standard deviations.

    The fit is a one-row aggregate used as a scalar subquery, so every task
    evaluates the prediction locally without a join.
    """
    fit = ladder_fit(panel).select(F.struct("intercept", "coef_gdp", "coef_life").alias("f")).scalar()
    used = panel.filter(F.col(SCORE).isNotNull() & F.col(GDP).isNotNull() & F.col(LIFE).isNotNull())
    predicted = fit["intercept"] + fit["coef_gdp"] * F.col(GDP) + fit["coef_life"] * F.col(LIFE)
    scored = used.select(*PANEL_COLUMNS).withColumn("predicted", predicted).withColumn(
        "residual", F.col(SCORE) - F.col("predicted")
    )
    spread_ = scored.agg(F.stddev_samp("residual")).scalar()
    return scored.filter(F.abs(F.col("residual")) > F.lit(z) * spread_)


# ---------------------------------------------------------------- runners over stored extracts


def approx_median_ladder_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median ladder score of each panel year, with the exact number of scores."""
    return median_per_year(load_panel(spark, base))


def approx_distinct_areas_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Exact rows and an estimate of distinct areas for each panel year."""
    return distinct_areas_per_year(load_panel(spark, base))


def approx_ladder_deciles_2021(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of the snapshot's ladder scores."""
    return deciles(extracts.read_snapshot(spark, base))


def ladder_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of the ladder score on logged GDP and life expectancy over the panel."""
    return ladder_fit(load_panel(spark, base))


def ladder_fit_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Panel rows whose ladder score lies more than three residual deviations from the fit."""
    return fit_outliers(load_panel(spark, base))


def correlations_per_year(panel: DataFrame) -> DataFrame:
    """Per year: rows with all three measures, and the Pearson correlation of the ladder score
    with logged GDP and with life expectancy over those rows (mergeable moments, one pass).
    A correlation is null with fewer than two rows."""
    used = panel.filter(F.col(SCORE).isNotNull() & F.col(GDP).isNotNull() & F.col(LIFE).isNotNull())
    return used.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(SCORE, GDP).alias("corr_gdp"),
        F.corr(SCORE, LIFE).alias("corr_life"),
    )


def ladder_correlations_per_year(spark: SparkSession, base: str) -> DataFrame:
    """How strongly the ladder score moves with GDP and with life expectancy, year by year."""
    return correlations_per_year(load_panel(spark, base))

"""What lies behind an area's 2021 ladder score: its uncertainty, its factors, its peers and its past.

Every job looks at the lines in which all columns that it needs are filled; repeated lines count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.operators.counting import counts_above
from panelrank.operators.grouping import similar_groups
from panelrank.operators.ranking import rank_desc
from panelrank.operators.regression import least_squares
from panelrank.operators.series import distinct_means
from panelrank.plans.panel import SNAPSHOT_YEAR
from panelrank.sources import extracts
from panelrank.sources.storage import fresh_folder

NAME, SCORE = "country_name", "ladder_score"
# Factors of the ladder score, and the columns that say what each adds.
FACTORS = {
    "logged_gdp_per_capita": "from_gdp",
    "social_support": "from_support",
    "healthy_life_expectancy": "from_life",
    "freedom_to_make_life_choices": "from_freedom",
    "generosity": "from_generosity",
    "perceptions_of_corruption": "from_corruption",
}
GROUPS = 5


def filled_lines(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct lines without a null in ``columns``, of which only these and the name are kept."""
    return snapshot.select(NAME, *columns).dropna(subset=list(columns)).distinct()


def rank_range(snapshot: DataFrame) -> DataFrame:
    """Per area its plain rank, and the best and worst rank that the whiskers of all scores allow.

    An area is surely above another if its whole interval is.  How many are surely above or below
    is counted per whisker value, which many areas may share.
    """
    lines = filled_lines(snapshot, [SCORE, "lowerwhisker", "upperwhisker"])
    lines = lines.where((F.col("lowerwhisker") <= F.col(SCORE)) & (F.col(SCORE) <= F.col("upperwhisker")))
    folder = fresh_folder(snapshot.sparkSession, "score-intervals")
    lines.withColumns({"_low": -F.col("lowerwhisker"), "_high": -F.col("upperwhisker")}).write.parquet(folder)
    lines = snapshot.sparkSession.read.parquet(folder)
    above = counts_above(lines, "lowerwhisker", "upperwhisker").withColumnsRenamed({"bound": "_top", "above": "_above"})
    below = counts_above(lines, "_high", "_low").withColumnsRenamed({"bound": "_bottom", "above": "_below"})
    total = lines.agg(F.count(F.lit(1))).scalar()
    ranked = rank_desc(lines, [], SCORE, "ladder_rank")
    return (
        ranked.join(above, F.col("upperwhisker") == F.col("_top"))
        .join(below, F.col("_low") == F.col("_bottom"))
        .select(NAME, SCORE, "ladder_rank", (F.col("_above") + 1).cast("int").alias("best_rank"), (total - F.col("_below")).cast("int").alias("worst_rank"))
    )


def score_explained(snapshot: DataFrame) -> DataFrame:
    """Per area how far each factor lifts its score above the mean, by a least-squares fit, and what is left."""
    lines = filled_lines(snapshot, [SCORE, *FACTORS])
    fit = least_squares(lines, SCORE, list(FACTORS))
    parts = {x: F.lit(0.0) for x in FACTORS} if fit is None else fit.parts()
    difference = F.col(SCORE) - F.lit(0.0 if fit is None else fit.mean)
    named = [parts[x].alias(name) for x, name in FACTORS.items()]
    return lines.select(NAME, difference.alias("difference"), *named, (difference - sum(parts.values(), F.lit(0.0))).alias("unexplained"))


def peer_groups(snapshot: DataFrame, k: int = GROUPS) -> DataFrame:
    """Per area its group of areas with a similar profile over seven measures, the happiest group first."""
    measures = [SCORE, *FACTORS]
    return similar_groups(filled_lines(snapshot, measures), measures, k, SCORE).select(NAME, "group_no", "distance")


def score_forecasts(history: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Per area with an earlier score the one to ``expect`` in ``year``, from lines of the years before alone.

    A single survey round is noisy, so a forecast weighs an area's latest score against the mean of
    all its earlier ones, and trusts a short record less.  The weights are those that would have
    forecast the scores of past years best.
    """
    past = history.where(F.col("year") < year).dropna(subset=[NAME])
    scores = distinct_means(past, NAME, "year", ["life_ladder"]).dropna()
    # An area has one row per year, so its window stays small.
    earlier = Window.partitionBy(NAME).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    wanted = scores.select(NAME).distinct().select(NAME, F.lit(year).alias("year"), F.lit(None).cast("double").alias("life_ladder"))
    records = scores.unionByName(wanted).select(
        NAME, "year", "life_ladder", F.last("life_ladder").over(earlier).alias("latest"), F.avg("life_ladder").over(earlier).alias("mean"), F.count("life_ladder").over(earlier).alias("n")
    )
    folder = fresh_folder(history.sparkSession, "score-records")
    records.where("n > 0").withColumns({"short": 1 / F.col("n"), "short_mean": F.col("mean") / F.col("n")}).write.parquet(folder)
    records = history.sparkSession.read.parquet(folder)
    fit = least_squares(records, "life_ladder", ["latest", "mean", "short", "short_mean"])
    # Without any area scored twice there is nothing to learn from.
    expected = F.col("mean") if fit is None else F.lit(fit.mean) + sum(fit.parts().values(), F.lit(0.0))
    return records.where(F.col("year") == year).select(NAME, expected.alias("expected"))


def score_surprises(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Per area scored in the snapshot and before: its score, the one expected, and the difference."""
    lines = snapshot.dropna(subset=[NAME, SCORE]).withColumn("year", F.lit(SNAPSHOT_YEAR))
    scores = distinct_means(lines, NAME, "year", [SCORE])
    return scores.join(score_forecasts(history), NAME).select(NAME, SCORE, "expected", (F.col(SCORE) - F.col("expected")).alias("surprise"))


# ---------------------------------------------------------------- runners over stored extracts


def ladder_rank_range_2021(spark: SparkSession, base: str) -> DataFrame:
    """The best and worst happiness rank that the uncertainty of the 2021 scores allows each area."""
    return rank_range(extracts.read_snapshot(spark, base))


def ladder_score_explained_2021(spark: SparkSession, base: str) -> DataFrame:
    """How far each of six factors lifts or lowers every area's 2021 score against the average."""
    return score_explained(extracts.read_snapshot(spark, base))


def area_groups_2021(spark: SparkSession, base: str) -> DataFrame:
    """The areas of 2021 in five groups of peers with similar profiles."""
    return peer_groups(extracts.read_snapshot(spark, base))


def ladder_surprise_2021(spark: SparkSession, base: str) -> DataFrame:
    """How far each area's 2021 score lies above or below what its earlier survey rounds led one to expect."""
    return score_surprises(extracts.read_snapshot(spark, base), extracts.read_history(spark, base))

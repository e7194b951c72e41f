"""Why a continent's mean ladder score changed: its areas, their region, or who was surveyed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.continents import continent_of
from panelrank.operators.series import distinct_means
from panelrank.plans.panel import load_panel
from panelrank.sources import extracts

NAME, SCORE = "country_name", "ladder_score"


def scores_by_area(panel: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per area with its ``scores``: year, score and the region it belonged to, by year.

    A region holds from its ``from_year`` until the area's next one; before the first it is null.
    An area has at most one score a year, so all that is sorted and joined is one short row per area.
    """
    scores = distinct_means(panel.dropna(subset=[NAME, "year"]), NAME, "year", [SCORE]).where(F.col(SCORE).isNotNull())
    areas = scores.groupBy(NAME).agg(F.sort_array(F.collect_list(F.struct("year", SCORE))).alias("own"))
    periods = regions.groupBy(NAME, "from_year").agg(F.min("regional_indicator").alias("region"))
    periods = periods.groupBy(F.col(NAME).alias("_area")).agg(F.sort_array(F.collect_list(F.struct("from_year", "region"))).alias("periods"))

    def placed(score: Column) -> Column:
        begun = F.filter("periods", lambda p: p.from_year <= score.year)
        return F.struct(score.year.alias("year"), score[SCORE].alias(SCORE), F.get(begun, F.size(begun) - 1).region.alias("region"))

    return areas.join(periods, F.col(NAME) == F.col("_area"), "left").select(NAME, F.transform("own", placed).alias("scores"))


def change_explained(areas: DataFrame) -> DataFrame:
    """Per continent and year the change of its mean score, and what stayers, moved and newly or no longer surveyed areas add.

    ``areas`` is as ``scores_by_area`` gives it.  Each score serves twice, as its year's and as the one
    before the next year's; the two meet inside the area's row, and all else is sums per continent and year.
    """
    none = F.lit(None).cast(areas.schema["scores"].dataType.elementType)

    def arrival(score: Column, at: Column) -> Column:
        last = F.get("scores", at - 1)
        return F.struct(score.year.alias("year"), score.alias("now"), F.when(last.year == score.year - 1, last).alias("before"))

    def departure(score: Column) -> Column:
        return F.struct((score.year + 1).alias("year"), none.alias("now"), score.alias("before"))

    gone = F.filter("scores", lambda s, at: F.coalesce(F.get("scores", at + 1).year != s.year + 1, F.lit(True)))
    pairs = areas.select(NAME, F.inline(F.concat(F.transform("scores", arrival), F.transform(gone, departure))))

    def side(name: str) -> Column:
        own = F.struct(F.col(name)[SCORE].alias(SCORE), continent_of(F.col(NAME), F.col(name)["region"]).alias("continent"))
        return F.when(F.col(name).isNotNull(), own)

    areas = pairs.select("year", side("now").alias("now"), side("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    stays = F.coalesce(now["continent"] == before["continent"], F.lit(False))
    moved = now.isNotNull() & before.isNotNull() & ~stays
    continents = F.array_compact(F.array_distinct(F.array(now["continent"], before["continent"])))
    placed = areas.withColumns({"stays": stays, "moved": moved, "continent": F.explode(continents)})

    sums = []
    for when in ("now", "before"):
        value = F.when(F.col(f"{when}.continent") == F.col("continent"), F.col(f"{when}.{SCORE}"))
        for kind, chosen in (("all", F.lit(True)), ("stay", F.col("stays")), ("moved", F.col("moved")), ("new", ~F.col("stays") & ~F.col("moved"))):
            own = F.when(chosen, value)
            sums += [F.count(own).alias(f"n_{kind}_{when}"), F.coalesce(F.sum(own), F.lit(0.0)).alias(f"sum_{kind}_{when}")]
    totals = placed.groupBy("continent", "year").agg(*sums).where("n_all_now > 0 and n_all_before > 0")

    def mean(kind: str, when: str):
        return F.try_divide(F.col(f"sum_{kind}_{when}"), F.col(f"n_{kind}_{when}"))

    def added(kind: str):
        """What areas that only one of the two years has in the continent add to the change."""
        now, before = ((F.col(f"sum_{kind}_{w}") - F.col(f"n_{kind}_{w}") * mean("stay", w)) / F.col(f"n_all_{w}") for w in ("now", "before"))
        return now - before

    return totals.select(
        "continent",
        "year",
        F.col("n_all_now").alias("areas"),
        mean("all", "now").alias("mean_score"),
        (mean("all", "now") - mean("all", "before")).alias("change"),
        (mean("stay", "now") - mean("stay", "before")).alias("from_stayers"),
        added("moved").alias("from_moved"),
        added("new").alias("from_coverage"),
    )


def continent_change_explained(spark: SparkSession, base: str) -> DataFrame:
    """Why each continent's mean ladder score changed from one year to the next."""
    return change_explained(scores_by_area(load_panel(spark, base), extracts.read_regions(spark, base)))

"""The report's answers as they stood at the end of each month, while corrections came in.

All months are answered together.  The history meets its corrections once, and each line becomes
one row per period in which its values held; most lines were never corrected and have one.  Leaders
and means are found per period first, so that only what may answer a month is repeated for it.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions.arithmetic import area_key
from panelrank.operators.ranking import leaders, top_per_group
from panelrank.operators.slicing import rows_for
from panelrank.plans import comparisons
from panelrank.plans.comparisons import GDP, LIFE, NAME, SCORE
from panelrank.plans.leaderboards import happiest_area, happiest_by_continent, most_wins
from panelrank.plans.panel import HISTORY_TO_PANEL, PANEL_COLUMNS, conform, stamp
from panelrank.plans.revisions import deduplicate
from panelrank.sources import extracts
from panelrank.sources.sinks import result_path
from panelrank.sources.storage import fresh_folder, output_root

FIGURE = ("area_key", "year", "measure")
PERIOD = ("since", "until")


def monthly_values(revisions: DataFrame) -> DataFrame:
    """Per area and year the ``changes`` of its panel measures: measure, value, and the months from and until which it holds.

    Of a figure's revisions in one month only the latest counts, so a line has at most one change
    per measure and month.
    """
    names = F.create_map(*[F.lit(x) for pair in HISTORY_TO_PANEL.items() for x in pair])
    known = deduplicate(revisions).where(F.col("indicator").isin(*HISTORY_TO_PANEL))
    figures = known.select(area_key(NAME).alias("area_key"), "year", names[F.col("indicator")].alias("measure"), _month("received_at").alias("since"), "received_at", "revision_id", "value")
    last = figures.groupBy(*FIGURE, "since").agg(F.max(F.struct("received_at", "revision_id", "value")).alias("last"))
    until = F.lead("since").over(Window.partitionBy(*FIGURE).orderBy("since"))
    change = F.struct("measure", "since", until.alias("until"), F.col("last.value").alias("value"))
    return last.select("area_key", "year", change.alias("change")).groupBy("area_key", "year").agg(F.collect_list("change").alias("changes"))


def _month(time: str) -> Column:
    """First day of the calendar month, in UTC whatever the session's time zone."""
    seconds = F.unix_micros(time) / 1_000_000
    return F.trunc(F.date_add(F.lit(date(1970, 1, 1)), F.floor(seconds / 86400).cast("int")), "month")


def held_values(lines: DataFrame, first: Column) -> DataFrame:
    """Panel lines with the period in which their values held: from month ``since`` until before ``until``, null if they still do.

    The periods of a line begin with the month ``first``; ``changes`` are as ``monthly_values`` gives them.
    """

    def value(measure: str) -> Column:
        holds = F.filter("changes", lambda c: (c.measure == measure) & _holds(c.since, c.until, F.col("since")))
        return F.when(F.size(holds) > 0, F.get(holds, F.lit(0)).value).otherwise(F.col(measure)).alias(measure)

    begins = F.array_union(F.array(first), F.transform("changes", lambda c: c.since))
    return lines.select(F.inline(_periods(begins)), "*").select(*PERIOD, NAME, "year", *[value(m) for m in (SCORE, GDP, LIFE)])


def _holds(since: Column, until: Column, month: Column) -> Column:
    return (since <= month) & (until.isNull() | (month < until))


def _periods(begins: Column) -> Column:
    """The periods between neighbouring months of an array, the last one without an end."""
    begins = F.array_sort(begins)
    return F.transform(begins, lambda since, at: F.struct(since.alias("since"), F.get(begins, at + 1).alias("until")))


def mean_per_period(panel: DataFrame, measure: str) -> DataFrame:
    """The mean of ``measure`` over each area's lines, for every period in which none of them changed."""
    sums = panel.groupBy(NAME, *PERIOD).agg(F.sum(measure).alias("total"), F.count(measure).alias("n"))
    # An area has at most one entry per pair of months.
    areas = sums.groupBy(NAME).agg(F.collect_list(F.struct(*PERIOD, "total", "n")).alias("parts"))
    begins = F.array_distinct(F.transform("parts", lambda p: p.since))
    areas = areas.select(NAME, "parts", F.inline(_periods(begins)))
    own = F.filter("parts", lambda p: _holds(p.since, p.until, F.col("since")) & (p.n > 0))
    total, n = F.aggregate(own, F.lit(0.0), lambda x, p: x + p.total), F.aggregate(own, F.lit(0).cast("long"), lambda x, p: x + p.n)
    return areas.select(*PERIOD, NAME, F.try_divide(total, n).alias("mean"))


def monthly_answers(snapshot: DataFrame, history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every answer of the report for every month that brought revisions: month, question, continent, country_name, value."""
    spark = history.sparkSession
    # One value per calendar month.
    received = sorted(r[0] for r in revisions.select(_month("received_at")).distinct().collect())
    months = F.array(*[F.lit(m) for m in received]).cast("array<date>")

    changes = monthly_values(revisions).withColumnRenamed("year", "_year")
    own = conform(history)
    folder = fresh_folder(spark, "lines-with-changes")
    matched = own.join(changes, (area_key(NAME) == F.col("area_key")) & (F.col("year") == F.col("_year")), "left")
    matched.select(*PANEL_COLUMNS, F.coalesce("changes", F.array().cast(changes.schema["changes"].dataType)).alias("changes")).write.parquet(folder)

    first = F.get(months, F.lit(0))
    past = held_values(spark.read.parquet(folder), first)
    present = stamp(snapshot).select(first.alias("since"), F.lit(None).cast("date").alias("until"), *PANEL_COLUMNS)
    panel = past.unionByName(present)

    def monthly(rows: DataFrame) -> DataFrame:
        """Rows repeated for every month of their period."""
        own = F.filter(months, lambda m: _holds(F.col("since"), F.col("until"), m))
        return rows.select(F.explode(own).alias("month"), *[c for c in rows.columns if c not in PERIOD])

    # Whoever leads a month also leads among the lines with the same period.
    ahead = leaders(panel.select(*PERIOD, NAME, "year", SCORE), [*PERIOD, "year"], SCORE)
    wins = leaders(monthly(ahead), ["month", "year"], SCORE).groupBy("month", NAME).agg(F.count(F.lit(1)).alias("wins"))
    base = monthly(past.where(F.col("year") == comparisons.BASE_YEAR))
    # The month takes the place of the year, so each month has its own richest area.
    richest = comparisons.richest_rank_every_year(base.drop("year").withColumnRenamed("month", "year")).withColumnRenamed("year", "month")
    change = comparisons.period_change(base.unionByName(monthly(present)), by=("month",))
    every_month = spark.range(1).select(F.explode(months).alias("month"))
    recent = mean_per_period(panel.where(F.col("year") > comparisons.AFTER_YEAR), LIFE)
    order = [F.col("mean").desc_nulls_last(), F.col(NAME).asc_nulls_last()]
    longest = top_per_group(monthly(top_per_group(recent, PERIOD, 1, order).drop("position")), ["month"], 1, order)
    winner_folder = fresh_folder(spark, "longest-lives")
    longest.select("month", NAME, "mean").write.parquet(winner_folder)
    longest = spark.read.schema("month date, country_name string, mean double").parquet(winner_folder)
    # One row per month.
    named = rows_for(panel.where(F.col("year") == comparisons.LOOKUP_YEAR), longest, [NAME], bounded=True)
    lookup = rows_for(monthly(named), longest, ["month", NAME], bounded=True)

    answers = [
        ("1", happiest_area(snapshot).select(F.explode(months).alias("month"), "*"), SCORE),
        ("2", happiest_by_continent(snapshot).select(F.explode(months).alias("month"), "*"), SCORE),
        ("3", most_wins(wins, ["month"]), "wins"),
        ("4", richest, "happiness_ranking"),
        ("5", every_month.join(change, "month", "left"), "pct_change"),
        ("6a", longest, "mean"),
        ("6b", lookup, LIFE),
    ]

    def rows(question: str, answer: DataFrame, value: str) -> DataFrame:
        text = [(F.col(c) if c in answer.columns else F.lit(None).cast("string")).alias(c) for c in ("continent", NAME)]
        return answer.select("month", F.lit(question).alias("question"), *text, F.col(value).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, [rows(*a) for a in answers])


def report_as_known_each_month(spark: SparkSession, base: str) -> DataFrame:
    """What the report would have answered at the end of each month, stored with a folder per month.

    Earlier output is replaced.
    """
    answers = monthly_answers(extracts.read_snapshot(spark, base), extracts.read_history(spark, base), extracts.read_revisions(spark, base))
    path = result_path(f"{output_root(spark)}/results", "report_by_month")
    answers.repartition("month").write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(answers.schema).parquet(path).select(*answers.columns)

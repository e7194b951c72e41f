"""The whole report: read both extracts, profile them, build the panel, answer the
six questions and write each answer to its own folder.

The six questions:

1. the happiest area of the latest snapshot;
2. the happiest areas of each continent in the snapshot;
3. the area that led the most years of the panel;
4. the 2020 happiness rank of the richest area of 2020;
5. the percent change of mean logged GDP per capita from 2020 to 2021;
6. the area with the highest mean life expectancy after 2016, and its 2019 value.

The panel is held in memory once while the questions that share it run, and
released afterwards; only what this job held is released.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.operators.partitioning import spread
from panelrank.plans import comparisons, leaderboards, quality
from panelrank.plans.panel import build_panel, conform, load_panel
from panelrank.sources import extracts
from panelrank.sources.holding import held
from panelrank.sources.sinks import write_result
from panelrank.sources.storage import fresh_folder, output_root

# Answers written at the same time by the report.
CONCURRENT_WRITES = 4

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def answer_all(snapshot: DataFrame, history: DataFrame, panel: DataFrame) -> dict[str, DataFrame]:
    """The answers of the report as lazy frames, keyed by folder name.

    The panel itself is not among them: at scale writing it would double the
    report's output for no answer; ``build_panel_from_extracts`` writes it.
    """
    winner = comparisons.top_mean_life(panel)
    return {
        "profile": quality.profile_tables({extracts.SNAPSHOT: snapshot, extracts.HISTORY: history}),
        "q1_happiest_area": leaderboards.happiest_area(snapshot),
        "q2_happiest_by_continent": leaderboards.happiest_by_continent(snapshot),
        "q3_most_frequent_leader": leaderboards.most_frequent_leader(panel),
        "q4_happiness_rank_of_richest": comparisons.richest_rank(
            conform(history).filter("year = 2020")
        ),
        "q5_mean_gdp_change": comparisons.mean_change(history, snapshot),
        "q6_top_mean_life_expectancy": winner,
    }


def write_answers(snapshot: DataFrame, history: DataFrame, out: str) -> dict[str, DataFrame]:
    """Answer everything from the two extracts; the answers read back from their folders under ``out``."""
    panel = build_panel(snapshot, history)
    with held(panel):
        # The answers are independent, and each is a small job that leaves most
        # cores idle, so they are submitted together; Spark runs concurrent jobs
        # from several threads and shares the executors among them.
        answers = answer_all(snapshot, history, panel)
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            futures = {name: pool.submit(write_result, df, out, name) for name, df in answers.items()}
            written = {name: f.result() for name, f in futures.items()}
        # Question 6b looks up the winner exactly as question 6a wrote it.
        lookup = comparisons.winner_rows_at(panel, written["q6_top_mean_life_expectancy"])
        written["q6_winner_2019_value"] = write_result(lookup, out, "q6_winner_2019_value")
    return written


def run_report(spark: SparkSession, base: str, out: str, csv: bool = False) -> DataFrame:
    """Run the full report on the extracts under ``base``, writing answers under ``out``.

    With ``csv`` the extracts are ``<name>.csv``, files or folders, instead of Parquet.
    Returns one row per written answer with its folder and row count, read
    back from the written files.
    """
    written = write_answers(*read_extracts(spark, base, csv), out)
    summary = [(name, os.path.join(out, name), df.count()) for name, df in written.items()]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def read_extracts(spark: SparkSession, base: str, csv: bool = False) -> tuple[DataFrame, DataFrame]:
    """The snapshot and the history under ``base``, stored as Parquet or CSV."""
    if not csv:
        return extracts.read_snapshot(spark, base), extracts.read_history(spark, base)
    names = (extracts.SNAPSHOT, extracts.HISTORY)
    return tuple(extracts.read_csv(spark, os.path.join(base, f"{n}.csv"), extracts.SCHEMAS[n], multi_line=True) for n in names)


# Question, folder of its answer and the column that holds the answer's figure.
ANSWER_VALUES = (
    ("1", "q1_happiest_area", "ladder_score"),
    ("2", "q2_happiest_by_continent", "ladder_score"),
    ("3", "q3_most_frequent_leader", "wins"),
    ("4", "q4_happiness_rank_of_richest", "happiness_ranking"),
    ("5", "q5_mean_gdp_change", "pct_change"),
    ("6a", "q6_top_mean_life_expectancy", "avg_healthy_life_expectancy"),
    ("6b", "q6_winner_2019_value", "healthy_life_expectancy"),
)


def answer_rows(written: dict[str, DataFrame]) -> DataFrame:
    """All answers in one table: question, continent, country_name and value."""
    frames = []
    for question, name, value in ANSWER_VALUES:
        answer = written[name]
        text = lambda c: F.col(c) if c in answer.columns else F.lit(None).cast("string")
        frames.append(
            answer.select(F.lit(question).alias("question"), text("continent").alias("continent"), text("country_name").alias("country_name"), F.col(value).cast("double").alias("value"))
        )
    return reduce(DataFrame.unionByName, frames)


def report_run_all(spark: SparkSession, base: str) -> DataFrame:
    """The report over the extracts under ``base``, written to a new folder of its own."""
    return run_report(spark, base, fresh_folder(spark, "report"))


def hold_panel_for_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Answer the panel questions with the panel held once, then release it; return the panel.

    The answers are written (each from the held panel) before the panel is
    released; the returned frame is the panel itself, unchanged.
    """
    panel = load_panel(spark, base)
    snapshot = extracts.read_snapshot(spark, base)
    out = fresh_folder(spark, "held")
    answers = {
        "most_frequent_leader": lambda: leaderboards.most_frequent_leader(panel),
        "top_mean_life_expectancy": lambda: comparisons.top_mean_life(panel),
        "mean_gdp_change_by_continent": lambda: comparisons.mean_change_by_continent(panel, snapshot),
    }
    with held(panel), ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        for f in [pool.submit(lambda n=n, a=a: write_result(a(), out, n)) for n, a in answers.items()]:
            f.result()
    return panel


def spread_partitions(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """The panel spread evenly over ``n`` partitions (default: the default parallelism)."""
    return spread(load_panel(spark, base), n)


def write_result_overwrite(spark: SparkSession, base: str, name: str = "replaced_panel") -> DataFrame:
    """Write the panel under the output root as ``name``, replacing earlier output; read it back."""
    return write_result(load_panel(spark, base), os.path.join(output_root(spark), "results"), name)

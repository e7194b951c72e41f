"""The four survey extracts and how to read them.

``snapshot``  the latest report, one line per area, no period column.
``history``   earlier survey rounds, one line per area and year.
``revisions`` a feed of later corrections to single figures of the history.
``regions``   the region that each area belongs to from a year on.

Columns are found by header, after normalising it, and cast to their declared types, so
neither the order of columns nor the spelling of headers matters.  Headers that collide and
missing columns are errors.  Readers take the folder holding the extracts as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.functions.names import normalize_columns, normalized_names

SNAPSHOT = "wellbeing_snapshot"
HISTORY = "wellbeing_history"
REVISIONS = "wellbeing_revisions"
REGIONS = "wellbeing_regions"

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("regional_indicator", T.StringType()),
        T.StructField("ladder_score", T.DoubleType()),
        T.StructField("standard_error_of_ladder_score", T.DoubleType()),
        T.StructField("upperwhisker", T.DoubleType()),
        T.StructField("lowerwhisker", T.DoubleType()),
        T.StructField("logged_gdp_per_capita", T.DoubleType()),
        T.StructField("social_support", T.DoubleType()),
        T.StructField("healthy_life_expectancy", T.DoubleType()),
        T.StructField("freedom_to_make_life_choices", T.DoubleType()),
        T.StructField("generosity", T.DoubleType()),
        T.StructField("perceptions_of_corruption", T.DoubleType()),
    ]
)

# The nine measures of a history line, in table order.
HISTORY_MEASURES = (
    "life_ladder",
    "log_gdp_per_capita",
    "social_support",
    "healthy_life_expectancy_at_birth",
    "freedom_to_make_life_choices",
    "generosity",
    "perceptions_of_corruption",
    "positive_affect",
    "negative_affect",
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("country_name", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in HISTORY_MEASURES]
)

REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("from_year", T.IntegerType()),
        T.StructField("regional_indicator", T.StringType()),
    ]
)

# Stands for a missing CSV field while it is parsed; no text holds this character.
NO_VALUE = "\uffff"

SCHEMAS = {SNAPSHOT: SNAPSHOT_SCHEMA, HISTORY: HISTORY_SCHEMA, REVISIONS: REVISIONS_SCHEMA, REGIONS: REGIONS_SCHEMA}


def table_path(base: str, name: str) -> str:
    """Location of extract ``name`` stored as Parquet under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """A path pattern for extract ``name`` that a stream reads whole, be it one file or a folder of part files."""
    return os.path.join(base, f"{name[:-1]}[{name[-1]}].parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One extract as stored under ``base``, with its own headers and types."""
    return spark.read.parquet(table_path(base, name))


def conformed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, matched by normalised header and cast to their declared types."""
    named = normalize_columns(df)
    missing = [f.name for f in schema if f.name not in named.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}; found {', '.join(df.columns)}")
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One extract stored as Parquet, in its declared columns when it has some."""
    raw = read_raw(spark, base, name)
    return conformed(raw, SCHEMAS[name]) if name in SCHEMAS else raw


def read_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The latest snapshot extract under ``base``."""
    return read_table(spark, base, SNAPSHOT)


def read_history(spark: SparkSession, base: str) -> DataFrame:
    """The history extract under ``base``."""
    return read_table(spark, base, HISTORY)


def read_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The correction feed under ``base``."""
    return read_table(spark, base, REVISIONS)


def read_regions(spark: SparkSession, base: str) -> DataFrame:
    """The region of each area by starting year under ``base``."""
    return read_table(spark, base, REGIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read an extract stored as CSV with one header line per file.

    With ``schema`` its columns are found by header, wherever they stand, and read as declared;
    files of one folder must share their header.  Without it types are inferred, which costs a
    full extra pass over the data.  Unquoted empty fields read as null, quoted ones as empty text
    (null in a column of another type), quotes inside quotes are doubled, and white space around values is kept.  ``multi_line`` allows line breaks inside
    quotes; a file can then no longer be split over tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    headers = reader.csv(path).columns
    declared = {f.name: f.dataType for f in schema}
    stored = [T.StructField(h, declared.get(n, T.StringType())) for h, n in zip(headers, normalized_names(headers))]
    # Every file's header is compared with the first one's.
    return conformed(reader.schema(T.StructType(stored)).option("enforceSchema", False).csv(path), schema)

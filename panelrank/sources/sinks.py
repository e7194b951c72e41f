"""Writing results as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelrank.sources.storage import output_root


def result_path(base: str, name: str) -> str:
    """Folder of the result ``name`` under ``base``."""
    return os.path.join(base, name)


def write_result(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``base/name``, replacing what an earlier run wrote there.

    Returns the rows read back from the folder, so the caller continues from the
    written copy rather than recomputing the plan.  An empty result still writes
    a readable folder carrying the schema.
    """
    path = result_path(base, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_answer(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a named answer under the session's output root and read it back."""
    return write_result(df, os.path.join(output_root(spark), "results"), name)

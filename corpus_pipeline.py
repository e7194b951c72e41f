"""Prepare a corpus of documents for training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents with passages
of the benchmark go, sources are mixed to their weights, and the result is written as token
ids.  Every stage reads what the one before it wrote.

    spark-submit corpus_pipeline.py /data/corpus

``/data/corpus`` holds the tables documents, labels and benchmark as Parquet.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from panelrank.llm import decontamination, mixing, simhash, token_files, toxicity
from panelrank.llm.queries import table
from panelrank.sources.storage import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier chain doesn't hold toxic."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"), ["quality", "toxic"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of a benchmark item."""
    return decontamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), max_epochs=3)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, read back from a new token store."""
    folder = fresh_folder(spark, "token-store")
    token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return token_files.read_tokens(spark, folder).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).drop("token_ids").show()

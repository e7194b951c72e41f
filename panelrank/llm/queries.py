"""The operators applied to the tables of a corpus folder, with one digest row per document or page."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm import decontamination, filter_audit, infilling, mixing, packing, pseudonyms, quality, repeats, simhash, token_files, toxicity, urls
from panelrank.sources.storage import fresh_folder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``base``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of those items' ids."""
    found = decontamination.find_passages(table(spark, base, "documents"), table(spark, base, "benchmark"))
    n_hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin), F.lit(0).cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, with its source's size and target."""
    mixed = mixing.mix(table(spark, base, "documents"), weights=(1, 2, 3), max_epochs=3)
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "document.source", "copies"
    )


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judged(table(spark, base, "pages"), rules).select("page.page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of good quality and of toxicity, and whether it is toxic."""
    docs = table(spark, base, "documents")
    chain = toxicity.train_chain(docs, table(spark, base, "labels"), ["quality", "toxic"])
    return chain.scored(docs).select(
        "document.doc_id", F.col("quality").alias("p_quality"), F.col("toxic").alias("p_toxic"), (F.col("toxic") >= 0.5).alias("toxic")
    )


PSEUDONYM_KEY_CONF = "panelrank.pseudonyms.key"


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text with personal values replaced by pseudonyms, and how many were replaced.

    The secret key comes from the setting ``panelrank.pseudonyms.key``.  Without it the session gets a
    random one, so that pseudonyms link values only within this session.
    """
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        spark.conf.set(PSEUDONYM_KEY_CONF, secrets.token_hex(32))
    new = pseudonyms.pseudonymised(table(spark, base, "documents"), spark.conf.get(PSEUDONYM_KEY_CONF))
    return new.select("document.doc_id", "text", F.col("n_replaced").cast("long").alias("n_replaced"))


def token_store(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's place, length and checksum in a token store, read back from its files.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = fresh_folder(spark, "token-store")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(table(spark, base, "documents"), tokenizer, folder)
    stored = token_files.read_tokens(spark, folder, ids=False)
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's counts, whether it fails the plain rules, and whether it is kept."""
    rows = quality.judged(table(spark, base, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("natural")).alias("kept"),
        "character_distance",
        "word_distance",
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat 13-word passages of earlier documents, and a digest of the rest."""
    rows = repeats.without_repeats(table(spark, base, "documents"), repeats.WORDS)
    return rows.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document repeat earlier strings of 100 bytes, and a digest of the rest."""
    rows = repeats.without_repeats(table(spark, base, "documents"), repeats.BYTES)
    return rows.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five filters removes per source, at every step of every order of the filters."""
    return filter_audit.audit(filter_audit.mask_counts(table(spark, base, "documents"), table(spark, base, "labels")))


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the output and of the text restored from it."""
    rows = infilling.rearranged(table(spark, base, "documents"))
    text = infilling.restored(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256")
    )


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of a document lies in training sequences, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed(table(spark, base, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

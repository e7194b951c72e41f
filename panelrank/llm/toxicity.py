"""Find toxic documents with a chain of linear classifiers.

Categories are predicted one after the other.  Each is a logistic regression over the terms
of a document and the probabilities of all earlier categories, so later models learn how
categories depend on each other.  For training, the earlier probabilities are predicted out
of fold, by models that haven't seen the document, as they will be for new documents.

The terms are those whose share differs most between labelled documents with and without a
category.  Training reads at most ``LABELLED`` labelled documents, those with the smallest
hash of their id; scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.sources.storage import fresh_folder

LABELLED = 40_000
TERMS_PER_CATEGORY = 1_000
LEAST_DOCUMENTS = 3
# Standard errors by which a term's share must differ between the classes to be more than chance.
LEAST_DIFFERENCE = 4.0
FOLDS = 3
TERM = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Words and runs of punctuation in lower case; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(TERM), F.lit(0))


@dataclass
class CategoryChain:
    """A fitted chain: per category a model, or the constant probability where one can't be fitted."""

    categories: list[str]
    vectorizer: CountVectorizerModel | None
    models: list[LogisticRegressionModel | float]

    def scored(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The documents as one struct column ``document`` with a probability column for each category."""
        rows = docs.select(F.struct("*").alias("document"), terms(F.col(text)).alias("_terms"))
        if self.vectorizer:
            rows = self.vectorizer.transform(rows)
        for i, model in enumerate(self.models):
            rows = _predicted(rows, model, i)
        return rows.select("document", *[F.col(f"_p{i}").alias(c) for i, c in enumerate(self.categories)])


def _features(rows: DataFrame, place: int) -> DataFrame:
    """Adds ``_in``: the terms and the probabilities of the categories before ``place``."""
    return VectorAssembler(inputCols=["_vector", *[f"_p{i}" for i in range(place)]], outputCol="_in").transform(rows)


def _predicted(rows: DataFrame, model: LogisticRegressionModel | float, place: int) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(f"_p{place}", F.lit(model))
    out = model.transform(_features(rows, place))
    return out.withColumn(f"_p{place}", vector_to_array("_probability")[1]).drop("_in", "_raw", "_probability", "_label")


def _fitted(rows: DataFrame, category: str, place: int) -> LogisticRegressionModel | float:
    """A model of the rows labelled for the category; its rate if they don't hold both classes."""
    known = rows.where(F.col(category).isNotNull())
    n, positive = known.agg(F.count(F.lit(1)), F.sum(category)).first()
    if not n or not positive or positive == n:
        return float((positive or 0) / n) if n else 0.0
    learner = LogisticRegression(
        featuresCol="_in", labelCol=category, rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_label", regParam=1e-3, maxIter=15
    )
    return learner.fit(_features(known, place))


def _telling_terms(sample: DataFrame, categories: Sequence[str]) -> list[str]:
    """The terms whose document share differs most clearly between the classes of any category.

    ``sample`` has each term of a document once.  Terms are counted in one job for all categories.
    """
    spark = sample.sparkSession
    counted = sample.select(F.explode("_terms").alias("term"), *categories).groupBy("term")
    counts = counted.agg(*[f(c).alias(f"{c}_{k}") for c in categories for k, f in (("n", F.count), ("yes", F.sum))])
    folder = fresh_folder(spark, "term-counts")
    counts.where(F.array_max(F.array(*[f"{c}_n" for c in categories])) >= LEAST_DOCUMENTS).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = sample.agg(*[f(c).alias(f"{c}_{k}") for c in categories for k, f in (("n", F.count), ("yes", F.sum))]).first()
    found: set[str] = set()
    for c in categories:
        n, yes = totals[f"{c}_n"], totals[f"{c}_yes"] or 0
        if not yes or yes == n:
            continue
        seen, with_yes = F.col(f"{c}_n"), F.col(f"{c}_yes")
        share = (seen + 1) / (n + 2)
        error = F.sqrt(share * (1 - share) * (1 / yes + 1 / (n - yes)))
        clear = F.abs(with_yes / yes - (seen - with_yes) / (n - yes)) / error
        best = counts.where((seen >= LEAST_DOCUMENTS) & (clear >= LEAST_DIFFERENCE)).orderBy(clear.desc(), "term").limit(TERMS_PER_CATEGORY)
        found |= {r.term for r in best.select("term").collect()}
    return sorted(found)


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], doc_id: str = "doc_id", text: str = "text") -> CategoryChain:
    """Fit a chain over the 0/1 columns ``categories`` of ``labels``, in that order.

    A null label says nothing of its category.  Repeated labels of a document count once, the
    largest.  A category without documents of both classes gets its rate as a constant.
    """
    spark = docs.sparkSession
    picked = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(*[F.max(F.col(c).cast("double")).alias(c) for c in categories])
    picked = picked.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED)
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    # At most LABELLED short rows are broadcast.
    labelled = texts.join(F.broadcast(picked), F.col("_doc") == F.col("_id"))
    # Only whether a document has a term counts, so repeats needn't be stored and read again.
    sample = labelled.select("_id", *categories, F.array_distinct(terms(F.col("_text"))).alias("_terms"))
    folder = fresh_folder(spark, "labelled-terms")
    sample.write.parquet(folder)
    sample = spark.read.parquet(folder)
    vocabulary = _telling_terms(sample, categories)
    if not vocabulary:
        return CategoryChain(list(categories), None, [float(sample.agg(F.avg(c)).first()[0] or 0) for c in categories])
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_terms", outputCol="_vector").setBinary(True)
    folder = fresh_folder(spark, "labelled-vectors")
    vectorizer.transform(sample).select("_vector", *categories, F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(FOLDS)).alias("_fold")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    models = []
    for i, category in enumerate(categories):
        models.append(_fitted(rows, category, i))
        if i + 1 < len(categories):
            parts = [_predicted(rows.where(F.col("_fold") == k), _fitted(rows.where(F.col("_fold") != k), category, i), i) for k in range(FOLDS)]
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
    return CategoryChain(list(categories), vectorizer, models)


def without_toxic(docs: DataFrame, labels: DataFrame, categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose last category is less probable than ``threshold``."""
    chain = train_chain(docs, labels, categories)
    return chain.scored(docs).where(F.col(categories[-1]) < threshold).select("document.*")

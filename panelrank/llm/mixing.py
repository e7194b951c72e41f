"""Mix the sources of a corpus to target weights.

Every source gets a budget of words by its weight.  A budget may repeat a source at most
``max_epochs`` times; what a small source can't use is shared out among the others by their
weights.  Whole epochs come first: every document is taken as often as the budget holds the
complete source.  The rest of the budget is filled by weighted sampling without replacement
(Efraimidis and Spirakis): a document draws an exponential key divided by its quality weight,
documents are taken in ascending key order, and their sizes are summed up to the budget.

The order is found without sorting a source in one task.  Keys fall in narrow ranges of their
logarithm, of which none can hold more than a small share of a source; sums over the ranges
show where each budget ends, and only that range is sorted.  Each source then has one last
key, and a second pass takes the documents up to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.sources.storage import fresh_folder

# Key ranges per unit of the natural logarithm; one range holds under 0.4 / RANGES of a source.
RANGES = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the share of letters and blanks, to the fourth power.

    Symbol clutter, digits and long punctuation runs lower it.
    """
    text = text.cast("string")
    letters = F.length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(F.try_divide(letters, F.length(text)), F.lit(4.0)), F.lit(0.05)))


def budgets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source: ``source``, ``source_size``, its ``target``, and the whole ``epochs`` and ``rest`` it makes.

    Sources in code point order, null last, take the weights in turn.  One row per source
    goes through a single task.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_cap = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    # In ascending order of the level at which a source is full, those before a source are full if it is.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    target = F.when(F.col("level") >= F.col("full_at"), cap).otherwise(F.col("common") * F.col("weight"))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int")))
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("level", level)
        .withColumn("common", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(target, cap).alias("target"))
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents as one struct column ``document`` with how often the mix takes each.

    Further columns: ``size`` in words, ``source_size``, ``target`` (both of its source) and
    ``copies``.  Budgets add up to the size of the corpus.  A source's words come within half a
    document of its target, also if all ids are missing or equal.  Documents without a source
    form one source, and empty ones count no words.  The draw depends only on ``seed``, ids and
    texts, so reruns agree; of rows that repeat both, any are taken.
    """
    spark = docs.sparkSession
    quality = letter_share(F.col(text)) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text).cast("string"), F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = docs.select(
        F.struct("*").alias("document"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), (-F.ln(uniform) / quality).alias("key")
    ).withColumn("range", F.floor(F.ln("key") * RANGES))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    keys = stored(drawn.select("source", "size", "key", "range"), "mixing-keys")
    ranges = keys.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sources = stored(budgets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs), "mixing-budgets")

    # The range in which each source's rest ends, then the last key that is taken from it.
    upward = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("before", F.coalesce(F.sum("size").over(upward), F.lit(0)))
    last = (
        summed.join(sources, summed["source"].eqNullSafe(sources["source"]))
        .where(F.col("before") <= F.col("rest"))
        .groupBy(summed["source"])
        .agg(F.max(F.struct("range", "before", "rest")).alias("last"))
        .select("source", "last.*")
    )
    last = stored(last, "mixing-ranges")
    inside = keys.join(last.withColumnRenamed("source", "of").withColumnRenamed("range", "last"), keys["source"].eqNullSafe(F.col("of")) & (keys["range"] == F.col("last")))
    inside = inside.groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    upward = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(upward), F.lit(0))
    # Rows share a key if they repeat id and text; the budget can end among them.
    fit = F.coalesce(F.floor(F.try_divide(room * F.col("rows"), "size") + 0.5), F.when(room >= 0, F.col("rows")), F.lit(0))
    inside = inside.withColumn("fit", F.least(fit, F.col("rows")))
    some = F.when((F.col("fit") > 0) & (F.col("fit") < F.col("rows")), F.struct("key", "fit"))
    ends = inside.groupBy("source").agg(F.max(F.when(F.col("fit") == F.col("rows"), F.col("key"))).alias("last_key"), F.max(some).alias("some"))
    plan = sources.join(last.select(F.col("source").alias("_s1"), F.col("range").alias("last_range")), F.col("source").eqNullSafe(F.col("_s1")), "left")
    plan = plan.join(ends.withColumnRenamed("source", "_s2"), F.col("source").eqNullSafe(F.col("_s2")), "left")
    plan = stored(plan.select(F.col("source").alias("of"), "source_size", "target", "epochs", "last_range", "last_key", "some"), "mixing-plan")

    taken = (F.col("range") < F.col("last_range")) | ((F.col("range") == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    rows = drawn.join(plan, F.col("source").eqNullSafe(F.col("of")))
    columns = ["document", "size", "source_size", "target"]
    out = rows.select(*columns, (F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies"), "of", "key", "some")
    if plan.where("some is not null").isEmpty():
        return out.select(*columns, "copies")
    among = F.coalesce(F.col("key") == F.col("some.key"), F.lit(False))
    return out.where(~among).select(*columns, "copies").unionByName(_first_rows(stored(out.where(among).withColumn("place", F.monotonically_increasing_id()), "mixing-equal-rows")).select(*columns, "copies"))


def _first_rows(equal: DataFrame) -> DataFrame:
    """Takes ``some.fit`` of the equal rows of each source ``of`` once more than the others.

    ``place`` numbers the rows within each task that stored them, so only the tasks' counts are summed up.
    """
    task = F.shiftright("place", 33)
    earlier = Window.partitionBy("_of").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = equal.groupBy(F.col("of").alias("_of"), task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("place") - F.shiftleft(task, 33)
    placed = equal.join(counts, F.col("of").eqNullSafe(F.col("_of")) & (task == F.col("_task")))
    return placed.withColumn("copies", F.col("copies") + (number < F.col("some.fit")).cast("int"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix(docs, **options).select("document", repeats).select("document.*")

"""Judge documents by how far their characters and common words stray from their language.

For every language the whole corpus gives two reference histograms: shares of character
classes, and shares of its most common words.  A document is compared with those of its
language by the Jensen-Shannon distance (0 for equal, 1 for disjoint histograms).  Short
documents stray by chance, so a histogram is compared only above a least length.  Plain
counts (length, symbols, repeated lines and words) are reported beside it.

Everything is a Spark SQL expression; only the reference histograms are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.sources.storage import fresh_folder

COMMON_WORDS = 10
LEAST_CHARACTERS, MOST_CHARACTER_DISTANCE = 200, 0.3
LEAST_WORDS, MOST_WORD_DISTANCE = 100, 0.25
WHITE = r"[\x20\x09-\x0D]+"
# Character classes in words, in order: small letters, capitals, digits, common punctuation; then all others.
CLASSES = (r"[a-z\p{Ll}]+", r"[A-Z\p{Lu}]+", r"\p{N}+", r"[.,;:!?'\"()-]+")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(text, WHITE), lambda w: w != "")


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in runs of ``size`` words that occur more than once in the text."""

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, F.lit(size))))

    def lying_in(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted.
        repeats = lambda s: F.array_distinct(F.filter(s, lambda h, i: F.get(s, i - 1) == h))

        def positions(s: Column) -> Column:
            repeated = lambda x, i: (F.get(s, i - 1).h == x.h) | (F.get(s, i + 1).h == x.h)
            return F.sort_array(F.transform(F.filter(s, repeated), lambda x: x.i))

        def places(found: Column) -> Column:
            # A few repeated windows are looked up in the text; many are found by sorting all windows with their places.
            few = F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(found, h), i)), lambda i: i.isNotNull())
            pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            return F.when(F.size(found) <= 20, few).otherwise(let(pairs, positions))

        def total(p: Column) -> Column:
            return F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - at, F.lit(size)))), F.lit(0), lambda a, b: a + b)

        some = let(let(let(F.sort_array(hashes), repeats), places), total)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(some)

    return F.when(F.size(words) <= size, F.lit(0)).otherwise(let(windows(words), lying_in))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def class_counts(text: Column) -> Column:
    """Characters of the text in each class of ``CLASSES``, then all others."""

    def peeled(left: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(left))
        return let(F.regexp_replace(left, classes[0], ""), lambda rest: F.concat(F.array(F.length(left) - F.length(rest)), peeled(rest, classes[1:])))

    return peeled(text, CLASSES)


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, to base two, of two histograms given as counts; null if one is empty."""

    def sum_of(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def shares(values: Column) -> Column:
        return let(sum_of(values), lambda total: F.transform(values, lambda x: F.try_divide(x.cast("double"), total)))

    def part(p: Column, q: Column) -> Column:
        one = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return (one(p) + one(q)) / 2

    both = lambda own: F.zip_with(shares(own), shares(reference), part)
    return F.sqrt(F.greatest(F.lit(0.0), let(counts, lambda own: sum_of(both(own)))))


def references(docs: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """Per language: ``classes`` (character counts), ``common`` (its most common words) and ``uses`` (their counts, then all others)."""
    words = words_of(F.col(text).cast("string"))
    counts = docs.select(F.col(language).alias("of"), class_counts(F.array_join(words, "")).alias("c"), F.size(words).alias("n")).where("n > 0").groupBy("of")
    classes = counts.agg(F.array(*[F.sum(F.col("c")[i]) for i in range(len(CLASSES) + 1)]).alias("classes"), F.sum("n").alias("total"))
    uses = docs.select(F.col(language).alias("of"), F.explode(F.split(F.lower(F.col(text).cast("string")), WHITE)).alias("word")).where("word != ''")
    uses = uses.groupBy("of", "word").agg(F.count(F.lit(1)).alias("n"))
    top = uses.withColumn("place", F.row_number().over(Window.partitionBy("of").orderBy(F.desc("n"), "word"))).where(F.col("place") <= COMMON_WORDS)
    top = top.groupBy(F.col("of").alias("_top")).agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top"))
    out = classes.join(top, F.col("of").eqNullSafe(F.col("_top")), "left")
    known = F.aggregate("top.n", F.lit(0).cast("long"), lambda a, b: a + b)
    return out.select("of", "classes", F.col("top.word").alias("common"), F.concat("top.n", F.array(F.col("total") - known)).alias("uses"))


def common_counts(words: Column, common: Column) -> Column:
    """How often each common word occurs in lower case, then how often all other words do."""

    def counts(spaced: Column) -> Column:
        found = F.transform(
            common,
            lambda w: ((F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.octet_length(w) + 2)).cast("long"),
        )
        return let(found, lambda x: F.concat(x, F.array(F.size(words) - F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b))))

    # Two blanks between words, so that neighbours don't share one.
    return let(F.concat(F.lit(" "), F.lower(F.array_join(words, "  ")), F.lit(" ")), counts)


def judged(docs: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """The documents as one struct column ``document`` with their counts, distances and verdict.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``character_distance``, ``word_distance`` (null below the least length) and ``natural``, false
    if a distance is above its limit.  A null text is empty; documents without a language form one.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "language-references")
    references(docs, language, text).write.parquet(folder)
    known = spark.read.parquet(folder)
    rows = docs.select(F.struct("*").alias("document"), F.col(language).alias("_lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", words_of(F.col("_text"))).withColumn("_joined", F.array_join("_words", ""))
    rows = rows.join(known, F.col("_lang").eqNullSafe(F.col("of")), "left")
    far = rows.select(
        "document",
        F.size("_words").cast("long").alias("n_words"),
        F.length("_joined").cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("_text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.when(F.length("_joined") >= LEAST_CHARACTERS, distance(class_counts(F.col("_joined")), F.col("classes"))).alias("character_distance"),
        F.when(F.size("_words") >= LEAST_WORDS, distance(common_counts(F.col("_words"), F.col("common")), F.col("uses"))).alias("word_distance"),
    )
    strays = lambda name, most: F.coalesce(F.col(name) > most, F.lit(False))
    return far.withColumn("natural", ~strays("character_distance", MOST_CHARACTER_DISTANCE) & ~strays("word_distance", MOST_WORD_DISTANCE))

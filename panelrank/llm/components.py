"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.sources.storage import fresh_folder


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per linked node: ``node`` and ``root``, the smallest node of its component.

    Alternates two steps until nothing changes: every node passes the smallest neighbour on
    to its larger neighbours, then to its smaller ones.  The links stay distributed, their
    number never grows, and the number of rounds grows with the logarithm of a component's
    size.  Each round is written to the shared folder, so no round repeats earlier ones and a
    lost executor costs only its own tasks.  The smallest neighbour is a partial aggregate that is
    stored before it is joined back: only in a join of stored tables can Spark split a node with
    very many links over tasks.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "links")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").bitwiseAND(F.lit(0xFFFFFFFF)))).first())

    # A link is kept once, from its larger node u to its smaller node v.
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        # Larger neighbours of u are linked to the least node around u.
        edges = stored(edges.join(least.select(F.col("u").alias("v"), "m"), "v").select("u", F.col("m").alias("v")).distinct())
        # Smaller neighbours of u, and u itself, are linked to the least of them.
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")))
        moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))

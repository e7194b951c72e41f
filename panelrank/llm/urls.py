"""Judge pages by URL rules, as browsers look up blocklists.

A rule names a host, with all its subdomains, and the beginning of a path.  Each URL is
expanded into host suffixes and path prefixes, one expression for every form a rule has;
expressions meet rules in an equi-join on the first hex digits of their SHA-256, and the
full digests confirm a hit.  The longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_DIGITS = 8
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, the path from there
    to the next ``?`` or ``#``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ASCII_UPPER, ASCII_LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def labels(host: Column) -> Column:
    """Number of dot-separated parts of a host."""
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages as one struct column ``page`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns host, path and verdict.  ``rule`` is the text of the winning rule, host
    and path, or null where none fits; ``default`` is the verdict then.  Of equally long rules
    the longer host wins, of equal rules ``block``.  A null URL has empty parts and fits no rule.
    """
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict", labels(F.col("host")).alias("parts"), F.length("path").alias("depth")
    ).withColumn("digest", F.sha2("rule", 256))
    # The forms of rules: how many host parts they name and how long their paths are.
    forms = known.agg(F.sort_array(F.collect_set(F.struct("parts", "depth"))).alias("forms")).scalar()

    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct().select("url", host.alias("host"), path.alias("path"))
    expanded = urls.withColumn("form", F.explode(forms))
    expanded = expanded.where((labels(F.col("host")) >= F.col("form.parts")) & (F.length("path") >= F.col("form.depth")))
    suffix = F.array_join(F.slice(F.split("host", r"\."), -F.col("form.parts"), F.col("form.parts")), ".")
    expanded = expanded.select("url", F.sha2(F.concat(suffix, F.left("path", F.col("form.depth"))), 256).alias("found"))
    digits = F.lit(SHORT_DIGITS)
    hits = expanded.join(known, F.left("found", digits) == F.left("digest", digits)).where(F.col("found") == F.col("digest"))
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    winners = hits.groupBy(F.col("url").alias("_url")).agg(F.max(rank).alias("winner"))

    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    return pages.join(winners, F.col(url) == F.col("_url"), "left").select(
        F.struct(*[pages[c] for c in pages.columns]).alias("page"),
        host.alias("host"),
        path.alias("path"),
        F.col("winner.rule").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )

"""Ordinary least squares, with all sums over the data in one aggregate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Fit ``y = intercept + b1*x1 + b2*x2`` by least squares over rows with all three non-null.

    One pass computes means, population variances and covariances with Spark's
    mergeable, numerically stable moment aggregates; the normal equations on the
    centred 2x2 system are then solved with column arithmetic.  Columns:
    intercept, coef_1, coef_2, r2 (1 - residual / total sum of squares), n.
    """
    used = df.filter(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"),
        F.var_pop(x2).alias("v22"),
        F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("v1y"),
        F.covar_pop(x2, y).alias("v2y"),
        F.var_pop(y).alias("vyy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    b1 = F.try_divide(F.col("v22") * F.col("v1y") - F.col("v12") * F.col("v2y"), det)
    b2 = F.try_divide(F.col("v11") * F.col("v2y") - F.col("v12") * F.col("v1y"), det)
    solved = m.select(
        "n", "my", "m1", "m2", "vyy", "v1y", "v2y", b1.alias("coef_1"), b2.alias("coef_2")
    )
    explained = F.col("coef_1") * F.col("v1y") + F.col("coef_2") * F.col("v2y")
    return solved.select(
        (F.col("my") - F.col("coef_1") * F.col("m1") - F.col("coef_2") * F.col("m2")).alias("intercept"),
        "coef_1",
        "coef_2",
        F.try_divide(explained, F.col("vyy")).alias("r2"),
        F.col("n").cast("long").alias("n"),
    )


@dataclass(frozen=True)
class Fit:
    """A fitted plane: the means over the rows used, and a coefficient for each factor."""

    mean: float
    factors: dict[str, tuple[float, float]]

    def parts(self) -> dict[str, Column]:
        """Per factor what it adds to a row's distance from the mean."""
        return {x: F.lit(b) * (F.col(x) - F.lit(m)) for x, (m, b) in self.factors.items()}


def least_squares(df: DataFrame, y: str, factors: Sequence[str]) -> Fit | None:
    """Fit ``y`` on any number of factors by ordinary least squares with an intercept; None without rows.

    One pass over the rows computes all means and covariances, which are few numbers whatever the
    data hold; the system they make is solved here.  Factors are scaled to unit variance first, and
    where they depend on each other the smallest of the equally good solutions is taken.  Rows with
    a null among the columns don't count.
    """
    names = [y, *factors]
    used = df.dropna(subset=names)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(names)] + [F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs]
    row = used.agg(*aggs).first()
    if row["m0"] is None:
        return None
    cov = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    scale = np.sqrt(np.diag(cov))[1:]
    means = np.array([row[f"m{i + 1}"] for i in range(len(factors))])
    # A variance within rounding of zero is a constant factor.
    scale[scale <= 1e-12 * np.maximum(1, np.abs(means))] = np.inf
    solved = np.linalg.pinv(cov[1:, 1:] / np.outer(scale, scale), rcond=1e-12, hermitian=True) @ (cov[1:, 0] / scale) / scale
    return Fit(row["m0"], {x: (float(m), float(b)) for x, m, b in zip(factors, means, solved, strict=True)})

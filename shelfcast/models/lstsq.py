"""Least squares and ridge on a sparse design, with the heavy part on Spark.

Rows carry their nonzero features as ``x: array<struct<idx, value>>``. One
aggregation over the rows gives the sufficient statistics of the fit: the
entries of ``X'X`` for feature pairs that occur together in a row, ``X'y``,
the column sums, ``n``, ``sum y`` and ``sum y^2``. Each row emits its own
pairs (a row has a handful of nonzeros, so this is a fixed number per row,
not pairs across rows), and the grouped sum combines map-side, so what is
shuffled is at most one partial cross-product table per task.

Only that table (at most ``p (p + 1) / 2`` entries for ``p`` features,
checked against ``max_features`` so it stays a few hundred megabytes)
reaches the driver, where the centred system is solved:

* least squares: the minimum-norm solution (pseudo-inverse of the centred
  ``X'X``), so exactly collinear designs such as all product indicators
  plus an intercept have a unique, reproducible answer, and a feature never
  seen in the fitted rows gets coefficient 0;
* ridge: ``(Xc'Xc + alpha I) b = Xc'yc``, the intercept unpenalized and
  features not rescaled.

Predictions are a dot product of each row's entries with the broadcast
coefficient vector; no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FEATURES = 5_000
# Eigenvalues of the centred cross-product matrix below this fraction of the
# largest are treated as zero (exact collinearity or unseen features).
RANK_TOLERANCE = 1e-10


@dataclass
class Moments:
    n: float
    sum_y: float
    sum_yy: float
    sum_x: np.ndarray
    xty: np.ndarray
    xtx: np.ndarray


def moments(rows: DataFrame, p: int, x: str = "x", y: str = "label", max_features: int = MAX_FEATURES) -> Moments:
    """Sufficient statistics of a linear fit, aggregated on the cluster."""
    if p > max_features:
        raise ValueError(f"{p} features exceed max_features={max_features}")
    # (i, j, v): i <= j cross products; j = -1 for x*y; j = -2 for column sums;
    # i = -1 rows carry sum y^2 (j = -1) and sum y (j = -2); i = j = -2 counts rows.
    # The row's entries get (-1, y) and (-2, 1) appended; every entry is then
    # paired with itself and each entry after it (generators and slices, which
    # stay in generated code), so each unordered pair is emitted once.
    yv = F.col(y).cast("double")
    tail = F.array(F.struct(F.lit(-1).alias("idx"), yv.alias("value")),
                   F.struct(F.lit(-2).alias("idx"), F.lit(1.0).alias("value")))
    xs = rows.select(F.concat(F.col(x).cast("array<struct<idx:int,value:double>>"), tail).alias("_xs"))
    firsts = xs.select(F.posexplode("_xs").alias("_p", "_a"), "_xs")
    pairs = firsts.select(
        "_a", F.posexplode(F.slice("_xs", F.col("_p") + 1, F.size("_xs") - F.col("_p"))).alias("_q", "_b"))
    a, b = F.col("_a"), F.col("_b")
    both = (a["idx"] >= 0) & (b["idx"] >= 0)
    # a feature listed twice in one row meets itself from two positions: count both orders
    twice = F.when((F.col("_q") > 0) & (a["idx"] == b["idx"]), F.lit(2.0)).otherwise(F.lit(1.0))
    table = pairs.groupBy(
        F.when(both, F.least(a["idx"], b["idx"])).otherwise(a["idx"]).alias("i"),
        F.when(both, F.greatest(a["idx"], b["idx"])).otherwise(b["idx"]).alias("j"),
    ).agg(F.sum(a["value"] * b["value"] * twice).alias("v"))
    # up to p (p + 1) / 2 entries: fetched as Arrow columns, placed by index
    t = table.toPandas()
    i, j = t["i"].to_numpy(dtype=np.int64), t["j"].to_numpy(dtype=np.int64)
    v = t["v"].to_numpy(dtype=np.float64)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    sx = np.zeros(p)
    cross = (i >= 0) & (j >= 0)
    xtx[i[cross], j[cross]] = v[cross]
    xtx[j[cross], i[cross]] = v[cross]
    lin = (i >= 0) & (j == -1)
    xty[i[lin]] = v[lin]
    col = (i >= 0) & (j == -2)
    sx[i[col]] = v[col]

    def scalar(a: int, b: int) -> float:
        hit = v[(i == a) & (j == b)]
        return float(hit[0]) if hit.size else 0.0

    return Moments(scalar(-2, -2), scalar(-1, -2), scalar(-1, -1), sx, xty, xtx)


@dataclass
class LinearFit:
    """Coefficients per feature index plus an unpenalized intercept."""

    coef: np.ndarray
    intercept: float
    features: list[str]
    n: int
    rank: int
    method: str

    def coefficient(self, name: str) -> float:
        return float(self.coef[self.features.index(name)])

    def predict(self, encoded: DataFrame, x: str = "x", out: str = "prediction") -> DataFrame:
        """``intercept + sum(value * coef[idx])`` over the row's entries."""
        coef = F.array(*[F.lit(float(c)) for c in self.coef])
        dot = F.aggregate(
            F.col(x), F.lit(0.0), lambda acc, e: acc + e["value"] * F.element_at(coef, e["idx"] + 1)
        )
        return encoded.withColumn(out, F.lit(float(self.intercept)) + dot)

    def coefficients(self, spark) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(f, float(c)) for f, c in zip(self.features, self.coef)]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def solve(m: Moments, features: list[str], ridge: float = 0.0, tol: float = RANK_TOLERANCE) -> LinearFit:
    """Solve the centred normal equations (minimum norm, or ridge if ``ridge > 0``)."""
    if m.n < 1:
        raise ValueError("no rows to fit")
    xbar = m.sum_x / m.n
    ybar = m.sum_y / m.n
    c = m.xtx - m.n * np.outer(xbar, xbar)
    b = m.xty - m.n * xbar * ybar
    if ridge > 0:
        coef = np.linalg.solve(c + ridge * np.eye(len(b)), b)
        rank = len(b)
        method = "ridge"
    else:
        w, v = np.linalg.eigh(c)
        keep = w > tol * max(w.max(), 0.0) if len(w) else w > 0
        inv = np.where(keep, 1.0 / np.where(keep, w, 1.0), 0.0)
        coef = v @ (inv * (v.T @ b))
        rank = int(keep.sum())
        method = "least_squares"
    return LinearFit(coef, float(ybar - xbar @ coef), list(features), int(m.n), rank, method)


def fit(rows: DataFrame, features: list[str], x: str = "x", y: str = "label", ridge: float = 0.0) -> LinearFit:
    """Fit on the given rows (NULL labels are left out)."""
    rows = rows.filter(F.col(y).isNotNull())
    return solve(moments(rows, len(features), x, y), features, ridge)

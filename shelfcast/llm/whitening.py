"""Whitening embeddings: their main directions, each scaled to unit variance.

Vectors are rounded to fixed-point numbers, so sums are exact, and equal ones
count once in the fit. The leading eigenvectors of the covariance V are found
by Chebyshev-filtered subspace iteration: a polynomial in V, which stays small
over the unwanted part of the spectrum and grows steeply above it, is applied
to a block of directions; then the block is made orthonormal (QR) and turned
to the best eigenvectors that it holds (Rayleigh-Ritz). V itself is never
built: each of its products with a block Q is one pass over the table, which
adds up (x - mean)(x - mean)'Q. The rounds end when the residuals V u - e u of
all wanted pairs certify them down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.sums import array_sum
from shelfcast.session import stored

DEGREE = 8  # products with V in one filter, at most
GROWTH = 18.0  # log of how much more a filter may enlarge the first direction than the last wanted one
ROUNDS = 300
CERTAIN = 1e-13  # residual as a share of the largest eigenvalue
ROUNDING = 1e-10  # from here on, residuals that no longer fall are rounding errors
ZERO = 1e-12  # smaller eigenvalues, as a share of the largest, are none
LARGEST = float(1 << 52)


def fixed_point(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of every entry; products beyond 2^52 count as 2^52."""

    def rounded(entry: Column) -> Column:
        product = F.lit(float(scale)) * entry.cast("double")
        return F.floor(F.greatest(F.least(product, F.lit(LARGEST)), F.lit(-LARGEST))) + F.lit(shift)

    return F.transform(vector, rounded)


def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.stack(batch.column(0).to_numpy(zero_copy_only=False)) if batch.num_rows else []
        yield pa.RecordBatch.from_pydict({"x": pa.array([r.tobytes() for r in rows], type=pa.binary())})


class Vectors(NamedTuple):
    """Distinct fixed-point vectors, stored as bytes, with their number and sums."""

    table: DataFrame
    size: int
    n: int
    sums: np.ndarray

    def centred(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        """Rows less the mean; its whole part is taken off exactly, before any rounding."""
        size, whole = self.size, self.sums // self.n
        part = (self.sums - whole * self.n) / self.n

        def rows(batch: pa.RecordBatch) -> np.ndarray:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64).reshape(-1, size)
            return (x - whole) - part

        return rows

    def scatter(self, block: np.ndarray) -> np.ndarray:
        """V times ``block``, in one pass."""
        rows = self.centred()

        def product(batch: pa.RecordBatch) -> np.ndarray:
            x = rows(batch)
            return (x.T @ (x @ block)).ravel()

        return array_sum(self.table, product, block.size).reshape(block.shape) / self.n

    def variance(self) -> float:
        """The trace of V."""
        rows = self.centred()
        return float(array_sum(self.table, lambda b: np.array([(rows(b) ** 2).sum()]), 1)[0]) / self.n


def distinct_vectors(fixed: DataFrame, size: int) -> Vectors:
    """``fixed``: one column of arrays with ``size`` entries each."""
    table = stored(fixed.distinct().mapInArrow(as_bytes, "x binary"), "vectors")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        x = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64).reshape(-1, size)
        return np.append(x.sum(0), len(x))

    found = array_sum(table, count, size + 1, np.int64)
    return Vectors(table, size, int(found[-1]), found[:-1])


def filtered(product: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """A scaled Chebyshev polynomial of V times ``q``; at most 1 in size between 0 and the block's last value.

    ``vq`` is V times ``q``. The degree is cut where the first direction would
    outgrow the last wanted one so far that rounding hides the latter.
    """
    half = max(values[-1], 1e-14 * values[0]) / 2
    rate = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1))
    degree = int(np.clip(GROWTH / max(rate[0] - rate[1], 1e-9), 1, DEGREE))
    first = damp = half / (values[0] - half)
    before, now = q, (vq - half * q) * (damp / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - damp)
        before, now = now, (product(now) - half * now) * (2 * following / half) - before * (damp * following)
        damp = following
    return now


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of V, falling, and their unit vectors as columns; fewer where the rest are 0."""
    wanted = min(wanted, size)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, 3 * wanted))))[0]
    least = np.inf
    for _ in range(ROUNDS):
        vq = product(q)
        inner = q.T @ vq
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, q, vq = values[::-1], q @ turn[:, ::-1], vq @ turn[:, ::-1]
        if values[0] <= 0:
            return values[:0], q[:, :0]
        gaps = vq[:, :wanted] - q[:, :wanted] * values[:wanted]
        residual = np.sqrt((gaps**2).sum(0)).max() / values[0]
        if residual <= CERTAIN or (residual <= ROUNDING and residual > least / 2):
            kept = values[:wanted] > ZERO * values[0]
            return values[:wanted][kept], q[:, :wanted][:, kept]
        least = min(least, residual)
        q = np.linalg.qr(filtered(product, q, vq, values, wanted))[0]
    raise ArithmeticError(f"the main directions are certain only to {least:.1e} after {ROUNDS} rounds")


def projected(fit: Vectors, directions: np.ndarray) -> Callable[[pd.Series], pd.DataFrame]:
    """Per row: the exact sum of (n x - sums)^2, NULL beyond 64 bits, and x - mean on each direction."""
    n, sums, size = fit.n, fit.sums, fit.size
    whole = sums // n
    part = (sums - whole * n) / n

    def rows(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, size), dtype=np.int64)
        centred = (x - whole) - part
        fits = ((n * centred) ** 2).sum(1) < 9.2e18
        exact = ((n * (x - whole) - (sums - whole * n)) ** 2).sum(1)
        return pd.DataFrame({
            "deviation": pd.Series(exact, dtype="Int64").where(fits), "whitened": list(centred @ directions),
        })

    return rows


def whiten(
    vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Per row and component: the whitened coordinate, and how much of the variance the component explains.

    Rows whose vector is NULL or empty, holds NULL or non-finite entries, or has
    another length than most are left out. Repeated rows get one answer
    each. Directions without variance are no components, so equal vectors
    alone, or an empty table, give no rows. ``identity_error`` is the largest
    difference between the covariance of the whitened fit and the identity.
    """
    whole = F.forall(F.col(vector), lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    good = vectors.filter(F.col(vector).isNotNull() & whole).select(F.col(key).alias("_key"), F.col(vector).alias("_v"))
    lengths = good.groupBy(F.size("_v").alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    fixed = good.filter(F.size("_v") == size).select("_key", fixed_point(F.col("_v"), scale, shift).alias("_x"))
    values, directions, explained, error, n = np.zeros(0), np.zeros((size, 0)), np.zeros(0), 0.0, 0
    if size:
        fit = distinct_vectors(fixed.select("_x"), size)
        values, found = leading_pairs(fit.scatter, size, components)
        n, directions = fit.n, found / np.sqrt(values)
    if not len(values):
        empty = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.select(key).limit(0).select(key, *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in empty.split(", ")])
    explained = values / fit.variance()
    error = float(np.abs(directions.T @ fit.scatter(directions) - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v)) for v in explained])
    project = F.pandas_udf(projected(fit, directions), "deviation long, whitened array<double>")
    rows = fixed.select("_key", project("_x").alias("_found")).select("_key", "_found.deviation", F.posexplode("_found.whitened"))
    return rows.select(
        F.col("_key").alias(key), (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.element_at(shares, F.col("pos") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )

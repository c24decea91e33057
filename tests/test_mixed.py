"""Mixed-effects fits: planted variances, fallbacks and summaries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def planted(spark):
    """5 stores x 60 products x 120 weeks with known effects (made up for the test)."""
    rng = np.random.default_rng(7)
    a = rng.normal(0, 0.5, 60)
    b = rng.normal(0, 0.3, 60)
    rows = []
    for s in range(5):
        for p in range(60):
            for w in range(1300, 1420):
                lp = float(rng.normal(0.5, 0.3))
                d, pr = int(rng.integers(0, 3)), int(rng.integers(0, 2))
                y = 3 + a[p] + (-2 + b[p]) * lp + 0.3 * d + 0.2 * pr + rng.normal(0, 0.2)
                rows.append((s, w, f"p{p:02d}", lp, float(y), "NONE", d, pr))
    df = spark.createDataFrame(rows, "iri_key long, week int, colupc string, logprice double, logunits double, "
                               "f string, d int, pr int").withColumn("price", F.exp("logprice"))
    return df.cache(), a, b


def dense_likelihood(x, z, y, group, G, s2):
    """Restricted log-likelihood and coefficients from the whole covariance matrix."""
    V = s2 * np.eye(len(y))
    for g in np.unique(group):
        own = np.flatnonzero(group == g)
        V[np.ix_(own, own)] += z[own] @ G @ z[own].T
    inverse = np.linalg.inv(V)
    A = x.T @ inverse @ x
    beta = np.linalg.solve(A, x.T @ inverse @ y)
    r = y - x @ beta
    rest = (len(y) - x.shape[1]) * np.log(2 * np.pi)
    return -0.5 * (rest + np.linalg.slogdet(V)[1] + np.linalg.slogdet(A)[1] + r @ inverse @ r), beta


def test_backtest_falls_back_and_reports_method(spark, tables_dir):
    from shelfcast.jobs import pooled as J

    r = J.backtest_mixed(spark, tables_dir).first()
    assert r.method in ("mixed_random_slopes", "mixed_random_intercept", "ridge_product_effects")
    assert r.n_scored > 0
    s = J.mixed_summary(spark, tables_dir).first()
    assert s.iterations >= 1 and s.residual_variance > 0

"""Per-series forecasters run as Spark jobs around a pluggable model.

Three protocols, each taking the series panel and returning a forecast
table ``(iri_key, week, colupc, method, predicted_units)``:

* **Batch point forecaster** (``batch_forecast``): each eligible series'
  last 104 training values (left-padded) go to a model that returns a
  52-step path; step ``j`` is given to the series' ``j``-th observed
  holdout row. The model sees many series per call (Arrow batches through
  ``mapInPandas``) and is built once per task.
* **Sampling forecaster** (``sample_median_forecast``): the model returns
  20 sample paths per series; each step's forecast is their median.
* **Per-series regression** (``series_regression``): one regressor per
  series, fitted on its lag/rolling/price/season features and applied one
  step ahead to each holdout row using the actual history (so it also sees
  holdout lags). Run with ``applyInPandas``; a series is at most a few
  hundred rows.

Spark does the data work (contexts, features, alignment, joins); only the
model call is Python, and only on Arrow batches. The default models are
plain statistical ones, named as such: the context mean, a seeded
bootstrap of the context, and ridge regression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators import series as S

SERIES = S.SERIES


class PointForecaster(Protocol):
    name: str

    def predict(self, contexts: np.ndarray, lengths: np.ndarray, horizon: int) -> np.ndarray:
        """``contexts`` is ``[n, L]`` left-padded; ``lengths`` the real lengths.
        Returns ``[n, horizon]``."""


class SamplingForecaster(Protocol):
    name: str

    def sample(self, contexts: list[np.ndarray], seeds: np.ndarray, horizon: int, n_paths: int) -> np.ndarray:
        """Returns ``[n, n_paths, horizon]`` sample paths."""


class ContextMean:
    """Every step is the mean of the (unpadded) context."""

    name = "context_mean"

    def predict(self, contexts, lengths, horizon):
        L = contexts.shape[1]
        mask = np.arange(L)[None, :] >= (L - lengths)[:, None]
        means = (contexts * mask).sum(axis=1) / lengths
        return np.repeat(means[:, None], horizon, axis=1)


class ContextBootstrap:
    """Each sample path draws every step uniformly from the context.

    The generator is seeded per series from a hash of its keys, so results
    do not depend on how series are batched or partitioned.
    """

    name = "context_bootstrap"

    def sample(self, contexts, seeds, horizon, n_paths):
        out = np.empty((len(contexts), n_paths, horizon))
        for k, (ctx, seed) in enumerate(zip(contexts, seeds)):
            rng = np.random.default_rng(np.uint64(seed & 0xFFFFFFFFFFFFFFFF))
            out[k] = ctx[rng.integers(0, len(ctx), size=(n_paths, horizon))]
        return out


def _path_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("iri_key", T.LongType()),
            T.StructField("colupc", T.StringType()),
            T.StructField("path", T.ArrayType(T.DoubleType())),
            T.StructField("status", T.StringType()),
        ]
    )


def _by_series(forecast: Callable[[slice], np.ndarray], n: int) -> tuple[list, list[str]]:
    """Paths and status per series: one call for the batch, or one per series if that fails.

    So a series that the model cannot handle fails alone, whatever batch it
    came in.
    """
    try:
        return list(forecast(slice(0, n))), ["ok"] * n
    except Exception:
        paths, status = [], []
        for k in range(n):
            try:
                paths.append(forecast(slice(k, k + 1))[0])
                status.append("ok")
            except Exception as exc:  # reported with its series
                paths.append(None)
                status.append(f"failed: {type(exc).__name__}")
        return paths, status


def _run_point(factory: Callable[[], PointForecaster], horizon: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for b in batches:
            if b.empty:
                continue
            ctx = np.stack(b["context_padded"].to_numpy()).astype(float)
            lengths = b["context_len"].to_numpy().astype(int)
            path_list, status = _by_series(
                lambda at: np.asarray(model.predict(ctx[at], lengths[at], horizon), dtype=float), len(b)
            )
            yield pd.DataFrame(
                {"iri_key": b["iri_key"], "colupc": b["colupc"], "path": path_list, "status": status}
            )

    return run


def forecast_paths(panel: DataFrame, factory: Callable[[], PointForecaster] = ContextMean,
                   context: int = S.CONTEXT, horizon: int = S.HORIZON, min_train: int = 10) -> DataFrame:
    """One 52-step path per eligible series, with a status per series."""
    ctx = S.context_window(panel, context, min_train).select(*SERIES, "context_len", "context_padded")
    return ctx.mapInPandas(_run_point(factory, horizon), _path_schema())


def batch_forecast(panel: DataFrame, factory: Callable[[], PointForecaster] = ContextMean,
                   context: int = S.CONTEXT, horizon: int = S.HORIZON, min_train: int = 10,
                   method: str | None = None) -> DataFrame:
    """Forecast table of a batch point forecaster, aligned to observed holdout rows."""
    name = method or getattr(factory, "name", None) or factory().name
    paths = forecast_paths(panel, factory, context, horizon, min_train).filter(F.col("status") == "ok")
    out = S.align_horizon(paths, panel, "path", horizon)
    return out.select("iri_key", "week", "colupc", F.lit(name).alias("method"), "predicted_units")


def _run_sampler(factory: Callable[[], SamplingForecaster], horizon: int, n_paths: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for b in batches:
            if b.empty:
                continue
            ctx = [np.asarray(c, dtype=float) for c in b["context"]]
            seeds = b["seed"].to_numpy().astype(np.int64).astype(np.uint64)
            path_list, status = _by_series(
                lambda at: np.median(
                    np.asarray(model.sample(ctx[at], seeds[at], horizon, n_paths), dtype=float), axis=1
                ),
                len(b),
            )
            yield pd.DataFrame(
                {"iri_key": b["iri_key"], "colupc": b["colupc"], "path": path_list, "status": status}
            )

    return run


def sample_median_forecast(panel: DataFrame, factory: Callable[[], SamplingForecaster] = ContextBootstrap,
                           context: int = S.CONTEXT, horizon: int = S.HORIZON, n_paths: int = 20,
                           min_train: int = 10, seed: int = 42, method: str | None = None) -> DataFrame:
    """Median of ``n_paths`` sample paths per step, aligned to holdout rows."""
    name = method or getattr(factory, "name", None) or factory().name
    ctx = S.context_window(panel, context, min_train).select(
        *SERIES, "context", F.xxhash64(F.lit(seed), "iri_key", "colupc").alias("seed")
    )
    paths = ctx.mapInPandas(_run_sampler(factory, horizon, n_paths), _path_schema())
    out = S.align_horizon(paths.filter(F.col("status") == "ok"), panel, "path", horizon)
    return out.select("iri_key", "week", "colupc", F.lit(name).alias("method"), "predicted_units")


class Ridge:
    """Ridge regression with an unpenalized intercept (closed form)."""

    name = "series_ridge"

    def __init__(self, alpha: float = 1.0):
        self.alpha = alpha

    def fit(self, X: np.ndarray, y: np.ndarray):
        self.x_mean = X.mean(axis=0)
        self.y_mean = y.mean()
        Xc = X - self.x_mean
        A = Xc.T @ Xc + self.alpha * np.eye(X.shape[1])
        self.coef = np.linalg.solve(A, Xc.T @ (y - self.y_mean))
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return (X - self.x_mean) @ self.coef + self.y_mean


def _regression_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("iri_key", T.LongType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("colupc", T.StringType()),
            T.StructField("raw_prediction", T.DoubleType()),
            T.StructField("raw_prediction_cf", T.DoubleType()),
            T.StructField("status", T.StringType()),
        ]
    )


def _fit_series(factory, features: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["_example"]]
        test = pdf[pdf["split"] == "test"]
        base = {"iri_key": test["iri_key"], "week": test["week"], "colupc": test["colupc"]}
        if test.empty:
            return pd.DataFrame(columns=[f.name for f in _regression_schema().fields])
        try:
            if train.empty:
                raise ValueError("no training examples")
            model = factory().fit(train[features].to_numpy(float), train["units"].to_numpy(float))
            X = test[features].to_numpy(float)
            pred = model.predict(X)
            Xcf = X.copy()
            Xcf[:, features.index("price_ratio")] = test["price_ratio_cf"].to_numpy(float)
            pred_cf = model.predict(Xcf)
            return pd.DataFrame({**base, "raw_prediction": pred, "raw_prediction_cf": pred_cf, "status": "ok"})
        except Exception as exc:
            return pd.DataFrame(
                {**base, "raw_prediction": np.nan, "raw_prediction_cf": np.nan,
                 "status": f"failed: {type(exc).__name__}"}
            )

    return fit


def series_regression_raw(panel: DataFrame, factory: Callable = Ridge, min_train: int = 53,
                          price_multiplier: float = 0.9) -> DataFrame:
    """Unfloored one-step-ahead predictions, with and without a price cut.

    The price-cut prediction changes only the row's own price, so only the
    current/previous price ratio moves.
    """
    rows = S.with_example_flags(S.series_features(panel), min_train)
    rows = rows.filter(F.col("_eligible") & (F.col("_example") | (F.col("split") == "test")))
    rows = rows.withColumn(
        "price_ratio_cf",
        F.when(F.col("prev_price") <= 0, F.lit(1.0)).otherwise(
            F.col("price") * F.lit(price_multiplier) / F.col("prev_price")
        ),
    )
    cols = [*SERIES, "week", "split", "units", "_example", "price_ratio_cf", *S.FEATURES]
    return rows.select(*cols).groupBy(*SERIES).applyInPandas(
        _fit_series(factory, list(S.FEATURES)), _regression_schema()
    )


def series_regression(panel: DataFrame, factory: Callable = Ridge, min_train: int = 53,
                      method: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Forecast table of the per-series regressor, floored at 0.

    ``raw`` takes predictions already made by ``series_regression_raw``.
    """
    name = method or getattr(factory, "name", None) or factory().name
    if raw is None:
        raw = series_regression_raw(panel, factory, min_train)
    raw = raw.filter(F.col("status") == "ok")
    pred = F.when(F.col("raw_prediction") < 0, F.lit(0.0)).otherwise(F.col("raw_prediction"))
    return raw.select("iri_key", "week", "colupc", F.lit(name).alias("method"), pred.alias("predicted_units"))

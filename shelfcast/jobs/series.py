"""Series jobs: the weekly panel, its window features, contexts and forecasters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import forecasters as fc
from shelfcast.operators import series as S
from shelfcast.plans import forecasting as fp
from shelfcast.plans import scoring as sc
from shelfcast.session import stored
from shelfcast.sources import tables
from shelfcast.sources.sales import CURRENT_SALES_SQL

K3 = ["iri_key", "week", "colupc"]


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_panel(tables.sales(spark, tables_dir))


def stored_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series panel, written once: forecasters read it for contexts, holdout steps and scoring."""
    return stored(panel(spark, tables_dir), "series-panel")


def series_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_panel(spark, tables_dir).select("iri_key", "week", "colupc", "units", "price", "split")


def series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = tables.sales(spark, tables_dir)
    train = F.col("week") < S.CUTOFF
    return s.groupBy(*S.SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(train, 1)).alias("train_rows"),
        F.count(F.when(~train, 1)).alias("test_rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def series_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_position(panel(spark, tables_dir)).select(*K3, "i")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lag_features(panel(spark, tables_dir)).select(*K3, *[f"lag_{k}" for k in S.LAGS])


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"roll_{s}_{k}" for k in S.ROLLING for s in ("mean", "std")]
    return S.rolling_features(panel(spark, tables_dir)).select(*K3, *cols)


def price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.price_features(panel(spark, tables_dir)).select(*K3, "prev_price", "price_ratio")


def seasonal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = S.seasonal_features(S.series_position(panel(spark, tables_dir)))
    return df.select(*K3, "i", "season_sin", "season_cos")


def context_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.context_window(panel(spark, tables_dir)).select(
        "iri_key", "colupc", "context_len", "context", "context_padded"
    )


def supervised_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = S.supervised_rows(S.series_features(panel(spark, tables_dir)))
    return rows.select(*K3, "i", F.col("units").alias("target"), *S.FEATURES)


def market_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product per holdout store-week market, drawn with seed 42."""
    s = tables.sales(spark, tables_dir).filter(F.col("week") >= S.CUTOFF).select(*K3)
    return sc.sample_per_market(s)


def eligible_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.eligible_series(panel(spark, tables_dir), 10).select("iri_key", "colupc", "train_rows", "test_rows")


def seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(S.seasonal_naive(stored_panel(spark, tables_dir)), "seasonal-naive")


def context_mean_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(fc.batch_forecast(stored_panel(spark, tables_dir), fc.ContextMean), "context-mean")


class ExponentialSmoothing:
    """Simple exponential smoothing of the context; a flat path at the last level."""

    name = "exponential_smoothing"

    def __init__(self, alpha: float = 0.3):
        self.alpha = alpha

    def predict(self, contexts, lengths, horizon):
        L = contexts.shape[1]
        level = np.array([c[L - n] for c, n in zip(contexts, lengths)], dtype=float)
        for t in range(L):
            active = t >= (L - lengths)
            level = np.where(active, self.alpha * contexts[:, t] + (1 - self.alpha) * level, level)
        return np.repeat(level[:, None], horizon, axis=1)


def batch_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch protocol with a user-style model (exponential smoothing)."""
    return fc.batch_forecast(stored_panel(spark, tables_dir), ExponentialSmoothing)


def sample_median_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.sample_median_forecast(stored_panel(spark, tables_dir), fc.ContextBootstrap)


def series_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.series_regression(stored_panel(spark, tables_dir), fc.Ridge)


def backtest_seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = stored_panel(spark, tables_dir)
    return fp.backtest_forecast(S.seasonal_naive(p), p, "seasonal_naive")


def violations_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.violations_series(stored_panel(spark, tables_dir), fc.Ridge)


def compare_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.saved_board(fp.compare_forecasters(tables.sales(spark, tables_dir)))


# Reference SQL (DuckDB) for the series jobs.
_S = f"({CURRENT_SALES_SQL})"
SERIES_PANEL_SQL = f"""
SELECT iri_key, week, colupc, units * coalesce(vol_eq, 1.0) AS units, price,
       CASE WHEN week < 1375 THEN 'train' ELSE 'test' END AS split FROM {_S} s
"""
_P = f"({SERIES_PANEL_SQL})"

SERIES_KEYS_SQL = f"""
SELECT iri_key, colupc, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE week < 1375)::BIGINT AS train_rows,
       count(*) FILTER (WHERE week >= 1375)::BIGINT AS test_rows,
       min(week) AS first_week, max(week) AS last_week
FROM {_S} s GROUP BY iri_key, colupc
"""

_W = "OVER (PARTITION BY iri_key, colupc ORDER BY week"
SERIES_FEATURES_SQL = f"""
SELECT iri_key, week, colupc, units, price, split,
  (row_number() {_W}) - 1)::INT AS i,
  {', '.join(f"coalesce(lag(units, {k}) {_W}), 0.0) AS lag_{k}" for k in S.LAGS)},
  {', '.join(f"coalesce(avg(units) {_W} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_{k}, "
             f"coalesce(stddev_pop(units) {_W} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING), 0.0) AS roll_std_{k}"
             for k in S.ROLLING)},
  coalesce(lag(price, 1) {_W}), 0.0) AS prev_price,
  CASE WHEN coalesce(lag(price, 1) {_W}), 0.0) <= 0 THEN 1.0
       ELSE price / lag(price, 1) {_W}) END AS price_ratio,
  sin(2 * pi() * (((row_number() {_W}) - 1) % 52)) / 52) AS season_sin,
  cos(2 * pi() * (((row_number() {_W}) - 1) % 52)) / 52) AS season_cos
FROM {_P} p
"""
_FEAT = f"({SERIES_FEATURES_SQL})"

SERIES_POSITION_SQL = f"SELECT iri_key, week, colupc, i FROM {_FEAT} x"
LAG_FEATURES_SQL = f"SELECT iri_key, week, colupc, {', '.join(f'lag_{k}' for k in S.LAGS)} FROM {_FEAT} x"
ROLLING_FEATURES_SQL = (
    "SELECT iri_key, week, colupc, "
    + ", ".join(f"roll_mean_{k}, roll_std_{k}" for k in S.ROLLING)
    + f" FROM {_FEAT} x"
)
PRICE_FEATURES_SQL = f"SELECT iri_key, week, colupc, prev_price, price_ratio FROM {_FEAT} x"
SEASONAL_FEATURES_SQL = f"SELECT iri_key, week, colupc, i, season_sin, season_cos FROM {_FEAT} x"

_COUNTS = f"""
(SELECT iri_key, colupc, count(*) FILTER (WHERE split = 'train') AS train_rows,
        count(*) FILTER (WHERE split = 'test') AS test_rows FROM {_P} p GROUP BY iri_key, colupc)
"""

ELIGIBLE_SERIES_SQL = f"""
SELECT iri_key, colupc, train_rows::BIGINT AS train_rows, test_rows::BIGINT AS test_rows
FROM {_COUNTS} c WHERE test_rows >= 1 AND train_rows >= 10
"""

SUPERVISED_ROWS_SQL = f"""
SELECT x.iri_key, x.week, x.colupc, x.i, x.units AS target,
       {', '.join('x.' + f for f in S.FEATURES)}
FROM (SELECT *, row_number() OVER (PARTITION BY iri_key, colupc, split ORDER BY i DESC) AS rd FROM {_FEAT} f) x
JOIN {_COUNTS} c ON x.iri_key = c.iri_key AND x.colupc = c.colupc
WHERE c.test_rows >= 1 AND c.train_rows >= 53 AND x.split = 'train' AND x.i >= 52 AND x.rd <= 1024
"""

_TRAIN_DESC = f"""
(SELECT *, row_number() OVER (PARTITION BY iri_key, colupc ORDER BY week DESC) AS rd
 FROM {_P} p WHERE split = 'train')
"""
_TEST_STEPS = f"""
(SELECT *, row_number() OVER (PARTITION BY iri_key, colupc ORDER BY week) - 1 AS j
 FROM {_P} p WHERE split = 'test')
"""

CONTEXT_WINDOW_SQL = f"""
WITH c AS (
  SELECT t.iri_key, t.colupc, list(t.units ORDER BY t.week) AS context
  FROM {_TRAIN_DESC} t JOIN {_COUNTS} n ON t.iri_key = n.iri_key AND t.colupc = n.colupc
  WHERE n.test_rows >= 1 AND n.train_rows >= 10 AND t.rd <= 104 GROUP BY t.iri_key, t.colupc)
SELECT iri_key, colupc, len(context)::INT AS context_len, context,
       list_concat(list_transform(range(104 - len(context)), lambda x: context[1]), context) AS context_padded
FROM c
"""

SEASONAL_NAIVE_SQL = f"""
SELECT s.iri_key, s.week, s.colupc, greatest(t.units, 0.0) AS predicted_units
FROM {_TEST_STEPS} s
JOIN {_COUNTS} n ON s.iri_key = n.iri_key AND s.colupc = n.colupc AND n.train_rows >= 52
JOIN {_TRAIN_DESC} t ON s.iri_key = t.iri_key AND s.colupc = t.colupc AND t.rd = 52 - least(s.j, 51)
"""

CONTEXT_MEAN_FORECAST_SQL = f"""
WITH m AS (
  SELECT t.iri_key, t.colupc, avg(t.units) AS mu
  FROM {_TRAIN_DESC} t JOIN {_COUNTS} n ON t.iri_key = n.iri_key AND t.colupc = n.colupc
  WHERE n.test_rows >= 1 AND n.train_rows >= 10 AND t.rd <= 104 GROUP BY t.iri_key, t.colupc)
SELECT s.iri_key, s.week, s.colupc, 'context_mean' AS method, greatest(m.mu, 0.0) AS predicted_units
FROM {_TEST_STEPS} s JOIN m ON s.iri_key = m.iri_key AND s.colupc = m.colupc WHERE s.j < 52
"""

MARKET_SAMPLE_SQL = f"""
SELECT iri_key, week, colupc FROM (
  SELECT *, row_number() OVER (PARTITION BY iri_key, week ORDER BY
         md5(concat_ws('|', '42', CAST(iri_key AS VARCHAR), CAST(week AS VARCHAR), colupc))) AS r
  FROM {_S} s WHERE week >= 1375) WHERE r = 1
"""

BACKTEST_SEASONAL_NAIVE_SQL = f"""
WITH j AS (
  SELECT p.units AS a, f.predicted_units AS f, p.price FROM ({SEASONAL_NAIVE_SQL}) f
  JOIN {_P} p ON f.iri_key = p.iri_key AND f.colupc = p.colupc AND f.week = p.week),
m AS (SELECT avg(a) AS mean_a FROM j)
SELECT 'seasonal_naive' AS model, count(*)::BIGINT AS n_scored,
       count(*) FILTER (WHERE a = 0)::BIGINT AS zero_actuals, sqrt(avg((a - f) ^ 2)) AS rmse,
       1 - sum((a - f) ^ 2) / sum((a - mean_a) ^ 2) AS r2,
       avg(abs(a - f) / a) FILTER (WHERE a > 0) AS mape,
       sum(price * abs(f - a)) FILTER (WHERE a > 0) / sum(a * price) FILTER (WHERE a > 0) AS wmape,
       avg((a - f) / a) FILTER (WHERE a > 0) AS mpe, CAST(NULL AS DOUBLE) AS counterfactual_validity
FROM j, m
"""

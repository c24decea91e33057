"""Backtest per-series forecasters on the holdout and compare them.

Each forecaster is scored only on the holdout rows it forecast (an inner
join with the panel's holdout rows), with revenue weight ``units * price``.
The comparison builds the panel once, writes it to the checkpoint folder
(which both cuts the lineage and lets a lost executor be replaced without
re-reading the deliveries), runs every forecaster from it and ranks them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics as mx
from shelfcast.models import forecasters as fc
from shelfcast.operators import series as S
from shelfcast.plans import scoring as sc
from shelfcast.session import checkpoint_dir

ROW_KEY = ["iri_key", "colupc", "week"]
SCORE_COLUMNS = ["model", "n_scored", "zero_actuals", "rmse", "r2", "mape", "wmape", "mpe", "counterfactual_validity"]


def backtest_forecast(forecast: DataFrame, panel: DataFrame, model: str,
                      violation: DataFrame | None = None,
                      extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row of metrics for a forecast table against the panel's holdout.

    ``violation`` optionally gives a one-row ``violation_rate`` for the
    price-cut check (price-aware models only); otherwise it is NULL.
    """
    actual = panel.filter(F.col("split") == "test").select(*ROW_KEY, F.col("units").alias("actual"), "price")
    j = forecast.select(*ROW_KEY, "predicted_units").join(actual, on=ROW_KEY, how="inner")
    out = j.agg(*mx.metric_bundle("actual", "predicted_units", "price", extra=extra)).withColumn(
        "model", F.lit(model)
    )
    if violation is not None:
        v = violation.select(F.lit(model).alias("model"), F.col("violation_rate").alias("counterfactual_validity"))
        out = out.drop("counterfactual_validity").join(v, on="model", how="left")
    cols = SCORE_COLUMNS + list((extra or {}).keys())
    return out.select(*cols)


def violations_series(panel: DataFrame, factory: Callable = fc.Ridge, seed: int = sc.SEED,
                      price_multiplier: float = 0.9, strict: bool = False,
                      raw: DataFrame | None = None) -> DataFrame:
    """Price-cut check for the per-series regressor.

    One product is drawn per holdout store-week market; the draw comes
    first, so a drawn product without enough history is skipped, not
    redrawn. Only that week's price is cut; the unfloored predictions with
    and without the cut are compared. ``raw`` takes predictions already
    made by ``series_regression_raw`` at the same price multiplier.
    """
    if raw is None:
        raw = fc.series_regression_raw(panel, factory, price_multiplier=price_multiplier)
    raw = raw.filter(F.col("status") == "ok")
    drawn = sc.sample_per_market(
        panel.filter(F.col("split") == "test").select("iri_key", "week", "colupc"), seed=seed
    )
    j = drawn.join(raw, on=ROW_KEY, how="inner")
    name = getattr(factory, "name", "series_regression")
    return j.agg(
        F.count(F.lit(1)).alias("markets"),
        mx.violation_rate("raw_prediction", "raw_prediction_cf", strict).alias("violation_rate"),
    ).select(F.lit(name).alias("model"), "markets", "violation_rate")


def persisted_panel(sales: DataFrame) -> DataFrame:
    """The panel written once to the checkpoint folder and read back."""
    checkpoint_dir(sales.sparkSession)
    return S.series_panel(sales).checkpoint(eager=True)


def compare_forecasters(
    sales: DataFrame,
    point: Callable | None = fc.ContextMean,
    sampler: Callable | None = fc.ContextBootstrap,
    regressor: Callable | None = fc.Ridge,
    metric: str = "wmape",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Leaderboard of seasonal naive and the three forecaster protocols.

    ``protocol`` labels how each model saw the holdout: ``blind`` models
    forecast up to 52 steps from training data only, ``one_step`` sees the
    actual holdout history.
    """
    panel = persisted_panel(sales)
    boards = [backtest_forecast(S.seasonal_naive(panel), panel, "seasonal_naive", extra=extra)
              .withColumn("protocol", F.lit("blind"))]
    if point is not None:
        name = getattr(point, "name", "batch_forecast")
        boards.append(backtest_forecast(fc.batch_forecast(panel, point), panel, name, extra=extra)
                      .withColumn("protocol", F.lit("blind")))
    if sampler is not None:
        name = getattr(sampler, "name", "sample_median")
        boards.append(backtest_forecast(fc.sample_median_forecast(panel, sampler), panel, name, extra=extra)
                      .withColumn("protocol", F.lit("blind")))
    if regressor is not None:
        name = getattr(regressor, "name", "series_regression")
        # the per-series fits feed both the forecasts and the price-cut check:
        # fit each series once and keep the predictions in the checkpoint folder
        raw = fc.series_regression_raw(panel, regressor).checkpoint(eager=True)
        v = violations_series(panel, regressor, raw=raw)
        boards.append(backtest_forecast(fc.series_regression(panel, regressor, raw=raw), panel, name, v, extra)
                      .withColumn("protocol", F.lit("one_step")))
    scored = boards[0]
    for b in boards[1:]:
        scored = scored.unionByName(b)
    return sc.leaderboard(scored, metric).withColumn("rank", F.col("rank").cast("int"))

"""Longer looks at the forecasters: several years of backtests, the year ahead, intervals, and model pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics as mx
from shelfcast.functions.columns import safe_div
from shelfcast.operators import series as S

ORIGINS = (1219, 1271, 1323, 1375)
NEAR = 1e-9  # smaller differences are none
PATH_KEY = ["model", "iri_key", "colupc"]


def floored(value: Column) -> Column:
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def statistical_forecasts(panel: DataFrame, origins: Sequence[int], horizon: int = S.HORIZON) -> DataFrame:
    """Test rows of every origin with the seasonal-naive and the context-mean forecast (NULL: too little history).

    At origin ``c`` the test rows of a series are those of weeks ``c`` to
    ``c + horizon - 1``, and only earlier rows are known. What a forecast needs
    is computed once per row, from the rows before it, so all origins share
    one shuffle by series, and later rows cannot change an earlier origin.
    """
    ser = S.ser()
    rows = panel.withColumns({
        "_before": F.row_number().over(ser) - 1,
        "_year_ago": F.lag("units", S.SEASON).over(ser),
        "_mean": F.avg("units").over(ser.rowsBetween(-S.CONTEXT, -1)),
    })
    week = F.col("week")
    served = F.filter(F.array(*[F.lit(c) for c in origins]), lambda c: (c <= week) & (week < c + horizon))
    rows = rows.withColumn("origin", F.explode(served))
    start = Window.partitionBy(*S.SERIES, "origin").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"train_rows": F.first("_before").over(start), "_mean": F.first("_mean").over(start)})
    return rows.select(
        "origin", "iri_key", "colupc", "week", "units", "price", "train_rows",
        (F.col("_before") == F.col("train_rows")).alias("first"),
        F.when(F.col("train_rows") >= S.SEASON, floored(F.col("_year_ago"))).alias("seasonal_naive"),
        F.when(F.col("train_rows") >= 10, floored(F.col("_mean"))).alias("context_mean"),
    )


def rolling_origin_backtest(panel: DataFrame, origins: Sequence[int] = ORIGINS) -> DataFrame:
    """Accuracy of both statistical forecasters per origin, each over all rows that it forecast."""
    rows = statistical_forecasts(panel, origins)
    long = rows.unpivot(["origin", "units", "price", "first"], ["seasonal_naive", "context_mean"], "method", "forecast")
    scored = long.filter(F.col("forecast").isNotNull()).groupBy("origin", "method")
    return scored.agg(F.count(F.when(F.col("first"), 1)).alias("series"), *mx.metric_bundle("units", "forecast", "price")).drop("counterfactual_validity")


def forecast_next_year(panel: DataFrame, cutoff: int = S.CUTOFF, horizon: int = S.HORIZON) -> DataFrame:
    """The ``horizon`` weeks after the last week of all data, by each series' better forecaster on the holdout.

    Series without a holdout row or with fewer than 10 training rows are left
    out. The naive forecast wins ties; it repeats the last year, the other one
    is the mean of the last two.
    """
    tested = statistical_forecasts(panel, [cutoff], horizon).filter(F.col("context_mean").isNotNull())
    errors = tested.groupBy(*S.SERIES).agg(*[F.avg(F.abs(F.col("units") - F.col(m))).alias(m) for m in ("seasonal_naive", "context_mean")])
    naive = F.coalesce(F.col("seasonal_naive") - F.col("context_mean") < NEAR, F.lit(False))
    choice = errors.select(*S.SERIES, F.when(naive, "seasonal_naive").otherwise("context_mean").alias("method"))
    latest = Window.partitionBy(*S.SERIES).orderBy(F.desc("week"))
    recent = panel.withColumn("_back", F.row_number().over(latest)).filter(F.col("_back") <= S.CONTEXT)
    recent = recent.groupBy(*S.SERIES).agg(F.avg("units").alias("_mean"), F.sort_array(F.collect_list(F.struct("week", "units"))).alias("_last"))
    last_week = panel.agg(F.max("week")).scalar()
    steps = choice.join(recent, S.SERIES).withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    year_ago = F.try_element_at("_last", F.col("_step") - S.SEASON - 1)["units"]
    value = F.when(F.col("method") == "seasonal_naive", year_ago).otherwise(F.col("_mean"))
    return steps.select("iri_key", "colupc", (last_week + F.col("_step")).cast("int").alias("week"), "method", floored(value).alias("predicted_units"))


def current_paths(paths: DataFrame) -> DataFrame:
    """The distinct paths of each series' latest submission, gathered in one row (a submission has few paths)."""
    latest = F.max("created_at").over(Window.partitionBy(*PATH_KEY))
    current = paths.withColumn("_latest", latest).filter(F.col("created_at") == F.col("_latest"))
    return current.select(*PATH_KEY, "sample", "path").distinct().groupBy(*PATH_KEY).agg(F.collect_list("path").alias("paths"))


def quantile(values: Column, share: float) -> Column:
    """The interpolated quantile of a sorted, non-empty array."""
    place = F.lit(share) * (F.size(values) - 1)
    low = F.floor(place).cast("int")
    a, b = F.element_at(values, low + 1), F.element_at(values, F.least(low + 2, F.size(values)))
    return a + (place - low) * (b - a)


def forecast_intervals(paths: DataFrame, sales: DataFrame, cutoff: int = S.CUTOFF, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Interval per model, series and holdout row from the sample paths, and whether it covers the actual units.

    The series' j-th observed holdout row takes step j of every path. Steps
    without any value give no row.
    """
    steps = sales.filter(F.col("week") >= cutoff).withColumn("step", F.row_number().over(S.ser()))
    rows = steps.select(*S.SERIES, "week", "step", F.col("units").alias("actual")).join(current_paths(paths), S.SERIES)
    at_step = F.transform("paths", lambda p: F.try_element_at(p, F.col("step")))
    values = F.array_sort(F.filter(at_step, lambda v: v.isNotNull() & ~F.isnan(v)))
    rows = rows.withColumn("_v", values).filter(F.size("_v") > 0)
    rows = rows.withColumns({"lower": floored(quantile(F.col("_v"), low)), "upper": floored(quantile(F.col("_v"), high))})
    covered = (F.col("actual") > F.col("lower") - NEAR) & (F.col("actual") < F.col("upper") + NEAR)
    rows = rows.withColumn("covered", covered)
    return rows.select(
        "model", "iri_key", "colupc", "week", "step", F.size("_v").cast("long").alias("samples"), "lower", "upper", "actual", "covered",
        F.avg(F.col("covered").cast("double")).over(Window.partitionBy(*PATH_KEY)).alias("series_coverage"),
    )


def paired_model_comparison(joined: DataFrame) -> DataFrame:
    """Every two models on the rows that both forecast.

    ``joined``: forecasts with actuals. The models of a row are gathered first
    (a row has at most one forecast per model), so pairs come from within a
    row, and forecasts are read once and never joined to themselves. A
    model's pair with itself counts its rows.
    """
    error = F.abs(F.col("predicted_units") - F.col("actual"))
    weighed = (F.col("actual") > 0) & F.col("price").isNotNull()
    one = F.struct("model", error.alias("error"), F.when(weighed, F.col("price") * error).alias("cost"))
    rows = joined.filter(F.col("predicted_units").isNotNull()).groupBy("iri_key", "colupc", "week").agg(
        F.collect_list(one).alias("models"), F.first(F.when(weighed, F.col("actual") * F.col("price"))).alias("revenue")
    )
    pairs = rows.select("iri_key", "revenue", "models", F.explode("models").alias("a"))
    pairs = pairs.select("iri_key", "revenue", "a", F.explode("models").alias("b")).filter("a.model <= b.model")
    stores = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "iri_key").agg(
        F.count("*").alias("rows"), F.sum("revenue").alias("revenue"), F.sum("a.cost").alias("cost_a"), F.sum("b.cost").alias("cost_b"),
        F.count(F.when(F.col("b.error") - F.col("a.error") >= NEAR, 1)).alias("closer_a"),
        F.count(F.when(F.col("a.error") - F.col("b.error") >= NEAR, 1)).alias("closer_b"),
    )
    gap = safe_div("cost_b", "revenue") - safe_div("cost_a", "revenue")
    found = stores.groupBy("model_a", "model_b").agg(
        F.sum("rows").alias("common_rows"),
        safe_div(F.sum("cost_a"), F.sum("revenue")).alias("wmape_a"), safe_div(F.sum("cost_b"), F.sum("revenue")).alias("wmape_b"),
        F.sum("closer_a").alias("closer_a"), F.sum("closer_b").alias("closer_b"),
        F.count(F.when(gap >= NEAR, 1)).alias("stores_a"), F.count(F.when(gap <= -NEAR, 1)).alias("stores_b"),
    )
    # one row per pair of models from here on
    own = F.map_from_entries(F.collect_list(F.when(F.col("model_a") == F.col("model_b"), F.struct("model_a", "common_rows"))).over(Window.partitionBy(F.lit(0))))
    found = found.withColumn("_own", own).filter("model_a < model_b")
    return found.select(
        "model_a", "model_b", "common_rows", *[(F.col("_own")[F.col(f"model_{m}")] - F.col("common_rows")).alias(f"only_{m}") for m in "ab"],
        "wmape_a", "wmape_b", "closer_a", "closer_b", "stores_a", "stores_b",
    )

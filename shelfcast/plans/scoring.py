"""Score forecasts against actual sales and rank the models.

Scoring joins current forecasts to current sales on ``(iri_key, colupc,
week)`` and aggregates the metric bundle per model (or per any grouping).
The leaderboard, the best model per metric and the run record are built
from the scored rows, which hold one row per model, so only those few rows
are ever ranked as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics as mx
from shelfcast.session import new_scratch_path, stored

SEED = 42
SERIES = ["iri_key", "colupc"]
ROW_KEY = ["iri_key", "colupc", "week"]
LEADERBOARD_COLUMNS = ["model", "rank", "n_scored", "rmse", "r2", "mape", "wmape", "mpe", "counterfactual_validity"]


def forecast_vs_actual(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Each forecast with the actual units and price of its store-product-week.

    An inner join: forecasts without a sales row, and sales without a
    forecast, are dropped (each model is scored only where it forecast).
    """
    s = sales.select(*ROW_KEY, F.col("units").alias("actual"), "price")
    f = forecasts.select("model", *ROW_KEY, "predicted_units", "predicted_units_cf")
    return f.join(s, on=ROW_KEY, how="inner").select(
        "model", "iri_key", "week", "colupc", "actual", "price", "predicted_units", "predicted_units_cf"
    )


def score(
    joined: DataFrame,
    group: Sequence[str] = ("model",),
    actual: str = "actual",
    forecast: str = "predicted_units",
    price: str | None = "price",
    scenario: str | None = "predicted_units_cf",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The metric bundle per group over rows with a non-null forecast."""
    rows = joined.filter(F.col(forecast).isNotNull())
    return rows.groupBy(*group).agg(
        *mx.metric_bundle(actual, forecast, price=price, scenario=scenario, extra=extra)
    )


def _order_value(metric: str) -> Column:
    if metric == "r2":
        return -F.col(metric)
    if metric == "mpe":
        return F.abs(F.col(metric))
    return F.col(metric)


def rank_models(scored: DataFrame, metric: str = "wmape", top_k: int | None = None) -> DataFrame:
    """Rank 1 is best: ascending metric (descending R², absolute MPE), NULL last,
    ties by model name. ``scored`` has one row per model, so the unpartitioned
    ranking window sees only that many rows."""
    w = Window.orderBy(_order_value(metric).asc_nulls_last(), F.col("model").asc())
    out = scored.withColumn("rank", F.row_number().over(w))
    if top_k is not None:
        out = out.filter(F.col("rank") <= top_k)
    return out


def leaderboard(scored: DataFrame, metric: str = "wmape", top_k: int | None = None) -> DataFrame:
    extra = [c for c in scored.columns if c not in LEADERBOARD_COLUMNS and c not in ("zero_actuals",)]
    return rank_models(scored, metric, top_k).select(*LEADERBOARD_COLUMNS, *extra)


BEST_METRICS = ("wmape", "rmse", "r2", "counterfactual_validity")


def best_per_metric(scored: DataFrame, metrics: Sequence[str] = BEST_METRICS) -> DataFrame:
    """Winner per metric among non-null values; ties by model name.

    A violation rate of 0.0 can win; NULL ("not computed") never does.
    """
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    long = scored.selectExpr("model", f"stack({len(metrics)}, {stack}) AS (metric, value)").filter(
        F.col("value").isNotNull()
    )
    order = F.when(F.col("metric") == "r2", -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("metric").orderBy(order.asc(), F.col("model").asc())
    return (
        long.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("metric", F.col("model").alias("best_model"), "value")
    )


def violations_all_rows(forecasts: DataFrame, strict: bool = False) -> DataFrame:
    """Per model, the share of rows where the price-cut forecast did not rise."""
    both = forecasts.filter(F.col("predicted_units").isNotNull() & F.col("predicted_units_cf").isNotNull())
    return both.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        mx.violation_rate("predicted_units", "predicted_units_cf", strict).alias("violation_rate"),
    )


def draw_key(seed: int = SEED, keys: Sequence[str] = ("iri_key", "week", "colupc")) -> Column:
    """A seeded pseudo-random sort key that depends only on the row's keys.

    The draw is therefore the same whatever the row order or partitioning;
    ``md5`` gives the same value in Spark and in other SQL engines.
    """
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def sample_per_market(
    df: DataFrame,
    group: Sequence[str] = ("iri_key", "week"),
    seed: int = SEED,
    keys: Sequence[str] = ("iri_key", "week", "colupc"),
) -> DataFrame:
    """One row per group, each of its rows equally likely, chosen by seed.

    A ``min`` over ``(draw key, row)`` structs: the map side keeps one
    candidate per group before the shuffle, so no group is ever gathered.
    """
    cols = [c for c in df.columns if c not in group]
    pick = F.min(F.struct(draw_key(seed, keys).alias("_h"), *cols)).alias("_p")
    return df.groupBy(*group).agg(pick).select(*group, *[F.col(f"_p.{c}").alias(c) for c in cols])


def violations_sampled(forecasts: DataFrame, seed: int = SEED, strict: bool = False) -> DataFrame:
    """Violation rate on one drawn forecast per model and store-week market."""
    both = forecasts.filter(F.col("predicted_units").isNotNull() & F.col("predicted_units_cf").isNotNull())
    drawn = sample_per_market(
        both.select("model", "iri_key", "week", "colupc", "predicted_units", "predicted_units_cf"),
        group=("model", "iri_key", "week"),
        seed=seed,
    )
    return drawn.groupBy("model").agg(
        F.count(F.lit(1)).alias("markets"),
        mx.violation_rate("predicted_units", "predicted_units_cf", strict).alias("violation_rate"),
    )


def forecast_coverage(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Per model: series and rows forecast, NULL forecasts, unmatched and scored rows."""
    keys = sales.select(*ROW_KEY).withColumn("_has", F.lit(True))
    f = forecasts.join(keys, on=ROW_KEY, how="left")
    matched = F.col("_has").isNotNull()
    return f.groupBy("model").agg(
        F.countDistinct("iri_key", "colupc").alias("series"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("predicted_units").isNull(), 1)).alias("null_predictions"),
        F.count(F.when(~matched, 1)).alias("unmatched"),
        F.count(F.when(matched & F.col("predicted_units").isNotNull(), 1)).alias("scored"),
    )


def run_record(
    board: DataFrame,
    cutoff: int = 1375,
    horizon: int = 52,
    price_multiplier: float = 0.9,
    seed: int = SEED,
) -> DataFrame:
    """One row describing a comparison run: settings, ranked metrics, best model.

    ``board`` is a leaderboard (one row per model). NaN metrics become NULL
    so the record is valid JSON.
    """
    def clean(c):
        return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)

    entry = F.struct(
        F.col("model"),
        F.col("rank").cast("int").alias("rank"),
        F.col("n_scored").cast("bigint").alias("n_scored"),
        *[clean(c) for c in ["rmse", "r2", "mape", "wmape", "mpe", "counterfactual_validity"]],
    )
    ranked = board.select(F.col("rank").alias("_rank"), entry.alias("_e"))
    agg = ranked.agg(
        F.sort_array(F.collect_list(F.struct("_rank", "_e"))).alias("_all"),
        F.count(F.lit(1)).cast("int").alias("n_models"),
    )
    return agg.select(
        F.lit(cutoff).cast("int").alias("cutoff"),
        F.lit(horizon).cast("int").alias("horizon"),
        F.lit(price_multiplier).cast("double").alias("price_multiplier"),
        F.lit(seed).cast("int").alias("seed"),
        F.col("_all")[0]["_e"]["model"].alias("best_model"),
        "n_models",
        F.transform("_all", lambda x: x["_e"]).alias("metrics"),
        F.current_timestamp().alias("run_at"),
    )


def write_run_record(record: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the record as JSON lines, missing values as null, and return what was written."""
    record.coalesce(1).write.mode(mode).option("ignoreNullFields", False).json(path)
    return record.sparkSession.read.schema(record.schema).json(path)


def saved_board(board: DataFrame) -> DataFrame:
    """The leaderboard, written together with its run record."""
    board = stored(board, "leaderboard")
    write_run_record(run_record(board), new_scratch_path(board.sparkSession, "run-record"))
    return board

"""Jobs that score submitted forecasts and rank the forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics as mx
from shelfcast.plans import scoring as sc
from shelfcast.session import new_scratch_path
from shelfcast.sources import tables
from shelfcast.sources.forecasts import CURRENT_FORECASTS_SQL
from shelfcast.sources.sales import CURRENT_SALES_SQL


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.forecast_vs_actual(tables.forecasts(spark, tables_dir), tables.sales(spark, tables_dir))


def _scored_rows(spark, tables_dir):
    j = forecast_vs_actual(spark, tables_dir)
    return j.filter(F.col("predicted_units").isNotNull())


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_rows(spark, tables_dir).groupBy("model").agg(mx.rmse("actual", "predicted_units").alias("rmse"))


def mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_rows(spark, tables_dir).groupBy("model").agg(mx.mape("actual", "predicted_units").alias("mape"))


def wmape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_rows(spark, tables_dir).groupBy("model").agg(
        mx.wmape("actual", "predicted_units", "price").alias("wmape")
    )


def mpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_rows(spark, tables_dir).groupBy("model").agg(
        mx.mpe("actual", "predicted_units").alias("mpe"), mx.zero_actuals("actual").alias("zero_actuals")
    )


def scored_models(spark: SparkSession, tables_dir: str, extra=None) -> DataFrame:
    """The metric bundle per submitted model (no rank)."""
    return sc.score(forecast_vs_actual(spark, tables_dir), extra=extra)


def score_submitted_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric bundle per model, ranked by WMAPE."""
    return sc.saved_board(sc.rank_models(scored_models(spark, tables_dir), "wmape").select(
        "model", "n_scored", "zero_actuals", "rmse", "r2", "mape", "wmape", "mpe",
        "counterfactual_validity", F.col("rank").cast("int").alias("rank"),
    ))


def accuracy_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = sc.score(forecast_vs_actual(spark, tables_dir), group=("model", "iri_key"))
    return s.select("model", "iri_key", "n_scored", "zero_actuals", "rmse", "r2", "mape", "wmape", "mpe")


def leaderboard(spark: SparkSession, tables_dir: str, metric: str = "wmape", top_k: int | None = None) -> DataFrame:
    b = sc.leaderboard(scored_models(spark, tables_dir), metric, top_k)
    return sc.saved_board(b.withColumn("rank", F.col("rank").cast("int")))


def best_per_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.best_per_metric(scored_models(spark, tables_dir))


def violations_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.violations_all_rows(tables.forecasts(spark, tables_dir))


def violations_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.violations_sampled(tables.forecasts(spark, tables_dir))


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.forecast_coverage(tables.forecasts(spark, tables_dir), tables.sales(spark, tables_dir))


def save_run_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run record of the submitted-forecast comparison (rank by WMAPE)."""
    record = sc.run_record(sc.leaderboard(scored_models(spark, tables_dir)))
    return sc.write_run_record(record, new_scratch_path(spark, "run-record"))


def custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard with a user-defined metric added to every row.

    The example metric is the median absolute error, an aggregate built from
    built-in functions, so it runs in the same partial/final aggregation as
    the standard metrics.
    """
    extra = {"median_abs_error": F.median(F.abs(F.col("actual") - F.col("predicted_units")))}
    return sc.leaderboard(scored_models(spark, tables_dir, extra=extra), "wmape").withColumn(
        "rank", F.col("rank").cast("int")
    )


# Reference SQL (DuckDB) for the scoring jobs.
FORECAST_VS_ACTUAL_SQL = f"""
SELECT f.model, f.iri_key, f.week, f.colupc, s.units AS actual, s.price, f.predicted_units,
       f.predicted_units_cf
FROM ({CURRENT_FORECASTS_SQL}) f JOIN ({CURRENT_SALES_SQL}) s
  ON f.iri_key = s.iri_key AND f.colupc = s.colupc AND f.week = s.week
"""

_J = f"(SELECT * FROM ({FORECAST_VS_ACTUAL_SQL}) j0 WHERE predicted_units IS NOT NULL)"


def _bundle_sql(group: str) -> str:
    return f"""
WITH j AS (SELECT *, avg(actual) OVER (PARTITION BY {group}) AS mean_a FROM {_J} j1)
SELECT {group}, count(*)::BIGINT AS n_scored, count(*) FILTER (WHERE actual = 0)::BIGINT AS zero_actuals,
       sqrt(avg((actual - predicted_units) ^ 2)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum((actual - mean_a) ^ 2) = 0 THEN
                 CASE WHEN sum((actual - predicted_units) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted_units) ^ 2) / sum((actual - mean_a) ^ 2) END AS r2,
       avg(abs(actual - predicted_units) / actual) FILTER (WHERE actual > 0) AS mape,
       sum(price * abs(predicted_units - actual)) FILTER (WHERE actual > 0)
         / NULLIF(sum(actual * price) FILTER (WHERE actual > 0), 0) AS wmape,
       avg((actual - predicted_units) / actual) FILTER (WHERE actual > 0) AS mpe,
       avg(CASE WHEN predicted_units_cf <= predicted_units THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE predicted_units_cf IS NOT NULL) AS counterfactual_validity
FROM j GROUP BY {group}
"""


SCORED_MODELS_SQL = _bundle_sql("model")
ACCURACY_BY_STORE_SQL = _bundle_sql("model, iri_key")

RMSE_SQL = f"SELECT model, rmse FROM ({SCORED_MODELS_SQL}) b"
MAPE_SQL = f"SELECT model, mape FROM ({SCORED_MODELS_SQL}) b"
WMAPE_SQL = f"SELECT model, wmape FROM ({SCORED_MODELS_SQL}) b"
MPE_SQL = f"SELECT model, mpe, zero_actuals FROM ({SCORED_MODELS_SQL}) b"

SCORE_SUBMITTED_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY wmape ASC NULLS LAST, model COLLATE "C"))::INT AS rank
FROM ({SCORED_MODELS_SQL}) b
"""

LEADERBOARD_SQL = f"""
SELECT model, rank, n_scored, rmse, r2, mape, wmape, mpe, counterfactual_validity
FROM ({SCORE_SUBMITTED_SQL}) x
"""

BEST_PER_METRIC_SQL = f"""
WITH b AS ({SCORED_MODELS_SQL}),
l AS (SELECT model, 'wmape' AS metric, wmape AS value FROM b UNION ALL
      SELECT model, 'rmse', rmse FROM b UNION ALL
      SELECT model, 'r2', r2 FROM b UNION ALL
      SELECT model, 'counterfactual_validity', counterfactual_validity FROM b)
SELECT metric, model AS best_model, value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY
           CASE WHEN metric = 'r2' THEN -value ELSE value END, model COLLATE "C") AS r
  FROM l WHERE value IS NOT NULL) WHERE r = 1
"""

VIOLATIONS_ALL_ROWS_SQL = f"""
SELECT model, count(*)::BIGINT AS rows,
       avg(CASE WHEN predicted_units_cf <= predicted_units THEN 1.0 ELSE 0.0 END) AS violation_rate
FROM ({CURRENT_FORECASTS_SQL}) f
WHERE predicted_units IS NOT NULL AND predicted_units_cf IS NOT NULL GROUP BY model
"""

VIOLATIONS_SAMPLED_SQL = f"""
SELECT model, count(*)::BIGINT AS markets,
       avg(CASE WHEN predicted_units_cf <= predicted_units THEN 1.0 ELSE 0.0 END) AS violation_rate
FROM (SELECT *, row_number() OVER (PARTITION BY model, iri_key, week ORDER BY
                md5(concat_ws('|', '42', CAST(iri_key AS VARCHAR), CAST(week AS VARCHAR), colupc))) AS r
      FROM ({CURRENT_FORECASTS_SQL}) f
      WHERE predicted_units IS NOT NULL AND predicted_units_cf IS NOT NULL)
WHERE r = 1 GROUP BY model
"""

FORECAST_COVERAGE_SQL = f"""
SELECT f.model, count(DISTINCT (f.iri_key, f.colupc))::BIGINT AS series, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE f.predicted_units IS NULL)::BIGINT AS null_predictions,
       count(*) FILTER (WHERE s.iri_key IS NULL)::BIGINT AS unmatched,
       count(*) FILTER (WHERE s.iri_key IS NOT NULL AND f.predicted_units IS NOT NULL)::BIGINT AS scored
FROM ({CURRENT_FORECASTS_SQL}) f LEFT JOIN ({CURRENT_SALES_SQL}) s
  ON f.iri_key = s.iri_key AND f.colupc = s.colupc AND f.week = s.week
GROUP BY f.model
"""

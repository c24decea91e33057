"""Jobs that look further than one holdout: several origins, the next year, intervals, and model pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.scoring import FORECAST_VS_ACTUAL_SQL, forecast_vs_actual
from shelfcast.jobs.series import CONTEXT_MEAN_FORECAST_SQL, SEASONAL_NAIVE_SQL, SERIES_PANEL_SQL, panel, stored_panel
from shelfcast.plans import studies
from shelfcast.session import new_scratch_path, stored
from shelfcast.sources import tables
from shelfcast.sources.sales import CURRENT_SALES_SQL


def rolling_origin_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both statistical forecasters over four successive years."""
    return studies.rolling_origin_backtest(panel(spark, tables_dir))


def forecast_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year after the data ends, by each series' better forecaster; written with the method's name."""
    return stored(studies.forecast_next_year(stored_panel(spark, tables_dir)), "next-year")


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80% intervals of the sampling forecasters; written, with each model's coverage as JSON beside them."""
    found = studies.forecast_intervals(tables.forecast_paths(spark, tables_dir), tables.sales(spark, tables_dir))
    out = new_scratch_path(spark, "forecast-intervals")
    found.write.parquet(f"{out}/intervals")
    written = spark.read.schema(found.schema).parquet(f"{out}/intervals")
    coverage = written.groupBy("model").agg(F.count("*").alias("rows"), F.avg(F.col("covered").cast("double")).alias("coverage"))
    coverage.write.json(f"{out}/coverage")
    return written


def paired_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted models two by two on the rows that both forecast."""
    return studies.paired_model_comparison(forecast_vs_actual(spark, tables_dir))


# Reference SQL (DuckDB), written the long way: per origin, per pair, per step.
_P = f"({SERIES_PANEL_SQL})"
_ORIGIN = """
  SELECT {c} AS origin, t.method, t.iri_key, t.colupc, t.units, t.price, t.f FROM (
    WITH h AS (SELECT *, row_number() OVER (PARTITION BY iri_key, colupc ORDER BY week DESC) AS back,
                      count(*) OVER (PARTITION BY iri_key, colupc) AS n FROM {p} p WHERE week < {c}),
    m AS (SELECT iri_key, colupc, avg(units) FILTER (WHERE back <= 104) AS mu FROM h WHERE n >= 10 GROUP BY iri_key, colupc),
    s AS (SELECT *, row_number() OVER (PARTITION BY iri_key, colupc ORDER BY week) AS j FROM {p} p WHERE week BETWEEN {c} AND {c} + 51)
    SELECT 'context_mean' AS method, s.iri_key, s.colupc, s.units, s.price, greatest(mu, 0) AS f FROM s JOIN m USING (iri_key, colupc)
    UNION ALL
    SELECT 'seasonal_naive', s.iri_key, s.colupc, s.units, s.price, greatest(h.units, 0) FROM s JOIN h
      ON s.iri_key = h.iri_key AND s.colupc = h.colupc AND h.n >= 52 AND h.back = 53 - s.j) t
"""
ROLLING_ORIGIN_SQL = f"""
WITH r AS ({" UNION ALL ".join(_ORIGIN.format(c=c, p=_P) for c in studies.ORIGINS)}),
x AS (SELECT *, avg(units) OVER (PARTITION BY origin, method) AS mean_a FROM r)
SELECT origin, method, count(DISTINCT (iri_key, colupc))::BIGINT AS series, count(*)::BIGINT AS n_scored,
       count(*) FILTER (WHERE units = 0)::BIGINT AS zero_actuals, sqrt(avg((units - f) ^ 2)) AS rmse,
       CASE WHEN count(*) >= 2 THEN 1 - sum((units - f) ^ 2) / sum((units - mean_a) ^ 2) END AS r2,
       avg(abs(units - f) / units) FILTER (WHERE units > 0) AS mape,
       sum(price * abs(f - units)) FILTER (WHERE units > 0) / sum(units * price) FILTER (WHERE units > 0) AS wmape,
       avg((units - f) / units) FILTER (WHERE units > 0) AS mpe
FROM x GROUP BY origin, method
"""

NEXT_YEAR_SQL = f"""
WITH e AS (
  SELECT c.iri_key, c.colupc, avg(abs(p.units - c.predicted_units)) FILTER (WHERE n.week IS NOT NULL) AS ce,
         avg(abs(p.units - n.predicted_units)) AS ne
  FROM ({CONTEXT_MEAN_FORECAST_SQL}) c JOIN {_P} p ON c.iri_key = p.iri_key AND c.colupc = p.colupc AND c.week = p.week
  LEFT JOIN ({SEASONAL_NAIVE_SQL}) n ON c.iri_key = n.iri_key AND c.colupc = n.colupc AND c.week = n.week
  GROUP BY c.iri_key, c.colupc),
y AS (SELECT iri_key, colupc, list(units ORDER BY week DESC) AS back FROM {_P} p GROUP BY iri_key, colupc)
SELECT iri_key, colupc, ((SELECT max(week) FROM {_P} p) + j)::INT AS week,
       CASE WHEN ne - ce < 1e-9 THEN 'seasonal_naive' ELSE 'context_mean' END AS method,
       greatest(CASE WHEN ne - ce < 1e-9 THEN back[53 - j] ELSE list_avg(back[1:104]) END, 0.0) AS predicted_units
FROM e JOIN y USING (iri_key, colupc), (SELECT unnest(range(1, 53)) AS j) s
"""

FORECAST_INTERVALS_SQL = f"""
WITH p AS (
  SELECT DISTINCT MODEL AS model, IRI_KEY AS iri_key, COLUPC AS colupc, SAMPLE AS sample, PATH AS path FROM (
    SELECT *, max(CREATED_AT) OVER (PARTITION BY MODEL, IRI_KEY, COLUPC) AS latest FROM forecast_paths) WHERE CREATED_AT = latest),
s AS (SELECT *, row_number() OVER (PARTITION BY iri_key, colupc ORDER BY week) AS step FROM ({CURRENT_SALES_SQL}) c WHERE week >= 1375),
v AS (SELECT p.model, s.iri_key, s.colupc, s.week, s.step, s.units, p.path[s.step] AS v FROM s JOIN p USING (iri_key, colupc)),
i AS (SELECT model, iri_key, colupc, week, step::INT AS step, count(*)::BIGINT AS samples, greatest(quantile_cont(v, 0.1), 0.0) AS lower,
             greatest(quantile_cont(v, 0.9), 0.0) AS upper, any_value(units) AS actual
      FROM v WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY model, iri_key, colupc, week, step),
c AS (SELECT *, actual > lower - 1e-9 AND actual < upper + 1e-9 AS covered FROM i)
SELECT *, avg(covered::INT) OVER (PARTITION BY model, iri_key, colupc) AS series_coverage FROM c
"""

PAIRED_MODELS_SQL = f"""
WITH j AS (SELECT * FROM ({FORECAST_VS_ACTUAL_SQL}) j0 WHERE predicted_units IS NOT NULL),
n AS (SELECT model, count(*) AS n FROM j GROUP BY model),
b AS (SELECT a.model AS model_a, b.model AS model_b, a.iri_key, a.actual, a.price,
             abs(a.predicted_units - a.actual) AS ea, abs(b.predicted_units - a.actual) AS eb
      FROM j a JOIN j b ON a.iri_key = b.iri_key AND a.colupc = b.colupc AND a.week = b.week AND a.model < b.model),
s AS (SELECT model_a, model_b, sum(price * ea) FILTER (WHERE actual > 0) / sum(price * actual) FILTER (WHERE actual > 0) AS wa,
             sum(price * eb) FILTER (WHERE actual > 0) / sum(price * actual) FILTER (WHERE actual > 0) AS wb
      FROM b GROUP BY model_a, model_b, iri_key),
t AS (SELECT model_a, model_b, count(*) FILTER (WHERE wb - wa >= 1e-9)::BIGINT AS stores_a,
             count(*) FILTER (WHERE wa - wb >= 1e-9)::BIGINT AS stores_b FROM s GROUP BY model_a, model_b)
SELECT b.model_a, b.model_b, count(*)::BIGINT AS common_rows, (any_value(na.n) - count(*))::BIGINT AS only_a,
       (any_value(nb.n) - count(*))::BIGINT AS only_b,
       sum(price * ea) FILTER (WHERE actual > 0) / sum(price * actual) FILTER (WHERE actual > 0) AS wmape_a,
       sum(price * eb) FILTER (WHERE actual > 0) / sum(price * actual) FILTER (WHERE actual > 0) AS wmape_b,
       count(*) FILTER (WHERE eb - ea >= 1e-9)::BIGINT AS closer_a, count(*) FILTER (WHERE ea - eb >= 1e-9)::BIGINT AS closer_b,
       any_value(stores_a) AS stores_a, any_value(stores_b) AS stores_b
FROM b JOIN t ON b.model_a = t.model_a AND b.model_b = t.model_b JOIN n na ON na.model = b.model_a JOIN n nb ON nb.model = b.model_b
GROUP BY b.model_a, b.model_b
"""

"""Point forecasts submitted for the holdout weeks.

A model may resubmit a (model, store, product, week) forecast; the current
forecast is the one with the latest ``created_at`` (then the largest
``predicted_units``, then the largest ``predicted_units_cf``, NULL losing).
Forecasts for weeks outside the holdout are quarantined. Model names are
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.sales import IngestResult, latest_version, lower_case_columns, read_table

CUTOFF = 1375
HORIZON = 52

FORECAST_KEY = ["model", "iri_key", "colupc", "week"]
FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("iri_key", T.LongType()),
        T.StructField("colupc", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("predicted_units", T.DoubleType()),
        T.StructField("predicted_units_cf", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]
FORECAST_ORDER = ["created_at", "predicted_units", "predicted_units_cf"]


def read_forecasts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return lower_case_columns(read_table(spark, path, FORECAST_SCHEMA, fmt)).select(*FORECAST_COLUMNS)


def in_holdout(week="week", cutoff: int = CUTOFF, horizon: int = HORIZON):
    w = F.col(week)
    return (w >= cutoff) & (w <= cutoff + horizon - 1)


def current_forecasts_split(raw: DataFrame, cutoff: int = CUTOFF, horizon: int = HORIZON) -> IngestResult:
    """Latest submission per key; out-of-holdout rows go to quarantine.

    One ``max`` aggregation by key; resubmissions and exact repeats collapse
    in the partial step before the exchange.
    """
    cur = latest_version(raw, FORECAST_KEY, FORECAST_ORDER).select(*FORECAST_COLUMNS)
    outside = F.when(in_holdout("week", cutoff, horizon), None).otherwise("week_outside_holdout")
    return IngestResult(cur.withColumn("reason", outside))


def current_forecasts(raw: DataFrame, cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    return current_forecasts_split(raw, cutoff, horizon).current


def ingest_forecasts(spark: SparkSession, path: str, fmt: str = "parquet") -> IngestResult:
    return current_forecasts_split(read_forecasts(spark, path, fmt))


# The current forecast table in DuckDB over the raw ``forecasts`` view.
CURRENT_FORECASTS_SQL = """
SELECT model, iri_key, colupc, week, predicted_units, predicted_units_cf, created_at FROM (
  SELECT MODEL AS model, IRI_KEY AS iri_key, COLUPC AS colupc, WEEK AS week,
         PREDICTED_UNITS AS predicted_units, PREDICTED_UNITS_CF AS predicted_units_cf,
         CREATED_AT AS created_at,
         row_number() OVER (PARTITION BY MODEL, IRI_KEY, COLUPC, WEEK
                            ORDER BY CREATED_AT DESC, PREDICTED_UNITS DESC NULLS LAST,
                                     PREDICTED_UNITS_CF DESC NULLS LAST) AS rn
  FROM forecasts)
WHERE rn = 1 AND week BETWEEN 1375 AND 1426
"""

PATHS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("iri_key", T.LongType()),
        T.StructField("colupc", T.StringType()),
        T.StructField("sample", T.IntegerType()),
        T.StructField("path", T.ArrayType(T.DoubleType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def read_paths(spark: SparkSession, path: str) -> DataFrame:
    """Submitted sample paths, one per row, with lower-case names."""
    found = lower_case_columns(read_table(spark, path))
    return found.select(*[F.col(f.name).cast(f.dataType) for f in PATHS_SCHEMA])

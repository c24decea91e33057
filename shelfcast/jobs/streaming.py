"""Streaming jobs: keep current sales and forecasts as deliveries arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import scratch_path
from shelfcast.sources import tables
from shelfcast.sources.forecasts import FORECAST_COLUMNS
from shelfcast.sources.sales import REQUIRED_SALES, SALES_COLUMNS, require_columns
from shelfcast.streaming import upsert as U


FILES_PER_BATCH = 256
REQUIRED_FORECASTS = ["model", "iri_key", "colupc", "week", "predicted_units"]


def _run(spark: SparkSession, tables_dir: str, table: str, make, name: str, required: list[str]) -> DataFrame:
    """Stream a table's files, be it one file in the tables folder or a folder of part files."""
    base = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    path = tables.table_path(tables_dir, table)
    up = make(f"{base}/table")
    require_columns(tables.raw_table(spark, tables_dir, table), required)
    folder, glob = (path, "*.parquet") if U.is_folder(spark, path) else (tables_dir, f"{table}.parquet")
    return U.upsert_folder(spark, folder, up, f"{base}/stream-checkpoint", glob=glob, files_per_batch=FILES_PER_BATCH)


def upsert_pos_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sales deliveries into a fresh current-sales table and return it."""
    return _run(spark, tables_dir, tables.SALES, U.sales_upsert, "sales-upsert", REQUIRED_SALES).select(*SALES_COLUMNS)


def stream_forecast_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the forecast submissions into a fresh current-forecast table and return it."""
    return _run(spark, tables_dir, tables.FORECASTS, U.forecast_upsert, "forecast-upsert", REQUIRED_FORECASTS).select(*FORECAST_COLUMNS)

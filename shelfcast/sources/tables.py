"""Where a folder of delivered tables keeps each table.

A tables folder holds one Parquet dataset per table, named after it
(``pos_weekly.parquet``, ``product_attrs.parquet``, ``forecasts.parquet``).
The jobs of this package take such a folder and read what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import stored
from shelfcast.sources.forecasts import current_forecasts, read_forecasts, read_paths
from shelfcast.sources.products import product_dimension, read_product_sheet
from shelfcast.sources.sales import current_sales, read_sales, read_table

SALES = "pos_weekly"
PRODUCTS = "product_attrs"
FORECASTS = "forecasts"
PATHS = "forecast_paths"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table exactly as delivered (its own headers, no schema imposed)."""
    return read_table(spark, table_path(tables_dir, name))


def sales_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sales(spark, table_path(tables_dir, SALES))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current sales table (latest valid version of each key)."""
    return current_sales(sales_raw(spark, tables_dir))


def stored_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current sales table for jobs that read it more than once: the per-key choice runs once."""
    return stored(sales(spark, tables_dir), "current-sales")


def prepared_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling frame (see ``operators.prepare``) over sales that are written once."""
    from shelfcast.operators.prepare import stored_sales_frame

    return stored_sales_frame(sales(spark, tables_dir), products(spark, tables_dir))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension (one row per trimmed product code)."""
    return product_dimension(read_product_sheet(spark, table_path(tables_dir, PRODUCTS)))


def forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current holdout forecast table."""
    return current_forecasts(read_forecasts(spark, table_path(tables_dir, FORECASTS)))


def forecast_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample paths as submitted."""
    return read_paths(spark, table_path(tables_dir, PATHS))

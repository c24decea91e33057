"""Ingest jobs: current sales, product dimension, current forecasts and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import prepare as prep
from shelfcast.session import new_scratch_path
from shelfcast.sources import tables
from shelfcast.sources.forecasts import ingest_forecasts as _ingest_forecasts
from shelfcast.sources.products import ingest_product_attrs as _ingest_products
from shelfcast.sources.sales import SALES_COLUMNS, ingest_pos_weekly as _ingest_sales
from shelfcast.sources.sales import normalize_sales as _normalize
from shelfcast.sources.sales import read_sales
from shelfcast.sources.products import PRODUCT_DIMENSION_SQL
from shelfcast.sources.sales import CURRENT_SALES_SQL


def ingest_pos_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid version of every store-product-week, written beside the quarantined rows."""
    found = _ingest_sales(spark, tables.table_path(tables_dir, tables.SALES))
    return found.write(new_scratch_path(spark, "sales")).current


def ingest_product_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed product code with the models' column names, written beside the repeated codes."""
    found = _ingest_products(spark, tables.table_path(tables_dir, tables.PRODUCTS))
    return found.write(new_scratch_path(spark, "products")).products


def ingest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current holdout forecast per model, store, product and week, written beside the quarantined rows."""
    found = _ingest_forecasts(spark, tables.table_path(tables_dir, tables.FORECASTS))
    return found.write(new_scratch_path(spark, "forecasts")).current


def normalize_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered sales with standard names, NaN as NULL, rows unchanged."""
    df = _normalize(tables.raw_table(spark, tables_dir, tables.SALES))
    return df.select(*[c for c in SALES_COLUMNS if c in df.columns])


def load_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sales delivery in CSV form as typed columns, rows unchanged; fails on a missing required column."""
    return read_sales(spark, path, "csv")


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales with product attributes and a known-product flag."""
    s = tables.sales(spark, tables_dir)
    p = tables.products(spark, tables_dir)
    return prep.enrich_sales(s, p).select(
        "iri_key", "week", "colupc", "has_product", "vol_eq", "brand", "producttype",
        "package", "flavorscent", "fatcontent", "cookingmethod", "saltsodiumcontent", "typeofcut",
    )


def training_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of stores that sold before the cutoff, with a training flag."""
    s = prep.training_stores(tables.stored_sales(spark, tables_dir))
    return s.select("iri_key", "week", "colupc", (F.col("week") < prep.CUTOFF).alias("in_train"))


def unmatched_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold product codes without an attribute row, with their sales volume."""
    s = tables.sales(spark, tables_dir)
    p = tables.products(spark, tables_dir).select("colupc")
    return (
        s.join(p, on="colupc", how="left_anti")
        .groupBy("colupc")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("iri_key").alias("stores"),
            F.sum("units").alias("units"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
    )


def week_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = prep.week_index(tables.stored_sales(spark, tables_dir))
    return s.select("iri_key", "week", "colupc", "numweek")


def log_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = prep.log_transforms(tables.sales(spark, tables_dir), overwrite=True)
    return s.select("iri_key", "week", "colupc", "logunits", "logprice")


def equivalent_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = prep.equivalent_units(tables.sales(spark, tables_dir), tables.products(spark, tables_dir))
    return s.select("iri_key", "week", "colupc", "vol_eq", "eq_units")


def impute_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prep.impute_nulls(tables.products(spark, tables_dir))
    return p.select("colupc", "fatcontent", "cookingmethod", "saltsodiumcontent")


def impute_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prep.impute_sentinels(tables.products(spark, tables_dir))
    return p.select(
        "colupc", "brand", "producttype", "package", "flavorscent", "fatcontent",
        "cookingmethod", "saltsodiumcontent", "typeofcut",
    )


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.temporal_split(tables.sales(spark, tables_dir)).select("iri_key", "week", "colupc", "split")


def promo_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = prep.promo_numeric(tables.sales(spark, tables_dir))
    return s.select("iri_key", "week", "colupc", "f_num", "d_num", "pr_num")


def standardize_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = prep.standardize_price(prep.log_transforms(tables.stored_sales(spark, tables_dir), overwrite=True))
    return s.select("iri_key", "week", "colupc", "logprice_z")


def price_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = tables.sales(spark, tables_dir).filter(F.col("week") >= prep.CUTOFF)
    s = prep.price_scenario(prep.log_transforms(s, overwrite=True))
    return s.select("iri_key", "week", "colupc", "logprice", "logprice_cf")


def prepare_sales_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trainer's modelling frame (see ``operators.prepare``)."""
    return tables.prepared_frame(spark, tables_dir)


# Reference SQL (DuckDB, over the raw tables as views) stating what each job
# above returns; the tests compare the Spark jobs with it.

_S = f"({CURRENT_SALES_SQL})"
_P = f"({PRODUCT_DIMENSION_SQL})"

NORMALIZED_SALES_SQL = """
SELECT IRI_KEY AS iri_key, WEEK AS week, COLUPC AS colupc,
       CASE WHEN isnan(UNITS) THEN NULL ELSE UNITS END AS units,
       CASE WHEN isnan(PRICE) THEN NULL ELSE PRICE END AS price, F AS f, D AS d, PR AS pr,
       CASE WHEN isnan(VOL_EQ) THEN NULL ELSE VOL_EQ END AS vol_eq, LOAD_TS AS load_ts
FROM pos_weekly
"""

ENRICHED_SALES_SQL = f"""
SELECT s.iri_key, s.week, s.colupc, p.colupc IS NOT NULL AS has_product,
       coalesce(s.vol_eq, p.vol_eq, 1.0) AS vol_eq, p.brand, p.producttype, p.package,
       p.flavorscent, p.fatcontent, p.cookingmethod, p.saltsodiumcontent, p.typeofcut
FROM {_S} s LEFT JOIN {_P} p ON s.colupc = p.colupc
"""

TRAINING_STORE_ROWS_SQL = f"""
SELECT iri_key, week, colupc, week < 1375 AS in_train FROM {_S} s
WHERE iri_key IN (SELECT iri_key FROM {_S} t WHERE week < 1375)
"""

UNMATCHED_PRODUCTS_SQL = f"""
SELECT colupc, count(*)::BIGINT AS rows, count(DISTINCT iri_key)::BIGINT AS stores,
       sum(units) AS units, min(week) AS first_week, max(week) AS last_week
FROM {_S} s WHERE colupc NOT IN (SELECT colupc FROM {_P} p) GROUP BY colupc
"""

WEEK_INDEX_SQL = f"""
SELECT iri_key, week, colupc, (week - (SELECT min(week) FROM {_S} m) + 1)::INT AS numweek FROM {_S} s
"""

LOG_TRANSFORMS_SQL = f"""
SELECT iri_key, week, colupc, ln(greatest(units, 1.0)) AS logunits,
       ln(greatest(price, 0.01)) AS logprice FROM {_S} s
"""

EQUIVALENT_UNITS_SQL = f"""
SELECT s.iri_key, s.week, s.colupc, coalesce(s.vol_eq, p.vol_eq, 1.0) AS vol_eq,
       s.units * coalesce(s.vol_eq, p.vol_eq, 1.0) AS eq_units
FROM {_S} s LEFT JOIN {_P} p ON s.colupc = p.colupc
"""

IMPUTED_NULLS_SQL = f"""
SELECT colupc, coalesce(fatcontent, 'REGULAR') AS fatcontent,
       coalesce(cookingmethod, 'MISSING') AS cookingmethod,
       coalesce(saltsodiumcontent, 'MISSING') AS saltsodiumcontent FROM {_P} p
"""


def _sentinel(c: str, fill: str = "MISSING") -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', '0') THEN '{fill}' ELSE {c} END AS {c}"


IMPUTED_SENTINELS_SQL = f"""
SELECT colupc, {_sentinel('brand')}, {_sentinel('producttype')}, {_sentinel('package')},
       {_sentinel('flavorscent')}, {_sentinel('fatcontent', 'REGULAR')},
       {_sentinel('cookingmethod')}, {_sentinel('saltsodiumcontent')}, {_sentinel('typeofcut')}
FROM {_P} p
"""

TEMPORAL_SPLIT_SQL = f"""
SELECT iri_key, week, colupc, CASE WHEN week < 1375 THEN 'train' ELSE 'test' END AS split FROM {_S} s
"""

PROMO_NUMERIC_SQL = f"""
SELECT iri_key, week, colupc,
       coalesce(TRY_CAST(trim(f) AS DOUBLE), 0.0) AS f_num,
       coalesce(TRY_CAST(trim(CAST(d AS VARCHAR)) AS DOUBLE), 0.0) AS d_num,
       coalesce(TRY_CAST(trim(CAST(pr AS VARCHAR)) AS DOUBLE), 0.0) AS pr_num
FROM {_S} s
"""

STANDARDIZED_PRICE_SQL = f"""
WITH l AS (SELECT *, ln(greatest(price, 0.01)) AS logprice FROM {_S} s),
st AS (SELECT avg(logprice) AS mu, stddev_samp(logprice) AS sd FROM l WHERE week < 1375)
SELECT iri_key, week, colupc, (logprice - mu) / NULLIF(sd, 0) AS logprice_z FROM l, st
"""

PRICE_SCENARIO_SQL = f"""
SELECT iri_key, week, colupc, ln(greatest(price, 0.01)) AS logprice,
       ln(exp(ln(greatest(price, 0.01))) * 0.9) AS logprice_cf
FROM {_S} s WHERE week >= 1375
"""

PREPARED_FRAME_SQL = f"""
WITH m AS (SELECT min(week) AS w0 FROM {_S} s0),
e AS (
  SELECT s.iri_key, s.week, s.colupc, s.units, s.price, s.f, s.d, s.pr,
         (s.week - m.w0 + 1)::INT AS numweek,
         ln(greatest(s.units, 1.0)) AS logunits, ln(greatest(s.price, 0.01)) AS logprice,
         coalesce(s.vol_eq, p.vol_eq, 1.0) AS vol_eq, p.colupc IS NOT NULL AS has_product,
         p.brand, p.package, p.flavorscent, p.fatcontent, p.cookingmethod,
         p.saltsodiumcontent, p.typeofcut, p.producttype
  FROM {_S} s CROSS JOIN m LEFT JOIN {_P} p ON s.colupc = p.colupc
  WHERE s.iri_key IN (SELECT iri_key FROM {_S} t WHERE week < 1375))
SELECT iri_key, week, colupc, units, price, f, d, pr, numweek, logunits, logprice, vol_eq,
       has_product, {_sentinel('brand')}, {_sentinel('package')}, {_sentinel('flavorscent')},
       {_sentinel('fatcontent', 'REGULAR')}, {_sentinel('cookingmethod')},
       {_sentinel('saltsodiumcontent')}, {_sentinel('typeofcut')}, {_sentinel('producttype')}
FROM e
"""

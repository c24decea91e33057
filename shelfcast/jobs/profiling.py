"""Profiling and delivery-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.ingest import PREPARED_FRAME_SQL
from shelfcast.operators import profile as P
from shelfcast.operators import quality as Q
from shelfcast.session import new_scratch_path, stored
from shelfcast.sources import tables
from shelfcast.sources.products import RAW_ATTRIBUTE_HEADERS
from shelfcast.sources.sales import CURRENT_SALES_SQL

CATEGORICAL = ["f", "d", "pr", "brand", "package", "flavorscent", "fatcontent", "cookingmethod",
               "saltsodiumcontent", "typeofcut"]


def panel_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = tables.sales(spark, tables_dir)
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(s.columns)).cast("int").alias("columns"),
        F.countDistinct("iri_key").alias("stores"),
        F.countDistinct("week").alias("weeks"),
        F.countDistinct("colupc").alias("products"),
        F.min("week").alias("min_week"),
        F.max("week").alias("max_week"),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.column_profile(tables.raw_table(spark, tables_dir, tables.PRODUCTS))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_profile(tables.raw_table(spark, tables_dir, tables.SALES))


def approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_numeric_profile(tables.raw_table(spark, tables_dir, tables.SALES))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates (2% relative standard deviation) of distinct keys."""
    s = tables.raw_table(spark, tables_dir, tables.SALES)
    rsd = 0.02
    return s.agg(
        F.approx_count_distinct("IRI_KEY", rsd).alias("stores"),
        F.approx_count_distinct("COLUPC", rsd).alias("products"),
        F.approx_count_distinct(F.struct("IRI_KEY", "COLUPC"), rsd).alias("series"),
        F.approx_count_distinct(F.struct("IRI_KEY", "WEEK", "COLUPC"), rsd).alias("keys"),
    )


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_values(tables.raw_table(spark, tables_dir, tables.PRODUCTS))


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_levels(tables.prepared_frame(spark, tables_dir), CATEGORICAL)


def attribute_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.attribute_quality(tables.raw_table(spark, tables_dir, tables.PRODUCTS), RAW_ATTRIBUTE_HEADERS)


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of the delivered sales, also written as CSV beside the stored table."""
    profile = stored(P.profile_dataset(tables.raw_table(spark, tables_dir, tables.SALES)), "profile")
    P.write_profile_csv(profile, new_scratch_path(spark, "profile-csv"))
    return profile


def ingest_delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.delivery_quality(tables.sales_raw(spark, tables_dir))


def restatement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.restatement_log(tables.sales_raw(spark, tables_dir))


# Reference SQL (DuckDB) for the profiling jobs.
PANEL_OVERVIEW_SQL = f"""
SELECT count(*)::BIGINT AS rows, 10 AS columns, count(DISTINCT iri_key)::BIGINT AS stores,
       count(DISTINCT week)::BIGINT AS weeks, count(DISTINCT colupc)::BIGINT AS products,
       min(week) AS min_week, max(week) AS max_week FROM ({CURRENT_SALES_SQL}) s
"""

_ATTR_COLS = ["UPC", "L2", "L3", "L4", "L5", "L9", "VOL_EQ", "PRODUCT_TYPE", "PACKAGE", "FLAVOR_SCENT",
              "FAT_CONTENT", "COOKING_METHOD", "SALT_SODIUM_CONTENT", "TYPE_OF_CUT"]
_ATTR_TYPES = {c: ("double" if c == "VOL_EQ" else "string") for c in _ATTR_COLS}


def _column_profile_sql(table: str, cols, types) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if types[c] == "double" else c
        parts.append(
            f"SELECT '{c}' AS \"column\", '{types[c]}' AS dtype, count(*)::BIGINT AS observations, "
            f"count({v})::BIGINT AS non_null, (count(*) - count({v}))::BIGINT AS \"null\", "
            f"100.0 * (count(*) - count({v})) / count(*) AS null_pct, "
            f"count(DISTINCT CAST({v} AS VARCHAR))::BIGINT AS \"unique\" FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql("product_attrs", _ATTR_COLS, _ATTR_TYPES)

_SALES_NUM = ["IRI_KEY", "WEEK", "UNITS", "PRICE", "D", "PR", "VOL_EQ"]


def _num(c):
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({_num(c)})::BIGINT AS count, avg({_num(c)}) AS mean, "
    f"stddev_samp({_num(c)}) AS std, min({_num(c)}) AS min, quantile_cont({_num(c)}, 0.25) AS q25, "
    f"quantile_cont({_num(c)}, 0.5) AS median, quantile_cont({_num(c)}, 0.75) AS q75, "
    f"max({_num(c)}) AS max FROM pos_weekly"
    for c in _SALES_NUM
)

_ATTR_TEXT = [c for c in _ATTR_COLS if c != "VOL_EQ"]
TOP_VALUES_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", {c} AS value FROM product_attrs WHERE {c} IS NOT NULL" for c in _ATTR_TEXT)}),
c AS (SELECT "column", value, count(*) AS count FROM l GROUP BY "column", value),
t AS (SELECT "column", count(*) AS nn FROM l GROUP BY "column")
SELECT "column", rank, value, count::BIGINT AS count, 100.0 * count / nn AS pct FROM (
  SELECT c.*, t.nn, (row_number() OVER (PARTITION BY c."column" ORDER BY c.count DESC, c.value COLLATE "C"))::INT AS rank
  FROM c JOIN t USING ("column")) WHERE rank <= 5
"""

CATEGORY_LEVELS_SQL = f"""
WITH f AS ({PREPARED_FRAME_SQL})
{' UNION ALL '.join(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM f GROUP BY 2" for c in CATEGORICAL)}
"""

ATTRIBUTE_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE {c} = '')::BIGINT AS empties, count(*) FILTER (WHERE {c} = '0')::BIGINT AS zeros,
       count(*) FILTER (WHERE {c} <> regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))::BIGINT AS padded,
       (SELECT count(*) FROM (SELECT upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS k
                              FROM product_attrs WHERE {c} IS NOT NULL GROUP BY k
                              HAVING count(DISTINCT {c}) > 1))::BIGINT AS case_variants
    FROM product_attrs"""
    for c in RAW_ATTRIBUTE_HEADERS
)

_RAW = """(SELECT IRI_KEY AS iri_key, WEEK AS week, COLUPC AS colupc, UNITS AS units, PRICE AS price,
           F AS f, D AS d, PR AS pr, VOL_EQ AS vol_eq, LOAD_TS AS load_ts FROM pos_weekly)"""

RESTATEMENT_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {_RAW} r),
k AS (SELECT *, count(*) OVER (PARTITION BY iri_key, week, colupc) AS n,
        row_number() OVER (PARTITION BY iri_key, week, colupc ORDER BY load_ts ASC, units DESC NULLS LAST,
          price DESC NULLS LAST, f DESC NULLS LAST, d DESC NULLS LAST, pr DESC NULLS LAST, vol_eq DESC NULLS LAST) AS rf,
        row_number() OVER (PARTITION BY iri_key, week, colupc ORDER BY load_ts DESC, units DESC NULLS LAST,
          price DESC NULLS LAST, f DESC NULLS LAST, d DESC NULLS LAST, pr DESC NULLS LAST, vol_eq DESC NULLS LAST) AS rc
      FROM d)
SELECT iri_key, week, colupc, max(n)::BIGINT AS versions, min(load_ts) AS first_load_ts,
       max(load_ts) AS current_load_ts, max(units) FILTER (WHERE rf = 1) AS first_units,
       max(units) FILTER (WHERE rc = 1) AS current_units
FROM k WHERE n >= 2 GROUP BY iri_key, week, colupc
"""

DELIVERY_QUALITY_SQL = f"""
WITH r AS (SELECT *, TIMESTAMP '2001-01-07 00:00:00' + (week - 1114) * 7 * INTERVAL 1 DAY AS wend FROM {_RAW} r0),
w AS (SELECT week, count(*)::BIGINT AS rows,
             count(*) FILTER (WHERE epoch_us(load_ts) - epoch_us(wend) > 14 * 86400000000)::BIGINT AS late_rows,
             max((epoch_us(load_ts) - epoch_us(wend)) / 86400000000.0) AS max_delay_days
      FROM r GROUP BY week),
v AS (SELECT iri_key, week, colupc, count(*) AS nv FROM (SELECT DISTINCT * FROM {_RAW} r1) GROUP BY ALL),
dv AS (SELECT week, sum(nv) AS nd, count(*) FILTER (WHERE nv >= 2) AS restated FROM v GROUP BY week),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iri_key, week, colupc ORDER BY load_ts DESC,
          units DESC NULLS LAST, price DESC NULLS LAST, f DESC NULLS LAST, d DESC NULLS LAST,
          pr DESC NULLS LAST, vol_eq DESC NULLS LAST) AS rn FROM {_RAW} r2) WHERE rn = 1),
inv AS (SELECT week, count(*) AS n FROM cur
        WHERE units IS NULL OR units < 0 OR price IS NULL OR isnan(price) OR price <= 0 GROUP BY week)
SELECT w.week, w.rows, (w.rows - dv.nd)::BIGINT AS exact_repeats, dv.restated::BIGINT AS restated_keys,
       coalesce(inv.n, 0)::BIGINT AS invalid_current, w.late_rows, w.max_delay_days
FROM w JOIN dv USING (week) LEFT JOIN inv USING (week)
"""

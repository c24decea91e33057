"""Market jobs over the prepared frame: totals, potential, shares, logit units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.ingest import ENRICHED_SALES_SQL, PREPARED_FRAME_SQL
from shelfcast.operators import markets as M
from shelfcast.operators import prepare as prep
from shelfcast.session import stored
from shelfcast.sources import tables


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.prepared_frame(spark, tables_dir)


def market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.market_totals(prepared(spark, tables_dir))


def market_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.market_potential(prepared(spark, tables_dir))


def market_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = prepared(spark, tables_dir)
    out = M.market_shares(f, M.market_potential(f))
    return out.select(
        "iri_key", "week", "colupc", "eq_units", "total_eq_units", "market_potential",
        "share", "share_within", "outside_share",
    )


def logit_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = prepared(spark, tables_dir)
    out = M.logit_target(M.market_shares(f, M.market_potential(f)))
    return out.select("iri_key", "week", "colupc", "logshare", "logoutsideshare", "sharedp")


def choice_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full choice dataset with every prepared column kept."""
    return M.choice_dataset(prepared(spark, tables_dir))


def choice_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share-inversion dataset, written and read back."""
    return stored(choice_frame(spark, tables_dir).select(
        "iri_key", "week", "colupc", "split", "eq_units", "market_potential", "share",
        "outside_share", "sharedp",
    ), "choice-dataset")


def attach_market_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = prep.enrich_sales(tables.sales(spark, tables_dir), tables.products(spark, tables_dir))
    pot = M.market_potential(prepared(spark, tables_dir))
    return M.attach_market_potential(s, pot).select("iri_key", "week", "colupc", "market_potential")


def group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = prepared(spark, tables_dir).filter(F.col("week") < prep.CUTOFF)
    return M.group_sizes(f)


def promo_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, units in promoted weeks relative to regular weeks (training rows)."""
    return M.promo_lift(prepared(spark, tables_dir))


# Reference SQL (DuckDB) for the market jobs.
_F = f"({PREPARED_FRAME_SQL})"

MARKET_TOTALS_SQL = f"""
SELECT iri_key, week, sum(units * vol_eq) AS total_eq_units, count(*)::BIGINT AS n_products
FROM {_F} f GROUP BY iri_key, week
"""

MARKET_POTENTIAL_SQL = f"""
SELECT iri_key, max(t) AS max_weekly_total, 3.0 * max(t) AS market_potential FROM (
  SELECT iri_key, week, sum(units * vol_eq) AS t FROM {_F} f WHERE week < 1375 GROUP BY iri_key, week)
GROUP BY iri_key
"""

MARKET_SHARES_SQL = f"""
WITH f AS (SELECT *, units * vol_eq AS eq_units FROM {_F} f0),
t AS (SELECT iri_key, week, sum(eq_units) AS total_eq_units FROM f GROUP BY iri_key, week),
mp AS ({MARKET_POTENTIAL_SQL})
SELECT f.iri_key, f.week, f.colupc, f.eq_units, t.total_eq_units, mp.market_potential,
       f.eq_units / NULLIF(mp.market_potential, 0) AS share,
       f.eq_units / NULLIF(t.total_eq_units, 0) AS share_within,
       1 - t.total_eq_units / NULLIF(mp.market_potential, 0) AS outside_share
FROM f JOIN t ON f.iri_key = t.iri_key AND f.week = t.week
LEFT JOIN mp ON f.iri_key = mp.iri_key
"""

LOGIT_TARGET_SQL = f"""
SELECT iri_key, week, colupc, ln(greatest(share, 1e-10)) AS logshare,
       ln(greatest(outside_share, 1e-10)) AS logoutsideshare,
       ln(greatest(share, 1e-10)) - ln(greatest(outside_share, 1e-10)) AS sharedp
FROM ({MARKET_SHARES_SQL}) m
"""

CHOICE_DATASET_SQL = f"""
SELECT iri_key, week, colupc, CASE WHEN week < 1375 THEN 'train' ELSE 'test' END AS split,
       eq_units, market_potential, share, outside_share,
       ln(greatest(share, 1e-10)) - ln(greatest(outside_share, 1e-10)) AS sharedp
FROM ({MARKET_SHARES_SQL}) m
"""

MARKET_POTENTIAL_ROWS_SQL = f"""
SELECT e.iri_key, e.week, e.colupc, mp.market_potential
FROM ({ENRICHED_SALES_SQL}) e LEFT JOIN ({MARKET_POTENTIAL_SQL}) mp ON e.iri_key = mp.iri_key
"""

GROUP_SIZES_SQL = f"""
SELECT count(*)::BIGINT AS n_products, min(n)::BIGINT AS min_rows, max(n)::BIGINT AS max_rows,
       avg(n) AS mean_rows
FROM (SELECT colupc, count(*) AS n FROM {_F} f WHERE week < 1375 GROUP BY colupc)
"""

PROMO_LIFT_SQL = f"""
WITH r AS (SELECT *, (coalesce(d, 0) > 0 OR coalesce(pr, 0) = 1 OR coalesce(f, 'NONE') <> 'NONE') AS promo
           FROM {_F} f WHERE week < 1375),
s AS (SELECT colupc, iri_key, avg(units) FILTER (WHERE promo) AS p, avg(units) FILTER (WHERE NOT promo) AS n,
             count(*) FILTER (WHERE promo) AS pw, count(*) FILTER (WHERE NOT promo) AS nw
      FROM r GROUP BY colupc, iri_key)
SELECT colupc, count(*)::BIGINT AS stores, sum(pw)::BIGINT AS promoted_weeks, sum(nw)::BIGINT AS regular_weeks,
       avg(p) AS promoted_units, avg(n) AS regular_units, avg(p) / NULLIF(avg(n), 0) AS lift
FROM s WHERE p IS NOT NULL AND n IS NOT NULL GROUP BY colupc
"""

"""Ingest and preparation jobs against their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import ingest as J
from shelfcast.sources.forecasts import CURRENT_FORECASTS_SQL
from shelfcast.sources.products import PRODUCT_DIMENSION_SQL
from shelfcast.sources.sales import CURRENT_SALES_SQL, MissingColumnError, normalize_sales
from tests.conftest import assert_same_rows

SK = ["iri_key", "week", "colupc"]

CASES = [
    (J.ingest_pos_weekly, CURRENT_SALES_SQL, SK),
    (J.ingest_product_attrs, PRODUCT_DIMENSION_SQL, ["colupc"]),
    (J.ingest_forecasts, CURRENT_FORECASTS_SQL, ["model", "iri_key", "colupc", "week"]),
    (J.normalize_sales, J.NORMALIZED_SALES_SQL, None),
    (J.enrich_sales, J.ENRICHED_SALES_SQL, SK),
    (J.training_stores, J.TRAINING_STORE_ROWS_SQL, SK),
    (J.unmatched_products, J.UNMATCHED_PRODUCTS_SQL, ["colupc"]),
    (J.week_index, J.WEEK_INDEX_SQL, SK),
    (J.log_transforms, J.LOG_TRANSFORMS_SQL, SK),
    (J.equivalent_units, J.EQUIVALENT_UNITS_SQL, SK),
    (J.impute_nulls, J.IMPUTED_NULLS_SQL, ["colupc"]),
    (J.impute_sentinels, J.IMPUTED_SENTINELS_SQL, ["colupc"]),
    (J.temporal_split, J.TEMPORAL_SPLIT_SQL, SK),
    (J.promo_numeric, J.PROMO_NUMERIC_SQL, SK),
    (J.standardize_price, J.STANDARDIZED_PRICE_SQL, SK),
    (J.price_scenario, J.PRICE_SCENARIO_SQL, SK),
    (J.prepare_sales_frame, J.PREPARED_FRAME_SQL, SK),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, job, sql, key):
    assert_same_rows(job(spark, tables_dir), sql, duck, key)


def test_current_sales_key_is_unique(spark, tables_dir):
    df = J.ingest_pos_weekly(spark, tables_dir)
    assert df.count() == df.select(*SK).distinct().count()


def test_rerun_gives_same_table(spark, tables_dir):
    a = J.ingest_pos_weekly(spark, tables_dir)
    b = J.ingest_pos_weekly(spark, tables_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restatement_latest_wins_and_invalid_removes_key(spark):
    from datetime import datetime

    from shelfcast.sources.sales import SALES_SCHEMA, current_sales_split

    t1, t2 = datetime(2020, 1, 1), datetime(2020, 2, 1)
    rows = [
        (1, 1400, "a", 5.0, 2.0, "NONE", 0, 0, None, t1),
        (1, 1400, "a", 7.0, 2.0, "NONE", 0, 0, None, t2),  # restated, wins
        (1, 1400, "a", 7.0, 2.0, "NONE", 0, 0, None, t2),  # exact repeat
        (1, 1401, "a", 5.0, 2.0, "NONE", 0, 0, None, t1),
        (1, 1401, "a", -1.0, 2.0, "NONE", 0, 0, None, t2),  # latest is a return: key removed
        (1, 1402, "a", 3.0, float("nan"), None, None, None, None, t1),
        (1, 1403, "a", 3.0, 1.0, None, None, None, None, t1),
        (1, 1403, "a", 4.0, None, None, None, None, None, t1),  # same instant: larger units wins
    ]
    res = current_sales_split(spark.createDataFrame(rows, SALES_SCHEMA))
    cur = {(r.week): r.units for r in res.current.collect()}
    assert cur == {1400: 7.0}
    reasons = {r.week: r.reason for r in res.quarantine.collect()}
    assert reasons == {1401: "units_negative", 1402: "price_nan", 1403: "price_null"}


def test_normalize_fails_naming_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "IRI_KEY long, WEEK int")
    with pytest.raises(MissingColumnError, match="colupc"):
        normalize_sales(df)


def test_normalize_drops_saved_index(spark):
    df = spark.createDataFrame(
        [(0, 1, 1400, "a", 1.0, float("nan"))],
        "`Unnamed: 0` long, IRI_KEY long, WEEK int, COLUPC string, UNITS double, PRICE double",
    )
    out = normalize_sales(df)
    assert out.columns == ["iri_key", "week", "colupc", "units", "price"]
    assert out.first().price is None


def test_impute_sentinels_is_exact(spark):
    from shelfcast.operators.prepare import impute_sentinels

    df = spark.createDataFrame(
        [("a", "0", " 0", None), ("b", "", "Missing", "LOW")],
        "colupc string, brand string, typeofcut string, fatcontent string",
    )
    got = {r.colupc: (r.brand, r.typeofcut, r.fatcontent) for r in impute_sentinels(df).collect()}
    assert got == {"a": ("MISSING", " 0", "REGULAR"), "b": ("MISSING", "Missing", "LOW")}


def test_week_index_uses_minimum_before_store_filter(spark, tables_dir):
    f = J.prepare_sales_frame(spark, tables_dir)
    s = J.ingest_pos_weekly(spark, tables_dir)
    w0 = s.agg(F.min("week")).first()[0]
    assert f.filter(F.col("numweek") != F.col("week") - w0 + 1).count() == 0


def test_product_dimension_keeps_smallest_row_and_reports_the_rest(spark):
    from shelfcast.sources.products import PRODUCT_RAW_SCHEMA, product_dimension_split

    def row(upc, vol, brand, cut):
        return (upc, None, None, None, brand, None, vol, None, None, None, None, None, None, cut)

    rows = [row("1 ", 2.0, "B", None), row("1", 2.0, "A", "WAVY"), row("1", 2.0, "A", "WAVY"),
            row("1", None, "A", "FLAT"), row("2", 1.0, None, None)]
    res = product_dimension_split(spark.createDataFrame(rows, PRODUCT_RAW_SCHEMA))
    got = {r.colupc: (r.vol_eq, r.brand, r.typeofcut) for r in res.products.collect()}
    assert got == {"1": (2.0, "A", "WAVY"), "2": (1.0, None, None)}
    dup = sorted((r.brand, r.typeofcut, r.copies) for r in res.duplicates.collect())
    assert dup == [("A", "FLAT", 1), ("A", "WAVY", 1), ("B", None, 1)]


def test_key_delivered_many_times_collapses(spark):
    from datetime import datetime, timedelta

    from shelfcast.sources.sales import SALES_SCHEMA, current_sales

    # made-up deliveries: one key repeated 5,000 times with growing load times
    t0 = datetime(2020, 1, 1)
    rows = [(7, 1400, "x", float(i % 13), 1.5, "NONE", 0, 0, None, t0 + timedelta(minutes=i)) for i in range(5000)]
    rows += [(8, 1400, "y", 1.0, 2.0, "A", 1, 1, 0.5, t0)]
    cur = {(r.iri_key, r.colupc): r.units for r in current_sales(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert cur == {(7, "x"): float(4999 % 13), (8, "y"): 1.0}

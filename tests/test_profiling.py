"""Profiling and delivery-quality jobs against reference SQL and hand cases."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import profiling as J
from shelfcast.operators import profile as P
from tests.conftest import assert_same_rows

CASES = [
    (J.panel_overview, J.PANEL_OVERVIEW_SQL, None),
    (J.column_profile, J.COLUMN_PROFILE_SQL, ["column"]),
    (J.numeric_profile, J.NUMERIC_PROFILE_SQL, ["column"]),
    (J.top_values, J.TOP_VALUES_SQL, ["column", "rank"]),
    (J.category_levels, J.CATEGORY_LEVELS_SQL, ["column", "value"]),
    (J.attribute_quality, J.ATTRIBUTE_QUALITY_SQL, ["column"]),
    (J.restatement_log, J.RESTATEMENT_LOG_SQL, ["iri_key", "week", "colupc"]),
    (J.ingest_delivery_quality, J.DELIVERY_QUALITY_SQL, ["week"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, job, sql, key):
    assert_same_rows(job(spark, tables_dir), sql, duck, key)


def test_hand_sized_profile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    c = P.column_profile(df).first()
    n = P.numeric_profile(df).first()
    assert (c.null_pct, c.unique) == (20.0, 4)
    assert n.mean == pytest.approx(4.25) and n.std == pytest.approx(4.031129, abs=1e-6)
    assert (n.q25, n.median, n.q75) == (pytest.approx(1.75), pytest.approx(3.0), pytest.approx(5.5))


def test_exact_quantiles_match_numpy_across_buckets(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    skewed = np.concatenate([np.full(400, 3.0), rng.integers(0, 60, 300).astype(float), rng.normal(size=50)])
    cols = {
        "skewed": [float(v) for v in skewed] + [None, float("nan")],
        "single": [5.0] + [None] * 10,
        "ties": [1.0, 1.0, 2.0, 2.0, -0.0, 0.0, None],
        "nulls": [None, None],
    }
    rows = [(name, v) for name, vals in cols.items() for v in vals]
    long = spark.createDataFrame(rows, "column string, value double").withColumn(
        "value", F.expr("CASE WHEN isnan(value) THEN NULL ELSE value END"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r.column: r.q for r in P.exact_quantiles(long, probs, buckets=8, accuracy=100).collect()}
    for name, vals in cols.items():
        clean = np.array([v for v in vals if v is not None and not np.isnan(v)])
        if clean.size == 0:
            assert name not in got or got[name] is None
            continue
        want = np.quantile(clean, probs, method="linear")
        assert got[name] == pytest.approx(list(want), abs=1e-12), name


def test_approx_quartiles_within_one_percent_rank(spark, tables_dir):
    approx = {r.column: r for r in J.approx_numeric_profile(spark, tables_dir).collect()}
    raw = spark.read.parquet(os.path.join(tables_dir, "pos_weekly.parquet")).toPandas()
    for col in ["UNITS", "PRICE", "WEEK"]:
        v = raw[col].dropna().sort_values().to_numpy()
        n = len(v)
        for p, got in [(0.25, approx[col].q25), (0.5, approx[col].median), (0.75, approx[col].q75)]:
            lo, hi = (v < got).sum(), (v <= got).sum() - 1
            target = p * (n - 1)
            assert got in v and min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, duck, tables_dir):
    got = J.approx_distinct_counts(spark, tables_dir).first()
    want = duck.execute(
        "SELECT count(DISTINCT IRI_KEY), count(DISTINCT COLUPC), count(DISTINCT (IRI_KEY, COLUPC)), "
        "count(DISTINCT (IRI_KEY, WEEK, COLUPC)) FROM pos_weekly"
    ).fetchone()
    for g, w in zip(got, want):
        assert abs(g - w) <= 0.05 * w


def test_profile_dataset_csv_round_trip(spark, tables_dir):
    prof = J.profile_dataset(spark, tables_dir)
    rows = {r.column: r for r in prof.collect()}
    assert rows["COLUPC"].top_values and rows["UNITS"].top_values is None
    assert rows["PRICE"].null > 0 and rows["UNITS"].q25 is not None
    out = os.path.join(tempfile.mkdtemp(prefix="shelfcast-prof-"), "profile")
    P.write_profile_csv(prof, out)
    back = duckdb.sql(f"SELECT * FROM read_csv_auto('{out}/*.csv')").fetchall()
    assert len(back) == len(rows)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 16, 17, 63, 511])
def test_two_level_split_count_equals_linear_count(spark, n):
    import random

    splits = sorted(random.Random(n).choices(range(40), k=n))
    df = spark.createDataFrame([(float(v),) for v in range(-2, 43)], "v double").withColumn(
        "sp", F.array(*[F.lit(float(x)) for x in splits]))
    got = {r.v: r.b for r in df.select("v", P._splits_below(F.col("sp"), F.col("v"), n).alias("b")).collect()}
    assert got == {float(v): sum(1 for x in splits if x < v) for v in range(-2, 43)}

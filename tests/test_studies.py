"""Several origins, the next year, intervals and model pairs, against SQL over the raw tables."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.jobs import studies as J
from shelfcast.plans import studies as ST
from shelfcast.sources.sales import latest_version
from tests.conftest import assert_same_rows

CASES = [
    (J.rolling_origin_backtest, J.ROLLING_ORIGIN_SQL, ["origin", "method"]),
    (J.forecast_next_year, J.NEXT_YEAR_SQL, ["iri_key", "colupc", "week"]),
    (J.forecast_intervals, J.FORECAST_INTERVALS_SQL, ["model", "iri_key", "colupc", "week"]),
    (J.paired_model_comparison, J.PAIRED_MODELS_SQL, ["model_a", "model_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_reference_sql(spark, tables_dir, duck, job, sql, key):
    duck.execute(f"CREATE OR REPLACE VIEW forecast_paths AS SELECT * FROM read_parquet('{tables_dir}/forecast_paths.parquet')")
    assert_same_rows(job(spark, tables_dir), sql, duck, key)


def test_later_rows_never_change_an_earlier_origin(spark):
    rows = [(1, w, "a", float(w % 7), 1.0) for w in range(1140, 1380)]
    schema = "iri_key long, week int, colupc string, units double, price double"
    early = ST.rolling_origin_backtest(spark.createDataFrame(rows[:131], schema), [1219]).collect()
    late = ST.rolling_origin_backtest(spark.createDataFrame(rows[:131] + [(1, 1271, "a", 1e6, 1.0)], schema), [1219]).collect()
    assert sorted(early) == sorted(late) and len(early) == 2


def test_overlapping_origins_share_rows(spark):
    rows = [(1, w, "a", float(w), 1.0) for w in range(0, 100)]
    panel = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double")
    found = {(r.origin, r.method): r for r in ST.rolling_origin_backtest(panel, [60, 70]).collect()}
    assert found[60, "seasonal_naive"].n_scored == 40 and found[70, "seasonal_naive"].n_scored == 30
    assert found[60, "seasonal_naive"].rmse == pytest.approx(52.0)


def test_intervals_of_short_null_and_resubmitted_paths(spark):
    old, new = dt.datetime(2006, 1, 1), dt.datetime(2006, 1, 15)
    paths = [("m", 1, "a", k, [float(k), None if k == 1 else 10.0 * k], new) for k in range(1, 4)]
    paths += [("m", 1, "a", 3, [3.0, 30.0], new), ("m", 1, "a", 4, None, new), ("m", 1, "a", 5, [float("nan")], new), ("m", 1, "a", 9, [99.0], old)]
    paths = spark.createDataFrame(paths, "model string, iri_key long, colupc string, sample int, path array<double>, created_at timestamp")
    sales = spark.createDataFrame([(1, w, "a", u) for w, u in ((1374, 0.0), (1375, 1.2), (1380, 99.0), (1381, 5.0))], "iri_key long, week int, colupc string, units double")
    rows = sorted((r.week, r.step, r.samples, round(r.lower, 6), round(r.upper, 6), r.covered, r.series_coverage) for r in ST.forecast_intervals(paths, sales).collect())
    assert rows == [(1375, 1, 3, 1.2, 2.8, True, 0.5), (1380, 2, 2, 21.0, 29.0, False, 0.5)]


def test_a_number_wins_over_null_and_null_over_nan_among_rows_loaded_together(spark):
    rows = [(1, 5.0, float("nan")), (1, 5.0, None), (1, 5.0, 2.0), (2, 5.0, float("nan")), (2, 5.0, None), (3, float("nan"), 1.0), (3, 4.0, 9.0)]
    found = latest_version(spark.createDataFrame(rows, "k int, units double, price double"), ["k"], ["units", "price"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, 5.0, 2.0), (2, 5.0, None), (3, 4.0, 9.0)]

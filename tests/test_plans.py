"""Physical-plan properties of the relational jobs."""

from __future__ import annotations

import pytest

from shelfcast.jobs import ingest as JI
from shelfcast.jobs import markets as JM
from shelfcast.jobs import pooled as JP
from shelfcast.jobs import scoring as JS
from shelfcast.jobs import series as JSE

RELATIONAL = [JI.ingest_pos_weekly, JI.prepare_sales_frame, JM.market_shares, JSE.supervised_rows,
              JSE.seasonal_naive, JS.score_submitted_forecasts, JS.forecast_vs_actual]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_in_relational_jobs(spark, small_tables_dir, job):
    plan = _plan(job(spark, small_tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_tables_dir, capsys):
    JI.price_scenario(spark, small_tables_dir).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(week,1375)" in line for line in pushed)


def test_series_windows_share_one_exchange(spark, small_tables_dir):
    physical = _plan(JSE.supervised_rows(spark, small_tables_dir))
    exchanges = [line.split("hashpartitioning(")[1] for line in physical.splitlines() if "Exchange" in line]
    by_week = ["week" in e.split("),")[0] for e in exchanges]
    assert by_week.count(True) == 1, "the choice of each key's current version"
    assert by_week.count(False) == 1, "all windows of a series"


def test_no_table_stays_cached(spark, small_tables_dir):
    spark.catalog.clearCache()
    for job in (JI.prepare_sales_frame, JM.market_shares, JSE.seasonal_naive, JS.leaderboard):
        job(spark, small_tables_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_no_unpartitioned_window_over_rows(spark, small_tables_dir):
    for job in (JM.market_shares, JSE.supervised_rows, JSE.context_window):
        plan = _plan(job(spark, small_tables_dir))
        assert "Exchange SinglePartition" not in plan or "Window" not in plan.split("Exchange SinglePartition")[0].splitlines()[-1]


def test_indicators_are_listed_without_a_function_per_array_element(spark, small_tables_dir):
    assert "lambda" not in _plan(JP.attribute_dummies(spark, small_tables_dir)).lower()


def test_rolling_features_go_through_a_series_once(spark, small_tables_dir):
    plan = _plan(JSE.rolling_features(spark, small_tables_dir)).lower()
    assert "rowframe, -12, -12)" in plan and "rowframe, -12, -1)" not in plan

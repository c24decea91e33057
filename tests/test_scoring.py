"""Forecast scoring jobs against reference SQL and hand-sized metric cases."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from shelfcast.functions import metrics as mx
from shelfcast.jobs import scoring as J
from shelfcast.plans import scoring as sc
from tests.conftest import assert_same_rows

CASES = [
    (J.forecast_vs_actual, J.FORECAST_VS_ACTUAL_SQL, ["model", "iri_key", "week", "colupc"]),
    (J.rmse, J.RMSE_SQL, ["model"]),
    (J.mape, J.MAPE_SQL, ["model"]),
    (J.wmape, J.WMAPE_SQL, ["model"]),
    (J.mpe, J.MPE_SQL, ["model"]),
    (J.score_submitted_forecasts, J.SCORE_SUBMITTED_SQL, ["model"]),
    (J.accuracy_by_store, J.ACCURACY_BY_STORE_SQL, ["model", "iri_key"]),
    (J.leaderboard, J.LEADERBOARD_SQL, ["model"]),
    (J.best_per_metric, J.BEST_PER_METRIC_SQL, ["metric"]),
    (J.violations_all_rows, J.VIOLATIONS_ALL_ROWS_SQL, ["model"]),
    (J.violations_sampled, J.VIOLATIONS_SAMPLED_SQL, ["model"]),
    (J.forecast_coverage, J.FORECAST_COVERAGE_SQL, ["model"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, job, sql, key):
    assert_same_rows(job(spark, tables_dir), sql, duck, key)


def test_hand_sized_metrics(spark):
    df = spark.createDataFrame(
        [(10.0, 12.0, 1.0), (20.0, 15.0, 2.0), (40.0, 40.0, 0.5)], "a double, f double, p double"
    )
    r = df.agg(*mx.metric_bundle("a", "f", "p")).first()
    assert r.rmse == pytest.approx(3.109126, abs=1e-6)
    assert r.r2 == pytest.approx(0.937857, abs=1e-6)
    assert r.mape == pytest.approx(0.15)
    assert r.wmape == pytest.approx(0.171429, abs=1e-6)
    assert r.mpe == pytest.approx(0.016667, abs=1e-6)
    assert r.counterfactual_validity is None


def test_zero_actuals_are_left_out_and_counted(spark):
    df = spark.createDataFrame([(0.0, 3.0, 1.0), (10.0, 5.0, 1.0)], "a double, f double, p double")
    r = df.agg(*mx.metric_bundle("a", "f", "p")).first()
    assert r.zero_actuals == 1 and r.mape == pytest.approx(0.5) and r.wmape == pytest.approx(0.5)


def test_r2_edge_cases(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "a double, f double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 4.0)], "a double, f double")
    one = spark.createDataFrame([(5.0, 4.0)], "a double, f double")
    assert exact.agg(mx.r2("a", "f")).first()[0] == 1.0
    assert off.agg(mx.r2("a", "f")).first()[0] == 0.0
    assert one.agg(mx.r2("a", "f")).first()[0] is None


def test_violation_ties_and_strict(spark):
    df = spark.createDataFrame([(10.0, 11.0), (10.0, 10.0), (10.0, 9.0), (10.0, 12.0)], "b double, s double")
    assert df.agg(mx.violation_rate("b", "s")).first()[0] == 0.5
    assert df.agg(mx.violation_rate("b", "s", strict=True)).first()[0] == 0.25


def test_rank_orders_r2_desc_and_mpe_by_absolute_value(spark):
    scored = spark.createDataFrame(
        [("a", 0.5, -0.3), ("b", 0.7, 0.1), ("c", None, -0.05)], "model string, r2 double, mpe double"
    )
    r2 = [r.model for r in sc.rank_models(scored, "r2").orderBy("rank").collect()]
    mpe = [r.model for r in sc.rank_models(scored, "mpe").orderBy("rank").collect()]
    assert r2 == ["b", "a", "c"] and mpe == ["c", "b", "a"]


def test_best_per_metric_lets_zero_win_and_skips_null(spark):
    scored = spark.createDataFrame(
        [("a", 0.2, 0.0), ("b", 0.1, None)], "model string, wmape double, counterfactual_validity double"
    )
    got = {r.metric: r.best_model for r in sc.best_per_metric(scored, ("wmape", "counterfactual_validity")).collect()}
    assert got == {"wmape": "b", "counterfactual_validity": "a"}


def test_sample_does_not_depend_on_partitioning(spark, tables_dir):
    a = J.violations_sampled(spark, tables_dir)
    from shelfcast.sources import tables

    f = tables.forecasts(spark, tables_dir).repartition(7)
    b = sc.violations_sampled(f)
    assert sorted(a.collect()) == sorted(b.collect())


def test_run_record_is_valid_json(spark, tables_dir):
    rec = J.save_run_record(spark, tables_dir)
    out = tempfile.mkdtemp(prefix="shelfcast-rec-")
    path = os.path.join(out, "record")
    sc.write_run_record(rec, path)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(path, files[0])).read().splitlines()[0])
    assert doc["cutoff"] == 1375 and doc["n_models"] == len(doc["metrics"])
    assert doc["best_model"] == doc["metrics"][0]["model"]
    assert [m["rank"] for m in doc["metrics"]] == list(range(1, doc["n_models"] + 1))
    assert "counterfactual_validity" in doc["metrics"][0]

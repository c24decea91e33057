"""Series panel, window features, contexts and forecasters."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.jobs import series as J
from shelfcast.models import forecasters as fc
from shelfcast.operators import series as S
from shelfcast.plans import forecasting as fp
from tests.conftest import assert_same_rows

K3 = ["iri_key", "week", "colupc"]
CASES = [
    (J.series_panel, J.SERIES_PANEL_SQL, K3),
    (J.series_keys, J.SERIES_KEYS_SQL, ["iri_key", "colupc"]),
    (J.series_position, J.SERIES_POSITION_SQL, K3),
    (J.lag_features, J.LAG_FEATURES_SQL, K3),
    (J.rolling_features, J.ROLLING_FEATURES_SQL, K3),
    (J.price_features, J.PRICE_FEATURES_SQL, K3),
    (J.seasonal_features, J.SEASONAL_FEATURES_SQL, K3),
    (J.eligible_series, J.ELIGIBLE_SERIES_SQL, ["iri_key", "colupc"]),
    (J.supervised_rows, J.SUPERVISED_ROWS_SQL, K3),
    (J.context_window, J.CONTEXT_WINDOW_SQL, ["iri_key", "colupc"]),
    (J.seasonal_naive, J.SEASONAL_NAIVE_SQL, K3),
    (J.context_mean_forecast, J.CONTEXT_MEAN_FORECAST_SQL, K3),
    (J.market_sample, J.MARKET_SAMPLE_SQL, ["iri_key", "week"]),
    (J.backtest_seasonal_naive, J.BACKTEST_SEASONAL_NAIVE_SQL, ["model"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, job, sql, key):
    assert_same_rows(job(spark, tables_dir), sql, duck, key)


def _one_series(spark, weeks, units, prices, split=None):
    rows = [(1, w, "a", float(u), float(p), split or "train") for w, u, p in zip(weeks, units, prices)]
    return spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")


def test_hand_sized_features_with_gaps_and_zero_price(spark):
    p = _one_series(spark, [1, 2, 4, 5, 9, 10], [10, 20, 30, 40, 50, 60], [2, 1, 0, 2, 3, 3])
    got = {r.week: r for r in S.series_features(p).collect()}
    assert [got[w].i for w in (1, 2, 4, 5, 9, 10)] == [0, 1, 2, 3, 4, 5]
    assert got[4].lag_2 == 10 and got[9].lag_4 == 10 and got[10].lag_4 == 20
    assert got[5].roll_mean_4 == 20 and got[5].roll_std_4 == pytest.approx(8.164966, abs=1e-6)
    assert got[10].roll_std_4 == pytest.approx(11.180340, abs=1e-6)
    assert got[1].roll_mean_4 == 0 and got[1].roll_std_4 == 0
    assert (got[1].prev_price, got[1].price_ratio) == (0, 1)
    assert (got[2].prev_price, got[2].price_ratio) == (2, 0.5)
    assert got[4].price_ratio == 0 and got[5].price_ratio == 1 and got[9].price_ratio == 1.5
    assert got[9].season_sin == pytest.approx(math.sin(2 * math.pi * 4 / 52))


def test_seasonal_naive_hand_case(spark):
    weeks = list(range(1, 61)) + list(range(100, 154))
    rows = [(1, w, "a", float(u), 1.0, "train") for w, u in zip(range(1, 61), range(1, 61))]
    rows += [(1, w, "a", 5.0, 1.0, "test") for w in range(100, 154)]
    p = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")
    got = [r.predicted_units for r in S.seasonal_naive(p).orderBy("week").collect()]
    assert len(weeks) == 114
    assert got == [float(x) for x in range(9, 61)] + [60.0, 60.0]


def test_history_gates(spark):
    rows = []
    for key, n in [("s9", 9), ("s10", 10), ("s51", 51), ("s52", 52), ("s53", 53)]:
        rows += [(1, w, key, 1.0 + w % 3, 1.0 + 0.01 * w, "train") for w in range(n)]
        rows += [(1, 1000 + w, key, 2.0, 1.0, "test") for w in range(3)]
    p = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")
    ctx = {r.colupc for r in fc.batch_forecast(p, fc.ContextMean).collect()}
    samp = {r.colupc for r in fc.sample_median_forecast(p).collect()}
    naive = {r.colupc for r in S.seasonal_naive(p).collect()}
    reg = {r.colupc for r in fc.series_regression(p).collect()}
    assert ctx == samp == {"s10", "s51", "s52", "s53"}
    assert naive == {"s52", "s53"} and reg == {"s53"}


def test_series_regression_matches_numpy_ridge(spark):
    rng = np.random.default_rng(3)
    n = 80
    units = rng.uniform(5, 20, n)
    prices = rng.uniform(1, 3, n)
    rows = [(1, w, "a", float(units[w]), float(prices[w]), "train" if w < 70 else "test") for w in range(n)]
    p = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")
    feats = S.series_features(p).orderBy("week").toPandas()
    train = feats[(feats.split == "train") & (feats.i >= 52)]
    test = feats[feats.split == "test"]
    m = fc.Ridge().fit(train[S.FEATURES].to_numpy(float), train.units.to_numpy(float))
    want = np.maximum(m.predict(test[S.FEATURES].to_numpy(float)), 0)
    got = fc.series_regression(p).orderBy("week").toPandas().predicted_units.to_numpy()
    np.testing.assert_allclose(got, want, rtol=1e-9)


def test_failing_model_is_reported_not_raised(spark):
    class Broken:
        name = "broken"

        def predict(self, contexts, lengths, horizon):
            raise RuntimeError("no weights")

    rows = [(1, w, "a", 1.0, 1.0, "train" if w < 20 else "test") for w in range(25)]
    p = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")
    status = [r.status for r in fc.forecast_paths(p, Broken).collect()]
    assert status == ["failed: RuntimeError"]
    assert fc.batch_forecast(p, Broken).count() == 0


def test_compare_forecasters_ranks_all(spark, small_tables_dir):
    from shelfcast.sources import tables

    board = fp.compare_forecasters(tables.sales(spark, small_tables_dir)).collect()
    names = [r.model for r in sorted(board, key=lambda r: r.rank)]
    assert set(names) == {"seasonal_naive", "context_mean", "context_bootstrap", "series_ridge"}
    reg = [r for r in board if r.model == "series_ridge"][0]
    assert reg.protocol == "one_step" and reg.counterfactual_validity is not None

"""Jobs without reference SQL against brute-force NumPy/pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import scoring as JS
from shelfcast.jobs import series as J
from shelfcast.models import forecasters as fc
from shelfcast.operators import series as S
from shelfcast.plans import forecasting as fp
from shelfcast.plans.scoring import sample_per_market


def _panel_pdf(spark, tables_dir):
    return J.panel(spark, tables_dir).toPandas()


def _contexts(pdf: pd.DataFrame, n=104, min_train=10):
    out = {}
    for (s, p), g in pdf.groupby(["iri_key", "colupc"]):
        tr = g[g.split == "train"].sort_values("week")
        te = g[g.split == "test"].sort_values("week")
        if len(te) >= 1 and len(tr) >= min_train:
            out[(s, p)] = (tr.units.to_numpy()[-n:], te.week.to_numpy())
    return out


def test_batch_forecast_matches_brute_force_smoothing(spark, tables_dir):
    pdf = _panel_pdf(spark, tables_dir)
    want = {}
    for key, (ctx, weeks) in _contexts(pdf).items():
        level = ctx[0]
        for v in ctx:
            level = 0.3 * v + 0.7 * level
        for w in weeks[:52]:
            want[(*key, w)] = max(level, 0.0)
    got = {(r.iri_key, r.colupc, r.week): r.predicted_units for r in J.batch_forecast(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_sample_median_is_partitioning_independent_and_matches_numpy(spark, tables_dir):
    p = J.panel(spark, tables_dir)
    a = fc.sample_median_forecast(p).orderBy("iri_key", "colupc", "week").toPandas()
    b = fc.sample_median_forecast(p.repartition(5)).orderBy("iri_key", "colupc", "week").toPandas()
    pd.testing.assert_frame_equal(a, b)
    seeds = {(r.iri_key, r.colupc): r.seed for r in p.select("iri_key", "colupc").distinct().select(
        "iri_key", "colupc", F.xxhash64(F.lit(42), "iri_key", "colupc").alias("seed")).collect()}
    pdf = p.toPandas()
    key, (ctx, weeks) = next(iter(_contexts(pdf).items()))
    paths = fc.ContextBootstrap().sample([ctx], np.array([np.uint64(seeds[key] & 0xFFFFFFFFFFFFFFFF)]), 52, 20)[0]
    med = np.maximum(np.median(paths, axis=0), 0)
    got = a[(a.iri_key == key[0]) & (a.colupc == key[1])].predicted_units.to_numpy()
    np.testing.assert_allclose(got, med[: len(got)])


def test_custom_metric_equals_pandas_median(spark, tables_dir):
    got = {r.model: r.median_abs_error for r in JS.custom_metric(spark, tables_dir).collect()}
    j = JS.forecast_vs_actual(spark, tables_dir).toPandas().dropna(subset=["predicted_units"])
    want = j.assign(e=(j.actual - j.predicted_units).abs()).groupby("model").e.median()
    for m, v in want.items():
        assert got[m] == pytest.approx(v)


def test_violations_series_brute_force_on_built_rows(spark):
    """Two series, made up for the test: one with price-sensitive demand."""
    rng = np.random.default_rng(5)
    rows = []
    for key, slope in (("a", -30.0), ("b", 0.0)):
        for w in range(120):
            price = float(rng.uniform(1, 2))
            units = 100 + slope * price + float(rng.normal(0, 1))
            rows.append((1, w, key, units, price, "train" if w < 100 else "test"))
    p = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")
    raw = fc.series_regression_raw(p).toPandas()
    assert (raw.status == "ok").all()
    v = fp.violations_series(p).first()
    test_keys = p.filter("split = 'test'").select("iri_key", "week", "colupc")
    drawn = {(r.iri_key, r.week, r.colupc) for r in sample_per_market(test_keys).collect()}
    sub = raw[[(1, w, c) in drawn for w, c in zip(raw.week, raw.colupc)]]
    assert v.markets == len(sub)
    assert v.violation_rate == pytest.approx((sub.raw_prediction_cf <= sub.raw_prediction).mean())


def test_odd_rows_in_series_features(spark):
    """Edge rows: a zero price, a zero-unit week and a one-row series."""
    rows = [(1, 1, "a", 0.0, 0.0, "train"), (1, 2, "a", 5.0, 2.0, "train"), (2, 1, "b", 3.0, 1.0, "test")]
    p = spark.createDataFrame(rows, "iri_key long, week int, colupc string, units double, price double, split string")
    got = {(r.colupc, r.week): r for r in S.series_features(p).collect()}
    assert got[("a", 2)].price_ratio == 1.0 and got[("a", 2)].prev_price == 0.0
    assert got[("b", 1)].roll_std_4 == 0.0 and got[("b", 1)].lag_1 == 0.0

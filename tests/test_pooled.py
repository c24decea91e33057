"""Encoding and pooled demand models against dense NumPy least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import pooled as J
from shelfcast.models import lstsq
from shelfcast.operators import encode as E
from shelfcast.plans import pooled as PL
from tests.conftest import assert_same_rows

KEYS = ["iri_key", "week", "colupc"]


@pytest.fixture(scope="module")
def frame(spark, tables_dir):
    return J.frame(spark, tables_dir).cache()


def test_store_levels_sort_as_numbers(spark):
    df = spark.createDataFrame([(8, "a"), (9, "a"), (10, "a"), (11, "a")], "iri_key long, colupc string")
    vocab = E.build_vocabulary(df, E.DesignSpec([], [E.Categorical("iri_key", "STORE")]))
    assert vocab.features == ["STORE_9", "STORE_10", "STORE_11"]


def test_dummies_follow_indicator_rule(spark, frame):
    pdf = frame.select(*KEYS, "typeofcut", "d").toPandas()
    lf = J._dummies(frame, [E.Categorical("typeofcut", "CUT"), E.Categorical("d", "D")]).toPandas()
    cut_levels = sorted(pdf.typeofcut.dropna().unique())
    d_levels = sorted(pdf.d.dropna().astype(int).unique())
    want = sum((pdf.typeofcut == lv).sum() for lv in cut_levels[1:]) + sum((pdf.d == lv).sum() for lv in d_levels[1:])
    assert len(lf) == want
    assert set(lf.feature) <= {f"CUT_{v}" for v in cut_levels[1:]} | {f"D_{v}" for v in d_levels[1:]}
    assert (lf.value == 1.0).all()


@pytest.mark.parametrize("job,sql", [
    (J.attribute_dummies, J.ATTRIBUTE_DUMMIES_SQL),
    (J.promo_dummies, J.PROMO_DUMMIES_SQL),
    (J.fixed_effect_dummies, J.FIXED_EFFECT_DUMMIES_SQL),
    (J.aligned_dummies, J.ALIGNED_DUMMIES_SQL),
])
def test_indicator_jobs_equal_reference_sql(spark, tables_dir, duck, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duck)


def test_indicators_take_any_number_of_products(spark):
    # made up for the test: 100,000 products, half of them sold in training only
    df = spark.range(100_000).selectExpr("id % 7 AS iri_key", "IF(id % 2 = 0, 1300, 1400) AS week",
                                         "lpad(id, 6, '0') AS colupc")
    assert J._dummies(df, [E.PRODUCT_DUMMY]).select("feature").distinct().count() == 100_000
    assert J._dummies(df, [E.Categorical("colupc", "prod")]).filter("feature = 'prod_000000'").isEmpty()
    aligned = J.aligned_indicators(df, df.filter("week < 1375"))
    assert aligned.count() == 49_999 and aligned.filter("week >= 1375").isEmpty()


def _dense(design: pd.DataFrame, features: list[str]):
    keys = design[KEYS].drop_duplicates().reset_index(drop=True)
    keys["_r"] = np.arange(len(keys))
    d = design.merge(keys, on=KEYS)
    X = np.zeros((len(keys), len(features)))
    col = {f: i for i, f in enumerate(features)}
    X[d["_r"].to_numpy(), d["feature"].map(col).to_numpy()] = d["value"].to_numpy()
    lab = d.drop_duplicates("_r").sort_values("_r")
    return keys, X, lab["label"].to_numpy(), lab["split"].to_numpy()


def _min_norm(X, y):
    xm, ym = X.mean(axis=0), y.mean()
    b, *_ = np.linalg.lstsq(X - xm, y - ym, rcond=None)
    return b, ym - xm @ b


@pytest.mark.parametrize("design_job,model", [
    (J.design_attributes, PL.ols_attributes),
    (J.design_product_effects, PL.ols_product_effects),
])
def test_ols_matches_dense_min_norm(spark, tables_dir, frame, design_job, model):
    design = design_job(spark, tables_dir).toPandas()
    m = model().fit(frame)
    keys, X, y, split = _dense(design, m.vocab.features)
    train = split == "train"
    b, a = _min_norm(X[train], y[train])
    want = pd.DataFrame({**{k: keys[k] for k in KEYS}, "want": X @ b + a})[~train]
    got = m.predict(frame.filter(F.col("week") >= 1375)).select(*KEYS, "prediction").toPandas()
    j = got.merge(want, on=KEYS)
    assert len(j) == (~train).sum()
    np.testing.assert_allclose(j.prediction, j.want, atol=1e-6)


def test_ridge_matches_dense_closed_form(spark, frame):
    m = PL.RidgeProductEffects().fit(frame)
    enc = E.encode(m.prepare(frame), m.vocab).filter(F.col("week") < 1375).select("x", "logunits").toPandas()
    X = np.zeros((len(enc), m.vocab.size))
    for r, x in enumerate(enc.x):
        for e in x:
            X[r, e["idx"]] = e["value"]
    y = enc.logunits.to_numpy()
    xm, ym = X.mean(axis=0), y.mean()
    b = np.linalg.solve((X - xm).T @ (X - xm) + np.eye(X.shape[1]), (X - xm).T @ (y - ym))
    np.testing.assert_allclose(m.fit_.coef, b, atol=1e-8)


def test_unseen_indicator_gets_zero(spark):
    rows = [(1, 1, "a", 1.0, 2.0, "train"), (2, 1, "b", 2.0, 3.0, "train"), (3, 1, "c", 1.5, 2.6, "train"),
            (4, 2, "z", 1.0, 9.0, "test")]
    df = spark.createDataFrame(rows, "iri_key long, week int, colupc string, logprice double, logunits double, split string")
    spec = E.DesignSpec(["logprice"], [E.PRODUCT_DUMMY])
    vocab = E.build_vocabulary(df, spec)
    fit = lstsq.fit(E.encode(df.filter("split = 'train'"), vocab), vocab.features, y="logunits")
    assert fit.coefficient("z") == 0.0


def test_logit_and_backtests_run(spark, tables_dir):
    b = J.backtest_standard(spark, tables_dir).first()
    assert b.model == "ols_product_effects" and b.n_scored > 0 and b.counterfactual_validity in (0.0, 1.0)
    c = J.backtest_choice(spark, tables_dir).first()
    assert c.n_scored > 0 and c.counterfactual_validity in (0.0, 1.0)


def test_trees_beat_the_mean_on_planted_data(spark):
    rng = np.random.default_rng(0)
    rows = []
    for s in range(3):
        for p in range(10):
            for w in range(1300, 1420):
                lp = float(rng.uniform(0, 1))
                rows.append((s, w, f"p{p}", lp, 3 - 2 * lp + 0.1 * p + float(rng.normal(0, 0.1)), 1.0, "NONE", 0, 0,
                             w - 1299, "B", "BAG", "X", "REGULAR", "M", "S", "FLAT"))
    df = spark.createDataFrame(rows, "iri_key long, week int, colupc string, logprice double, logunits double, "
                               "vol_eq double, f string, d int, pr int, numweek int, brand string, package string, "
                               "flavorscent string, fatcontent string, cookingmethod string, "
                               "saltsodiumcontent string, typeofcut string").withColumn("price", F.exp("logprice"))
    from pyspark.ml.regression import GBTRegressor

    m = PL.TreeDemandModel("gbt", GBTRegressor(maxIter=20, maxDepth=4, seed=1))
    pred = PL.holdout_predictions(m, df).toPandas()
    mse = ((pred.label - pred.prediction) ** 2).mean()
    base = ((pred.label - pred.label.mean()) ** 2).mean()
    assert mse < 0.5 * base


def test_standard_dataset_and_design_round_trip(spark, frame):
    import tempfile

    out = tempfile.mkdtemp(prefix="shelfcast-std-")
    PL.write_standard_dataset(frame, out)
    ds = spark.read.parquet(f"{out}/dataset")
    design = spark.read.parquet(f"{out}/design")
    assert ds.count() == frame.count()
    assert design.select(*KEYS).distinct().count() == frame.count()


def test_standard_dataset_is_not_sorted_by_split(spark, frame, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    by = []
    partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda w, *cols: by.append(cols) or partition_by(w, *cols))
    written = PL.write_standard_dataset(frame, str(tmp_path))
    assert not by, "such a write sorts its rows by the columns that it finds the partitions with"
    rows = PL.standard_dataset(frame)
    assert written.exceptAll(rows).isEmpty() and rows.exceptAll(written).isEmpty()
    want = J._design(frame, E.DESIGN_PRODUCT_EFFECTS, "logunits").select(*KEYS, "feature", "value", "split")
    design = spark.read.parquet(f"{tmp_path}/design").select(*want.columns)
    assert design.exceptAll(want).isEmpty() and want.exceptAll(design).isEmpty()


def test_absorbed_slopes_equal_dummy_coded_least_squares(spark, small_tables_dir):
    from shelfcast.jobs import pooled as JP

    got = {r.feature: r for r in JP.absorbed_price_elasticity(spark, small_tables_dir).collect()}
    m = PL.ols_product_effects().fit(JP.frame(spark, small_tables_dir))
    assert all(r.converged for r in got.values())
    for name, r in got.items():
        assert r.coefficient == pytest.approx(m.coefficient(name), abs=1e-7)


def test_vocabulary_level_cap_counts_levels_of_all_columns(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, None)], "brand string, d int")
    spec = E.DesignSpec([], [E.Categorical("brand", "BRAND"), E.Categorical("d", "D")])
    vocab = E.build_vocabulary(df, spec, max_levels=4)
    assert vocab.levels == {"brand": ["a", "b"], "d": [1, 2]}
    with pytest.raises(ValueError, match="max_levels"):
        E.build_vocabulary(df, spec, max_levels=3)


def test_moments_equal_dense_products_with_repeated_and_empty_entries(spark):
    # rows list (feature index, value) entries; the second lists feature 1 twice,
    # the last has none
    rows = [
        ([(0, 1.5), (2, 1.0)], 2.0),
        ([(1, 1.0), (1, 2.0), (0, -0.5)], -1.0),
        ([(2, 3.0), (0, 0.25)], 0.5),
        ([], 4.0),
    ]
    p = 3
    dense = np.zeros((len(rows), p))
    for r, (entries, _) in enumerate(rows):
        for i, v in entries:
            dense[r, i] += v
    y = np.array([t for _, t in rows])
    df = spark.createDataFrame(rows, "x array<struct<idx:int,value:double>>, label double")
    m = lstsq.moments(df, p)
    assert m.n == len(rows) and m.sum_y == pytest.approx(y.sum()) and m.sum_yy == pytest.approx((y * y).sum())
    assert np.allclose(m.xtx, dense.T @ dense) and np.allclose(m.xty, dense.T @ y)
    assert np.allclose(m.sum_x, dense.sum(axis=0))


def test_tree_memory_follows_heap_per_task(spark):
    assert PL._megabytes("16g") == 16384 and PL._megabytes("512m") == 512 and PL._megabytes("2048k") == 2
    budget = PL.tree_memory_mb(spark)
    assert 16 <= budget <= PL.TREE_MEMORY_MB

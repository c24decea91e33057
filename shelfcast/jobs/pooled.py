"""Encoding, pooled demand-model and pooled backtest jobs."""

from __future__ import annotations

import warnings

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.ingest import PREPARED_FRAME_SQL
from shelfcast.operators import encode as E
from shelfcast.operators import prepare as prep
from shelfcast.plans import compare_pooled as CP
from shelfcast.plans import mixed_demand as MD
from shelfcast.plans import pooled as PL
from shelfcast.plans import scoring as sc
from shelfcast.session import new_scratch_path
from shelfcast.sources import tables

KEYS = ["iri_key", "week", "colupc"]


def frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.prepared_frame(spark, tables_dir)


def _dummies(f: DataFrame, cats) -> DataFrame:
    return E.indicators(f, cats)


def attribute_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dummies(frame(spark, tables_dir), E.ATTRIBUTE_DUMMIES)


def promo_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dummies(frame(spark, tables_dir), E.PROMO_DUMMIES)


def fixed_effect_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dummies(frame(spark, tables_dir), E.STORE_WEEK_DUMMIES + [E.PRODUCT_DUMMY])


def _design(f: DataFrame, spec: E.DesignSpec, label: str, levels_of: DataFrame | None = None) -> DataFrame:
    rows = prep.temporal_split(f).withColumn("label", F.col(label))
    design = E.indicators(rows, spec.categoricals, [*KEYS, "label", "split"], spec.continuous, levels_of)
    return design.select(*KEYS, "feature", "value", "label", "split")


def design_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _design(frame(spark, tables_dir), E.DESIGN_ATTRIBUTES, "logunits")


def design_product_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _design(frame(spark, tables_dir), E.DESIGN_PRODUCT_EFFECTS, "logunits")


def design_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = frame(spark, tables_dir)
    c = PL.choice_frame(f)
    return _design(c, E.DESIGN_ATTRIBUTES, "sharedp", levels_of=f)


def aligned_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product indicators of every row, for the products sold in training."""
    f = frame(spark, tables_dir)
    return aligned_indicators(f, f.filter(F.col("week") < prep.CUTOFF))


def aligned_indicators(f: DataFrame, train: DataFrame) -> DataFrame:
    known = f.join(train.select("colupc").distinct(), "colupc", "left_semi")
    return E.indicators(known, [E.Categorical("colupc", "prod")], levels_of=train)


def standard_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling dataset, written together with its design matrix."""
    return PL.write_standard_dataset(frame(spark, tables_dir), new_scratch_path(spark, "standard-dataset"))


def role_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column roles of the prepared frame; listed columns absent from it are left out."""
    roles = {
        "identifier": ["iri_key", "week", "colupc", "numweek"],
        "target": ["logunits"],
        "continuous": ["logprice", "vol_eq"],
        "categorical": ["f", "d", "pr", "brand", "package", "flavorscent", "fatcontent", "cookingmethod",
                        "saltsodiumcontent", "typeofcut"],
    }
    present = set(frame(spark, tables_dir).columns)
    rows = [(r, c) for r, cols in roles.items() for c in cols if c in present]
    return spark.createDataFrame(rows, "role string, column_name string")


def _holdout(spark, tables_dir, model) -> DataFrame:
    return PL.holdout_predictions(model, frame(spark, tables_dir))


def ols_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir, PL.ols_attributes())


def ols_product_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir, PL.ols_product_effects())


def ridge_product_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir, PL.RidgeProductEffects())


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir, PL.boosted_trees())


def boosted_trees_high_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir, PL.boosted_trees_high_rate())


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir, PL.random_forest())


def scoring_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue weights of the product-effects model's holdout predictions."""
    f = frame(spark, tables_dir)
    pred = PL.holdout_predictions(PL.ols_product_effects(), f)
    prices = f.filter(F.col("week") >= prep.CUTOFF).select(*KEYS, "price")
    return PL.scoring_frame(pred.join(prices, on=KEYS)).select(*KEYS, "actual", "forecast", "weight")


def logit_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = PL.choice_frame(frame(spark, tables_dir))
    return PL.logit_predictions(PL.LogitDemandModel(), c).select(*KEYS, "u", "eq_units", "predicted_eq_units")


def backtest_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.backtest(PL.ols_product_effects(), frame(spark, tables_dir))


def backtest_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.backtest_choice(PL.choice_frame(frame(spark, tables_dir)))


def violations_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = PL.choice_frame(frame(spark, tables_dir))
    model = PL.LogitDemandModel()
    pred = PL.logit_predictions(model, c)
    return PL.choice_violations(model, pred)


def backtest_custom_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest of a user-supplied MLlib estimator (elastic-net regression here)."""
    est = LinearRegression(regParam=0.01, elasticNetParam=0.5, maxIter=50)
    return PL.backtest(PL.custom_estimator("elastic_net", est), frame(spark, tables_dir))


class _CustomFeatureModel(PL.LinearDemandModel):
    """The attribute model with two user-derived features added to the design."""

    def __init__(self):
        spec = E.DesignSpec(["logprice", "vol_eq", "logprice_sq", "any_promo"], E.DESIGN_ATTRIBUTES.categoricals)
        super().__init__("ols_attributes_custom_features", spec)

    def prepare(self, frame: DataFrame) -> DataFrame:
        promo = (F.coalesce(F.col("d"), F.lit(0)) > 0) | (F.coalesce(F.col("pr"), F.lit(0)) > 0)
        return frame.withColumns({"logprice_sq": F.col("logprice") * F.col("logprice"),
                                  "any_promo": promo.cast("double")})


def custom_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest of the attribute model extended with user-derived features."""
    return PL.backtest(_CustomFeatureModel(), frame(spark, tables_dir))


# --- mixed-effects jobs ----------------------------------------------------------------------

def _mixed(spark, tables_dir, make):
    f = frame(spark, tables_dir)
    return make().fit(f), f


def mixed_random_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.holdout_predictions(MD.random_slopes(), frame(spark, tables_dir))


def mixed_random_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.holdout_predictions(MD.random_intercept(), frame(spark, tables_dir))


def mixed_general(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.holdout_predictions(MD.general(), frame(spark, tables_dir))


def mixed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _mixed(spark, tables_dir, MD.random_slopes)
    return MD.mixed_summary(model)


def product_elasticities(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _mixed(spark, tables_dir, MD.random_slopes)
    return MD.product_elasticities(model)


def elasticity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and range of the products' elasticities; fails, saying so, if the fit did not converge."""
    model, _ = _mixed(spark, tables_dir, MD.random_slopes)
    return MD.elasticity_summary(MD.product_elasticities(model))


def backtest_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MD.backtest_mixed(frame(spark, tables_dir))


def violations_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, f = _mixed(spark, tables_dir, MD.random_slopes)
    v = PL.price_cut_violations(model, f)
    return v.select(F.lit(model.name).alias("model"), "markets", "violation_rate")


def compare_pooled_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = CP.compare_pooled_models(tables.sales(spark, tables_dir), tables.products(spark, tables_dir))
    return sc.saved_board(board)


def absorbed_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and promotion slopes of the product-effects model on training rows,
    with store, week and product effects absorbed (no indicator columns)."""
    from shelfcast.models import absorb

    f = frame(spark, tables_dir).filter(F.col("week") < prep.CUTOFF)
    vocab = E.build_vocabulary(f, E.DesignSpec([], list(E.PROMO_DUMMIES)))
    promo = {}
    for cat in E.PROMO_DUMMIES:
        for level in vocab.kept.get(cat.column, []):
            promo[cat.name(level)] = (F.col(cat.column) == F.lit(level)).cast("double")
    rows = f.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in promo.items()})
    fit = absorb.absorb_fit(rows, "logunits", ["logprice", *promo], ["iri_key", "numweek", "colupc"])
    return absorb.fit_frame(fit, spark)


def absorbed_product_effects_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout sales by the product-effects model for any number of stores and products.

    Writes the store, week and product effects, the forecasts, and whether the
    fit converged; warns if it did not.
    """
    forecast, fit = PL.product_effects_forecast(frame(spark, tables_dir))
    out = new_scratch_path(spark, "product-effects")
    fit.coefficients.write.parquet(f"{out}/effects")
    report = spark.createDataFrame([(fit.converged, fit.steps, fit.n, fit.intercept)], "converged boolean, steps int, n_rows long, intercept double")
    report.write.json(f"{out}/fit")
    if not fit.converged:
        warnings.warn(f"product effects not converged after {fit.steps} steps", stacklevel=2)
    forecast.write.parquet(f"{out}/forecast")
    return spark.read.schema(forecast.schema).parquet(f"{out}/forecast")


def price_cut_substitution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: how much of a 10% price cut's extra sales is taken from rivals, and how much is new."""
    model = PL.LogitDemandModel()
    pred = PL.logit_predictions(model, PL.choice_frame(frame(spark, tables_dir)))
    return PL.price_cut_substitution(pred, model.coefficient("logprice"))


# Reference SQL (DuckDB) for the indicator jobs: every level but a column's first; products keep all.
_F = f"({PREPARED_FRAME_SQL})"


def _indicators_sql(prefixes: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT iri_key, week, colupc, '{prefix}_' || {c} AS feature, 1.0::DOUBLE AS value "
        f"FROM {_F} f WHERE {c} > (SELECT min({c}) FROM {_F} g)"
        for c, prefix in prefixes.items()
    )


ATTRIBUTE_DUMMIES_SQL = _indicators_sql({
    "brand": "BRAND", "package": "PKG", "flavorscent": "FLV", "fatcontent": "FAT", "cookingmethod": "CM",
    "saltsodiumcontent": "SALT", "typeofcut": "CUT",
})
PROMO_DUMMIES_SQL = _indicators_sql({"f": "F", "d": "D", "pr": "PR"})
FIXED_EFFECT_DUMMIES_SQL = f"""
{_indicators_sql({"iri_key": "STORE", "numweek": "WK"})}
UNION ALL SELECT iri_key, week, colupc, colupc AS feature, 1.0::DOUBLE AS value FROM {_F} f
"""
ALIGNED_DUMMIES_SQL = f"""
WITH known AS (SELECT DISTINCT colupc FROM {_F} t WHERE week < 1375)
SELECT iri_key, week, colupc, 'prod_' || colupc AS feature, 1.0::DOUBLE AS value FROM {_F} f
WHERE colupc IN (FROM known) AND colupc > (SELECT min(colupc) FROM known)
"""

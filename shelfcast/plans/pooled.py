"""Pooled price-response models and their holdout backtests.

All models read the prepared sales frame (one row per store-product-week of
the training stores, see ``operators.prepare``). Categorical encodings use
levels from all rows, so holdout-only levels (every holdout week, new
products) exist as features but never occur in training: they get
coefficient 0, and holdout rows are predicted at the first week's level.

A model here is an object with ``fit(frame)`` and ``predict(frame)``; the
backtest fits on training rows, predicts the holdout, scores in units with
revenue weights and re-predicts one sampled row per holdout store-week
market after a 10% price cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics as mx
from shelfcast.functions.columns import log_of, safe_div
from shelfcast.models import effects, lstsq, trees
from shelfcast.operators import encode as E
from shelfcast.operators import markets as M
from shelfcast.operators.prepare import CUTOFF, PRICE_MULTIPLIER, promo_numeric, temporal_split
from shelfcast.plans.scoring import SEED, sample_per_market

KEYS = ["iri_key", "week", "colupc"]
SCORE_COLUMNS = ["model", "n_scored", "zero_actuals", "rmse", "r2", "mape", "wmape", "mpe", "counterfactual_validity"]


def is_train(cutoff: int = CUTOFF) -> Column:
    return F.col("week") < cutoff


class LinearDemandModel:
    """Least squares (or ridge) on continuous and categorical columns.

    Up to ``dense_levels`` category levels are solved in one dense system;
    beyond that the same solution comes from passes over tables of effects.
    """

    dense_levels = 4000

    def __init__(self, name: str, spec: E.DesignSpec, label: str = "logunits", ridge: float = 0.0,
                 cutoff: int = CUTOFF, vocabulary_from_train: bool = False):
        self.name, self.spec, self.label, self.ridge = name, spec, label, ridge
        self.cutoff, self.vocabulary_from_train = cutoff, vocabulary_from_train

    def prepare(self, frame: DataFrame) -> DataFrame:
        return frame

    def fit(self, frame: DataFrame) -> LinearDemandModel:
        frame = self.prepare(frame)
        train = frame.filter(is_train(self.cutoff))
        base = train if self.vocabulary_from_train else frame
        try:
            self.vocab = E.build_vocabulary(base, self.spec, self.dense_levels)
        except E.TooManyLevels:
            self.fit_ = effects.fit_effects(train, self.spec, self.label, self.ridge, levels_of=base)
            return self
        self.fit_ = lstsq.fit(E.encode(train, self.vocab), self.vocab.features, y=self.label, ridge=self.ridge)
        return self

    def predict(self, frame: DataFrame, out: str = "prediction") -> DataFrame:
        if isinstance(self.fit_, effects.EffectsFit):
            return self.fit_.predict(self.prepare(frame), out)
        enc = E.encode(self.prepare(frame), self.vocab)
        return self.fit_.predict(enc, out=out).drop("x")

    def coefficient(self, name: str) -> float:
        return self.fit_.coefficient(name)


class RidgeProductEffects(LinearDemandModel):
    """Ridge (alpha 1) on standardized log price, numeric promotions and
    training-vocabulary product indicators."""

    def __init__(self, alpha: float = 1.0, cutoff: int = CUTOFF):
        spec = E.DesignSpec(["logprice_z", "f_num", "d_num", "pr_num"], [E.Categorical("colupc", "prod")])
        super().__init__("ridge_product_effects", spec, ridge=alpha, cutoff=cutoff, vocabulary_from_train=True)

    def fit(self, frame: DataFrame) -> RidgeProductEffects:
        train = frame.filter(is_train(self.cutoff))
        r = train.agg(F.avg("logprice").alias("mu"), F.stddev_samp("logprice").alias("sd")).first()
        self.mu, self.sd = r["mu"], r["sd"]
        return super().fit(frame)

    def prepare(self, frame: DataFrame) -> DataFrame:
        sd = self.sd if self.sd else None
        z = (F.col("logprice") - F.lit(self.mu)) / F.lit(sd) if sd else F.lit(None).cast("double")
        return promo_numeric(frame).withColumn("logprice_z", z)


def ols_attributes(cutoff: int = CUTOFF) -> LinearDemandModel:
    return LinearDemandModel("ols_attributes", E.DESIGN_ATTRIBUTES, cutoff=cutoff)


def ols_product_effects(cutoff: int = CUTOFF) -> LinearDemandModel:
    return LinearDemandModel("ols_product_effects", E.DESIGN_PRODUCT_EFFECTS, cutoff=cutoff)


class TreeDemandModel:
    """An MLlib tree ensemble (or any ``pyspark.ml`` Estimator) on the attribute design."""

    def __init__(self, name: str, estimator: Estimator, spec: E.DesignSpec = E.DESIGN_ATTRIBUTES,
                 label: str = "logunits", cutoff: int = CUTOFF):
        self.name, self.estimator, self.spec, self.label, self.cutoff = name, estimator, spec, label, cutoff

    def _features(self, frame: DataFrame) -> DataFrame:
        return E.assemble_vector(E.encode(frame, self.vocab), self.vocab, "features").drop("x")

    def fit(self, frame: DataFrame) -> TreeDemandModel:
        self.vocab = E.build_vocabulary(frame, self.spec)
        train = self._features(frame.filter(is_train(self.cutoff))).withColumnRenamed(self.label, "_label")
        est = self.estimator.copy()
        est.setFeaturesCol("features").setLabelCol("_label").setPredictionCol("_prediction")
        spark = frame.sparkSession
        if est.hasParam("maxMemoryInMB"):
            est.set(est.getParam("maxMemoryInMB"), min(est.getOrDefault("maxMemoryInMB"), tree_memory_mb(spark)))
        self.model = est.fit(train.select("features", "_label"))
        return self

    def predict(self, frame: DataFrame, out: str = "prediction") -> DataFrame:
        pred = self.model.transform(self._features(frame)).withColumnRenamed("_prediction", out)
        return pred.drop("features", *[c for c in pred.columns if c.startswith("_local_") or c.startswith("_name_")])


# Memory for split statistics per pass: more nodes are split per pass over the
# data (fewer passes), which changes the schedule, not the trees.
TREE_MEMORY_MB = 1024
_SIZE_UNITS = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}


def _megabytes(size: str) -> float:
    """A JVM size setting such as ``16g`` or ``4096m`` in megabytes (bytes if no unit)."""
    size = size.strip().lower().removesuffix("b")
    if size and size[-1] in _SIZE_UNITS:
        return float(size[:-1]) * _SIZE_UNITS[size[-1]]
    return float(size) / (1024 * 1024)


def tree_memory_mb(spark) -> int:
    """Split-statistics budget per task: half the heap of one task slot, at most ``TREE_MEMORY_MB``.

    Each concurrently running task may hold this much, so it follows the
    executor heap per core (the driver heap per local core in local mode).
    """
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap, slots = conf.get("spark.driver.memory", "1g"), spark.sparkContext.defaultParallelism
    else:
        heap, slots = conf.get("spark.executor.memory", "1g"), int(conf.get("spark.executor.cores", "1"))
    return int(min(TREE_MEMORY_MB, max(16, _megabytes(heap) / max(1, slots) / 2)))


class SplitTreesModel:
    """Boosted trees or a forest on the indicators of a design, without a column per indicator (see ``models.trees``).

    ``grow`` takes the encoded training rows, their bins and the label's name.
    """

    max_bins = 64  # so that a 10% price cut can cross a split

    def __init__(self, name: str, grow: Callable[[DataFrame, trees.Bins, str], trees.Ensemble],
                 spec: E.DesignSpec = E.DESIGN_ATTRIBUTES, label: str = "logunits", cutoff: int = CUTOFF):
        self.name, self.grow, self.spec, self.label, self.cutoff = name, grow, spec, label, cutoff

    def fit(self, frame: DataFrame) -> SplitTreesModel:
        vocab = E.build_vocabulary(frame, self.spec)
        train = frame.filter(is_train(self.cutoff))
        bins = trees.find_bins(train, vocab, self.max_bins)
        self.model = self.grow(E.encode(train, vocab), bins, self.label)
        return self

    def predict(self, frame: DataFrame, out: str = "prediction") -> DataFrame:
        return self.model.predict(E.encode(frame, self.model.bins.vocab), out).select(*frame.columns, out)


def boosted_trees() -> SplitTreesModel:
    """100 trees of depth 6 at rate 0.1; 20 rows per leaf."""
    return SplitTreesModel("boosted_trees", partial(trees.boost, trees=100, depth=6, rate=0.1, min_rows=20))


def boosted_trees_high_rate() -> SplitTreesModel:
    """The higher-rate preset: rate 0.3, one row per leaf."""
    return SplitTreesModel("boosted_trees_high_rate", partial(trees.boost, trees=100, depth=6, rate=0.3, min_rows=1))


def random_forest(seed: int = SEED) -> SplitTreesModel:
    """100 trees of depth 10, every feature considered at each split."""
    return SplitTreesModel("random_forest", partial(trees.forest, trees=100, depth=10, min_rows=1, seed=seed))


def custom_estimator(name: str, estimator: Estimator) -> TreeDemandModel:
    """Wrap any ``pyspark.ml`` regressor so it can be backtested like the built-in models."""
    return TreeDemandModel(name, estimator)


def holdout_predictions(model, frame: DataFrame, cutoff: int = CUTOFF, label: str = "logunits") -> DataFrame:
    """Fit on training rows, then ``(keys, label, prediction)`` for every holdout row."""
    model.fit(frame)
    test = frame.filter(~is_train(cutoff))
    return model.predict(test).select(*KEYS, F.col(label).alias("label"), "prediction")


def scoring_frame(df: DataFrame, in_log_space: bool = True, y: str = "label", yhat: str = "prediction",
                  price: str = "price") -> DataFrame:
    """Units and revenue weights from log-space labels and predictions (no bias correction)."""
    a = F.exp(F.col(y)) if in_log_space else F.col(y)
    f = F.exp(F.col(yhat)) if in_log_space else F.col(yhat)
    return df.withColumns({"actual": a, "forecast": f}).withColumn("weight", F.col("actual") * F.col(price))


def price_cut_violations(model, frame: DataFrame, cutoff: int = CUTOFF, seed: int = SEED,
                         multiplier: float = PRICE_MULTIPLIER, strict: bool = False) -> DataFrame:
    """One-row ``(markets, violation_rate)``: on one drawn product per holdout
    market, does a price cut fail to raise the prediction?"""
    test = frame.filter(~is_train(cutoff))
    drawn = sample_per_market(test.select(*KEYS), seed=seed)
    rows = test.join(drawn, on=KEYS, how="left_semi")
    base = model.predict(rows, "base")
    cut = model.predict(rows.withColumn("logprice", F.col("logprice") + log_of(multiplier)), "cut")
    j = base.select(*KEYS, "base").join(cut.select(*KEYS, "cut"), on=KEYS)
    return j.agg(F.count(F.lit(1)).alias("markets"), mx.violation_rate("base", "cut", strict).alias("violation_rate"))


def backtest(model, frame: DataFrame, cutoff: int = CUTOFF, in_log_space: bool = True,
             extra: Mapping[str, Column] | None = None, seed: int = SEED) -> DataFrame:
    """One row of holdout metrics plus the sampled price-cut violation rate."""
    pred = holdout_predictions(model, frame, cutoff)
    prices = frame.filter(~is_train(cutoff)).select(*KEYS, "price")
    scored = scoring_frame(pred.join(prices, on=KEYS), in_log_space)
    metrics = scored.agg(*mx.metric_bundle("actual", "forecast", "price", extra=extra)).drop("counterfactual_validity")
    v = price_cut_violations(model, frame, cutoff, seed).select("violation_rate").scalar()
    out = metrics.withColumn("counterfactual_validity", v)
    return out.select(F.lit(model.name).alias("model"), *SCORE_COLUMNS[1:], *list((extra or {}).keys()))


# --- share-inversion (logit) demand model -------------------------------------------------


def choice_frame(frame: DataFrame, cutoff: int = CUTOFF, multiplier: float = M.MULTIPLIER) -> DataFrame:
    return M.choice_dataset(frame, cutoff, multiplier)


class LogitDemandModel(LinearDemandModel):
    """Least squares of the log share difference on the attribute design.

    Utilities convert to equivalent units within each holdout market with
    the logit formula (``logit_units``).
    """

    def __init__(self, cutoff: int = CUTOFF):
        super().__init__("logit_model", E.DESIGN_ATTRIBUTES, label="sharedp", cutoff=cutoff)


def logit_predictions(model: LogitDemandModel, choice: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Holdout rows with utility ``u``, actual and predicted equivalent units."""
    model.fit(choice)
    test = choice.filter(~is_train(cutoff))
    u = model.predict(test, "u")
    return M.logit_units(u).select(*KEYS, "u", "eq_units", "predicted_eq_units", "price",
                                   "outside_share", "market_potential")


def backtest_choice(choice: DataFrame, cutoff: int = CUTOFF, seed: int = SEED,
                    multiplier: float = PRICE_MULTIPLIER) -> DataFrame:
    """Metrics on equivalent units, and the price-cut check with the outside share fixed."""
    model = LogitDemandModel(cutoff)
    pred = logit_predictions(model, choice, cutoff)
    metrics = pred.agg(*mx.metric_bundle("eq_units", "predicted_eq_units", "price")).drop("counterfactual_validity")
    v = choice_violations(model, pred, seed, multiplier).select("violation_rate").scalar()
    return metrics.withColumn("counterfactual_validity", v).select(F.lit("logit_model").alias("model"), *SCORE_COLUMNS[1:])


def choice_violations(model: LogitDemandModel, pred: DataFrame, seed: int = SEED,
                      multiplier: float = PRICE_MULTIPLIER) -> DataFrame:
    """On one drawn product per market: does the price cut fail to raise its utility?

    With the market's outside share held fixed, units rise exactly when the
    utility does. Comparing utilities also holds where a market sold more than
    its potential, so that the observed outside share is negative.
    """
    drawn = sample_per_market(pred.select(*KEYS), seed=seed)
    rows = pred.join(drawn, on=KEYS, how="left_semi")
    shift = model.coefficient("logprice") * math.log(multiplier)
    cut = rows.withColumn("_cut", F.col("u") + F.lit(shift))
    return cut.agg(
        F.count(F.lit(1)).alias("markets"), mx.violation_rate("u", "_cut").alias("violation_rate")
    ).select(F.lit("logit_model").alias("model"), "markets", "violation_rate")


def standard_dataset(frame: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Keys, log label, log and raw price, units and split for every row."""
    return temporal_split(frame, cutoff).select(
        *KEYS, "split", F.col("logunits").alias("label"), "logprice", "price", "units"
    )


def write_standard_dataset(frame: DataFrame, out_dir: str, spec: E.DesignSpec = E.DESIGN_PRODUCT_EFFECTS,
                           cutoff: int = CUTOFF, mode: str = "overwrite") -> DataFrame:
    """Write the modelling dataset and its design matrix (long form) side by side.

    ``dataset`` holds keys, label, prices, units and split; ``design`` holds
    ``(keys, feature, value)`` for every nonzero entry, both partitioned by
    split so a fit reads only the training files. Each split is written on its
    own: a write that finds the splits itself sorts all design entries by split
    first. Returns the written dataset.
    """
    dataset = standard_dataset(frame, cutoff)
    for split in ("train", "test"):
        rows = temporal_split(frame, cutoff).filter(F.col("split") == split).drop("split")
        standard_dataset(rows, cutoff).drop("split").write.mode(mode).parquet(f"{out_dir}/dataset/split={split}")
        design = E.indicators(rows, spec.categoricals, KEYS, spec.continuous, levels_of=frame)
        design.write.mode(mode).parquet(f"{out_dir}/design/split={split}")
    written = frame.sparkSession.read.schema(dataset.schema).parquet(f"{out_dir}/dataset")
    return written.select(*dataset.columns)


def product_effects_forecast(frame: DataFrame, cutoff: int = CUTOFF) -> tuple[DataFrame, effects.EffectsFit]:
    """Holdout units by the product-effects model, fitted over tables of effects, and the fit.

    ``actual`` and ``forecast`` are ``exp`` of the log units; a level that
    training rows do not have adds nothing.
    """
    fit = effects.fit_effects(frame.filter(is_train(cutoff)), E.DESIGN_PRODUCT_EFFECTS, "logunits", levels_of=frame)
    test = fit.predict(frame.filter(~is_train(cutoff)))
    return test.select(*KEYS, F.exp("logunits").alias("actual"), F.exp("prediction").alias("forecast")), fit


def price_cut_substitution(pred: DataFrame, price_effect: float, multiplier: float = PRICE_MULTIPLIER) -> DataFrame:
    """Per product: where the units that a price cut of its own brings come from.

    ``pred``: one row per market and product with utility ``u`` and
    ``market_potential``. Every row's price is cut alone. With shares ``s`` of
    the product, ``r`` of its rivals and ``o`` of the outside option, and ``k``
    the factor on ``exp(u)``, all shares are divided by ``1 + s (k - 1)``. So
    one sum per market answers for all its rows, and no rows are paired.
    """
    market = Window.partitionBy("iri_key", "week")
    top = F.greatest(F.lit(0.0), F.max("u").over(market))
    rows = pred.withColumn("_top", top).withColumn("_e", F.exp(F.col("u") - F.col("_top")))
    rows = rows.withColumns({"_sum": F.sum("_e").over(market), "_rows": F.count("*").over(market)})
    whole = F.exp(-F.col("_top")) + F.col("_sum")
    own, outside = F.col("_e") / whole, F.exp(-F.col("_top")) / whole
    rivals = F.when(F.col("_rows") > 1, F.greatest(F.col("_sum") - F.col("_e"), F.lit(0.0))).otherwise(0.0) / whole
    moved = F.col("market_potential") * own * F.lit(math.expm1(price_effect * math.log(multiplier)))
    moved = moved / (1 + own * F.lit(math.expm1(price_effect * math.log(multiplier))))
    sums = rows.select("colupc", (F.col("market_potential") * own).alias("base"), (moved * rivals).alias("taken"), (moved * outside).alias("new"))
    out = sums.groupBy("colupc").agg(
        F.count("*").alias("markets"), F.sum("base").alias("base_units"), F.sum("taken").alias("_taken"), F.sum("new").alias("_new")
    )
    return out.select(
        "colupc", "markets", "base_units", (F.col("_taken") + F.col("_new")).alias("own_change"),
        (0 - F.col("_taken")).alias("rivals_change"), (0 - F.col("_new")).alias("outside_change"),
        safe_div(F.col("_taken"), F.col("_taken") + F.col("_new")).alias("rivals_share"),
    )

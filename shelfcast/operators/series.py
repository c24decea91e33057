"""Store-product weekly series: panel, window features, contexts and alignment.

A series is ``(iri_key, colupc)`` ordered by week. Positions, lags, rolling
frames, seasons and forecast steps all count **observed rows**, not calendar
weeks: a missing week shifts everything after it.

Every per-series window here uses the same ``partitionBy(iri_key, colupc)
.orderBy(week)`` spec, so Spark sorts each series once for all features.
The rows are exchanged by series once for all of them. A series is bounded by the
number of weeks, so a per-series task never grows with the number of rows.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.prepare import CUTOFF, temporal_split

SERIES = ["iri_key", "colupc"]
LAGS = (1, 2, 4, 8, 12, 26, 52)
ROLLING = (4, 8, 12)
SEASON = 52
HORIZON = 52
CONTEXT = 104

FEATURES = (
    [f"lag_{k}" for k in LAGS]
    + [f"roll_{s}_{k}" for k in ROLLING for s in ("mean", "std")]
    + ["prev_price", "price_ratio", "season_sin", "season_cos"]
)


def ser() -> Window:
    return Window.partitionBy(*SERIES).orderBy("week")


def series_panel(sales: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """``(iri_key, week, colupc, units, price, split)`` with units in equivalent volume.

    Rows sharing a key are combined (units summed, price averaged without
    weights); on the current sales table each key has one row, and because
    that table is partitioned by series the combine needs no exchange.
    Missing weeks stay missing.
    """
    vol = F.coalesce(F.col("vol_eq"), F.lit(1.0)) if "vol_eq" in sales.columns else F.lit(1.0)
    panel = (
        sales.select(*SERIES, "week", (F.col("units") * vol).alias("eq"), "price")
        .groupBy("iri_key", "week", "colupc")
        .agg(F.sum("eq").alias("units"), F.avg("price").alias("price"))
    )
    return temporal_split(panel, cutoff)


def series_position(panel: DataFrame) -> DataFrame:
    """0-based row position ``i`` within the series, train and holdout together."""
    return panel.withColumn("i", (F.row_number().over(ser()) - 1).cast("int"))


def lag_features(df: DataFrame, lags=LAGS) -> DataFrame:
    """Units ``k`` rows back; 0 when there is no such row."""
    return df.withColumns({f"lag_{k}": F.lag("units", k, 0.0).over(ser()) for k in lags})


def rolling_features(df: DataFrame, widths=ROLLING) -> DataFrame:
    """Mean and population deviation of the previous ``k`` rows (partial frames count).

    An empty frame gives 0 for both. The previous rows are fetched once for all
    widths: a moving frame per width would go through its rows again for every row.
    """
    back = {j: f"_back_{j}" for j in range(max(widths), 0, -1)}
    df = df.withColumns({name: F.lag("units", j).over(ser()) for j, name in back.items()})
    means, spreads = {}, {}
    for k in widths:
        units = [F.col(back[j]) for j in range(k, 0, -1)]
        n = reduce(add, [F.col(back[j]).isNotNull().cast("int") for j in range(k, 0, -1)])
        means |= {f"_n_{k}": n, f"roll_mean_{k}": F.when(n > 0, reduce(add, [F.coalesce(u, F.lit(0.0)) for u in units]) / n).otherwise(0.0)}
        squares = reduce(add, [F.coalesce((u - F.col(f"roll_mean_{k}")) * (u - F.col(f"roll_mean_{k}")), F.lit(0.0)) for u in units])
        spreads[f"roll_std_{k}"] = F.when(F.col(f"_n_{k}") > 0, F.sqrt(squares / F.col(f"_n_{k}"))).otherwise(0.0)
    return df.withColumns(means).withColumns(spreads).drop(*back.values(), *[f"_n_{k}" for k in widths])


def price_features(df: DataFrame, price: Column | None = None) -> DataFrame:
    """Previous price (0 for the first row) and current / previous price.

    The ratio is 1 for the first row or when the previous price is not
    positive. ``price`` may replace the current price (a price scenario).
    """
    prev = F.lag("price", 1, 0.0).over(ser())
    cur = F.col("price") if price is None else price
    df = df.withColumn("prev_price", prev)
    return df.withColumn(
        "price_ratio",
        F.when(F.col("prev_price") <= 0, F.lit(1.0)).otherwise(cur / F.col("prev_price")),
    )


def seasonal_features(df: DataFrame, period: int = SEASON) -> DataFrame:
    """Sine and cosine of ``2 pi (i mod period) / period``."""
    angle = F.lit(2 * math.pi) * F.pmod(F.col("i"), F.lit(period)) / F.lit(period)
    return df.withColumns({"season_sin": F.sin(angle), "season_cos": F.cos(angle)})


def series_features(panel: DataFrame) -> DataFrame:
    """Position plus the 17 lag, rolling, price and season features."""
    df = series_position(panel)
    df = lag_features(df)
    df = rolling_features(df)
    df = price_features(df)
    return seasonal_features(df)


def series_counts(panel: DataFrame) -> DataFrame:
    """Training and holdout row counts and week extent per series."""
    train = F.col("split") == "train"
    return panel.groupBy(*SERIES).agg(
        F.count(F.when(train, 1)).alias("train_rows"),
        F.count(F.when(~train, 1)).alias("test_rows"),
    )


def eligible_series(panel: DataFrame, min_train: int = 10) -> DataFrame:
    """Series with a holdout row and at least ``min_train`` training rows."""
    c = series_counts(panel)
    return c.filter((F.col("test_rows") >= 1) & (F.col("train_rows") >= min_train))


def train_tail(panel: DataFrame, n: int, min_train: int, column: str = "units") -> DataFrame:
    """Per eligible series, its last ``n`` training values in week order.

    A descending row number keeps the last ``n`` rows (Spark limits each
    window group early), and the kept values are gathered in week order.
    Columns: series keys, ``train_rows``, ``test_rows``, ``tail`` (array).
    """
    desc = Window.partitionBy(*SERIES, "split").orderBy(F.col("week").desc())
    ranked = panel.withColumn("_rd", F.row_number().over(desc))
    keep = (F.col("split") == "train") & (F.col("_rd") <= n)
    train = F.col("split") == "train"
    agg = ranked.groupBy(*SERIES).agg(
        F.count(F.when(train, 1)).alias("train_rows"),
        F.count(F.when(~train, 1)).alias("test_rows"),
        F.sort_array(F.collect_list(F.when(keep, F.struct("week", F.col(column).alias("v"))))).alias("_t"),
    )
    agg = agg.filter((F.col("test_rows") >= 1) & (F.col("train_rows") >= min_train))
    return agg.withColumn("tail", F.transform("_t", lambda x: x["v"])).drop("_t")


def context_window(panel: DataFrame, length: int = CONTEXT, min_train: int = 10) -> DataFrame:
    """The last ``length`` training values, and the same left-padded with its first value."""
    t = train_tail(panel, length, min_train).withColumnRenamed("tail", "context")
    pad = F.array_repeat(F.col("context")[0], F.lit(length) - F.size("context"))
    return t.select(
        *SERIES,
        F.size("context").cast("int").alias("context_len"),
        "context",
        F.concat(pad, F.col("context")).alias("context_padded"),
        "train_rows",
        "test_rows",
    )


def holdout_steps(panel: DataFrame) -> DataFrame:
    """Holdout rows with their 0-based step ``j`` among the series' holdout rows."""
    test = panel.filter(F.col("split") == "test")
    return test.withColumn("j", (F.row_number().over(ser()) - 1).cast("int"))


def align_horizon(paths: DataFrame, panel: DataFrame, path: str = "path", horizon: int = HORIZON,
                  floor: float | None = 0.0) -> DataFrame:
    """Give path step ``j`` to the series' ``j``-th observed holdout row.

    ``paths`` has one row per series with an array column of step values.
    Holdout rows past the horizon (or past the path) get no row. The join
    is by series, and both sides are partitioned by series.
    """
    steps = holdout_steps(panel).filter(F.col("j") < horizon)
    joined = steps.join(paths.select(*SERIES, path), on=SERIES, how="inner")
    joined = joined.filter(F.col("j") < F.size(path))
    value = F.element_at(F.col(path), F.col("j") + 1)
    pred = F.when(value < floor, F.lit(floor)).otherwise(value) if floor is not None else value
    return joined.select(
        "iri_key", "week", "colupc", (F.col("j") + 1).cast("int").alias("step"),
        pred.alias("predicted_units"),
    )


def seasonal_naive(panel: DataFrame, season: int = SEASON) -> DataFrame:
    """Holdout row ``j`` gets the ``j``-th of the last ``season`` training values.

    From ``j = season`` on, the last value repeats. Floored at 0. Needs
    ``season`` training rows.
    """
    tails = train_tail(panel, season, season)
    steps = holdout_steps(panel).join(tails.select(*SERIES, "tail"), on=SERIES, how="inner")
    value = F.element_at(F.col("tail"), F.least(F.col("j"), F.lit(season - 1)) + 1)
    return steps.select(
        "iri_key", "week", "colupc", F.when(value < 0, F.lit(0.0)).otherwise(value).alias("predicted_units")
    )


def with_example_flags(features: DataFrame, min_train: int = 53, first: int = 52, last_n: int = 1024) -> DataFrame:
    """``features`` with ``_eligible`` (of the series) and ``_example`` (of the row).

    Qualifying series have a holdout row and at least ``min_train`` training
    rows; examples are their training rows with ``i >= first``, the last
    ``last_n`` of them. Training rows come first in a series, so ``i`` and their
    number tell how many follow, and counting by series is all that is needed.
    """
    series = Window.partitionBy(*SERIES)
    train = F.col("split") == "train"
    counted = features.withColumns({
        "_train_rows": F.count(F.when(train, 1)).over(series),
        "_eligible": F.count(F.when(F.col("split") == "test", 1)).over(series) >= 1,
    })
    eligible = F.col("_eligible") & (F.col("_train_rows") >= min_train)
    example = train & (F.col("i") >= first) & (F.col("_train_rows") - F.col("i") <= last_n)
    return counted.withColumns({"_eligible": eligible, "_example": eligible & example}).drop("_train_rows")


def supervised_rows(features: DataFrame, min_train: int = 53, first: int = 52, last_n: int = 1024) -> DataFrame:
    """Training examples of the per-series regressor, with the columns of ``features`` (``series_features`` output)."""
    return with_example_flags(features, min_train, first, last_n).filter("_example").drop("_eligible", "_example")

"""Store-week markets: totals, market potential, shares and logit conversions.

A market is one store-week. Its potential is a per-store number: a
multiplier times the largest weekly equivalent-unit total the store had in
training weeks. Shares of potential feed the share-inversion (logit) demand
model, whose utilities convert back to units within each market.

Market sums use a window over ``(iri_key, week)``: one exchange by market
and no join back. Per-store potential is a partial-then-final aggregate
joined back by store; it never puts a whole store in one task, which
matters because one store can hold a large part of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SHARE_FLOOR, floor_at, safe_div
from shelfcast.operators.prepare import CUTOFF, temporal_split

MARKET = ["iri_key", "week"]
MULTIPLIER = 3.0


def _market() -> Window:
    return Window.partitionBy(*MARKET)


def with_eq_units(df: DataFrame) -> DataFrame:
    if "eq_units" in df.columns:
        return df
    vol = F.coalesce(F.col("vol_eq"), F.lit(1.0)) if "vol_eq" in df.columns else F.lit(1.0)
    return df.withColumn("eq_units", F.col("units") * vol)


def market_totals(df: DataFrame) -> DataFrame:
    """Total equivalent units and row count per store-week."""
    return (
        with_eq_units(df)
        .groupBy(*MARKET)
        .agg(F.sum("eq_units").alias("total_eq_units"), F.count(F.lit(1)).alias("n_products"))
    )


def market_potential(df: DataFrame, cutoff: int = CUTOFF, multiplier: float = MULTIPLIER) -> DataFrame:
    """Per store: ``multiplier *`` its largest training-week total."""
    weekly = market_totals(df.filter(F.col("week") < cutoff))
    return weekly.groupBy("iri_key").agg(F.max("total_eq_units").alias("max_weekly_total")).withColumn(
        "market_potential", F.col("max_weekly_total") * F.lit(multiplier)
    )


def attach_market_potential(df: DataFrame, potential: DataFrame) -> DataFrame:
    """Each row gets its store's potential; a store without one gets NULL."""
    return df.join(potential.select("iri_key", "market_potential"), on="iri_key", how="left")


def market_shares(df: DataFrame, potential: DataFrame) -> DataFrame:
    """Share of potential, share within the week and the outside share.

    Nothing is clipped: in holdout weeks a market may exceed its potential
    and get a negative outside share. A zero or NULL denominator gives NULL.
    """
    df = with_eq_units(df).withColumn("total_eq_units", F.sum("eq_units").over(_market()))
    df = attach_market_potential(df, potential)
    return df.withColumns(
        {
            "share": safe_div("eq_units", "market_potential"),
            "share_within": safe_div("eq_units", "total_eq_units"),
            "outside_share": F.lit(1.0) - safe_div("total_eq_units", "market_potential"),
        }
    )


def logit_target(df: DataFrame, floor: float | None = SHARE_FLOOR) -> DataFrame:
    """``sharedp = ln(share) - ln(outside_share)`` with both floored.

    ``floor=None`` leaves the shares unfloored, so a non-positive share
    gives NULL.
    """
    def lg(c):
        return F.log(floor_at(c, floor)) if floor is not None else F.log(F.col(c))

    return df.withColumns({"logshare": lg("share"), "logoutsideshare": lg("outside_share")}).withColumn(
        "sharedp", F.col("logshare") - F.col("logoutsideshare")
    )


def choice_dataset(frame: DataFrame, cutoff: int = CUTOFF, multiplier: float = MULTIPLIER) -> DataFrame:
    """Shares and log-share target on every row; potential from training only."""
    pot = market_potential(frame, cutoff, multiplier)
    return temporal_split(logit_target(market_shares(frame, pot)), cutoff)


def logit_units(df: DataFrame, utility: str = "u", potential: str = "market_potential",
                out: str = "predicted_eq_units") -> DataFrame:
    """Utilities to equivalent units: ``mp * exp(u) / (1 + sum_market exp(u))``.

    All utilities of a market, the outside option's 0 included, are shifted
    by ``max(0, max u)`` first, so large utilities cannot overflow; the
    result equals the exact formula.
    """
    w = _market()
    shift = F.greatest(F.lit(0.0), F.max(utility).over(w))
    df = df.withColumn("_shift", shift)
    num = F.exp(F.col(utility) - F.col("_shift"))
    den = F.exp(-F.col("_shift")) + F.sum(F.exp(F.col(utility) - F.col("_shift"))).over(w)
    return df.withColumn(out, F.col(potential) * num / den).drop("_shift")


def logit_units_observed(df: DataFrame, utility: str = "u", out: str = "predicted_eq_units") -> DataFrame:
    """Units from a utility with the market's observed outside share held fixed."""
    return df.withColumn(out, F.exp(F.col(utility)) * F.col("outside_share") * F.col("market_potential"))


def group_sizes(df: DataFrame, group: str = "colupc") -> DataFrame:
    """Number of groups and the smallest, largest and mean rows per group."""
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.min("n").alias("min_rows"),
        F.max("n").alias("max_rows"),
        F.avg("n").alias("mean_rows"),
    )


def promo_lift(frame, cutoff: int = CUTOFF):
    """Per product, mean units in promoted weeks over mean units in weeks
    without any promotion, on training rows of the same stores.

    A week is promoted when it has a display (``d > 0``), a temporary price
    reduction (``pr = 1``) or a feature code other than ``NONE``. Units are
    first averaged per store, so a large store does not dominate a product's
    lift; the lift is the ratio of the store-weighted means.
    """
    promoted = (
        (F.coalesce(F.col("d"), F.lit(0)) > 0)
        | (F.coalesce(F.col("pr"), F.lit(0)) == 1)
        | (F.coalesce(F.col("f"), F.lit("NONE")) != "NONE")
    )
    rows = frame.filter(F.col("week") < cutoff).withColumn("_promo", promoted)
    per_store = rows.groupBy("colupc", "iri_key").agg(
        F.avg(F.when(F.col("_promo"), F.col("units"))).alias("_p"),
        F.avg(F.when(~F.col("_promo"), F.col("units"))).alias("_n"),
        F.count(F.when(F.col("_promo"), 1)).alias("_pw"),
        F.count(F.when(~F.col("_promo"), 1)).alias("_nw"),
    ).filter(F.col("_p").isNotNull() & F.col("_n").isNotNull())
    out = per_store.groupBy("colupc").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("_pw").alias("promoted_weeks"),
        F.sum("_nw").alias("regular_weeks"),
        F.avg("_p").alias("promoted_units"),
        F.avg("_n").alias("regular_units"),
    )
    return out.withColumn("lift", safe_div("promoted_units", "regular_units"))

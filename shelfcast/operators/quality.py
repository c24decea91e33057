"""Delivery quality of the raw sales feed: repeats, restatements, lateness.

These reports read the deliveries as they arrived, before the current
version of each key is chosen, to show what ingest resolves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.sales import SALES_KEY, invalid_reason, latest_version

# The sales calendar: week 1114 ends at 2001-01-07 00:00 and each later week
# ends seven days after the previous one.
FIRST_WEEK = 1114
FIRST_WEEK_END = dt.datetime(2001, 1, 7)
LATE_AFTER_DAYS = 14


DAY_MICROS = 86_400_000_000
FIRST_WEEK_END_MICROS = int(FIRST_WEEK_END.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def week_end_micros(week: str = "week") -> F.Column:
    """End of the row's week as microseconds since the epoch (UTC)."""
    return F.lit(FIRST_WEEK_END_MICROS) + (F.col(week).cast("long") - FIRST_WEEK) * 7 * DAY_MICROS


def delay_days(ts: str = "load_ts", week: str = "week") -> F.Column:
    """Fractional days between the end of the row's week and its load time."""
    return (F.unix_micros(F.col(ts)) - week_end_micros(week)) / F.lit(float(DAY_MICROS))


def delivery_quality(raw: DataFrame) -> DataFrame:
    """Per week: rows, exact repeats, restated series, invalid current keys, lateness."""
    per_week = raw.groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_days() > LATE_AFTER_DAYS, 1)).alias("late_rows"),
        F.max(delay_days()).alias("max_delay_days"),
    )
    distinct = raw.distinct()
    versions = distinct.groupBy(*SALES_KEY).agg(F.count(F.lit(1)).alias("_v"))
    dist = versions.groupBy("week").agg(
        F.sum("_v").alias("_distinct"),
        F.count(F.when(F.col("_v") >= 2, 1)).alias("restated_keys"),
    )
    cur = latest_version(raw, SALES_KEY, ["load_ts", "units", "price"])
    invalid = cur.filter(invalid_reason().isNotNull()).groupBy("week").agg(
        F.count(F.lit(1)).alias("invalid_current")
    )
    out = per_week.join(dist, on="week", how="left").join(invalid, on="week", how="left")
    return out.select(
        "week",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        "restated_keys",
        F.coalesce(F.col("invalid_current"), F.lit(0)).cast("bigint").alias("invalid_current"),
        "late_rows",
        "max_delay_days",
    )


def restatement_log(raw: DataFrame) -> DataFrame:
    """Every key delivered with at least two distinct rows, first and current figures.

    The current version is chosen as ingest chooses it (latest load, then
    largest units, then largest price); the first version is the earliest
    load with the same tie-breaks (a ``max`` with the load time negated).
    Only aggregations are used, and they combine map-side, so a key with
    very many versions never gathers them in one task.
    """
    distinct = raw.distinct()
    rest = ["units", "price", "f", "d", "pr", "vol_eq"]
    first = F.max(F.struct((-F.unix_micros("load_ts")).alias("t"), *rest))
    current = F.max(F.struct("load_ts", *rest))
    out = distinct.groupBy(*SALES_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("current_load_ts"),
        first["units"].alias("first_units"),
        current["units"].alias("current_units"),
    )
    return out.filter(F.col("versions") >= 2).select(
        "iri_key", "week", "colupc", "versions", "first_load_ts", "current_load_ts", "first_units", "current_units"
    )

"""Row-level preparation of the current sales table for the demand models.

Each function takes and returns a DataFrame and adds or filters columns;
``prepare_sales_frame`` chains them the way the model trainer does:
enrich with products, keep training stores, number weeks, take logs,
resolve pack volume and impute attribute markers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import (
    PRICE_FLOOR,
    UNITS_FLOOR,
    floored_log,
    lenient_number,
    log_of,
    safe_div,
)
from shelfcast.session import stored
from shelfcast.sources.products import ATTRIBUTES
from shelfcast.sources.sales import MissingColumnError

CUTOFF = 1375
PRICE_MULTIPLIER = 0.9

# Null-fill defaults of the attribute imputer: fat content defaults to the
# regular variety, the others to an explicit missing level.
DEFAULT_FILL = {"fatcontent": "REGULAR", "cookingmethod": "MISSING", "saltsodiumcontent": "MISSING"}
# Values that mean "not recorded" in the attribute sheet, besides NULL.
MISSING_MARKERS = ("", "0")
MISSING_LEVEL = "MISSING"
FAT_DEFAULT = "REGULAR"


def enrich_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of sales to the product dimension on the product code.

    The dimension has one row per code, so no sales row is multiplied or
    dropped. ``has_product`` flags a match; ``vol_eq`` is the sales value,
    else the product value, else 1.0. The join strategy is left to the
    planner: the dimension is broadcast only while its measured size is
    under the broadcast threshold.
    """
    p = products.select(
        "colupc",
        F.col("vol_eq").alias("_p_vol_eq"),
        F.lit(True).alias("_matched"),
        *[c for c in ATTRIBUTES if c in products.columns],
    )
    s = sales.drop(*[c for c in ATTRIBUTES if c in sales.columns])
    sales_vol = F.col("vol_eq") if "vol_eq" in s.columns else F.lit(None).cast("double")
    out = s.join(p, on="colupc", how="left")
    return (
        out.withColumn("has_product", F.coalesce(F.col("_matched"), F.lit(False)))
        .withColumn("vol_eq", F.coalesce(sales_vol, F.col("_p_vol_eq"), F.lit(1.0)))
        .drop("_matched", "_p_vol_eq")
    )


def training_stores(df: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """All rows of stores with at least one row before the cutoff.

    A semi join against the distinct training stores; products first seen
    in the holdout stay.
    """
    stores = df.filter(F.col("week") < cutoff).select("iri_key").distinct()
    return df.join(stores, on="iri_key", how="left_semi")


def week_index(df: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """``numweek = week - min(week) + 1``, the minimum taken over ``base``.

    ``base`` defaults to ``df``; pass the unfiltered table to number weeks
    before a store filter. The minimum is a scalar subquery, computed once.
    """
    base = df if base is None else base
    first = base.agg(F.min("week")).scalar()
    return df.withColumn("numweek", (F.col("week") - first + 1).cast("int"))


def log_transforms(df: DataFrame, overwrite: bool = False) -> DataFrame:
    """``logunits = ln(max(units, 1))``, ``logprice = ln(max(price, 0.01))``.

    An existing column is kept unless ``overwrite``.
    """
    if overwrite or "logunits" not in df.columns:
        df = df.withColumn("logunits", floored_log("units", UNITS_FLOOR))
    if overwrite or "logprice" not in df.columns:
        df = df.withColumn("logprice", floored_log("price", PRICE_FLOOR))
    return df


def resolve_vol_eq(df: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Pack volume: sales value, else the product's, else 1.0."""
    if products is None:
        vol = F.col("vol_eq") if "vol_eq" in df.columns else F.lit(None).cast("double")
        return df.withColumn("vol_eq", F.coalesce(vol, F.lit(1.0)))
    p = products.select("colupc", F.col("vol_eq").alias("_p_vol_eq"))
    return (
        df.join(p, on="colupc", how="left")
        .withColumn("vol_eq", F.coalesce(F.col("vol_eq"), F.col("_p_vol_eq"), F.lit(1.0)))
        .drop("_p_vol_eq")
    )


def equivalent_units(df: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """``eq_units = units * vol_eq`` with the pack-volume fallback chain."""
    df = resolve_vol_eq(df, products)
    return df.withColumn("eq_units", F.col("units") * F.col("vol_eq"))


def impute_nulls(df: DataFrame, fill: Mapping[str, str] | None = None) -> DataFrame:
    """Fill NULLs from a column -> value map; absent columns are ignored."""
    fill = dict(DEFAULT_FILL if fill is None else fill)
    present = {k: v for k, v in fill.items() if k in df.columns}
    return df.na.fill(present) if present else df


def impute_sentinels(
    df: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """NULL and exact marker strings become MISSING (REGULAR for fat content).

    The match is exact: ``' 0'`` or ``'Missing'`` stay as they are.
    """
    out = df
    for c in attributes:
        if c not in df.columns:
            continue
        fill = FAT_DEFAULT if c == "fatcontent" else MISSING_LEVEL
        v = F.col(c)
        out = out.withColumn(c, F.when(v.isNull() | v.isin(list(markers)), F.lit(fill)).otherwise(v))
    return out


def temporal_split(df: DataFrame, cutoff: int = CUTOFF, name: str = "split") -> DataFrame:
    """``'train'`` for weeks before the cutoff, ``'test'`` otherwise."""
    return df.withColumn(name, F.when(F.col("week") < cutoff, "train").otherwise("test"))


def promo_numeric(df: DataFrame, columns: Sequence[str] = ("f", "d", "pr"), suffix: str = "_num") -> DataFrame:
    """Promotion codes as numbers; NULL or non-numeric codes become 0."""
    return df.withColumns({f"{c}{suffix}": lenient_number(c) for c in columns})


def standardize_price(df: DataFrame, cutoff: int = CUTOFF, column: str = "logprice",
                      out: str = "logprice_z") -> DataFrame:
    """Z-score with the training rows' mean and sample deviation.

    Both statistics are scalar subqueries over the training rows, so the
    holdout never influences them. A zero or undefined deviation gives NULL.
    """
    if column not in df.columns:
        df = log_transforms(df)
    train = df.filter(F.col("week") < cutoff)
    mu = train.agg(F.avg(column)).scalar()
    sd = train.agg(F.stddev_samp(column)).scalar()
    return df.withColumn(out, safe_div(F.col(column) - mu, F.when(sd != 0, sd)))


def price_scenario(df: DataFrame, multiplier: float = PRICE_MULTIPLIER, column: str = "logprice",
                   out: str = "logprice_cf") -> DataFrame:
    """Log price after scaling the price by ``multiplier``, all else fixed.

    ``ln(exp(x) * m) = x + ln m``: one addition of a folded constant. The
    floor of ``logprice`` applies before the cut.
    """
    if column not in df.columns:
        df = log_transforms(df)
    return df.withColumn(out, F.col(column) + log_of(multiplier))


PREPARED_COLUMNS = [
    "iri_key", "week", "colupc", "units", "price", "f", "d", "pr", "numweek",
    "logunits", "logprice", "vol_eq", "has_product", "brand", "package",
    "flavorscent", "fatcontent", "cookingmethod", "saltsodiumcontent",
    "typeofcut", "producttype",
]
REQUIRED_FOR_MODELS = ["iri_key", "week", "colupc", "units", "price"]


def store_first_weeks(sales: DataFrame) -> DataFrame:
    """Per store, its first week: one small aggregate that gives both the
    training-store set and the table's first week."""
    return sales.groupBy("iri_key").agg(F.min("week").alias("first_week"))


def prepare_sales_frame(sales: DataFrame, products: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """The modelling frame: enriched, training stores only, numbered, logged, imputed.

    Weeks are numbered from the first week of the whole table, before the
    store filter. Both the first week and the training stores come from one
    per-store aggregate (a row per store), so the sales rows are scanned for
    them once.
    """
    return training_frame(modelling_columns(sales, products), store_first_weeks(sales), cutoff)


def stored_sales_frame(sales: DataFrame, products: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """The modelling frame for jobs that read it more than once, over sales that are written once.

    Its columns are stored apart, so a pass reads only those that it needs. The
    stores' first weeks come from what was written, so the current sales need
    no copy of their own. They are one row per store.
    """
    rows = stored(modelling_columns(sales, products), "prepared-sales")
    return training_frame(rows, stored(store_first_weeks(rows), "store-weeks"), cutoff)


def modelling_columns(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of all stores with attributes, logs and imputed markers: what a row needs from itself and its product."""
    missing = [c for c in REQUIRED_FOR_MODELS if c not in sales.columns]
    if missing:
        raise MissingColumnError(f"required column missing: {', '.join(missing)}")
    df = impute_sentinels(log_transforms(enrich_sales(sales, products), overwrite=True))
    return df.select(*[c for c in PREPARED_COLUMNS if c != "numweek"])


def training_frame(df: DataFrame, stores: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Rows of the stores that sold before the cutoff, with weeks numbered; ``stores``: see ``store_first_weeks``."""
    first = stores.agg(F.min("first_week")).scalar()
    keep = stores.filter(F.col("first_week") < cutoff).select("iri_key")
    df = df.withColumn("numweek", (F.col("week") - first + 1).cast("int"))
    return df.join(keep, on="iri_key", how="left_semi").select(*PREPARED_COLUMNS)

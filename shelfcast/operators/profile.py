"""Column profiles of any DataFrame.

Wide tables are first turned into a long ``(column, value)`` form with
``stack``; every statistic is then a ``groupBy(column)`` aggregate, so the
columns are profiled in parallel and each aggregate combines map-side.

Exact quartiles interpolate linearly between order statistics, as a
spreadsheet or pandas computes them. They are found without putting a whole
column in one task: values are first counted per distinct value, a fixed-size
sketch splits each column's distinct values into buckets of about equal size,
running counts are taken within each bucket and offset by the totals of the
buckets before it. Only the few rows holding the wanted ranks reach the final
aggregate. ``approx_numeric_profile`` skips the exact pass and reads the
quartiles off the sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def long_form(df: DataFrame, columns: Sequence[str], value_type: str, nan_as_null: bool = True) -> DataFrame:
    """``(column, value)`` rows, one per input row and column.

    Values are cast to ``value_type``; floating NaN becomes NULL.
    """
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}

    def val(c):
        v = f"CAST({_q(c)} AS {value_type})"
        if nan_as_null and c in floats:
            v = f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {v} END"
        return v

    pairs = ", ".join(f"{_lit(c)}, {val(c)}" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, value)")


def _dtypes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, types[c], i) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "column string, dtype string, position int")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, non-null, null, null % (0-100), exact distinct non-null values and type.

    Values are compared exactly as text; floating NaN counts as NULL.
    """
    columns = list(columns or df.columns)
    long = long_form(df, columns, "STRING")
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("value").alias("non_null"),
        F.countDistinct("value").alias("unique"),
    )
    stats = stats.withColumns(
        {
            "null": F.col("observations") - F.col("non_null"),
            "null_pct": F.lit(100.0) * (F.col("observations") - F.col("non_null")) / F.col("observations"),
        }
    )
    return stats.join(_dtypes(df, columns), on="column").select(
        "column", "dtype", "observations", "non_null", "null", "null_pct", "unique"
    )


def _splits_below(splits: Column, value: Column, n: int) -> Column:
    """How many of the ``n`` sorted ``splits`` are below ``value``, in about 2 sqrt(n) comparisons.

    Every ``block``-th split is compared first; that count ``c`` says that all
    splits before position ``c * block`` are below the value and the one at
    ``(c + 1) * block - 1`` is not, so only the block between is compared.
    """
    block = max(1, math.isqrt(n))
    coarse = F.array(*[F.element_at(splits, i + 1) for i in range(block - 1, n, block)])
    c = F.size(F.filter(coarse, lambda s: s < value))
    inside = F.slice(splits, c * block + 1, max(1, block - 1))
    return c * block + F.size(F.filter(inside, lambda s: s < value))


def exact_quantiles(long: DataFrame, probs: Sequence[float] = QUARTILES, buckets: int = 512,
                    accuracy: int = 10_000) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``column``.

    Takes ``(column, value)`` rows (NULL values are skipped) and returns
    ``column`` and an array ``q`` with one quantile per entry of ``probs``,
    equal to ``percentile(value, probs)``. The rank of order statistic ``k``
    is found from per-value counts: each column's distinct values are cut into
    ``buckets`` ranges by sketch split points, a window runs the counts within
    one (column, bucket), and a window over the bucket totals (at most
    ``buckets`` rows per column) gives each bucket's offset. A value repeated
    in a third of all rows is one counted row here, so no task holds more
    than about one bucket of distinct values.
    """
    probs = [float(p) for p in probs]
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    cuts = [i / buckets for i in range(1, buckets)]
    sketch = counts.groupBy("column").agg(
        F.percentile_approx("value", cuts, accuracy).alias("splits"),
        F.sum("cnt").alias("n"),
    )
    # one row per column with a fixed-length split array: bounded by the column count
    keyed = counts.join(F.broadcast(sketch), on="column").withColumn(
        "bucket", _splits_below(F.col("splits"), F.col("value"), buckets - 1))
    run = Window.partitionBy("column", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("end_in_bucket", F.sum("cnt").over(run))
    totals = keyed.groupBy("column", "bucket").agg(F.sum("cnt").alias("bucket_rows"))
    before = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("bucket_rows").over(before), F.lit(0))).drop(
        "bucket_rows")
    # ranks are 0-based: the value of a row covers ranks [end - cnt, end)
    ranked = local.join(F.broadcast(offsets), on=["column", "bucket"]).select(
        "column", "value", "n",
        (F.col("offset") + F.col("end_in_bucket") - F.col("cnt")).alias("first_rank"),
        (F.col("offset") + F.col("end_in_bucket")).alias("end_rank"),
    )
    h = [(F.col("n") - 1) * F.lit(p) for p in probs]
    lo = [F.floor(x) for x in h]
    hi = [F.least(F.floor(x) + 1, F.col("n") - 1) for x in h]
    wanted = F.array(*lo, *hi)
    hits = ranked.filter(F.exists(wanted, lambda t: (t >= F.col("first_rank")) & (t < F.col("end_rank"))))
    picked = hits.groupBy("column", "n").agg(
        F.collect_list(F.struct("first_rank", "end_rank", "value")).alias("_at"))

    def value_at(rank):
        return F.filter("_at", lambda r: (r["first_rank"] <= rank) & (rank < r["end_rank"]))[0]["value"]

    qs = [value_at(l) + (x - l) * (value_at(u) - value_at(l)) for x, l, u in zip(h, lo, hi)]
    with_q = picked.select("column", F.array(*qs).alias("q"))
    return sketch.select("column").join(with_q, on="column", how="left")


def _numeric_stats(df: DataFrame, columns: Sequence[str], approx: bool, accuracy: int) -> DataFrame:
    long = long_form(df, columns, "DOUBLE")
    aggs = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approx:
        stats = long.groupBy("column").agg(*aggs, F.percentile_approx("value", QUARTILES, accuracy).alias("_q"))
    else:
        stats = long.groupBy("column").agg(*aggs).join(
            exact_quantiles(long, QUARTILES).withColumnRenamed("q", "_q"), on="column", how="left")
    return stats.select(
        "column", "count", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    return _numeric_stats(df, list(columns or numeric_columns(df)), approx=False, accuracy=0)


def approx_numeric_profile(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """As ``numeric_profile`` but with sketch quartiles (rank error about ``1/accuracy``).

    Each returned quartile is an actual value of the column; count, mean,
    min and max stay exact.
    """
    out = _numeric_stats(df, list(columns or numeric_columns(df)), approx=True, accuracy=accuracy)
    return out.drop("std")


def top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values per column, ties by value.

    ``pct`` is 100 * count / non-null rows of the column. The ``row_number
    <= k`` filter lets Spark keep only ``k`` candidates per column in each
    task before the exchange.
    """
    columns = list(columns or string_columns(df))
    long = long_form(df, columns, "STRING").filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    totals = long.groupBy("column").agg(F.count(F.lit(1)).alias("_nn"))
    return top.join(totals, on="column").select(
        "column", "rank", "value", "count", (F.lit(100.0) * F.col("count") / F.col("_nn")).alias("pct")
    )


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column as text (NULL is a level) with row counts."""
    columns = [c for c in columns if c in df.columns]
    long = long_form(df, columns, "STRING")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def attribute_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing markers and inconsistent spellings per text column.

    ``padded`` counts values with leading or trailing white space;
    ``case_variants`` counts normalized (trimmed, upper-cased) values that
    more than one distinct raw value maps to.
    """
    columns = [c for c in columns if c in df.columns]
    long = long_form(df, columns, "STRING")
    v = F.col("value")
    trimmed = F.regexp_replace(v, r"^\s+|\s+$", "")
    counts = long.groupBy("column").agg(
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v == "", 1)).alias("empties"),
        F.count(F.when(v == "0", 1)).alias("zeros"),
        F.count(F.when(v != trimmed, 1)).alias("padded"),
    )
    variants = (
        long.filter(v.isNotNull())
        .select("column", "value", F.upper(trimmed).alias("norm"))
        .groupBy("column", "norm")
        .agg(F.countDistinct("value").alias("_raw"))
        .groupBy("column")
        .agg(F.count(F.when(F.col("_raw") > 1, 1)).alias("case_variants"))
    )
    return counts.join(variants, on="column", how="left").select(
        "column", "nulls", "empties", "zeros", "padded",
        F.coalesce(F.col("case_variants"), F.lit(0)).cast("bigint").alias("case_variants"),
    )


TOP_VALUE_TYPE = "array<struct<value:string,count:bigint,pct:double>>"


def profile_dataset(df: DataFrame, k: int = 5) -> DataFrame:
    """One row per column: counts, nulls, distinct values, numeric summary or top values."""
    cols = list(df.columns)
    nums = numeric_columns(df)
    others = [c for c in cols if c not in nums]
    base = column_profile(df, cols)
    num = numeric_profile(df, nums).drop("count") if nums else None
    out = base
    if num is not None:
        out = out.join(num, on="column", how="left")
    else:
        for c in ["mean", "std", "min", "q25", "median", "q75", "max"]:
            out = out.withColumn(c, F.lit(None).cast("double"))
    if others:
        tv = top_values(df, others, k).groupBy("column").agg(
            F.sort_array(F.collect_list(F.struct("rank", "value", "count", "pct"))).alias("_t")
        ).select(
            "column",
            F.transform("_t", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"),
                                                 x["pct"].alias("pct"))).alias("top_values"),
        )
        out = out.join(tv, on="column", how="left")
        out = out.withColumn(
            "top_values",
            F.when(F.col("column").isin(others), F.coalesce("top_values", F.array().cast(TOP_VALUE_TYPE))),
        )
    else:
        out = out.withColumn("top_values", F.lit(None).cast(TOP_VALUE_TYPE))
    return out.select(
        "column", "dtype", "observations", "non_null", "null", "null_pct", "unique",
        "mean", "std", "min", "q25", "median", "q75", "max", "top_values",
    )


def write_profile_csv(profile: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV row per column, with the top values as JSON text."""
    out = profile.withColumn("top_values", F.to_json("top_values"))
    out.coalesce(1).write.mode(mode).option("header", True).csv(path)

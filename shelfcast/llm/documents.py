"""Reading text tables, running a function over whole texts, and drawing bounded labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_function(
    fn: Callable[[list[str]], dict[str, Sequence]], schema: str
) -> Callable[[Column], Column]:
    """A column function that applies ``fn`` to whole texts, an Arrow batch at a time.

    ``fn`` gets a list of texts (NULL becomes the empty text) and returns one
    sequence per field of ``schema``. The result is a struct column. Only the
    text travels to Python, so other columns, whatever their names, stay as
    they are. The function is declared non-deterministic so that a filter on
    its result does not run it twice.
    """

    @F.pandas_udf(schema)
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(fn(["" if t is None or t != t else t for t in texts]))

    return apply.asNondeterministic()


def with_text_fields(
    df: DataFrame, fn: Callable[[list[str]], dict[str, Sequence]], schema: str, key: str, text: str
) -> DataFrame:
    """``key`` and the fields that ``fn`` computes from each whole text."""
    found = df.select(F.col(key), text_function(fn, schema)(F.col(text)).alias("_found"))
    return found.select(key, "_found.*")


def sample_by_key(keys: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, drawn by a hash of the key: the same rows whatever the partitioning."""
    return keys.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)


def even_level(sizes: Sequence[int], rows: int) -> float:
    """The most rows that each group may give so that all together give ``rows``; small groups give all."""
    left = sorted(sizes)
    while left and left[0] * len(left) <= rows:
        rows -= left.pop(0)
    return rows / len(left) if left else float("inf")


def balanced_texts(
    docs: DataFrame, keys: DataFrame, groups: list[str], key: str, text: str, rows: int
) -> DataFrame:
    """The texts of about ``rows`` rows of ``keys``, drawn evenly from its ``groups``.

    Groups smaller than an even share are taken whole. ``weight`` is the
    number of rows that each drawn one stands for. Rows are drawn by a hash of
    the key: the same ones whatever the partitioning.
    """
    keys = keys.dropDuplicates([key])
    sizes = keys.groupBy(*groups).agg(F.count("*").alias("_size"))
    level = even_level([r["_size"] for r in sizes.collect()], rows)
    drawn = F.shiftrightunsigned(F.xxhash64(F.col(key)), 11) / F.lit(float(1 << 53))
    weight = F.greatest(F.lit(1.0), F.col("_size") / F.lit(level))
    chosen = keys.join(F.broadcast(sizes), groups).select(key, *groups, weight.alias("weight")).filter(drawn * F.col("weight") < 1)
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key)


def with_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi", broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (or not, with ``left_anti``).

    ``keys`` must be a stored table: it is counted first, and broadcast only
    up to ``broadcast_rows`` keys; beyond that both sides are shuffled.
    """
    few = keys.count() <= broadcast_rows
    return df.join(F.broadcast(keys) if few else keys, key, how)

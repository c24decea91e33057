"""Weekly point-of-sale deliveries: read, normalize, keep the current version.

A vendor delivers store x product x week rows, and may deliver a key again
later with revised figures (a restatement) or repeat a row byte for byte.
The current sales table keeps, per ``(iri_key, week, colupc)``, the row with
the latest ``load_ts``; among rows loaded at the same instant the largest
``units`` and then the largest ``price`` win (NULL loses). The chosen row is
then validated; an invalid current row removes its key and goes to a
quarantine table with its reason. An older version is never used as a
fallback, because the vendor withdrew it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.columns import nan_to_null

SALES_KEY = ["iri_key", "week", "colupc"]
REQUIRED_SALES = ["iri_key", "week", "colupc", "units", "price"]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("iri_key", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("colupc", T.StringType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("f", T.StringType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("pr", T.IntegerType()),
        T.StructField("vol_eq", T.DoubleType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# Text tokens that a CSV export uses for a missing value (the pandas reader's
# default list). 'NONE' is not among them: it is a real promotion code.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


class MissingColumnError(ValueError):
    """A required input column is absent."""


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a delivered table; with a schema, columns match case-insensitively.

    For CSV every column is read as text, the NA tokens become NULL and the
    text is then cast leniently to the schema's types. Many tasks share a file,
    unless a quoted field holds a line break: then each file takes one task.
    """
    if fmt == "csv":
        # quoted fields may hold commas, doubled quotes and line breaks
        whole = has_broken_lines(spark, path)
        raw = spark.read.options(header=True, inferSchema=False, multiLine=whole, escape='"').csv(path)
        raw = raw.toDF(*[c.lower() for c in raw.columns])
        cleaned = [
            F.when(F.col(c).isin(NA_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
            for c in raw.columns
        ]
        raw = raw.select(*cleaned)
        if schema is None:
            return raw
        wanted = {f.name.lower(): f.dataType for f in schema.fields}
        return raw.select(
            *[
                F.col(c).try_cast(wanted[c]).alias(c) if c in wanted else F.col(c)
                for c in raw.columns
            ]
        )
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Does a quoted field of these CSV files hold a line break? Its first line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.max(quotes % 2)).first()[0])


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def _is_index_column(name: str) -> bool:
    n = name.strip().lower()
    return n == "" or n.startswith("unnamed") or n == "_c0"


def normalize_sales(df: DataFrame, required: list[str] = REQUIRED_SALES) -> DataFrame:
    """Standard lower-case names, no saved index column, NaN as NULL.

    Fails before anything runs, naming the first missing required column.
    Rows are kept one for one (repeats and NULLs included).
    """
    keep = [c for c in df.columns if not _is_index_column(c)]
    df = df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in keep])
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"required column missing: {', '.join(missing)}")
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[nan_to_null(c).alias(c) if c in floats else F.col(c) for c in df.columns])


def require_columns(delivered: DataFrame, required: list[str] = REQUIRED_SALES) -> None:
    """Fail, naming them, if delivered files lack required columns.

    Pass a table read without a schema: with one, Spark fills an absent
    column with NULL and nothing looks wrong.
    """
    present = {c.lower() for c in delivered.columns}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"required column missing: {', '.join(missing)}")


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered sales with the declared schema and lower-case names."""
    df = read_table(spark, path, SALES_SCHEMA, fmt)
    require_columns(df if fmt == "csv" else read_table(spark, path, None, fmt))
    return lower_case_columns(df).select(*SALES_COLUMNS)


def invalid_reason(units="units", price="price"):
    """Why a sales row cannot be used, or NULL when it is valid."""
    u, p = F.col(units), F.col(price)
    return (
        F.when(u.isNull(), F.lit("units_null"))
        .when(u < 0, F.lit("units_negative"))
        .when(p.isNull(), F.lit("price_null"))
        .when(F.isnan(p), F.lit("price_nan"))
        .when(p <= 0, F.lit("price_not_positive"))
    )


def latest_version(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the largest ``order`` tuple; NULL loses to every value, and NaN to both.

    ``max`` over a struct compares field by field, so one aggregation both
    removes exact repeats and resolves restatements. The remaining columns
    trail the struct so that the choice is total and reruns are identical.
    Spark takes NaN for the largest number, so such columns are led by a flag.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    fields = []
    for c in order + rest:
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            fields.append(F.coalesce(~F.isnan(c), F.lit(True)).alias(f"_number_{c}"))
        fields.append(F.col(c))
    packed = F.max(F.struct(*fields)).alias("_v")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + rest])


@dataclass
class IngestResult:
    """The latest version of every key; ``reason`` says why a row is quarantined (NULL: it is valid)."""

    versions: DataFrame

    @property
    def current(self) -> DataFrame:
        return self.versions.filter(F.col("reason").isNull()).drop("reason")

    @property
    def quarantine(self) -> DataFrame:
        return self.versions.filter(F.col("reason").isNotNull())

    def write(self, out_dir: str, mode: str = "overwrite") -> IngestResult:
        """Write both tables in one pass, as partitions of ``quarantined``, and return what was written."""
        marked = self.versions.withColumn("quarantined", F.col("reason").isNotNull())
        marked.write.mode(mode).partitionBy("quarantined").parquet(out_dir)
        written = self.versions.sparkSession.read.schema(marked.schema).parquet(out_dir)
        return IngestResult(written.select(*self.versions.columns))


def current_sales_split(raw: DataFrame) -> IngestResult:
    """Current version of each sales key, and the quarantined invalid ones.

    The choice is one ``max`` aggregation by key. Its partial step runs
    before the exchange, so repeated deliveries of a key collapse inside
    each task: even a key delivered millions of times sends one row per
    task to the shuffle. Later per-series windows add their own exchange
    over the deduplicated rows.
    """
    cur = latest_version(raw, SALES_KEY, ["load_ts", "units", "price"]).select(*SALES_COLUMNS)
    return IngestResult(cur.withColumn("reason", invalid_reason()))


def current_sales(raw: DataFrame) -> DataFrame:
    return current_sales_split(raw).current


def ingest_pos_weekly(spark: SparkSession, path: str, fmt: str = "parquet") -> IngestResult:
    """Read a delivery with its schema and split it into current and quarantine."""
    return current_sales_split(read_sales(spark, path, fmt))


# The current sales table in DuckDB over the raw ``pos_weekly`` view: the
# same choice written as a ranked window, used to check the Spark job.
CURRENT_SALES_SQL = """
SELECT iri_key, week, colupc, units, price, f, d, pr, vol_eq, load_ts FROM (
  SELECT IRI_KEY AS iri_key, WEEK AS week, COLUPC AS colupc, UNITS AS units,
         PRICE AS price, F AS f, D AS d, PR AS pr, VOL_EQ AS vol_eq, LOAD_TS AS load_ts,
         row_number() OVER (PARTITION BY IRI_KEY, WEEK, COLUPC
                            ORDER BY LOAD_TS DESC, UNITS IS DISTINCT FROM 'NaN'::DOUBLE DESC, UNITS DESC NULLS LAST,
                                     PRICE IS DISTINCT FROM 'NaN'::DOUBLE DESC, PRICE DESC NULLS LAST,
                                     F DESC NULLS LAST, D DESC NULLS LAST, PR DESC NULLS LAST,
                                     VOL_EQ IS DISTINCT FROM 'NaN'::DOUBLE DESC, VOL_EQ DESC NULLS LAST) AS rn
  FROM pos_weekly)
WHERE rn = 1 AND units IS NOT NULL AND units >= 0 AND price IS NOT NULL
  AND NOT isnan(price) AND price > 0
"""

"""The vendor's product attribute sheet as a product dimension.

The raw sheet repeats some product codes with other attribute values and
pads some codes with spaces. The dimension has one row per trimmed code: the
row whose attribute tuple is smallest (numbers by value, text by code point,
NULL last in each comparison); the other rows go to a duplicate report.
Attribute values themselves are kept exactly as delivered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.sales import read_table

PRODUCT_RAW_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["UPC", "L2", "L3", "L4", "L5", "L9"]]
    + [T.StructField("VOL_EQ", T.DoubleType())]
    + [
        T.StructField(n, T.StringType())
        for n in [
            "PRODUCT_TYPE", "PACKAGE", "FLAVOR_SCENT", "FAT_CONTENT",
            "COOKING_METHOD", "SALT_SODIUM_CONTENT", "TYPE_OF_CUT",
        ]
    ]
)

# Sheet headers and the column names the demand models use for them.
PRODUCT_RENAMES = {
    "UPC": "colupc",
    "VOL_EQ": "vol_eq",
    "L5": "brand",
    "PRODUCT_TYPE": "producttype",
    "PACKAGE": "package",
    "FLAVOR_SCENT": "flavorscent",
    "FAT_CONTENT": "fatcontent",
    "COOKING_METHOD": "cookingmethod",
    "SALT_SODIUM_CONTENT": "saltsodiumcontent",
    "TYPE_OF_CUT": "typeofcut",
}
PRODUCT_COLUMNS = list(PRODUCT_RENAMES.values())

# The eight product attributes, in the order the pooled models list them.
ATTRIBUTES = [
    "brand", "package", "flavorscent", "fatcontent", "cookingmethod",
    "saltsodiumcontent", "typeofcut", "producttype",
]
# Attribute header columns of the raw sheet, in sheet order.
RAW_ATTRIBUTE_HEADERS = [
    "L5", "PRODUCT_TYPE", "PACKAGE", "FLAVOR_SCENT", "FAT_CONTENT",
    "COOKING_METHOD", "SALT_SODIUM_CONTENT", "TYPE_OF_CUT",
]


def read_product_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw sheet with its declared schema and original headers."""
    return read_table(spark, path, PRODUCT_RAW_SCHEMA, fmt)


@dataclass
class ProductDimension:
    products: DataFrame
    duplicates: DataFrame

    def write(self, out_dir: str, mode: str = "overwrite") -> ProductDimension:
        """Write the dimension and the report of repeated codes, and return what was written."""
        parts = []
        for name in ("products", "duplicates"):
            table = getattr(self, name)
            table.write.mode(mode).parquet(f"{out_dir}/{name}")
            parts.append(table.sparkSession.read.schema(table.schema).parquet(f"{out_dir}/{name}"))
        return ProductDimension(*parts)


def _nulls_last(c: str):
    """Sort key of one column: non-NULL values first, in their natural order."""
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)


def product_dimension_split(sheet: DataFrame) -> ProductDimension:
    """Rename, trim the key and keep one row per product code.

    The kept row is a ``min`` over a (NULL-last) struct of the attributes, an
    aggregation that combines map-side, so a code repeated any number of
    times never gathers its rows in one task. The duplicate report lists
    every other row with how many identical copies it had.
    """
    present = {c.upper(): c for c in sheet.columns}
    cols = [
        (F.regexp_replace(F.col(present[raw]), r"^\s+|\s+$", "") if new == "colupc" else F.col(present[raw])).alias(new)
        for raw, new in PRODUCT_RENAMES.items()
        if raw in present
    ]
    renamed = sheet.select(*cols)
    attrs = [c for c in renamed.columns if c != "colupc"]
    best = renamed.groupBy("colupc").agg(F.min(F.struct(*[_nulls_last(c) for c in attrs])).alias("_k"))
    products = best.select("colupc", *[F.col(f"_k.{c}.v").alias(c) for c in attrs])
    copies = renamed.groupBy(*renamed.columns).agg(F.count(F.lit(1)).alias("copies"))
    keyed = copies.join(products.select("colupc", F.struct(*attrs).alias("_w")), on="colupc")
    is_winner = F.col("_w").eqNullSafe(F.struct(*attrs))
    duplicates = keyed.withColumn("copies", F.when(is_winner, F.col("copies") - 1).otherwise(F.col("copies")))
    duplicates = duplicates.filter(F.col("copies") > 0).drop("_w")
    return ProductDimension(products, duplicates)


def product_dimension(sheet: DataFrame) -> DataFrame:
    return product_dimension_split(sheet).products


def ingest_product_attrs(spark: SparkSession, path: str, fmt: str = "parquet") -> ProductDimension:
    return product_dimension_split(read_product_sheet(spark, path, fmt))


# The product dimension in DuckDB over the raw ``product_attrs`` view.
PRODUCT_DIMENSION_SQL = """
SELECT colupc, vol_eq, brand, producttype, package, flavorscent, fatcontent,
       cookingmethod, saltsodiumcontent, typeofcut FROM (
  SELECT trim(UPC) AS colupc, VOL_EQ AS vol_eq, L5 AS brand, PRODUCT_TYPE AS producttype,
         PACKAGE AS package, FLAVOR_SCENT AS flavorscent, FAT_CONTENT AS fatcontent,
         COOKING_METHOD AS cookingmethod, SALT_SODIUM_CONTENT AS saltsodiumcontent,
         TYPE_OF_CUT AS typeofcut,
         row_number() OVER (PARTITION BY trim(UPC) ORDER BY
           VOL_EQ NULLS LAST, L5 COLLATE "C" NULLS LAST, PRODUCT_TYPE COLLATE "C" NULLS LAST,
           PACKAGE COLLATE "C" NULLS LAST, FLAVOR_SCENT COLLATE "C" NULLS LAST,
           FAT_CONTENT COLLATE "C" NULLS LAST, COOKING_METHOD COLLATE "C" NULLS LAST,
           SALT_SODIUM_CONTENT COLLATE "C" NULLS LAST, TYPE_OF_CUT COLLATE "C" NULLS LAST) AS rn
  FROM product_attrs)
WHERE rn = 1
"""

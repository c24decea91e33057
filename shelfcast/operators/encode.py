"""Typed vocabulary encoding of categorical columns for the demand models.

A categorical column's levels are its distinct non-null values, ordered by
value in the column's own type (numbers numerically, text by code point);
``StringIndexer`` would sort store ids as text and so drop a different base
level. The first level is dropped unless the column keeps all levels; a
NULL or dropped level gets no indicator.

``indicators`` gives the long form for any number of levels. Model fits need
numbered features: their vocabulary (one entry per kept level) is collected
once, checked against ``max_levels`` and broadcast back for the lookup. Each encoded row carries its
features as ``x: array<struct<idx:int, value:double>>`` (the nonzero
entries of a sparse row), which the least-squares solver reads; ``assemble_vector`` gives MLlib estimators the same
design as a sparse ``Vector``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_LEVELS = 20_000


class TooManyLevels(ValueError):
    """More levels than fit in a collected vocabulary."""


@dataclass(frozen=True)
class Categorical:
    """One encoded column. ``prefix=None`` names features by the level alone."""

    column: str
    prefix: str | None
    drop_first: bool = True

    def name(self, level) -> str:
        return str(level) if self.prefix is None else f"{self.prefix}_{level}"


# Product attributes and their feature-name prefixes (product type is never encoded).
ATTRIBUTE_DUMMIES = [
    Categorical("brand", "BRAND"),
    Categorical("package", "PKG"),
    Categorical("flavorscent", "FLV"),
    Categorical("fatcontent", "FAT"),
    Categorical("cookingmethod", "CM"),
    Categorical("saltsodiumcontent", "SALT"),
    Categorical("typeofcut", "CUT"),
]
# Feature, display and price-reduction codes.
PROMO_DUMMIES = [Categorical("f", "F"), Categorical("d", "D"), Categorical("pr", "PR")]
# Store and week fixed effects; the product effect keeps every level.
STORE_WEEK_DUMMIES = [Categorical("iri_key", "STORE"), Categorical("numweek", "WK")]
PRODUCT_DUMMY = Categorical("colupc", None, drop_first=False)


@dataclass
class DesignSpec:
    continuous: list[str] = field(default_factory=list)
    categoricals: list[Categorical] = field(default_factory=list)


DESIGN_ATTRIBUTES = DesignSpec(["logprice", "vol_eq"], STORE_WEEK_DUMMIES + PROMO_DUMMIES + ATTRIBUTE_DUMMIES)
DESIGN_PRODUCT_EFFECTS = DesignSpec(["logprice"], STORE_WEEK_DUMMIES + PROMO_DUMMIES + [PRODUCT_DUMMY])


@dataclass
class Vocabulary:
    """Feature names in design order and, per categorical, its levels in order."""

    spec: DesignSpec
    levels: dict[str, list]
    features: list[str]
    kept: dict[str, list]

    @property
    def size(self) -> int:
        return len(self.features)

    def lookup(self, df: DataFrame, cat: Categorical) -> DataFrame:
        """A small (level, feature index, local index, name) table for one column."""
        dtype = df.schema[cat.column].dataType
        offset = self.features.index(cat.name(self.kept[cat.column][0])) if self.kept[cat.column] else 0
        rows = [(lv, offset + k, k, cat.name(lv)) for k, lv in enumerate(self.kept[cat.column])]
        schema = T.StructType(
            [
                T.StructField("_lv", dtype),
                T.StructField("_idx", T.IntegerType()),
                T.StructField("_local", T.IntegerType()),
                T.StructField("_name", T.StringType()),
            ]
        )
        return df.sparkSession.createDataFrame(rows, schema)


def build_vocabulary(df: DataFrame, spec: DesignSpec, max_levels: int = MAX_LEVELS) -> Vocabulary:
    """Collect the ordered levels of every categorical in ``spec``.

    The distinct levels are computed on the cluster; their number is
    checked before anything is collected.
    """
    cats = [c for c in spec.categoricals if c.column in df.columns]
    levels: dict[str, list] = {}
    if cats:
        pairs = ", ".join(f"'{c.column}', CAST(`{c.column}` AS STRING)" for c in cats)
        long = df.selectExpr(f"stack({len(cats)}, {pairs}) AS (column, value)").filter(
            F.col("value").isNotNull()
        ).distinct()
        # one job: at most max_levels + 1 levels ever reach the driver
        found = long.limit(max_levels + 1).collect()
        if len(found) > max_levels:
            raise TooManyLevels(f"more than {max_levels} categorical levels (max_levels)")
        raw = {}
        for r in found:
            raw.setdefault(r["column"], []).append(r["value"])
        for c in cats:
            dtype = df.schema[c.column].dataType
            vals = raw.get(c.column, [])
            if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                vals = sorted(int(v) for v in vals)
            elif isinstance(dtype, (T.DoubleType, T.FloatType)):
                vals = sorted(float(v) for v in vals)
            else:
                vals = sorted(vals)
            levels[c.column] = vals
    features = list(spec.continuous)
    kept = {}
    for c in cats:
        lv = levels[c.column][1:] if c.drop_first else levels[c.column]
        kept[c.column] = lv
        features += [c.name(v) for v in lv]
    return Vocabulary(DesignSpec(list(spec.continuous), cats), levels, features, kept)


def encode(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``x`` (sparse feature entries) plus per-column local indices.

    For each categorical the row gets ``_local_<col>`` (0-based among kept
    levels, NULL when dropped, unseen or NULL) and ``_name_<col>``.
    Continuous features always have an entry, even when 0.
    """
    out = df
    entries: list[Column] = []
    for k, c in enumerate(vocab.spec.continuous):
        entries.append(F.struct(F.lit(k).alias("idx"), F.col(c).cast("double").alias("value")))
    for cat in vocab.spec.categoricals:
        lk = vocab.lookup(df, cat)
        col = cat.column
        lk = lk.withColumnsRenamed(
            {"_lv": f"_lv_{col}", "_idx": f"_idx_{col}", "_local": f"_local_{col}", "_name": f"_name_{col}"}
        )
        # the lookup has one row per kept level, checked against max_levels
        out = out.join(F.broadcast(lk), out[col] == lk[f"_lv_{col}"], "left").drop(f"_lv_{col}")
        entries.append(F.struct(F.col(f"_idx_{col}").alias("idx"), F.lit(1.0).alias("value")))
    x = F.filter(F.array(*entries), lambda e: e["idx"].isNotNull()) if entries else F.array()
    out = out.withColumn("x", x)
    return out.drop(*[f"_idx_{c.column}" for c in vocab.spec.categoricals])


def indicators(df: DataFrame, cats: Sequence[Categorical], keep: Sequence[str] = ("iri_key", "week", "colupc"),
               continuous: Sequence[str] = (), levels_of: DataFrame | None = None) -> DataFrame:
    """``(keep..., feature, value)``: one row per continuous feature and per indicator of each row.

    An indicator is named by its own level, so all that must be known of the
    other rows is each column's first level, its minimum: one aggregated row,
    however many levels there are. ``levels_of`` names other rows to take the
    first levels from.
    """
    cats = [c for c in cats if c.column in df.columns]
    dropped = [F.min(c.column).alias(c.column) for c in cats if c.drop_first]
    first = (df if levels_of is None else levels_of).agg(*dropped).first() if dropped else None
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in continuous]
    for c in cats:
        level = F.col(c.column)
        name = level.cast("string") if c.prefix is None else F.concat(F.lit(f"{c.prefix}_"), level.cast("string"))
        has = level != F.lit(first[c.column]) if c.drop_first else level.isNotNull()
        entries.append(F.when(has, F.struct(name.alias("feature"), F.lit(1.0).alias("value"))))
    # filtering rows is several times faster than removing NULLs from each array
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).filter(F.col("_e").isNotNull()).select(*keep, "_e.*")


def assemble_vector(encoded: DataFrame, vocab: Vocabulary, output: str = "features") -> DataFrame:
    """The same design as a sparse MLlib ``Vector`` column (JVM-side one-hot + assembler).

    A dropped, unseen or NULL level maps to the extra last index, which the
    encoder drops, so it gives all zeros, exactly like the ``x`` entries.
    """
    cats = vocab.spec.categoricals
    idx_cols, ohe_cols, sizes = [], [], []
    df = encoded
    for cat in cats:
        n = len(vocab.kept[cat.column])
        c = f"_local_{cat.column}"
        df = df.withColumn(f"{c}_k", F.coalesce(F.col(c), F.lit(n)).cast("double"))
        idx_cols.append(f"{c}_k")
        ohe_cols.append(f"{c}_v")
        sizes.append(n + 1)
    if cats:
        enc = OneHotEncoder(inputCols=idx_cols, outputCols=ohe_cols, dropLast=True, handleInvalid="error")
        model = enc.fit(_category_sizes_frame(df, idx_cols, sizes))
        df = model.transform(df)
    asm = VectorAssembler(inputCols=list(vocab.spec.continuous) + ohe_cols, outputCol=output, handleInvalid="keep")
    return asm.transform(df).drop(*idx_cols, *ohe_cols)


def _category_sizes_frame(df: DataFrame, idx_cols: list[str], sizes: list[int]) -> DataFrame:
    """A one-row frame whose maximum index per column fixes the encoder's sizes."""
    row = [float(s - 1) for s in sizes]
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in idx_cols])
    return df.sparkSession.createDataFrame([row], schema)

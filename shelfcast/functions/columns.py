"""Null-safe scalar building blocks shared by every job.

Spark runs with ANSI mode on, so a plain division by zero or a cast of
``'NONE'`` to double raises. These helpers keep such rows as NULL instead,
and every floor keeps a missing value missing (``greatest(NULL, 1)`` would
turn it into 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floors applied before taking logs, and the floor for log shares.
UNITS_FLOOR = 1.0
PRICE_FLOOR = 0.01
SHARE_FLOOR = 1e-10


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_at(c: str | Column, lo: float) -> Column:
    """``max(c, lo)`` that leaves NULL as NULL."""
    c = col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(col(num), col(den))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def floored_log(c: str | Column, lo: float) -> Column:
    """Natural log of ``max(c, lo)``; NULL stays NULL."""
    return F.log(floor_at(c, lo))


DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def lenient_number(c: str | Column) -> Column:
    """Read a code as a decimal number; NULL and any other text become 0.

    The form is checked first: a cast alone would also read ``1D`` or ``NaN``.
    """
    text = F.trim(col(c).cast("string"))
    return F.coalesce(F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")), F.lit(0.0))


def log_of(m: float) -> Column:
    """``ln(m)`` as a literal, so a price scenario is one addition per row."""
    return F.lit(math.log(m))

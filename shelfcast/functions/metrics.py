"""Forecast accuracy metrics as aggregate expressions.

Each function returns an aggregate ``Column``, so the same metric works in a
whole-table ``agg`` or under any ``groupBy`` (per model, per model and store,
...), with Spark's partial aggregation doing the map-side combine.

Conventions, kept the same everywhere:

* ``a`` is the actual, ``f`` the forecast, ``price`` the unit price and the
  revenue weight is ``a * price``.
* Percentage errors are fractions and use only rows with ``a > 0``; rows with
  ``a = 0`` are counted in ``zero_actuals`` instead of making a metric
  infinite.
* A metric with no usable row is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.columns import col, safe_div

METRIC_COLUMNS = ["rmse", "r2", "mape", "wmape", "mpe"]


def n_scored() -> Column:
    return F.count(F.lit(1))


def zero_actuals(a) -> Column:
    return F.count(F.when(col(a) == 0, 1))


def rmse(a, f) -> Column:
    return F.sqrt(F.avg(F.pow(col(a) - col(f), 2)))


def r2(a, f) -> Column:
    """``1 - SSE / SST``; may be negative.

    Constant actuals give 1 when every forecast is exact and 0 otherwise;
    fewer than two rows give NULL. This is not ``regr_r2``, which is a
    squared correlation.
    """
    a, f = col(a), col(f)
    sse = F.sum(F.pow(a - f, 2))
    n = F.count(a)
    sst = F.var_pop(a) * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def mape(a, f) -> Column:
    a, f = col(a), col(f)
    return F.avg(F.when(a > 0, F.abs(a - f) / a))


def mpe(a, f) -> Column:
    """Mean signed error; negative means the model over-forecast."""
    a, f = col(a), col(f)
    return F.avg(F.when(a > 0, (a - f) / a))


def wmape(a, f, price) -> Column:
    """Revenue-weighted absolute percentage error.

    ``sum(w * |f - a| / a) / sum(w)`` with ``w = a * price``, which equals
    ``sum(price * |f - a|) / sum(a * price)`` over rows with ``a > 0``.
    """
    a, f, p = col(a), col(f), col(price)
    ok = (a > 0) & p.isNotNull()
    num = F.sum(F.when(ok, p * F.abs(f - a)))
    den = F.sum(F.when(ok, a * p))
    return safe_div(num, den)


def violation_rate(base, scenario, strict: bool = False) -> Column:
    """Share of rows where a price cut did not raise the prediction.

    A tie counts as a violation; ``strict=True`` counts only a fall. Rows
    without a scenario prediction are left out; no such row gives NULL
    ("not computed"), never 0.
    """
    b, s = col(base), col(scenario)
    bad = (s < b) if strict else (s <= b)
    return F.avg(F.when(s.isNotNull() & b.isNotNull(), bad.cast("double")))


def metric_bundle(
    a,
    f,
    price=None,
    scenario=None,
    extra: Mapping[str, Column] | None = None,
    with_counts: bool = True,
) -> list[Column]:
    """The accuracy columns of one scoring run, as aliased aggregates.

    ``extra`` adds user-defined aggregate metrics by name (a ``Column``
    built from built-in aggregates, or a grouped-aggregate pandas UDF).
    """
    out = []
    if with_counts:
        out += [n_scored().alias("n_scored"), zero_actuals(a).alias("zero_actuals")]
    out += [
        rmse(a, f).alias("rmse"),
        r2(a, f).alias("r2"),
        mape(a, f).alias("mape"),
        (wmape(a, f, price) if price is not None else F.lit(None).cast("double")).alias("wmape"),
        mpe(a, f).alias("mpe"),
    ]
    if scenario is not None:
        out.append(violation_rate(f, scenario).alias("counterfactual_validity"))
    else:
        out.append(F.lit(None).cast("double").alias("counterfactual_validity"))
    for name, expr in (extra or {}).items():
        out.append(expr.alias(name))
    return out

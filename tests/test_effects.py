"""Least squares over tables of effects, and price-cut substitution."""

from __future__ import annotations

import math
import os
import random

import numpy as np

from shelfcast.models import  lstsq
from shelfcast.operators import encode as E
from shelfcast.plans import pooled as PL
from shelfcast.session import stored

SPEC = E.DesignSpec(["x"], [E.Categorical("store", "S"), E.Categorical("week", "W"), E.Categorical("product", None, drop_first=False)])


def panel(spark, stores=6, weeks=8, products=12, rows=400, seed=1):
    rng = random.Random(seed)
    data = []
    for _ in range(rows):
        s, w, p = rng.randrange(stores), rng.randrange(weeks), rng.randrange(products)
        x = rng.random()
        data.append((s, w, f"p{p}", x, s - 0.5 * w + 0.3 * p - 2 * x + rng.gauss(0, 0.1)))
    # a store with a product of its own: their effects cannot be told apart
    data += [(99, 3, "only", rng.random(), 5.0 + k) for k in range(3)] + [(1, None, "p1", None, 2.0), (1, 1, "p1", 0.5, None)]
    return spark.createDataFrame(data, "store int, week int, product string, x double, y double")


def dense(df, spec, ridge=0.0):
    vocab = E.build_vocabulary(df, spec)
    return lstsq.fit(E.encode(df.fillna({"x": 0.0}), vocab), vocab.features, y="y", ridge=ridge), vocab


def test_substitution_equals_predicting_each_market_again(spark):
    rng = random.Random(2)
    rows = [(s, w, f"p{p}", rng.gauss(0, 2), 100.0 * (s + 1)) for s in range(3) for w in range(4) for p in range(rng.randint(1, 5))]
    rows.append((9, 1, "alone", 800.0, 10.0))  # far beyond what exp can hold
    df = spark.createDataFrame(rows, "iri_key int, week int, colupc string, u double, market_potential double")
    for effect in (-1.7, 0.4):
        want = {}
        for s, w, p, u, mp in rows[:-1]:
            others = [math.exp(v) for a, b, q, v, _ in rows if (a, b) == (s, w) and q != p]
            before, after = math.exp(u), math.exp(u + effect * math.log(0.9))
            a, b = 1 + sum(others) + before, 1 + sum(others) + after
            got = want.setdefault(p, [0, 0.0, 0.0, 0.0])
            for k, v in enumerate((1, mp * before / a, mp * (after / b - before / a), mp * (sum(others) / b - sum(others) / a))):
                got[k] += v
        for r in PL.price_cut_substitution(df, effect).collect():
            assert r.own_change * r.rivals_change <= 0 and r.own_change * r.outside_change <= 0
            assert r.rivals_share is None or 0 <= r.rivals_share <= 1
            if r.colupc != "alone":
                n, base, own, rivals = want[r.colupc]
                assert r.markets == n
                assert np.allclose([r.base_units, r.own_change, r.rivals_change, r.outside_change], [base, own, rivals, -own - rivals])


def test_the_price_cut_check_follows_the_coefficient_where_more_was_sold_than_the_potential(spark):
    class Fixed:
        def coefficient(self, name):
            return -2.0

    rows = spark.createDataFrame([(1, 1375, "a", 0.5, -0.2, 10.0)], "iri_key int, week int, colupc string, u double, outside_share double, market_potential double")
    assert PL.choice_violations(Fixed(), rows).first()["violation_rate"] == 0.0

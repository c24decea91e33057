"""Market jobs against reference SQL, plus hand-sized share identities."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import markets as J
from shelfcast.operators import markets as M
from tests.conftest import assert_same_rows

SK = ["iri_key", "week", "colupc"]
CASES = [
    (J.market_totals, J.MARKET_TOTALS_SQL, ["iri_key", "week"]),
    (J.market_potential, J.MARKET_POTENTIAL_SQL, ["iri_key"]),
    (J.market_shares, J.MARKET_SHARES_SQL, SK),
    (J.logit_target, J.LOGIT_TARGET_SQL, SK),
    (J.choice_dataset, J.CHOICE_DATASET_SQL, SK),
    (J.attach_market_potential, J.MARKET_POTENTIAL_ROWS_SQL, SK),
    (J.group_sizes, J.GROUP_SIZES_SQL, None),
    (J.promo_lift, J.PROMO_LIFT_SQL, ["colupc"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, job, sql, key):
    assert_same_rows(job(spark, tables_dir), sql, duck, key)


def _hand_frame(spark):
    rows = [(1, 1, "a", 10.0), (1, 1, "b", 10.0), (1, 2, "a", 30.0), (1, 2, "b", 10.0), (1, 3, "a", 150.0)]
    return spark.createDataFrame(rows, "iri_key long, week int, colupc string, eq_units double")


def test_hand_sized_shares(spark):
    df = _hand_frame(spark)
    pot = M.market_potential(df, cutoff=3)
    out = M.logit_target(M.market_shares(df, pot))
    got = {(r.week, r.colupc): r for r in out.collect()}
    assert got[(1, "a")].share == pytest.approx(10 / 120)
    assert got[(2, "a")].share_within == pytest.approx(0.75)
    assert got[(2, "b")].outside_share == pytest.approx(80 / 120)
    assert got[(1, "a")].sharedp == pytest.approx(-2.302585, abs=1e-6)
    assert got[(2, "a")].sharedp == pytest.approx(-0.980829, abs=1e-6)
    assert got[(3, "a")].outside_share == pytest.approx(-0.25)
    assert got[(3, "a")].sharedp == pytest.approx(23.248994, abs=1e-5)


def test_logit_units_round_trip_and_overflow(spark):
    df = _hand_frame(spark).filter(F.col("week") < 3)
    pot = M.market_potential(df, cutoff=3)
    c = M.logit_target(M.market_shares(df, pot)).withColumn("u", F.col("sharedp"))
    back = {(r.week, r.colupc): r.predicted_eq_units for r in M.logit_units(c).collect()}
    assert back[(1, "a")] == pytest.approx(10.0)
    assert back[(2, "a")] == pytest.approx(30.0)
    big = spark.createDataFrame(
        [(1, 1, "a", 800.0, 100.0), (1, 1, "b", 799.0, 100.0)],
        "iri_key long, week int, colupc string, u double, market_potential double",
    )
    got = {r.colupc: r.predicted_eq_units for r in M.logit_units(big).collect()}
    e = math.exp(-1.0)
    assert got["a"] == pytest.approx(100.0 / (1 + e))
    assert got["b"] == pytest.approx(100.0 * e / (1 + e))


def test_unfloored_shares_sum_to_one(spark, tables_dir):
    df = J.market_shares(spark, tables_dir).filter(F.col("market_potential").isNotNull())
    sums = df.groupBy("iri_key", "week").agg(
        (F.sum("share") + F.first("outside_share")).alias("s")
    )
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0

"""Reader and option cases: CSV missing tokens, unfloored shares, random effects in predictions."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from shelfcast.operators import markets as M
from shelfcast.sources.sales import read_sales


def test_csv_reader_maps_na_tokens_but_keeps_none_code(spark):
    folder = tempfile.mkdtemp(prefix="shelfcast-csv-")
    # a made-up delivery file with mixed-case headers and missing-value tokens
    with open(os.path.join(folder, "d.csv"), "w") as fh:
        fh.write("IRI_KEY,week,COLUPC,UNITS,PRICE,F,D,PR,VOL_EQ,LOAD_TS\n")
        fh.write("1,1400,a,NA,2.5,NONE,0,1,,2020-01-01 00:00:00\n")
        fh.write("1,1401,a,3,nan,A+,NULL,0,0.5,2020-01-02 00:00:00\n")
    rows = {r.week: r for r in read_sales(spark, folder, fmt="csv").collect()}
    assert rows[1400].units is None and rows[1400].f == "NONE" and rows[1400].vol_eq is None
    assert rows[1401].price is None and rows[1401].d is None and rows[1401].f == "A+"


def test_unfloored_shares_give_null_for_negative_outside_share(spark):
    rows = [(1, 1, "a", 10.0), (1, 2, "a", 100.0)]
    df = spark.createDataFrame(rows, "iri_key long, week int, colupc string, eq_units double")
    pot = M.market_potential(df, cutoff=2, multiplier=1.0)
    got = {r.week: r for r in M.logit_target(M.market_shares(df, pot), floor=None).collect()}
    assert got[1].logoutsideshare is None and got[1].sharedp is None
    assert got[2].logoutsideshare is None

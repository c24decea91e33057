"""Deliveries that come in parts, through several streams, or damaged (all made from the test tables)."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.columns import lenient_number
from shelfcast.jobs import ingest, streaming
from shelfcast.models import forecasters
from shelfcast.sources import products, sales
from shelfcast.sources.sales import SALES_SCHEMA, MissingColumnError, read_table
from shelfcast.streaming import upsert as U


def test_two_streams_into_one_table_lose_nothing(spark, small_tables_dir, tmp_path):
    delivered = spark.read.parquet(f"{small_tables_dir}/pos_weekly.parquet")
    up = U.sales_upsert(str(tmp_path / "table"))
    for half in (0, 1):
        inbox = str(tmp_path / f"inbox{half}")
        delivered.filter(F.pmod(F.xxhash64("IRI_KEY", "COLUPC"), F.lit(2)) == half).write.parquet(inbox)
        U.upsert_folder(spark, inbox, up, str(tmp_path / f"checkpoint{half}"))
    assert up.table(spark).count() == delivered.select("IRI_KEY", "WEEK", "COLUPC").distinct().count()


def test_a_table_of_several_files_is_streamed(spark, small_tables_dir, tmp_path):
    delivered = spark.read.parquet(f"{small_tables_dir}/pos_weekly.parquet")
    delivered.repartition(5).write.parquet(str(tmp_path / "pos_weekly.parquet"))
    got = streaming.upsert_pos_deliveries(spark, str(tmp_path))
    assert got.count() == ingest.ingest_pos_weekly(spark, small_tables_dir).count()


def test_a_missing_column_is_named(spark, small_tables_dir, tmp_path):
    delivered = spark.read.parquet(f"{small_tables_dir}/pos_weekly.parquet")
    delivered.drop("PRICE").write.parquet(str(tmp_path / "pos_weekly.parquet"))
    os.symlink(f"{small_tables_dir}/product_attrs.parquet", tmp_path / "product_attrs.parquet")
    for job in (ingest.ingest_pos_weekly, ingest.prepare_sales_frame, streaming.upsert_pos_deliveries):
        with pytest.raises(MissingColumnError, match="price"):
            job(spark, str(tmp_path))


def test_only_decimal_numbers_are_read_as_codes(spark):
    codes = spark.createDataFrame([("1",), ("2.5",), (" 3 ",), ("1D",), ("2f",), ("NaN",), ("A+",), (None,)], "c string")
    assert [r[0] for r in codes.select(lenient_number("c")).collect()] == [1.0, 2.5, 3.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_a_series_that_fails_fails_alone():
    values = np.array([[1.0], [-1.0], [3.0]])

    def forecast(at):
        if (values[at] < 0).any():
            raise ValueError("negative history")
        return values[at]

    paths, status = forecasters._by_series(forecast, 3)
    assert status == ["ok", "failed: ValueError", "ok"] and paths[1] is None and paths[2][0] == 3.0


def test_written_deliveries_keep_current_and_quarantined_rows(spark, small_tables_dir, tmp_path):
    found = sales.ingest_pos_weekly(spark, f"{small_tables_dir}/pos_weekly.parquet")
    written = found.write(str(tmp_path / "sales"))
    for part in ("current", "quarantine"):
        want, got = getattr(found, part), getattr(written, part)
        assert want.count() > 0 and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    assert {r.reason for r in written.quarantine.collect()} <= {
        "units_null", "units_negative", "price_null", "price_nan", "price_not_positive"}
    files = spark.read.parquet(str(tmp_path / "sales" / "quarantined=true"))
    assert files.count() == found.quarantine.count()


def test_repeated_product_codes_are_reported(spark, tmp_path):
    rows = [("1 ", "A"), ("1", "B"), ("1", "B"), ("2", "C")]
    sheet = spark.createDataFrame(rows, "UPC string, L5 string")
    written = products.product_dimension_split(sheet).write(str(tmp_path))
    assert {(r.colupc, r.brand) for r in written.products.collect()} == {("1", "A"), ("2", "C")}
    assert [(r.colupc, r.brand, r.copies) for r in written.duplicates.collect()] == [("1", "B", 2)]


def test_csv_files_are_shared_by_tasks_unless_a_field_holds_a_line_break(spark, tmp_path):
    # made up for the test: codes with a comma, quotes and a line break
    plain = ',IRI_KEY,WEEK,COLUPC,UNITS,PRICE\n' + "".join(f'{k},{k},1300,"a,""{k}""",1.0,2.0\n' for k in range(2000))
    (tmp_path / "plain.csv").write_text(plain)
    (tmp_path / "broken.csv").write_text(plain + '2000,2000,1300,"a\nb",1.0,2.0\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = {name: read_table(spark, str(tmp_path / f"{name}.csv"), SALES_SCHEMA, "csv") for name in ("plain", "broken")}
        assert found["plain"].rdd.getNumPartitions() > 4 and found["broken"].rdd.getNumPartitions() == 1
        codes = {name: {r.colupc for r in df.collect()} for name, df in found.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert codes["plain"] == {f'a,"{k}"' for k in range(2000)} and codes["broken"] == codes["plain"] | {"a\nb"}

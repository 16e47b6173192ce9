"""Declared-schema reads, CSV reports and the member number rules."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rebuy.functions.members import member_number
from rebuy.sources.files import csv_sink, csv_source
from rebuy.sources.warehouse import MissingColumnError, Warehouse


def test_missing_column_fails(spark, data_root):
    folder = tempfile.mkdtemp(prefix="rebuy-wh-", dir="/tmp")
    dates = spark.read.parquet(f"{data_root}/sf0.001/dim_date.parquet").drop("promoweek")
    dates.write.parquet(f"{folder}/dim_date.parquet")
    with pytest.raises(MissingColumnError, match="promoweek"):
        Warehouse(spark, folder).dim_date


def test_csv_report_has_header_and_row_index(spark):
    folder = tempfile.mkdtemp(prefix="rebuy-csv-", dir="/tmp")
    df = spark.createDataFrame([(2023, "b", 1.5), (2022, "z", None), (2022, "a", 2.0)], "y int, cat string, v double")
    csv_sink(df, f"{folder}/report", index_column="row_idx", order_by=("y", "cat"))
    lines = open(next(Path(f"{folder}/report").glob("part-*.csv"))).read().splitlines()
    assert lines[0] == "row_idx,y,cat,v"
    assert lines[1:] == ["1,2022,a,2.0", "2,2022,z,NA", "3,2023,b,1.5"]
    back = csv_source(spark, f"{folder}/report", schema=df.schema, drop_leading_index=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_member_number_rules(spark):
    texts = [" 0043 ", "10001", "+12", "-5", "N/A", "", "10001.0", "12O45", "-", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(member_number("t")).collect()]
    assert got == [43, 10001, 12, -5, None, None, None, None, None, None, None]


def test_non_member_report_is_written(spark, data_root):
    from rebuy.plans import sales

    report = sales.non_member_category_sales(spark, f"{data_root}/sf0.01")
    assert report.columns == ["promoyear", "minor_cat_desc", "sales"]
    assert report.filter(F.col("promoyear").isNull()).count() == 0


def test_scale_settings_size_partitions():
    from rebuy.session import scale_settings

    small = scale_settings(1 << 20)
    big = scale_settings(100 * (1 << 40))
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

"""Partitioned writes: rows go to their folders as they come, and the session stays as it was."""

from __future__ import annotations

import datetime as dt
import glob
import time
from decimal import Decimal

import pandas as pd
import pytest

from rebuy.plans import extracts
from rebuy.session import session_settings, write_table
from rebuy.sources.schemas import TABLE_SCHEMAS

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
HASH_JOIN = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def test_rows_are_written_while_the_task_still_reads(spark, tmp_path):
    path = str(tmp_path / "table")

    def rows(batches):
        for _ in batches:
            pass
        for _ in range(4):  # the last of them may wait in a buffer on its way to Spark
            yield pd.DataFrame({"n": range(50_000), "status": ["clean", "quarantined"] * 25_000, "begun": False})
        # A task that first sorted all of its rows would open no file before the last one.
        end = time.time() + 15
        while not (begun := bool(glob.glob(f"{path}/_temporary/**/status=*", recursive=True))) and time.time() < end:
            time.sleep(0.1)
        yield pd.DataFrame({"n": [-1], "status": ["clean"], "begun": [begun]})

    source = spark.range(1, numPartitions=1).mapInPandas(rows, "n long, status string, begun boolean")
    table = write_table(source, path, ("status",))
    assert table.filter("n = -1").first()["begun"]
    assert {r["status"]: r["count"] for r in table.groupBy("status").count().collect()} == {"clean": 100_001, "quarantined": 100_000}


def test_many_folders_hold_every_row(spark, tmp_path):
    source = spark.range(1000).selectExpr("id", "id % 40 as part")
    table = write_table(source, str(tmp_path / "table"), ("part",))
    assert sorted(map(tuple, table.select("id", "part").collect())) == [(i, i % 40) for i in range(1000)]


def test_settings_return_after_the_block(spark):
    before = spark.conf.get(WRITERS), spark.conf.get(HASH_JOIN)
    with pytest.raises(ValueError), session_settings(spark, {WRITERS: "7"}):
        assert spark.conf.get(WRITERS) == "7"
        raise ValueError
    with session_settings(spark, {HASH_JOIN: "1m"}), session_settings(spark, {HASH_JOIN: "2m"}):
        pass
    assert (spark.conf.get(WRITERS), spark.conf.get(HASH_JOIN)) == before


@pytest.fixture
def receipts(spark, tmp_path):
    """A made-up warehouse with one line for each reason, a repeated one and two clean ones."""
    day, stamp = dt.date(2023, 1, 2), dt.datetime(2023, 1, 2, 9)
    lines = [(1, 1, 5, 20230102), (2, 1, 5, 20990101), (3, 9, 5, 20230102), (4, 2, 5, 20230102), (5, 1, None, 20230102), (5, 1, None, 20230102), (6, 3, 5, 20230102)]
    tables = {
        "fact_transline": [(1, 1, member, code, 1, 1, 1, amount and Decimal(amount), date, stamp, 1) for code, member, amount, date in lines],
        "dim_date": [(20230102, day, 2023, 2023, 1)],
        "dim_member_hist": [(1, "0043"), (2, "N/A"), (3, " 76")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_quarantine_names_the_reason_however_members_are_joined(spark, receipts, broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        found = extracts.late_line_quarantine(spark, receipts).select("transaction_code", "reason").collect()
    assert sorted(map(tuple, found)) == [(2, "date"), (3, "member"), (4, "number"), (5, "amount"), (5, "amount")]

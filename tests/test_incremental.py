"""Incremental and streamed results equal the batch jobs after late lines, changed lookups and restarts."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rebuy.plans import repurchase, sales
from rebuy.plans.common import first_online_food_purchase
from rebuy.session import session_settings
from rebuy.sources import Warehouse
from rebuy.streaming import incremental
from rebuy.streaming import jobs as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _copied(source: str, folder: str, without: tuple[str, ...]) -> str:
    """A new folder with copies of the source's tables but for some; the source may be read-only."""
    Path(folder).mkdir(parents=True)
    for table in Path(source).glob("*.parquet"):
        if table.name not in without:
            shutil.copyfile(table, f"{folder}/{table.name}")
    return folder


@pytest.fixture
def growing(spark, data_root):
    """A warehouse whose receipt lines are a folder that lacks a tenth of them, over all days."""
    source = f"{data_root}/sf0.001"
    folder = _copied(source, tempfile.mkdtemp(prefix="rebuy-growing-", dir="/tmp") + "/warehouse", ("fact_transline.parquet",))
    lines = spark.read.parquet(f"{source}/fact_transline.parquet")
    early = "pmod(xxhash64(transaction_code), 10) > 0"
    lines.filter(early).coalesce(1).write.parquet(f"{folder}/fact_transline.parquet")
    return folder, lambda: lines.filter(f"not {early}").coalesce(1).write.mode("append").parquet(
        f"{folder}/fact_transline.parquet"
    )


def test_late_lines_reach_every_result(spark, growing):
    folder, add_late_lines = growing
    jobs = {
        incremental.incremental_daily_sales_merge: sales.member_daily_sales,
        streams.streaming_repurchase_durations: repurchase.repurchase_durations,
    }
    for job, batch in jobs.items():
        assert _rows(job(spark, folder)) == _rows(batch(spark, folder))
    before = _rows(streams.streaming_daily_lob_sales(spark, folder))
    add_late_lines()
    for job, batch in jobs.items():
        first = _rows(job(spark, folder))
        assert first == _rows(batch(spark, folder)) == _rows(job(spark, folder))
    after = streams.streaming_daily_lob_sales(spark, folder)
    days = spark.read.parquet(f"{folder}/dim_date.parquet")
    lines = spark.read.parquet(f"{folder}/fact_transline.parquet").filter("record_type = 1")
    assert sum(r[4] for r in before) < after.agg({"lines": "sum"}).first()[0] == lines.join(days, "date_id").count()


def _plain_lob_sales(spark, folder):
    wh = Warehouse(spark, folder)
    lines = wh.fact_transline.filter("record_type = 1").join(wh.dim_date, "date_id")
    return lines.groupBy("lob_id", "store_id", "date").agg(F.sum("transline_amount").alias("sales"), F.count("*").alias("lines"))


def test_lines_wait_for_their_member_and_day(spark, data_root):
    source, late = f"{data_root}/sf0.001", ("dim_member_hist.parquet", "mx_members.parquet", "dim_date.parquet")
    folder = _copied(source, tempfile.mkdtemp(prefix="rebuy-waiting-", dir="/tmp") + "/warehouse", late)
    jobs = {
        streams.streaming_first_purchase: lambda s, d: first_online_food_purchase(Warehouse(s, d)),
        streams.streaming_repurchase_durations: repurchase.repurchase_durations,
        streams.streaming_daily_lob_sales: _plain_lob_sales,
        incremental.incremental_daily_sales_merge: sales.member_daily_sales,
    }
    # First a quarter of the members and a day in ten are missing, then they are added.
    found = []
    for there in ("pmod(xxhash64({}), 20) > 4", "true"):
        for name in late:
            table = spark.read.parquet(f"{source}/{name}")
            kept = table.filter(there.format(table.columns[0]))
            kept.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
            spark.catalog.refreshByPath(f"{folder}/{name}")
        found.append([_rows(job(spark, folder)) for job in jobs])
        assert found[-1] == [_rows(batch(spark, folder)) for batch in jobs.values()]
    assert all(len(first) < len(then) for first, then in zip(*found, strict=True))


def test_changed_members_and_equal_lines_reach_the_merge(spark, data_root):
    folder = tempfile.mkdtemp(prefix="rebuy-changing-", dir="/tmp")
    source, changing = f"{data_root}/sf0.001", ("mx_members.parquet", "fact_transline.parquet")
    members, lines = (spark.read.parquet(f"{source}/{name}") for name in changing)
    sold = _rows(sales.member_daily_sales(spark, source).select("member_id").distinct())
    late, moved = sold[0][0], sold[1][0]
    twice = lines.unionByName(lines)  # every line was scanned twice
    level = F.when(F.col("memberid") == moved, F.lit("moved")).otherwise(F.col("lv")).alias("lv")
    versions = {
        "first": (members.filter(F.col("memberid") != late), twice),
        "members": (members.select(*(level if c == "lv" else c for c in members.columns)), twice),
        "amounts": (members, twice.withColumn("transline_amount", (F.col("transline_amount") + 1).cast("decimal(18,2)"))),
        "emptied": (members.filter(F.col("memberid") == late), lines),
    }
    for name, frames in versions.items():
        _copied(source, f"{folder}/{name}", changing)
        for file, frame in zip(changing, frames, strict=True):
            frame.coalesce(1).write.parquet(f"{folder}/{name}/{file}")
        merged = incremental.incremental_daily_sales(spark, f"{folder}/{name}", f"{folder}/state")
        assert _rows(merged) == _rows(sales.member_daily_sales(spark, f"{folder}/{name}")), name


def test_a_run_reads_new_lines_only_and_may_stop_anywhere(spark, growing, monkeypatch):
    folder, add_late_lines = growing
    read, replaced, sums, replace = [], [], incremental.line_sums, incremental._replace_months
    monkeypatch.setattr(incremental, "line_sums", lambda s, paths: read.append(len(paths)) or sums(s, paths))
    monkeypatch.setattr(incremental, "_replace_months", lambda *a: replaced.append(a[2]) or replace(*a))

    def merged():
        return _rows(incremental.incremental_daily_sales(spark, folder, f"{folder}/state"))

    def stop(*args):
        raise KeyboardInterrupt

    merged()
    merged()
    assert (len(read), len(replaced)) == (1, 1)  # the second run had nothing to do
    add_late_lines()
    wanted = _rows(sales.member_daily_sales(spark, folder))
    for step in ("_replace_months", "_commit"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(incremental, step, stop)
            merged()
    assert merged() == wanted
    assert read == [1, 1, 1, 1]
    merged()
    assert len(read) == 4


def test_sums_do_not_move_to_find_their_files(spark, growing, monkeypatch):
    folder, add_late_lines = growing
    plans, replace = [], incremental._replace_months
    monkeypatch.setattr(incremental, "_replace_months", lambda *a: plans.append(a[1]._jdf.queryExecution().toString()) or replace(*a))
    # The lines take more than this, the list of their files less.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3000"}):
        for _ in range(2):
            merged = _rows(incremental.incremental_daily_sales(spark, folder, f"{folder}/state"))
            assert merged == _rows(sales.member_daily_sales(spark, folder))
            add_late_lines()
    assert len(plans) == 2
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)

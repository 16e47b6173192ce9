"""Streaming jobs over receipt lines.

Each micro-batch is reduced by itself, on the keys that its lines carry: to the first
purchase time, the sales or the presence of a member version or store per trading day.
Members and days are looked up when the result is read.  So lines count however late they
come, and also when their member or day is added later than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators.durations import repurchase_durations
from rebuy.operators.lines import (
    FOOD,
    LineSpec,
    MemberSpec,
    calendar,
    filter_lines,
    first_time,
    member_numbers,
    member_profiles,
    rollup_to_members,
)
from rebuy.plans.common import FOOD_DAYS, FOOD_LINES, FOOD_MEMBERS
from rebuy.sources.warehouse import Source, Warehouse
from rebuy.streaming.common import read_updates, reduce_new_files, state_folder, stream_table

LONG = T.LongType()


def streaming_first_purchase(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Each non-employee's first online food purchase time, maintained from streamed lines."""
    keys = ["member_id", "date_id"]
    lines = filter_lines(stream_table(spark, warehouse_dir, "fact_transline"), LineSpec(lob_ids=(FOOD,), online=True))
    folder = state_folder(spark, "streaming_first_purchase", warehouse_dir)
    reduce_new_files(lines, lambda batch: batch.groupBy(keys).agg(F.min("transline_datetime").alias("transline_datetime")), folder)
    updates = read_updates(spark, folder, {"member_id": LONG, "date_id": LONG, "transline_datetime": T.TimestampNTZType()})

    wh = Warehouse(spark, warehouse_dir)
    profiles = member_profiles(wh.mx_members, MemberSpec(exclude=(), non_employee=True))
    numbers = member_numbers(wh.dim_member_hist)
    firsts = rollup_to_members(updates, wh.dim_date, numbers, date_cols=(), measures=(first_time(),), profiles=profiles)
    return firsts.select("member_id", F.col("first_time").alias("first_purchase"))


def streaming_daily_lob_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Daily sales and line counts per line of business and store from streamed sale lines."""
    keys = ["lob_id", "store_id", "date_id"]

    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy(keys).agg(F.sum("transline_amount").alias("sales"), F.count(F.lit(1)).alias("lines"))

    lines = filter_lines(stream_table(spark, warehouse_dir, "fact_transline"), LineSpec())
    folder = state_folder(spark, "streaming_daily_lob_sales", warehouse_dir)
    reduce_new_files(lines, sums, folder)
    updates = read_updates(
        spark, folder, {"lob_id": T.IntegerType(), "store_id": LONG, "date_id": LONG, "sales": T.DecimalType(28, 2), "lines": LONG}
    )
    days = Warehouse(spark, warehouse_dir).dim_date.select("date_id", "date")
    return updates.join(F.broadcast(days), "date_id").groupBy("lob_id", "store_id", "date").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales"), F.sum("lines").alias("lines")
    )


def streaming_repurchase_durations(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Food repurchase durations maintained from streamed lines.

    Each batch keeps the days on which its member versions bought.  Reading the table finds
    each member's two earliest ones and applies the global censoring span.
    """
    lines = filter_lines(stream_table(spark, warehouse_dir, "fact_transline"), FOOD_LINES)
    folder = state_folder(spark, "streaming_repurchase_durations", warehouse_dir)
    reduce_new_files(lines, lambda batch: batch.select("member_id", "date_id").distinct(), folder)
    updates = read_updates(spark, folder, {"member_id": LONG, "date_id": LONG})

    wh = Warehouse(spark, warehouse_dir)
    numbers = member_numbers(wh.dim_member_hist, FOOD_MEMBERS)
    visits = rollup_to_members(updates, calendar(wh.dim_date, FOOD_DAYS), numbers, by_member=True)
    return repurchase_durations(visits.withColumnRenamed("date", "trs_date"))

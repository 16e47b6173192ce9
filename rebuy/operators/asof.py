"""Attach to each row the latest row of another table from before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, history: DataFrame, key: str, time: str, history_time: str, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the columns of the latest ``history`` row of the same key, strictly before ``time``.

    Both tables are put in one order per key, and the last history row seen is carried
    forward, so no row is paired with all of its history.  Of history rows at the same
    time the one with the highest ``ties`` counts.  Those without a time never do, and rows
    without an earlier one keep NULLs.
    """
    added = [c for c in history.columns if c != key]
    events = history.filter(F.col(history_time).isNotNull()).select(
        key, F.col(history_time).alias("_at"), F.lit(1).alias("_kind"), F.struct(*ties).alias("_tie") if ties else F.lit(0).alias("_tie"),
        F.struct(*added).alias("_past"),
    )
    # Rows come before history of the same time, which is too late for them.
    asked = rows.select(key, F.col(time).alias("_at"), F.lit(0).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    order = Window.partitionBy(key).orderBy("_at", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = events.unionByName(asked, allowMissingColumns=True).withColumn("_past", F.last("_past", ignorenulls=True).over(order))
    return both.filter("_kind = 0").select("_row.*", *[F.col(f"_past.{c}").alias(c) for c in added])

"""Member features as they stood at the start of each month, from the year before.

Baskets are first added up per member and month; a month then counts for the twelve
snapshots after it.  So the cost follows the active months of members, not their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import output_path, write_table

BANDS = 5


def _member_months(baskets: DataFrame) -> DataFrame:
    """Figures per member, month and last snapshot that sees them.

    A basket whose lines fall on several days must count once per snapshot: each day's part
    counts it only until the next part is seen.
    """
    by_day = Window.partitionBy("member_id", "date").orderBy("transaction_code")
    parts = Window.partitionBy("member_id", "transaction_code", F.col("sales").isNull()).orderBy("date")
    month = F.trunc("date", "month")
    year_on = F.add_months(month, 12)
    rows = baskets.withColumns({
        "month": month, "year_on": year_on, "day": (F.row_number().over(by_day) == 1).cast("int"),
        "counted": F.least(year_on, F.trunc(F.lead("date").over(parts), "month")),
    })
    sums = F.struct(F.col("year_on").alias("until"), "day", "sales", "date", F.lit(0).alias("basket"))
    once = F.struct(
        F.col("counted").alias("until"), F.lit(0).alias("day"), F.lit(None).cast("decimal(28,2)").alias("sales"),
        F.lit(None).cast("date").alias("date"), F.lit(1).alias("basket"),
    )
    counts = F.col("sales").isNotNull() & (F.col("counted") > F.col("month"))
    rows = rows.select("member_id", "month", F.explode(F.when(counts, F.array(sums, once)).otherwise(F.array(sums))).alias("r"))
    return rows.groupBy("member_id", "month", "r.until").agg(
        F.sum("r.day").alias("days"), F.sum("r.sales").alias("sales"), F.max("r.date").alias("last_day"), F.sum("r.basket").alias("baskets")
    )


def yearly_figures(baskets: DataFrame) -> DataFrame:
    """``(snapshot_date, member_id, TotalScore, Freqs, AvgBasket, DaysSinceLast)`` from a year of baskets each.

    ``baskets`` has a row per ``(member_id, transaction_code, date)`` with ``sales``, NULL
    if no amount is known.  Snapshots run from the month after the first day to the month
    after the last one.
    """
    months = write_table(_member_months(baskets.withColumn("sales", F.col("sales").cast("decimal(28,2)"))), output_path(baskets.sparkSession, "member_months"))
    end = months.agg(F.add_months(F.max("month"), 1).alias("end"))
    seen = months.crossJoin(F.broadcast(end)).withColumn(
        "snapshot_date", F.explode(F.expr("sequence(add_months(month, 1), least(until, end), interval 1 month)"))
    )
    found = seen.groupBy("snapshot_date", "member_id").agg(
        F.sum("sales").cast("double").alias("TotalScore"), F.sum("days").cast("int").alias("Freqs"),
        F.sum("baskets").alias("baskets"), F.max("last_day").alias("last_day"),
    )
    return found.select(
        "snapshot_date", "member_id", "TotalScore", "Freqs", F.try_divide("TotalScore", "baskets").alias("AvgBasket"),
        F.datediff("snapshot_date", "last_day").alias("DaysSinceLast"),
    )


def purchase_bands(figures: DataFrame) -> DataFrame:
    """``figures`` with ``TotalQ``: the fifth of its snapshot that a member's ``Freqs`` falls into, 1 to 5.

    Members are counted per frequency, at most one row per day of the year and snapshot.
    """
    counts = figures.groupBy("snapshot_date", "Freqs").agg(F.count(F.lit(1)).alias("n"))
    snapshot = Window.partitionBy("snapshot_date")
    lower = F.sum("n").over(snapshot.orderBy("Freqs")) - F.col("n")
    band = F.expr(f"1 + ({BANDS} * lower) div members").cast("int")
    bands = counts.select("snapshot_date", "Freqs", lower.alias("lower"), F.sum("n").over(snapshot).alias("members"))
    return figures.join(F.broadcast(bands.select("snapshot_date", "Freqs", band.alias("TotalQ"))), ["snapshot_date", "Freqs"])

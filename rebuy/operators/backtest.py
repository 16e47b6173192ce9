"""Past chances to return, compared with who did return.

Members are first counted per pair of first and second day.  That table is bounded by the
days observed, so every cutoff can look at all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.durations import repurchase_durations
from rebuy.operators.kaplan_meier import curve_of
from rebuy.session import output_path, write_table

GROUP_DAYS = 30


def scored_returns(visits: DataFrame, horizon: int) -> DataFrame:
    """Expected and actual returns within ``horizon`` days after each month end.

    ``visits`` has distinct ``(member_id, trs_date)``.  At a cutoff only earlier days are
    known: members who have not returned get a chance from the curve of all members known by
    then, given their wait so far.  Those whose wait would pass the curve's end are left out.
    Returns ``(cutoff, waited_30, members, expected, returned)`` with waits in groups of 30
    days, for all cutoffs that ``horizon`` days of visits follow.
    """
    members = repurchase_durations(visits, keep_days=True)
    latest = visits.agg(F.date_sub(F.max("trs_date"), horizon).alias("latest"))
    pairs = members.groupBy("first_day", "second_day").agg(F.count(F.lit(1)).alias("k")).crossJoin(F.broadcast(latest))
    pairs = write_table(pairs, output_path(visits.sparkSession, "first_second_days"))
    ends = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.months_between("latest", "first_day")).cast("int"))), lambda m: F.last_day(F.add_months("first_day", m)))
    known = pairs.withColumn("cutoff", F.explode(ends)).filter(F.col("cutoff") <= F.col("latest"))
    back = F.coalesce(F.col("second_day") <= F.col("cutoff"), F.lit(False))
    soon = F.coalesce(F.col("second_day") <= F.date_add("cutoff", horizon), F.lit(False))
    known = known.withColumn("time", F.datediff(F.when(back, F.col("second_day")).otherwise(F.col("cutoff")), "first_day"))
    days = known.groupBy("cutoff", "time").agg(
        F.sum("k").alias("n_at"), F.sum(F.when(back, F.col("k")).otherwise(0)).alias("n_event"),
        F.sum(F.when(~back & soon, F.col("k")).otherwise(0)).alias("returned"),
    )
    curve = curve_of(days, ["cutoff"]).select("cutoff", "time", "n_censor", "survival")
    ordered = Window.partitionBy("cutoff").orderBy("time")
    # Survival never rises, so its least value up to a day is the value on that day.
    then = F.min("survival").over(ordered.rangeBetween(Window.unboundedPreceding, horizon))
    scored = curve.withColumns({"chance": 1.0 - F.try_divide(then, F.col("survival")), "longest": F.max("time").over(Window.partitionBy("cutoff"))})
    scored = scored.filter((F.col("n_censor") > 0) & (F.col("time") + horizon <= F.col("longest")))
    return scored.join(days.select("cutoff", "time", "returned"), ["cutoff", "time"]).groupBy(
        "cutoff", F.floor(F.col("time") / GROUP_DAYS).cast("int").alias("waited_30")
    ).agg(F.sum("n_censor").alias("members"), F.sum(F.col("n_censor") * F.col("chance")).alias("expected"), F.sum("returned").alias("returned"))

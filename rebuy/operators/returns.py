"""What members come back to, how often, and how likely: summaries beyond the second visit.

Like the curves, each summary first counts members per day of waiting.  Those tables are
bounded by the days of the observed window, so what follows is cheap at any member count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.dates import days_between


def next_returns(visits: DataFrame, start_lob: int) -> DataFrame:
    """Time and line of business of each member's first return after their start.

    ``visits`` has distinct ``(lob_id, member_id, trs_date)``.  The start is the member's
    first day in ``start_lob``; members without one are left out.  The first later day in
    any line is the return, into the lowest of its lines.  Members without a return have a
    NULL ``lob_id`` and are censored at the last day of all visits.  Returns
    ``(member_id, duration, lob_id)``.
    """
    own = Window.partitionBy("member_id")
    start = F.min(F.when(F.col("lob_id") == start_lob, F.col("trs_date"))).over(own)
    started = visits.withColumn("start", start).filter(F.col("start").isNotNull())
    later = F.when(F.col("trs_date") > F.col("start"), F.struct("trs_date", "lob_id"))
    members = started.groupBy("member_id", "start").agg(F.min(later).alias("back"))
    end = visits.agg(F.max("trs_date").alias("end"))
    back = F.coalesce("back.trs_date", "end")
    return members.crossJoin(F.broadcast(end)).select(
        "member_id", days_between("start", back).alias("duration"), F.col("back.lob_id").alias("lob_id")
    )


def cumulative_incidence(durations: DataFrame, horizons: Sequence[int], cause: str = "lob_id") -> DataFrame:
    """Share of members back by each horizon, by what they came back to.

    ``durations`` needs ``duration`` and ``cause`` (NULL if censored).  Coming back to one
    thing ends the wait for the others, so the shares of a horizon add up to one at most.
    Returns ``(time, cause, members, incidence)`` for every cause that occurs.
    """
    counts = durations.groupBy(F.col("duration").alias("time"), cause).agg(F.count(F.lit(1)).alias("k"))
    # One row per day and cause; the days of the window bound them.
    by_day = Window.orderBy(F.desc("time"))
    counts = counts.withColumn("at_risk", F.sum("k").over(by_day))
    days = counts.groupBy("time").agg(
        F.max("at_risk").alias("n"), F.coalesce(F.sum(F.when(F.col(cause).isNotNull(), F.col("k"))), F.lit(0)).alias("d")
    )
    before = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.product(1.0 - F.col("d") / F.col("n")).over(before), F.lit(1.0))
    shares = days.select("time", (left / F.col("n")).alias("share"))
    found = counts.filter(F.col(cause).isNotNull()).join(shares, "time").withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
    due = F.col("time") <= F.col("horizon")
    return found.groupBy(F.col("horizon").alias("time"), cause).agg(
        F.sum(F.when(due, F.col("k")).otherwise(0)).alias("members"),
        F.sum(F.when(due, F.col("k") * F.col("share")).otherwise(0.0)).alias("incidence"),
    )


def expected_visits(visits: DataFrame, days: Sequence[int], by: str = "lob_id") -> DataFrame:
    """Expected number of repeat visits per member within each number of ``days`` of the first.

    ``visits`` has distinct ``(by, member_id, trs_date)``.  Members are watched from their
    first visit to the last day of all visits; each day's visits are divided by the members
    watched for that long.  Returns ``(by, day, n_risk, visits)`` while any are watched.
    """
    own = Window.partitionBy(by, "member_id")
    end = visits.agg(F.max("trs_date").alias("end"))
    since = visits.withColumn("start", F.min("trs_date").over(own)).crossJoin(F.broadcast(end))
    first = F.col("trs_date") == F.col("start")
    # A member's first visit counts them as watched until the end, each later one as a visit on its day.
    day = F.when(first, days_between("start", "end")).otherwise(days_between("start", "trs_date"))
    table = since.groupBy(by, day.alias("day")).agg(F.count_if(first).alias("watched"), F.count_if(~first).alias("again"))
    marks = table.select(by).distinct().select(by, F.explode(F.array(*map(F.lit, days))).alias("day"), F.lit(True).alias("mark"))
    rows = table.withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    upto = Window.partitionBy(by).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(by).orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("n_risk", F.coalesce(F.sum("watched").over(onward), F.lit(0)))
    rate = F.try_divide(F.col("again"), F.when(F.col("again") > 0, F.col("n_risk")))
    rows = rows.withColumn("visits", F.coalesce(F.sum(rate).over(upto), F.lit(0.0)))
    return rows.filter(F.col("mark") & (F.col("n_risk") > 0)).select(by, F.col("day").cast("int"), "n_risk", "visits")


def return_chances(curve: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Chance to return within each horizon for members who have waited without a return so far.

    ``curve`` is a ``kaplan_meier`` curve.  Gives a row per distinct duration ``waited`` with
    ``chance_<horizon>`` columns, NULL where nobody was watched until the horizon's end.
    """
    steps = curve.withColumn("until", F.coalesce(F.lead("time").over(Window.orderBy("time")) - 1, "time"))
    daily = steps.select("survival", F.explode(F.sequence("time", "until")).alias("day"))
    chances = curve.select(F.col("time").alias("waited"), F.col("survival").alias("now"))
    for horizon in horizons:
        then = daily.select((F.col("day") - horizon).alias("waited"), F.col("survival").alias("then"))
        chance = (1.0 - F.try_divide("then", "now")).alias(f"chance_{horizon}")
        chances = chances.join(then, "waited", "left").select(*[c for c in chances.columns], chance)
    return chances.drop("now")


def monthly_flow(active: DataFrame, by: str = "lob_id") -> DataFrame:
    """Members who are active, new, retained, reactivated or lost against the month before.

    ``active`` has distinct ``(by, member_id, month)``, months as their first days.  Every
    month from the first to the last active one of ``by`` has a row.
    """
    own = Window.partitionBy(by, "member_id").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    next_month = F.add_months("month", 1)
    steps = active.withColumns({"before": before, "after": after, "next": next_month})
    kept = F.coalesce(F.add_months("before", 1) == F.col("month"), F.lit(False))
    gone = F.coalesce(F.col("after") != F.col("next"), F.lit(True))
    here = F.struct(
        F.col("month"), F.lit(1).alias("active"), F.col("before").isNull().cast("int").alias("new"), kept.cast("int").alias("retained"),
        (F.col("before").isNotNull() & ~kept).cast("int").alias("reactivated"), F.lit(0).alias("lost"),
    )
    left = F.struct(F.col("next").alias("month"), *(F.lit(0).alias(c) for c in ("active", "new", "retained", "reactivated")), F.lit(1).alias("lost"))
    events = steps.select(by, F.explode(F.when(gone, F.array(here, left)).otherwise(F.array(here))).alias("e")).select(by, "e.*")
    counts = ("active", "new", "retained", "reactivated", "lost")
    found = events.groupBy(by, "month").agg(*[F.sum(c).alias(c) for c in counts])
    # Each month with events is followed by the months without any, up to the next one or the last active one.
    whole = Window.partitionBy(by)
    last = F.max(F.when(F.col("active") > 0, F.col("month"))).over(whole)
    until = F.least(F.add_months(F.lead("month").over(whole.orderBy("month")), -1), "last")
    spans = found.withColumn("last", last).withColumn("until", until).filter("month <= last")
    months = spans.withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    # Rows without a value of ``by`` have their months but no counts.
    counted = (F.col("at") == F.col("month")) & F.col(by).isNotNull()
    return months.select(by, F.col("at").alias("month"), *[F.when(counted, F.col(c)).otherwise(0).alias(c) for c in counts])

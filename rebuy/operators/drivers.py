"""Which things that members have go with coming back sooner or later, each tested on its own.

A log-rank test needs, for every thing and day, its members still at risk.  Written as sums
over the thing's members, expected returns and variance only need running totals of the
whole group's risk table, looked up at each member's duration.  So a thing costs one row per
distinct duration of its members, whatever the number of days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.chisq import chi2_sf_column
from rebuy.operators.kaplan_meier import risk_table

ROUNDED = 6


def _running_totals(durations: DataFrame) -> DataFrame:
    """Per duration ``time``: totals up to it over the days with returns.

    ``hazard`` adds up d/n; ``spread`` and ``square`` the variance's factors of a thing's
    members and their square; ``days`` and ``at_risk`` the days on which a variance can
    arise and the members at risk on them, as whole numbers.
    """
    later = Window.orderBy(F.desc("time"))  # one row per day of the observed window
    upto = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = risk_table(durations).withColumn("n", F.sum("n_at").over(later))
    n, d = F.col("n").cast("double"), F.col("n_event").cast("double")
    varies = (F.col("n_event") > 0) & (F.col("n_event") < F.col("n"))
    factor = F.when(varies, d * (n - d) / (n - 1.0)).otherwise(0.0)
    return risk.select(
        F.col("time").alias("duration"),
        F.sum(d / n).over(upto).alias("hazard"),
        F.sum(factor / n).over(upto).alias("spread"),
        F.sum(factor / (n * n)).over(upto).alias("square"),
        F.sum(varies.cast("long")).over(upto).alias("days"),
        F.sum(F.when(varies, F.col("n")).otherwise(0)).over(upto).alias("at_risk"),
    )


def return_drivers(durations: DataFrame, owned: DataFrame, thing: str = "item_id") -> DataFrame:
    """Compare the members who have each ``thing`` with all others.

    ``durations`` has a row per member with ``duration`` and ``purchase``; ``owned`` the
    ``duration`` and ``purchase`` of each distinct member and ``thing``.  Returns
    ``(thing, members, observed, expected, statistic, p_value, adjusted_p)``.  The last is
    corrected for the number of tests by the false discovery rate.  Things whose members
    never differ from the others while returns occur aren't tested: their last three columns
    are NULL.
    """
    totals = F.broadcast(_running_totals(durations))  # one row per day of the observed window
    counts = owned.groupBy(thing, F.col("duration").cast("int").alias("duration")).agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.col("purchase").cast("long")).alias("back")
    )
    longer = F.sum("k").over(Window.partitionBy(thing).orderBy(F.desc("duration"))) - F.col("k")
    rows = counts.withColumn("longer", longer).join(totals, "duration")
    k = F.col("k")
    sums = rows.groupBy(thing).agg(
        F.sum("k").alias("members"), F.sum("back").alias("observed"), F.sum(k * F.col("hazard")).alias("expected"),
        # Two members are at risk together until the shorter of their durations.
        (F.sum(k * F.col("spread")) - F.sum(k * (k + 2 * F.col("longer")) * F.col("square"))).alias("variance"),
        # Others were at risk on a day that counts: decided in whole numbers, free of rounding.
        (F.max("at_risk") > F.sum(k * F.col("days"))).alias("tested"),
    )
    gap = F.col("observed") - F.col("expected")
    tested = sums.withColumn("statistic", F.when(F.col("tested"), F.try_divide(gap * gap, F.col("variance"))))
    tested = tested.withColumn("p", chi2_sf_column("statistic", F.when(F.col("tested"), F.lit(1))))
    return _adjusted(tested).select(
        thing, "members", "observed", "expected", "statistic", F.round("p", ROUNDED).alias("p_value"), F.round("adjusted", ROUNDED).alias("adjusted_p")
    )


def _adjusted(tests: DataFrame) -> DataFrame:
    """``tests`` with ``adjusted``: the least false discovery rate at which ``p`` still counts."""
    # One row per distinct p-value: no more than there are things, however many members.
    levels = tests.filter("p IS NOT NULL").groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    rank, total = F.sum("n").over(Window.orderBy("p")), F.sum("n").over(Window.partitionBy())
    levels = levels.select("p", (F.col("p") * total / rank).alias("rate"))
    levels = levels.select("p", F.least(F.lit(1.0), F.min("rate").over(Window.orderBy(F.desc("p")))).alias("adjusted"))
    return tests.join(levels, "p", "left")

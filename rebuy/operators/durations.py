"""Right-censored time to repurchase from member visit days.

The rules, shared by every repurchase job:

1. A visit is a distinct (member, day); a second purchase the same day is not
   a return.
2. Each member keeps their earliest two visits.
3. ``gap`` is the member's latest minus earliest kept day.
4. A member with ``gap > 0`` contributes ``(gap, 1)``; anyone else is censored.
   Under ``global_span`` the censoring time is the span of all members' kept
   days (latest minus earliest); under ``follow_up`` it is the last day in the
   input minus the member's own first day.

Members are independent, so the work is partitioned by member.  The top-2 per
member is a row-number window that Spark plans as a window group limit, which
trims each member to two rows on the map side before the shuffle; a member
with activity every day costs two rows per partition, not one per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.dates import days_between
from rebuy.functions.survival import censor_duration, purchase_flag

CENSORING = ("global_span", "follow_up")


def first_visits(
    visits: DataFrame,
    n: int = 2,
    owner: Sequence[str] = ("member_id",),
    day: str = "trs_date",
    tie: Sequence[str] = (),
) -> DataFrame:
    """The earliest ``n`` distinct visits of each owner, numbered from 1 as ``visit_no``.

    ``visits`` holds one row per (owner, day, *tie); ``tie`` orders visits on
    the same day.
    """
    w = Window.partitionBy(*owner).orderBy(F.col(day).asc(), *[F.col(c).asc_nulls_last() for c in tie])
    return visits.withColumn("visit_no", F.row_number().over(w)).filter(F.col("visit_no") <= n)


def visit_gap(kept: DataFrame, owner: Sequence[str] = ("member_id",), day: str = "trs_date") -> DataFrame:
    """Per owner: first and last kept day and the ``gap`` in days between them."""
    return (
        kept.groupBy(*owner)
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .withColumn("gap", days_between("first_day", "last_day"))
    )


def observation_bounds(kept: DataFrame, by: Sequence[str] = (), day: str = "trs_date") -> DataFrame:
    """Earliest and latest kept day (per ``by``) and the span between them."""
    return kept.groupBy(*by).agg(
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
        days_between(F.min(day), F.max(day)).alias("span_days"),
    )


def _attach(df: DataFrame, small: DataFrame, by: Sequence[str]) -> DataFrame:
    # ``small`` has one row per stratum (a single row without strata), so its
    # size is bounded by the number of strata and it is broadcast.
    if by:
        return df.join(F.broadcast(small), list(by))
    return df.crossJoin(F.broadcast(small))


def repurchase_durations(
    visits: DataFrame,
    censoring: str = "global_span",
    by: Sequence[str] = (),
    per_stratum: bool = False,
    day: str = "trs_date",
    keep_days: bool = False,
) -> DataFrame:
    """``(*by, member_id, duration, purchase)`` from distinct visits.

    ``visits`` has one row per (*by, member_id, day).  Without ``by`` the
    result has one row per member.  With ``by`` (a stratum such as the line of
    business) the member's first two visits are chosen across strata, ordered
    by day then stratum, and every stratum among them gets the member's
    outcome; ``per_stratum=True`` instead treats each stratum on its own, with
    its own span.  ``keep_days=True`` adds the member's ``first_day`` and
    ``second_day`` (NULL without a return), taken from the same kept visits.
    """
    if censoring not in CENSORING:
        raise ValueError(f"censoring must be one of {CENSORING}")
    by = list(by)
    owner = [*by, "member_id"] if per_stratum else ["member_id"]
    scope = by if per_stratum else []
    kept = first_visits(visits, 2, owner, day, tie=[] if per_stratum else by)
    members = visit_gap(kept, owner, day)
    if censoring == "global_span":
        bounds = kept.groupBy(*scope).agg(days_between(F.min(day), F.max(day)).alias("_censor"))
        members = _attach(members, bounds, scope)
        censor_at = F.col("_censor")
    else:
        ends = visits.groupBy(*scope).agg(F.max(day).alias("_end"))
        members = _attach(members, ends, scope)
        censor_at = days_between("first_day", "_end")
    days = [F.col("first_day"), F.when(F.col("gap") > 0, F.col("last_day")).alias("second_day")] if keep_days else []
    outcome = members.select(
        *owner,
        *days,
        censor_duration(F.col("gap"), censor_at).alias("duration"),
        purchase_flag(F.col("gap")).alias("purchase"),
    )
    if by and not per_stratum:
        pairs = kept.select(*by, "member_id").distinct()
        outcome = pairs.join(outcome, "member_id")
    day_cols = ["first_day", "second_day"] if keep_days else []
    return outcome.select(*by, "member_id", *day_cols, "duration", "purchase")

"""Selecting receipt lines and rolling them up to membership numbers.

Fact lines carry a surrogate member version and a ``date_id``.  Both are
looked up in dimensions with unique keys, so every job aggregates the lines on
their own keys first (``member_id``, ``date_id`` and whatever else it groups
by), then maps the much smaller result through the calendar and the member
versions, and aggregates again by membership number.  Partial aggregation runs
before the first shuffle, so a shared account that holds a large share of all
lines shrinks to at most one row per day before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.members import is_non_employee, member_number
from rebuy.functions.text import contains_ignore_case

# Business codes of the retail warehouse.
SALE = 1  # record_type of an ordinary sale line
SHARED_ACCOUNTS = (43, 76)  # membership numbers of shared non-member accounts
ONLINE_CASHIER_FLOOR = 999  # a cashier above this is the online channel
ORDINARY_MEMBER_FLOOR = 10000  # ordinary members have numbers above this
FOOD, WINE_SHOP, FUEL, PHARMACY = 1, 2, 3, 6  # lines of business
PREMIUM_WINE = ("WINE", "PRE 750")  # major and minor category fragments


@dataclass(frozen=True)
class LineSpec:
    """Which receipt lines a job reads."""

    record_types: tuple[int, ...] = (SALE,)
    lob_ids: tuple[int, ...] | None = None
    online: bool | None = None
    positive_only: bool = False
    categories: tuple[str, str] | None = None
    ignore_case: bool = True


@dataclass(frozen=True)
class CalendarSpec:
    """Which trading days a job reads; every bound is inclusive."""

    start: date | None = None
    end: date | None = None
    min_finyear: int | None = None
    promo_years: tuple[int, ...] | None = None
    promo_weeks: tuple[int, int] | None = None
    min_promoyear: int | None = None


@dataclass(frozen=True)
class MemberSpec:
    """Which membership numbers a job keeps."""

    exclude: tuple[int, ...] = SHARED_ACCOUNTS
    include: tuple[int, ...] | None = None
    above: int | None = None
    require_profile: bool = False
    non_employee: bool = False


def line_conditions(spec: LineSpec, date_ids: tuple[int, int] | None = None) -> list[Column]:
    """The line predicates of ``spec`` as separate conditions (categories excluded)."""
    cond: list[Column] = [F.col("record_type").isin(*spec.record_types)]
    if spec.lob_ids is not None:
        cond.append(F.col("lob_id").isin(*spec.lob_ids))
    if spec.online is True:
        cond.append(F.col("cashier") > ONLINE_CASHIER_FLOOR)
    elif spec.online is False:
        cond.append(F.col("cashier") <= ONLINE_CASHIER_FLOOR)
    if spec.positive_only:
        cond.append(F.col("transline_amount") > 0)
    if date_ids is not None:
        cond.append(F.col("date_id").between(date_ids[0], date_ids[1]))
    return cond


def filter_lines(lines: DataFrame, spec: LineSpec, date_ids: tuple[int, int] | None = None) -> DataFrame:
    """Apply the line predicates; they reach the Parquet scan as pushed filters."""
    out = lines
    for c in line_conditions(spec, date_ids):
        out = out.filter(c)
    return out


def category_items(items: DataFrame, major: str, minor: str, ignore_case: bool = True) -> DataFrame:
    """Items whose major and minor category contain the given fragments."""
    return items.filter(
        contains_ignore_case("major_cat_desc", major, ignore_case)
        & contains_ignore_case("minor_cat_desc", minor, ignore_case)
    )


def day_conditions(spec: CalendarSpec) -> list[Column]:
    """The calendar predicates of ``spec`` over ``date``, ``finyear``, ``promoyear``, ``promoweek``."""
    cond: list[Column] = []
    if spec.start is not None:
        cond.append(F.col("date") >= F.lit(spec.start))
    if spec.end is not None:
        cond.append(F.col("date") <= F.lit(spec.end))
    if spec.min_finyear is not None:
        cond.append(F.col("finyear") >= spec.min_finyear)
    if spec.min_promoyear is not None:
        cond.append(F.col("promoyear") >= spec.min_promoyear)
    if spec.promo_years is not None:
        cond.append(F.col("promoyear").isin(*spec.promo_years))
    if spec.promo_weeks is not None:
        cond.append(F.col("promoweek").between(*spec.promo_weeks))
    return cond


def calendar(dates: DataFrame, spec: CalendarSpec) -> DataFrame:
    """The calendar rows a job reads."""
    out = dates
    for c in day_conditions(spec):
        out = out.filter(c)
    return out


def date_id_bounds(spec: CalendarSpec, days: DataFrame | None = None) -> tuple[int, int] | None:
    """Bounds on ``date_id`` implied by a calendar filter, for scan pruning.

    They are read from the (day-sized) calendar ``days`` with one small aggregate, so
    any day key works.  The bounds only narrow the scan; the calendar join still decides
    which days count.
    """
    if days is None or not day_conditions(spec):
        return None
    row = days.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).first()
    return (int(row["lo"]), int(row["hi"])) if row["lo"] is not None else (0, -1)


def member_numbers(hist: DataFrame, spec: MemberSpec | None = None) -> DataFrame:
    """Member versions with a usable number: ``(member_id, membership_number)``.

    ``member_id`` is the surrogate key of the fact tables; versions whose
    number text does not read as an integer are left out.
    """
    numbered = hist.select("member_id", member_number("membership_num").alias("membership_number"))
    out = numbered.filter(F.col("membership_number").isNotNull())
    if spec is not None:
        out = filter_numbers(out, spec, "membership_number")
    return out


def number_conditions(spec: MemberSpec, col: str = "member_id") -> list[Column]:
    """The membership-number predicates of ``spec`` on column ``col``."""
    cond: list[Column] = []
    if spec.include is not None:
        cond.append(F.col(col).isin(*spec.include))
    if spec.exclude:
        cond.append(~F.col(col).isin(*spec.exclude))
    if spec.above is not None:
        cond.append(F.col(col) > spec.above)
    return cond


def filter_numbers(df: DataFrame, spec: MemberSpec, col: str = "member_id") -> DataFrame:
    """Keep or drop membership numbers as the spec says."""
    out = df
    for c in number_conditions(spec, col):
        out = out.filter(c)
    return out


def member_profiles(members: DataFrame, spec: MemberSpec, cols: Sequence[str] = ()) -> DataFrame:
    """Profiles keyed by membership number, as ``(memberid, *cols)``."""
    out = members
    if spec.non_employee:
        out = out.filter(is_non_employee("isemployee"))
    out = filter_numbers(out, spec, "memberid")
    return out.select("memberid", *cols)


@dataclass(frozen=True)
class Measure:
    """A measure aggregated per surrogate member first and merged after mapping."""

    name: str
    partial: Column
    merge: str  # "sum", "min" or "max"


def total_sales(amount: str = "transline_amount") -> Measure:
    return Measure("sales", F.sum(amount), "sum")


def line_count() -> Measure:
    return Measure("lines", F.count(F.lit(1)), "sum")


def first_time(col: str = "transline_datetime") -> Measure:
    return Measure("first_time", F.min(col), "min")


_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def rollup_to_members(
    lines: DataFrame,
    days: DataFrame | None,
    numbers: DataFrame,
    *,
    keys: Sequence[str] = (),
    date_cols: Sequence[str] = ("date",),
    measures: Sequence[Measure] = (),
    profiles: DataFrame | None = None,
    profile_cols: Sequence[str] = (),
    by_member: bool = False,
) -> DataFrame:
    """Aggregate lines by ``keys`` and membership number (and calendar columns).

    With ``by_member`` the final step is clustered on the membership number
    alone, so per-member windows that follow (first visits) reuse that
    partitioning instead of shuffling again.  After the first aggregation a
    member has at most one row per version, key and day, so even the busiest
    account adds only a few thousand rows to its task.

    ``days`` is the filtered calendar: one row per day, so its size is bounded
    by the calendar span and it is broadcast.  ``numbers`` and ``profiles`` grow
    with the member base; the optimizer picks their join strategy from runtime
    sizes.  Returns ``(*keys, member_id, *profile_cols, *date_cols, *measures)``
    with ``member_id`` holding the membership number.
    """
    pre_keys = [*keys, "member_id"] + (["date_id"] if days is not None else [])
    if measures:
        pre = lines.groupBy(*pre_keys).agg(*[m.partial.alias(m.name) for m in measures])
    else:
        pre = lines.select(*pre_keys).distinct()
    if days is not None:
        pre = pre.join(F.broadcast(days.select("date_id", *date_cols)), "date_id").drop("date_id")
    mapped = pre.join(numbers.select("member_id", "membership_number"), "member_id").drop("member_id")
    mapped = mapped.withColumnRenamed("membership_number", "member_id")
    if profiles is not None:
        mapped = mapped.join(
            profiles.select("memberid", *profile_cols), F.col("member_id") == F.col("memberid")
        ).drop("memberid")
    group = [*keys, "member_id", *profile_cols, *(date_cols if days is not None else ())]
    if by_member:
        mapped = mapped.repartition("member_id")
    if measures:
        return mapped.groupBy(*group).agg(*[_MERGE[m.merge](m.name).alias(m.name) for m in measures])
    return mapped.select(*group).distinct()

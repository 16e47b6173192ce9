"""Extracts shared by the jobs: member visits, daily sales, baskets, cohorts.

Parameters default to the business rules of the retail analyses (sale lines
only, shared accounts excluded); each job passes its own windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.members import is_non_employee
from rebuy.operators.lines import (
    FOOD,
    ORDINARY_MEMBER_FLOOR,
    CalendarSpec,
    LineSpec,
    Measure,
    MemberSpec,
    calendar,
    category_items,
    date_id_bounds,
    day_conditions,
    filter_lines,
    first_time,
    line_conditions,
    line_count,
    member_numbers,
    member_profiles,
    number_conditions,
    rollup_to_members,
    total_sales,
)
from rebuy.session import output_path, write_table
from rebuy.sources.warehouse import Warehouse

# Food lines from fiscal year 2022, ordinary members only.
FOOD_LINES = LineSpec(lob_ids=(FOOD,))
FOOD_DAYS = CalendarSpec(min_finyear=2022)
FOOD_MEMBERS = MemberSpec(above=ORDINARY_MEMBER_FLOOR)
FOOD_HORIZONS = (1, 7, 31, 360)

# The fuel window, 2022-07-31 to 2023-08-01, as used by the fuel and wine analyses.
FUEL_WINDOW = CalendarSpec(start=date(2022, 7, 31), end=date(2023, 8, 1))
PROFILED = MemberSpec(require_profile=True)

FEW_VERSIONS = 1000

# First online food purchase window of the online cohort, both ends inclusive.
COHORT_START = datetime(2021, 10, 31)
COHORT_END = datetime(2022, 11, 1)


def selected_lines(wh: Warehouse, lines: LineSpec, days: CalendarSpec) -> tuple[DataFrame, DataFrame]:
    """Filtered fact lines and the calendar rows they may join to."""
    cal = calendar(wh.dim_date, days)
    facts = filter_lines(wh.fact_transline, lines, date_id_bounds(days, cal))
    if lines.categories is not None:
        items = category_items(wh.dim_item, *lines.categories, ignore_case=lines.ignore_case)
        facts = facts.join(items.select("item_id"), "item_id", "left_semi")
    return facts, cal


def _profiles(wh: Warehouse, members: MemberSpec, cols: Sequence[str] = ()) -> DataFrame | None:
    if members.require_profile or members.non_employee or cols:
        return member_profiles(wh.mx_members, members, cols)
    return None


def member_visits(
    wh: Warehouse,
    lines: LineSpec,
    days: CalendarSpec,
    members: MemberSpec,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Distinct ``(*keys, member_id, trs_date)`` visits, member_id the membership number."""
    facts, cal = selected_lines(wh, lines, days)
    numbers = member_numbers(wh.dim_member_hist, members)
    visits = rollup_to_members(
        facts, cal, numbers, keys=keys, date_cols=("date",), profiles=_profiles(wh, members), by_member=True
    )
    return visits.withColumnRenamed("date", "trs_date")


def daily_sales(
    wh: Warehouse,
    lines: LineSpec = LineSpec(),
    days: CalendarSpec = CalendarSpec(),
    members: MemberSpec = PROFILED,
    with_level: bool = True,
) -> DataFrame:
    """``(lob_id, member_id, lv, trs_date, sales, lines)`` per line of business, member and day.

    ``sales`` skips NULL amounts (NULL when all are NULL); ``lines`` counts
    every line, repeats included.
    """
    facts, cal = selected_lines(wh, lines, days)
    numbers = member_numbers(wh.dim_member_hist, members)
    cols = ("lv",) if with_level else ()
    out = rollup_to_members(
        facts,
        cal,
        numbers,
        keys=("lob_id",),
        date_cols=("date",),
        measures=(total_sales(), line_count()),
        profiles=_profiles(wh, members, cols),
        profile_cols=cols,
    )
    return out.withColumnRenamed("date", "trs_date").select(
        "lob_id",
        "member_id",
        *cols,
        "trs_date",
        F.col("sales").cast("decimal(28,2)").alias("sales"),
        F.col("lines").cast("long").alias("lines"),
    )


def without_excluded(wh: Warehouse, facts: DataFrame, members: MemberSpec) -> DataFrame:
    """Drop the lines of excluded accounts in the scan, before anything moves.

    Baskets of a busy shared account do not shrink before the first shuffle as its days do.
    Excluded accounts have few versions; should they ever have more than ``FEW_VERSIONS``,
    their lines only go later, when numbers are looked up.
    """
    if not members.exclude:
        return facts
    excluded = member_numbers(wh.dim_member_hist).filter(F.col("membership_number").isin(*members.exclude))
    versions = [r["member_id"] for r in excluded.select("member_id").limit(FEW_VERSIONS + 1).collect()]
    return facts.filter(~F.col("member_id").isin(versions)) if 0 < len(versions) <= FEW_VERSIONS else facts


def baskets(
    wh: Warehouse,
    lines: LineSpec = LineSpec(lob_ids=(1, 2), online=True),
    days: CalendarSpec = CalendarSpec(),
    members: MemberSpec = MemberSpec(),
) -> DataFrame:
    """Basket value per ``(lob_id, member_id, promoyear, promoweek, transaction_code)``."""
    facts, cal = selected_lines(wh, lines, days)
    facts = without_excluded(wh, facts, members)
    numbers = member_numbers(wh.dim_member_hist, members)
    out = rollup_to_members(
        facts,
        cal,
        numbers,
        keys=("lob_id", "transaction_code"),
        date_cols=("promoyear", "promoweek"),
        measures=(total_sales(),),
        profiles=_profiles(wh, members),
    )
    return out.select(
        "lob_id",
        "member_id",
        "promoyear",
        "promoweek",
        "transaction_code",
        F.col("sales").cast("decimal(28,2)").alias("sales"),
    )


def first_online_food_purchase(wh: Warehouse) -> DataFrame:
    """``(member_id, first_purchase)``: each non-employee's first online food sale ever.

    Lines must fall on a calendar day and belong to a member version with a
    usable number and a profile whose employee flag is ``N``.
    """
    facts = filter_lines(wh.fact_transline, LineSpec(lob_ids=(FOOD,), online=True))
    numbers = member_numbers(wh.dim_member_hist)
    profiles = member_profiles(wh.mx_members, MemberSpec(exclude=(), non_employee=True))
    out = rollup_to_members(
        facts, wh.dim_date, numbers, date_cols=(), measures=(first_time(),), profiles=profiles
    )
    return out.select("member_id", F.col("first_time").alias("first_purchase"))


def online_food_cohort(wh: Warehouse, start: datetime = COHORT_START, end: datetime = COHORT_END) -> DataFrame:
    """Members whose first online food purchase falls in ``[start, end]``.

    The window applies after the minimum over all history, so a member who
    bought online before ``start`` is not a first-time buyer.  Comparing the
    timestamp with a midnight bound means only midnight of the end day counts.
    """
    firsts = first_online_food_purchase(wh)
    return firsts.filter(F.col("first_purchase").between(*(F.lit(str(t)).cast("timestamp_ntz") for t in (start, end))))


def in_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of cohort members (a left semi join on member_id)."""
    return df.join(cohort.select("member_id"), "member_id", "left_semi")


def sales_measures() -> tuple[Measure, ...]:
    return (total_sales(), line_count())


@dataclass(frozen=True, eq=False)
class Selection:
    """One named visit selection: which lines, days and members count, optionally within a cohort."""

    lines: LineSpec
    days: CalendarSpec
    members: MemberSpec
    cohort: DataFrame | None = None


def _all_of(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _by_selection(df: DataFrame, name: str, special: Sequence[str], narrow) -> DataFrame:
    """Apply ``narrow(rows, selection)`` to the rows of each selection in ``special`` only."""
    if not special:
        return df
    parts = [df.filter(~F.col(name).isin(*special))]
    parts += [narrow(df.filter(F.col(name) == s), s) for s in special]
    return reduce(DataFrame.unionByName, parts)


def selection_visits(wh: Warehouse, selections: Mapping[str, Selection], name: str = "selection") -> DataFrame:
    """Distinct ``(name, member_id, trs_date)`` visits of several selections from one scan of the lines.

    Each line is read once: it is dated through the broadcast calendar (one
    row per day) and tagged with every selection whose line and day rules it
    meets, then the tagged lines are reduced to distinct (selection, member
    version, day) rows with map-side partial aggregation, so hot accounts
    shrink to a row per day before the first shuffle.  That reduced table is
    written to the shared folder once, so the steps that treat selections
    differently read it rather than the lines again: category rules (an item
    semi join) run on the rows of the selections that have them, and member
    rules, profiles and cohorts become per-selection conditions after the
    membership numbers are looked up.  The result is clustered on the
    membership number, ready for per-member windows.

    Gives the same visits per selection as selecting each one on its own.
    """
    spark = wh.spark
    bounds = [date_id_bounds(sel.days, calendar(wh.dim_date, sel.days)) for sel in selections.values()]
    lines = wh.fact_transline
    if all(b is not None for b in bounds):
        lines = lines.filter(F.col("date_id").between(min(b[0] for b in bounds), max(b[1] for b in bounds)))
    # A line that no selection's line rules accept is dropped in the scan.
    lines = lines.filter(reduce(lambda a, b: a | b, [_all_of(line_conditions(s.lines)) for s in selections.values()]))
    days = wh.dim_date.select("date_id", "date", "finyear", "promoyear", "promoweek")
    dated = lines.join(F.broadcast(days), "date_id")
    tags = F.array(
        *[
            F.when(_all_of([*line_conditions(sel.lines), *day_conditions(sel.days)]), F.lit(label))
            for label, sel in selections.items()
        ]
    )
    categorised = [label for label, sel in selections.items() if sel.lines.categories is not None]
    item = F.when(F.col(name).isin(*categorised), F.col("item_id")) if categorised else F.lit(None)
    tagged = (
        dated.select("member_id", "date", "item_id", F.explode(F.array_compact(tags)).alias(name))
        .select(name, "member_id", F.col("date").alias("trs_date"), item.cast("bigint").alias("_item"))
        .distinct()
    )
    tagged = write_table(tagged, output_path(spark, "selection_visits"))

    def in_category(rows: DataFrame, label: str) -> DataFrame:
        spec = selections[label].lines
        items = category_items(wh.dim_item, *spec.categories, ignore_case=spec.ignore_case)
        return rows.join(items.select(F.col("item_id").alias("_item")), "_item", "left_semi")

    visits = _by_selection(tagged, name, categorised, in_category).drop("_item")
    numbers = member_numbers(wh.dim_member_hist)
    mapped = visits.join(numbers, "member_id").select(name, F.col("membership_number").alias("member_id"), "trs_date")
    profiled = [label for label, sel in selections.items() if sel.members.require_profile or sel.members.non_employee]
    if profiled:
        profiles = wh.mx_members.select("memberid", "isemployee")
        mapped = mapped.join(profiles, F.col("member_id") == F.col("memberid"), "left")
    cohorts = [label for label, sel in selections.items() if sel.cohort is not None]
    if cohorts:
        # One row per (member, selection) of each cohort; joined on both, so a
        # member's rows of other selections find no partner.
        tagged_cohorts = [
            selections[c].cohort.select("member_id", F.lit(c).alias(name), F.lit(True).alias("_in_cohort"))
            for c in cohorts
        ]
        members = reduce(DataFrame.unionByName, tagged_cohorts).distinct()
        mapped = mapped.join(members, ["member_id", name], "left")
    keep = F.lit(False)
    for label, sel in selections.items():
        cond = number_conditions(sel.members, "member_id")
        if label in profiled:
            cond.append(F.col("memberid").isNotNull())
        if sel.members.non_employee:
            cond.append(is_non_employee("isemployee"))
        if label in cohorts:
            cond.append(F.col("_in_cohort").isNotNull())
        keep = keep | ((F.col(name) == label) & _all_of(cond))
    kept = mapped.filter(keep).select(name, "member_id", "trs_date")
    return kept.repartition("member_id").distinct()

"""Repurchase analyses: how long after a first purchase members buy again.

Each analysis picks visit days from the sale lines, turns them into censored
durations (``rebuy.operators.durations``) and fits Kaplan-Meier curves
(``rebuy.operators.kaplan_meier``):

* food: food lines from fiscal year 2022, ordinary members (numbers > 10000);
* fuel: positive fuel lines 2022-07-31 to 2023-08-01 of profiled members;
* wine: as fuel, for premium 750 ml wine in the wine shop;
* online: first-time online food buyers (first purchase 2021-10-31 to
  2022-11-01), over their online food and wine visits from 2022-05-17;
* per line of business: the same cohort's online visits over the whole
  cohort window, ordinary members, stratified by line of business.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.members import normalised_level
from rebuy.operators.durations import first_visits as _first_visits
from rebuy.operators.durations import observation_bounds as _observation_bounds
from rebuy.operators.durations import repurchase_durations as _durations
from rebuy.operators.durations import visit_gap as _visit_gap
from rebuy.operators.kaplan_meier import (
    curve_grid as _curve_grid,
)
from rebuy.operators.kaplan_meier import (
    curve_points as _curve_points,
)
from rebuy.operators.kaplan_meier import (
    days_to_repurchase as _days_to_repurchase,
)
from rebuy.operators.kaplan_meier import (
    CURVE_COLUMNS,
    kaplan_meier,
    survival_at,
    with_repurchase_prob,
)
from rebuy.operators.lines import (
    FUEL,
    ORDINARY_MEMBER_FLOOR,
    PREMIUM_WINE,
    WINE_SHOP,
    CalendarSpec,
    LineSpec,
    MemberSpec,
    calendar,
    date_id_bounds,
    filter_lines,
    member_numbers,
    rollup_to_members,
)
from rebuy.plans.common import (
    FOOD_DAYS,
    FOOD_HORIZONS,
    FOOD_LINES,
    FOOD_MEMBERS,
    FUEL_WINDOW,
    PROFILED,
    Selection,
    in_cohort,
    member_visits,
    online_food_cohort,
    selection_visits,
)
from rebuy.session import output_path, write_table
from rebuy.sources.warehouse import Source, Warehouse

FUEL_HORIZONS = (1, 7, 31, 200, 300)
ONLINE_HORIZONS = (1, 7, 31, 300)
LOB_HORIZONS = (1, 7, 31, 360)
EXTENDED_HORIZONS = (1, 7, 31, 360, 2000)

ONLINE_LINES = LineSpec(lob_ids=(1, 2), online=True)
FUEL_LINES = LineSpec(lob_ids=(FUEL,), positive_only=True)
WINE_LINES = LineSpec(lob_ids=(WINE_SHOP,), positive_only=True, categories=PREMIUM_WINE)
ONLINE_CURVE_DAYS = CalendarSpec(start=date(2022, 5, 17), end=date(2022, 11, 1))
COHORT_DAYS = CalendarSpec(start=date(2021, 10, 31), end=date(2022, 11, 1))
LOB_MEMBERS = MemberSpec(above=ORDINARY_MEMBER_FLOOR, require_profile=True)


# ---- visit extracts -------------------------------------------------------


def food_visits(wh: Warehouse, lines: LineSpec = FOOD_LINES, days: CalendarSpec = FOOD_DAYS) -> DataFrame:
    return member_visits(wh, lines, days, FOOD_MEMBERS)


def fuel_visits(wh: Warehouse, days: CalendarSpec = FUEL_WINDOW) -> DataFrame:
    return member_visits(wh, FUEL_LINES, days, PROFILED)


def wine_visits(wh: Warehouse, days: CalendarSpec = FUEL_WINDOW) -> DataFrame:
    return member_visits(wh, WINE_LINES, days, PROFILED)


def online_visits(wh: Warehouse, days: CalendarSpec = ONLINE_CURVE_DAYS) -> DataFrame:
    visits = member_visits(wh, ONLINE_LINES, days, PROFILED)
    return in_cohort(visits, online_food_cohort(wh))


def lob_visits(wh: Warehouse) -> DataFrame:
    visits = member_visits(wh, ONLINE_LINES, COHORT_DAYS, LOB_MEMBERS, keys=("lob_id",))
    return in_cohort(visits, online_food_cohort(wh))


def food_durations(
    wh: Warehouse,
    censoring: str = "global_span",
    lines: LineSpec = FOOD_LINES,
    days: CalendarSpec = FOOD_DAYS,
) -> DataFrame:
    return _durations(food_visits(wh, lines, days), censoring)


def lob_durations(wh: Warehouse, per_stratum: bool = False) -> DataFrame:
    return _durations(lob_visits(wh), by=("lob_id",), per_stratum=per_stratum)


def food_curve(wh: Warehouse, lines: LineSpec = FOOD_LINES, days: CalendarSpec = FOOD_DAYS) -> DataFrame:
    return kaplan_meier(food_durations(wh, lines=lines, days=days))


def fuel_durations(wh: Warehouse, days: CalendarSpec = FUEL_WINDOW) -> DataFrame:
    return _durations(fuel_visits(wh, days))


def wine_durations(wh: Warehouse, days: CalendarSpec = FUEL_WINDOW) -> DataFrame:
    return _durations(wine_visits(wh, days))


def online_durations(wh: Warehouse, days: CalendarSpec = ONLINE_CURVE_DAYS) -> DataFrame:
    return _durations(online_visits(wh, days))


# ---- jobs ----------------------------------------------------------------


def first_two_visits(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Each food member's earliest two distinct purchase days, numbered 1 and 2."""
    kept = _first_visits(food_visits(Warehouse(spark, warehouse_dir)))
    return kept.select("member_id", "trs_date", F.col("visit_no").cast("int"))


def visit_gap(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Days between each food member's first and second purchase day (0 if none)."""
    kept = _first_visits(food_visits(Warehouse(spark, warehouse_dir)))
    return _visit_gap(kept).select("member_id", F.col("gap").cast("int"))


def repurchase_durations(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Food durations censored at the global span of the kept visit days."""
    return food_durations(Warehouse(spark, warehouse_dir))


def repurchase_durations_follow_up(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Food durations censored at each member's own follow-up."""
    return food_durations(Warehouse(spark, warehouse_dir), censoring="follow_up")


def observation_bounds(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Earliest and latest kept food visit day and their span."""
    kept = _first_visits(food_visits(Warehouse(spark, warehouse_dir)))
    return _observation_bounds(kept).select("start_date", "end_date", F.col("span_days").cast("int"))


def food_repurchase_curve(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """The full food Kaplan-Meier curve with band and repurchase probability, written as a table."""
    curve = with_repurchase_prob(food_curve(Warehouse(spark, warehouse_dir)))
    return write_table(curve, output_path(spark, "food_repurchase_curve"))


def food_repurchase_horizons(
    spark: SparkSession,
    warehouse_dir: Source,
    horizons: Sequence[int] = FOOD_HORIZONS,
    lines: LineSpec = FOOD_LINES,
    days: CalendarSpec = FOOD_DAYS,
) -> DataFrame:
    """Share of food members not yet back at 1, 7, 31 and 360 days, written as a table.

    ``lines`` and ``days`` choose another line of business, channel or window.
    """
    out = survival_at(food_curve(Warehouse(spark, warehouse_dir), lines, days), horizons)
    return write_table(out, output_path(spark, "food_repurchase_horizons"))


def survival_at_horizons(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """The food curve at 1, 7, 31, 360 and 2000 days, extended past the last duration."""
    return survival_at(food_curve(Warehouse(spark, warehouse_dir)), EXTENDED_HORIZONS, extend=True)


def curve_points(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Plot-ready step intervals of the food curve."""
    out = _curve_points(food_curve(Warehouse(spark, warehouse_dir)))
    return out.select("time_from", "time_to", "survival", "lower", "upper", "n_censor", "repurchase_prob")


def curve_grid(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """The food curve every 30 days from 0 to 720."""
    return _curve_grid(food_curve(Warehouse(spark, warehouse_dir)), step=30, until=720)


def fuel_repurchase_horizons(
    spark: SparkSession,
    warehouse_dir: Source,
    horizons: Sequence[int] = FUEL_HORIZONS,
    days: CalendarSpec = FUEL_WINDOW,
) -> DataFrame:
    """Fuel repurchase survival at 1, 7, 31, 200 and 300 days, written as a table."""
    curve = kaplan_meier(fuel_durations(Warehouse(spark, warehouse_dir), days))
    return write_table(survival_at(curve, horizons), output_path(spark, "fuel_repurchase_horizons"))


def wine_repurchase_horizons(
    spark: SparkSession,
    warehouse_dir: Source,
    horizons: Sequence[int] = FUEL_HORIZONS,
    days: CalendarSpec = FUEL_WINDOW,
) -> DataFrame:
    """Premium 750 ml wine repurchase survival at 1, 7, 31, 200 and 300 days."""
    return survival_at(kaplan_meier(wine_durations(Warehouse(spark, warehouse_dir), days)), horizons)


def online_cohort_repurchase_horizons(
    spark: SparkSession,
    warehouse_dir: Source,
    horizons: Sequence[int] = ONLINE_HORIZONS,
    days: CalendarSpec = ONLINE_CURVE_DAYS,
) -> DataFrame:
    """First-time online food buyers' repurchase survival at 1, 7, 31 and 300 days."""
    return survival_at(kaplan_meier(online_durations(Warehouse(spark, warehouse_dir), days)), horizons)


def lob_durations_per_stratum(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Online cohort durations computed inside each line of business separately."""
    return lob_durations(Warehouse(spark, warehouse_dir), per_stratum=True)


def lob_curves(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Kaplan-Meier curve per line of business for the online cohort."""
    return kaplan_meier(lob_durations(Warehouse(spark, warehouse_dir)), by=("lob_id",))


def lob_horizons(wh: Warehouse) -> DataFrame:
    curve = kaplan_meier(lob_durations(wh), by=("lob_id",))
    horizons = survival_at(curve, LOB_HORIZONS, by=("lob_id",))
    # Durations hold one row per line and member, so a line's risk set at its
    # first time is its member count: read from the curve, not the members.
    members = curve.groupBy("lob_id").agg(F.max("n_risk").alias("members"))
    return horizons.join(members, "lob_id")


def lob_repurchase_horizons(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Per line of business: survival at 1, 7, 31 and 360 days and member count."""
    return lob_horizons(Warehouse(spark, warehouse_dir))


def distinct_members_by_lob(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Exact distinct members per line of business in the online cohort's durations."""
    durations = lob_durations(Warehouse(spark, warehouse_dir))
    return durations.groupBy("lob_id").agg(F.count_distinct("member_id").alias("members"))


def lv_repurchase_horizons(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Fuel repurchase survival per loyalty level at 1, 7, 31, 200 and 300 days."""
    wh = Warehouse(spark, warehouse_dir)
    levels = wh.mx_members.select(F.col("memberid").alias("member_id"), normalised_level("lv").alias("lv"))
    durations = fuel_durations(wh).join(levels, "member_id")
    curve = kaplan_meier(durations, by=("lv",))
    return survival_at(curve, FUEL_HORIZONS, by=("lv",))


def curve_selections(wh: Warehouse) -> dict[str, Selection]:
    """The food, fuel, wine and online curves' visit selections, by curve name."""
    return {
        "food": Selection(FOOD_LINES, FOOD_DAYS, FOOD_MEMBERS),
        "fuel": Selection(FUEL_LINES, FUEL_WINDOW, PROFILED),
        "wine": Selection(WINE_LINES, FUEL_WINDOW, PROFILED),
        "online": Selection(ONLINE_LINES, ONLINE_CURVE_DAYS, PROFILED, cohort=online_food_cohort(wh)),
    }


def days_to_repurchase(spark: SparkSession, warehouse_dir: Source, share: float = 0.75) -> DataFrame:
    """First day by which ``share`` have bought again, for the food, fuel, wine and online curves.

    The four curves' visits come from one scan of the lines, each line tagged
    with the curves it belongs to; durations, censoring span and curve are
    then computed per curve, as if each were selected on its own.
    """
    wh = Warehouse(spark, warehouse_dir)
    selections = curve_selections(wh)
    visits = selection_visits(wh, selections, name="curve")
    durations = _durations(visits, by=("curve",), per_stratum=True)
    days = _days_to_repurchase(kaplan_meier(durations, by=("curve",)), share=share, by=("curve",))
    names = spark.createDataFrame([(n,) for n in selections], "curve string")
    return names.join(days, "curve", "left").select("curve", F.col("day").cast("int"))


def first_online_food_cohort(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Non-employees whose first online food sale falls in 2021-10-31 to 2022-11-01 midnight."""
    return online_food_cohort(Warehouse(spark, warehouse_dir))


def _points(curve: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return _curve_points(curve, by=by).select(
        *by, "time_from", "time_to", "survival", "lower", "upper", "n_censor", "repurchase_prob"
    )


def fuel_curve_points(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Plot-ready step intervals of the fuel repurchase curve."""
    return _points(kaplan_meier(fuel_durations(Warehouse(spark, warehouse_dir))))


def wine_curve_points(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Plot-ready step intervals of the premium 750 ml wine repurchase curve."""
    return _points(kaplan_meier(wine_durations(Warehouse(spark, warehouse_dir))))


def online_curve_points(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Plot-ready step intervals of the online cohort's repurchase curve."""
    return _points(kaplan_meier(online_durations(Warehouse(spark, warehouse_dir))))


def lob_curve_points(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Plot-ready step intervals of the online cohort's curve per line of business."""
    return _points(kaplan_meier(lob_durations(Warehouse(spark, warehouse_dir)), by=("lob_id",)), by=("lob_id",))


def member_repurchase_profile(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """One row per food member: first and second purchase day, duration, outcome and loyalty level.

    The member-level table behind the food curve, for analysts who attach
    their own features.  ``second_day`` is NULL for members who never came
    back (their duration is the censoring span); ``lv`` is NULL for members
    without a profile.  Both sides are keyed by member, so the profile join is
    one shuffle on ``member_id`` with no broadcast of a member-sized table.
    """
    wh = Warehouse(spark, warehouse_dir)
    durations = _durations(food_visits(wh), keep_days=True)
    levels = wh.mx_members.select(F.col("memberid").alias("member_id"), normalised_level("lv").alias("lv"))
    return durations.join(levels, "member_id", "left").select(
        "member_id", "first_day", "second_day", F.col("duration").cast("int"), "purchase", "lv"
    )


def weekly_repurchase_curves(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Food repurchase curves per promo week of the member's first purchase.

    Durations use the same global censoring span as the food curve, so the
    weekly curves split that curve by when members started and show whether
    repurchase speeds up or slows down over time.  The calendar (one row per
    day) is broadcast to label each member's first day.
    """
    wh = Warehouse(spark, warehouse_dir)
    durations = _durations(food_visits(wh), keep_days=True)
    weeks = wh.dim_date.select(F.col("date").alias("first_day"), "promoyear", "promoweek")
    labelled = durations.join(F.broadcast(weeks), "first_day")
    curve = kaplan_meier(labelled, by=("promoyear", "promoweek"))
    return curve.select("promoyear", "promoweek", *CURVE_COLUMNS)


def all_lines_visits(wh: Warehouse) -> DataFrame:
    """Distinct member days from fiscal 2022 over retail sale lines and pharmacy lines together.

    The visit side of the all-lines member sales table: any retail sale line
    or pharmacy line makes a visit, shared accounts excluded.  Each fact table
    is cut to ``(member_id, date_id)`` and de-duplicated on those keys before
    the two are combined, so neither the nine-column union nor its distinct
    is needed to find the days.
    """
    cal = calendar(wh.dim_date, FOOD_DAYS)
    bounds = date_id_bounds(FOOD_DAYS, cal)
    retail = filter_lines(wh.fact_transline, LineSpec(), bounds).select("member_id", "date_id")
    pharmacy = wh.fact_ph_transline.filter(F.col("date_id").between(*bounds)).select("member_id", "date_id")
    numbers = member_numbers(wh.dim_member_hist, MemberSpec())
    visits = rollup_to_members(retail.unionByName(pharmacy), cal, numbers, by_member=True)
    return visits.withColumnRenamed("date", "trs_date")


def all_lines_repurchase_horizons(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Repurchase survival over retail and pharmacy visits together at 1, 7, 31 and 360 days.

    The household view: a member counts as back when they buy anything again,
    in a store or at the pharmacy.
    """
    durations = _durations(all_lines_visits(Warehouse(spark, warehouse_dir)))
    return survival_at(kaplan_meier(durations), FOOD_HORIZONS)

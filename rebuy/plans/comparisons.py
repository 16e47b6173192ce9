"""Tests and models of what makes members come back sooner."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators.drivers import return_drivers
from rebuy.operators.durations import repurchase_durations
from rebuy.operators.hazards import hazard_ratios
from rebuy.operators.lines import (
    FOOD,
    ONLINE_CASHIER_FLOOR,
    CalendarSpec,
    LineSpec,
    MemberSpec,
    member_numbers,
    member_profiles,
    rollup_to_members,
    total_sales,
)
from rebuy.operators.logrank import logrank_test
from rebuy.operators.switching import month_number, monthly_spend, switch_effect
from rebuy.plans.common import FOOD_DAYS, FOOD_LINES, FOOD_MEMBERS, online_food_cohort, selected_lines, selection_visits
from rebuy.plans.repurchase import curve_selections, food_durations, food_visits
from rebuy.session import output_path, write_table
from rebuy.sources.warehouse import Source, Warehouse

COMPARISONS = {"online_food": ("online", "food"), "all": ("food", "fuel", "wine", "online")}
NO_ITEM = -1
HAZARD_FEATURES = ("TotalScore", "Freqs", "AvgBasket", "DaysSinceLast")


def cohort_curve_comparison(
    spark: SparkSession, warehouse: Source, comparisons: Mapping[str, Sequence[str]] = COMPARISONS
) -> DataFrame:
    """Log-rank test whether the named repurchase curves differ: food, fuel, wine and online.

    ``comparisons`` names two or more curves each.  Their visits come from one scan.
    """
    wh = Warehouse(spark, warehouse)
    named = {curve for curves in comparisons.values() for curve in curves}
    known = curve_selections(wh)
    if unknown := named - known.keys():
        raise ValueError(f"no such curve: {', '.join(sorted(unknown))}; there are {', '.join(known)}")
    visits = selection_visits(wh, {name: known[name] for name in known if name in named}, name="curve")
    durations = repurchase_durations(visits, by=("curve",), per_stratum=True)
    return logrank_test(durations, comparisons)


def repurchase_hazard_ratios(
    spark: SparkSession, warehouse: Source, features: Sequence[str] = HAZARD_FEATURES
) -> DataFrame:
    """How much each targeting feature speeds up or delays the second food purchase, the others held equal.

    A member with several rows in the feature file counts once, with the first of them.
    """
    wh = Warehouse(spark, warehouse)
    first = F.min_by(F.struct(*features), "row_idx").alias("f")
    known = wh.member_targeting.groupBy(F.col("MemberID").alias("member_id")).agg(first)
    rows = food_durations(wh).join(known, "member_id").select("duration", "purchase", *[f"f.{name}" for name in features])
    return hazard_ratios(write_table(rows, output_path(spark, "hazard_rows")), features)


def online_switch_effect(spark: SparkSession, warehouse: Source, around: int = 6) -> DataFrame:
    """Whether buying food online raises a store customer's spend or only moves it.

    Monthly food spend in stores and online around the first online purchase, beside that
    of members who shopped in stores before and in the same month and never online.
    """
    wh = Warehouse(spark, warehouse)
    lines, days = selected_lines(wh, LineSpec(), CalendarSpec())
    food, online = F.col("lob_id") == FOOD, F.col("cashier") > ONLINE_CASHIER_FLOOR
    lines = lines.filter(food | online).withColumns({"food": food, "online": online})
    days = days.withColumn("month", month_number("date"))
    numbers = member_numbers(wh.dim_member_hist, MemberSpec())
    sales = rollup_to_members(lines, days, numbers, keys=("food", "online"), date_cols=("month",), measures=(total_sales(),))
    spend = write_table(monthly_spend(sales), output_path(spark, "monthly_spend"))
    cohort = online_food_cohort(wh).select("member_id", month_number("first_purchase").alias("switch_month"))
    cohort = write_table(cohort, output_path(spark, "online_switches"))
    staff_free = member_profiles(wh.mx_members, MemberSpec(non_employee=True)).withColumnRenamed("memberid", "member_id")
    return switch_effect(spend, cohort, staff_free, around)


def first_basket_drivers(spark: SparkSession, warehouse: Source) -> DataFrame:
    """Which items in a member's first food purchase go with coming back sooner or later.

    Every item of the first day is tested against all members without it.
    """
    wh = Warehouse(spark, warehouse)
    members = repurchase_durations(food_visits(wh), keep_days=True).drop("second_day")
    members = write_table(members, output_path(spark, "first_purchases"))
    lines, days = selected_lines(wh, FOOD_LINES, FOOD_DAYS)
    # The first day's keys, one row per member version: all other lines drop out where they meet them.
    versions = member_numbers(wh.dim_member_hist, FOOD_MEMBERS).withColumnsRenamed({"member_id": "version", "membership_number": "member_id"})
    first = members.join(F.broadcast(days.select("date_id", F.col("date").alias("first_day"))), "first_day").join(versions, "member_id")
    first = first.select(F.col("version").alias("member_id"), "date_id", F.col("member_id").alias("number"), "duration", "purchase")
    items = lines.filter(F.col("item_id") != NO_ITEM).select("member_id", "date_id", "item_id").join(first, ["member_id", "date_id"])
    return return_drivers(members, items.select("item_id", "number", "duration", "purchase").distinct())

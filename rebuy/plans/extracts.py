"""Line-level extracts and data-quality jobs.

These return receipt lines (not aggregates): unioned retail and pharmacy
lines, category and profile extracts, calendar selections, the member-number
map, and the quarantine of lines that cannot feed the repurchase jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.members import member_number
from rebuy.operators.clashes import clashing_receipts
from rebuy.operators.lines import (
    FOOD,
    ORDINARY_MEMBER_FLOOR,
    PREMIUM_WINE,
    WINE_SHOP,
    CalendarSpec,
    LineSpec,
    MemberSpec,
    calendar,
    category_items,
    date_id_bounds,
    filter_lines,
    first_time,
    member_numbers,
    rollup_to_members,
    total_sales,
)
from rebuy.operators.skew import HOT_SHARE, balanced_join, hash_join_settings, hot_keys
from rebuy.operators.snapshots import purchase_bands, yearly_figures
from rebuy.operators.union import RETAIL_COLUMNS, conform_pharmacy, union_lines
from rebuy.plans.common import PROFILED, selected_lines
from rebuy.session import output_path, session_settings, write_table
from rebuy.sources.warehouse import Source, Warehouse

FISCAL_2022_ON = CalendarSpec(min_finyear=2022)
FISCAL_WEEKS = CalendarSpec(min_finyear=2022, promo_weeks=(9, 37))


def conform_pharmacy_lines(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Pharmacy lines padded to the retail line shape, repeats kept."""
    return conform_pharmacy(Warehouse(spark, warehouse_dir).fact_ph_transline)


def _member_sales_lines(wh: Warehouse, distinct: bool) -> DataFrame:
    cal = calendar(wh.dim_date, FISCAL_2022_ON)
    bounds = date_id_bounds(FISCAL_2022_ON, cal)
    retail = filter_lines(wh.fact_transline, LineSpec(), bounds).select(*RETAIL_COLUMNS)
    pharmacy = conform_pharmacy(wh.fact_ph_transline).filter(F.col("date_id").between(*bounds))
    lines = union_lines(retail, pharmacy, distinct=False)
    lines = lines.join(F.broadcast(cal.select("date_id", F.col("date").alias("trs_date"))), "date_id")
    if distinct:
        # Identical lines (all nine union columns equal) count once.
        lines = lines.distinct()
    numbers = member_numbers(wh.dim_member_hist, MemberSpec())
    # Hot versions are found on the raw member column of both fact tables, so
    # the detection reads one column and does not run the union's distinct.
    raw = retail.select("member_id").unionByName(pharmacy.select("member_id"))
    return balanced_join(lines, numbers, "member_id", hot=hot_keys(raw, "member_id")).select(
        "lob_id",
        F.col("membership_number").alias("member_id"),
        "trs_date",
        F.col("transline_amount").alias("sales"),
    )


def all_lines_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Retail and pharmacy lines from fiscal 2022 as ``(member_id, trs_date, sales)``, identical lines merged.

    Written as the member sales table.
    """
    out = _member_sales_lines(Warehouse(spark, warehouse_dir), distinct=True).drop("lob_id")
    return write_table(out, output_path(spark, "all_lines_sales"))


def union_all_lines(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Retail and pharmacy lines from fiscal 2022 with line of business, repeats kept."""
    return _member_sales_lines(Warehouse(spark, warehouse_dir), distinct=False)


def wine_category_lines(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Wine-shop sale lines of premium 750 ml wine with their categories as stored."""
    wh = Warehouse(spark, warehouse_dir)
    lines = filter_lines(wh.fact_transline, LineSpec(lob_ids=(WINE_SHOP,)))
    items = category_items(wh.dim_item, *PREMIUM_WINE)
    return balanced_join(lines, items, "item_id").select(
        "lob_id",
        "member_id",
        "transaction_code",
        "item_id",
        "transline_amount",
        "date_id",
        "major_cat_desc",
        "minor_cat_desc",
    )


def profiled_member_lines(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Sale lines of members with a profile, with loyalty level and employee flag as stored."""
    wh = Warehouse(spark, warehouse_dir)
    lines = filter_lines(wh.fact_transline, LineSpec())
    days = wh.dim_date.select("date_id", F.col("date").alias("trs_date"))
    numbers = member_numbers(wh.dim_member_hist)
    profiles = wh.mx_members.select(F.col("memberid").alias("membership_number"), "lv", "isemployee")
    # A number has one to three versions, so a number holding a share s of the
    # lines has a version holding at least s / 3: the hot numbers are among
    # the numbers of the versions that are hot at a third of the threshold.
    hot_versions = hot_keys(lines, "member_id", min_share=HOT_SHARE / 3)
    hot_numbers = [
        r[0]
        for r in numbers.filter(F.col("member_id").isin(*hot_versions)).select("membership_number").distinct().collect()
    ] if hot_versions else []
    dated = lines.join(F.broadcast(days), "date_id")
    numbered = balanced_join(dated, numbers, "member_id", hot=hot_versions)
    joined = balanced_join(numbered, profiles, "membership_number", hot=hot_numbers)
    return joined.select(
        F.col("membership_number").alias("member_id"),
        "trs_date",
        "lob_id",
        "transline_amount",
        "lv",
        "isemployee",
    )


def fiscal_week_lines(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Sale lines from fiscal 2022 in promo weeks 9-37, with calendar columns."""
    wh = Warehouse(spark, warehouse_dir)
    cal = calendar(wh.dim_date, FISCAL_WEEKS)
    lines = filter_lines(wh.fact_transline, LineSpec(), date_id_bounds(FISCAL_WEEKS, cal))
    known = wh.dim_member_hist.select("member_id")
    joined = balanced_join(lines.join(F.broadcast(cal), "date_id"), known, "member_id", "left_semi")
    return joined.select(
        "transaction_code", "member_id", "transline_amount", "date", "finyear", "promoyear", "promoweek"
    )


def number_map(hist: DataFrame) -> DataFrame:
    """``(member_id, membership_number, valid)`` for every member version."""
    number = member_number("membership_num")
    return hist.select("member_id", number.alias("membership_number"), number.isNotNull().alias("valid"))


def member_number_map(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Every member version with its normalised number; unusable versions are quarantined.

    Writes the mapping and the quarantine (versions without a valid number,
    with their original text) and returns the mapping.
    """
    wh = Warehouse(spark, warehouse_dir)
    mapping = write_table(number_map(wh.dim_member_hist), output_path(spark, "member_number_map"))
    rejected = wh.dim_member_hist.join(mapping.filter(~F.col("valid")).select("member_id"), "member_id")
    write_table(rejected, output_path(spark, "member_number_quarantine"))
    return mapping


REASONS = ("date", "member", "number", "amount")


def line_reasons(wh: Warehouse) -> DataFrame:
    """Every receipt line with the first reason it cannot be used, or NULL."""
    lines = wh.fact_transline
    days = wh.dim_date.select("date_id", F.lit(True).alias("_day"))
    numbers = number_map(wh.dim_member_hist).select("member_id", F.col("valid").alias("_valid"))
    tagged = balanced_join(lines.join(F.broadcast(days), "date_id", "left"), numbers, "member_id", "left")
    reason = (
        F.when(F.col("_day").isNull(), REASONS[0])
        .when(F.col("_valid").isNull(), REASONS[1])
        .when(~F.col("_valid"), REASONS[2])
        .when(F.col("transline_amount").isNull(), REASONS[3])
    )
    return tagged.withColumn("reason", reason).drop("_day", "_valid")


def late_line_quarantine(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Receipt lines that cannot feed the repurchase jobs, with the reason.

    All lines are written once, clean and quarantined ones to folders of their own; the
    quarantine is returned.
    """
    wh = Warehouse(spark, warehouse_dir)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    tagged = line_reasons(wh).withColumn("status", status)
    with session_settings(spark, hash_join_settings(spark)):
        lines = write_table(tagged, output_path(spark, "late_line_quarantine"), ("status",))
    return lines.filter("status = 'quarantined'").select("transaction_code", "member_id", "date_id", "reason")


def targeting_features(wh: Warehouse) -> DataFrame:
    """The member feature file with its leading row index dropped."""
    return wh.member_targeting.drop("row_idx")


def targeting_features_load(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Load member features with the declared schema, one typed row per file row."""
    return targeting_features(Warehouse(spark, warehouse_dir))


def cluster_labels(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Distinct marketing cluster labels in the feature file (NULL is a label if present)."""
    return Warehouse(spark, warehouse_dir).member_targeting.select("Cluster").distinct()


def shared_card_numbers(spark: SparkSession, warehouse: Source, minutes: int = 10) -> DataFrame:
    """Membership numbers that several shoppers use: receipts in different stores within ``minutes``.

    Shows which numbers the jobs should leave out as shared accounts.  Only tills in stores
    count.  Gives each such member's receipts, stores and clashing receipts, and when the
    first of them was.
    """
    wh = Warehouse(spark, warehouse)
    lines = filter_lines(wh.fact_transline, LineSpec(online=False))
    receipts = rollup_to_members(
        lines, None, member_numbers(wh.dim_member_hist), keys=("store_id", "transaction_code"), measures=(first_time(),)
    ).withColumnRenamed("first_time", "time")
    found = clashing_receipts(receipts, minutes)
    clash = F.when(F.col("clashes"), F.col("time"))
    # Per store first: the busiest number then has one row per store.
    stores = found.groupBy("member_id", "store_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.count(clash).alias("clashes"), F.min(clash).alias("first_clash")
    )
    members = stores.groupBy("member_id").agg(
        F.sum("receipts").alias("receipts"), F.count(F.lit(1)).alias("stores"),
        F.sum("clashes").alias("clashes"), F.min("first_clash").alias("first_clash"),
    )
    return members.filter("clashes > 0")


def monthly_targeting_features(spark: SparkSession, warehouse: Source) -> DataFrame:
    """Targeting features made from food sales: a snapshot at the start of each month, from the year before it.

    Written to the shared folder with a folder per snapshot, and read back.
    """
    wh = Warehouse(spark, warehouse)
    lines, days = selected_lines(wh, LineSpec(lob_ids=(FOOD,)), CalendarSpec())
    numbers = member_numbers(wh.dim_member_hist, MemberSpec(above=ORDINARY_MEMBER_FLOOR))
    baskets = rollup_to_members(lines, days, numbers, keys=("transaction_code",), measures=(total_sales(),), by_member=True)
    figures = purchase_bands(yearly_figures(baskets))
    columns = ["snapshot_date", F.col("member_id").alias("MemberID"), "TotalQ", "TotalScore", "Freqs", "AvgBasket", "DaysSinceLast"]
    written = write_table(figures.select(columns), output_path(spark, "monthly_targeting_features"), ("snapshot_date",))
    return written.select("snapshot_date", "MemberID", "TotalQ", "TotalScore", "Freqs", "AvgBasket", "DaysSinceLast")

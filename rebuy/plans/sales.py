"""Sales, basket and trip figures for members and segments.

All of them start from the member roll-up in ``rebuy.operators.lines``: lines
are summed per surrogate member and day (or receipt) first, then mapped to
membership numbers and summed again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.operators.lines import (
    FOOD,
    FUEL,
    PREMIUM_WINE,
    SHARED_ACCOUNTS,
    WINE_SHOP,
    CalendarSpec,
    LineSpec,
    MemberSpec,
    calendar,
    category_items,
    date_id_bounds,
    filter_lines,
    member_numbers,
    rollup_to_members,
    total_sales,
)
from rebuy.plans.common import (
    FUEL_WINDOW,
    baskets,
    daily_sales,
    in_cohort,
    online_food_cohort,
)
from rebuy.session import output_path
from rebuy.sources.files import CSV_OPTIONS, csv_sink
from rebuy.sources.warehouse import Source, Warehouse

KPI_DAYS = CalendarSpec(start=date(2021, 10, 1), end=date(2022, 11, 1))
TRAILING_YEAR_START = date(2022, 11, 1)
STAFF_FLOOR = 1000  # membership numbers at or below this are staff and test accounts
WINE_REPORT_LINES = LineSpec(record_types=(1, 4, 5), lob_ids=(WINE_SHOP,), categories=PREMIUM_WINE)
WINE_REPORT_DAYS = CalendarSpec(promo_years=(2022, 2023), promo_weeks=(9, 37))


def _avg(col: str):
    return F.avg(F.col(col).cast("double"))


def member_daily_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Daily sales per line of business, profiled member, loyalty level and day."""
    return daily_sales(Warehouse(spark, warehouse_dir))


def transaction_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Online food and wine basket values per member, promo week and receipt."""
    return baskets(Warehouse(spark, warehouse_dir))


def yearly_trips(basket_rows: DataFrame) -> DataFrame:
    """``(lob_id, member_id, promoyear, trips, spend)`` from baskets."""
    return basket_rows.groupBy("lob_id", "member_id", "promoyear").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("sales").cast("decimal(38,2)").alias("spend"),
    )


def member_yearly_trips(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Trips and spend per line of business, member and promo year (online baskets)."""
    return yearly_trips(baskets(Warehouse(spark, warehouse_dir)))


def member_loyalty(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Food baskets from promo year 2021 per member: count and mean value."""
    wh = Warehouse(spark, warehouse_dir)
    rows = baskets(wh, LineSpec(lob_ids=(FOOD,), online=True), CalendarSpec(min_promoyear=2021))
    return rows.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("trips"), _avg("sales").alias("mean_basket")
    )


def segment_figures(basket_rows: DataFrame) -> DataFrame:
    """Means per (lob_id, promoyear) plus one overall row with both keys NULL.

    ``mean_trips`` and ``mean_spend`` average member-years, ``mean_basket``
    averages baskets; NULL sales are skipped.  One pass: baskets roll up to
    member-years (trips, spend and the number of priced baskets), and one
    grouping-sets aggregation over those gives every segment and the overall
    row as sums and counts, so the baskets are read once.  A seed row with no
    weight keeps the overall row present when there are no baskets.
    """
    keys = ["lob_id", "promoyear"]
    years = basket_rows.groupBy("lob_id", "member_id", "promoyear").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("sales").alias("spend"),
        F.count("sales").alias("priced"),
    )
    seed = years.sparkSession.createDataFrame(
        [(None, None, None, None, None, True)],
        "lob_id int, promoyear int, trips long, spend decimal(38,2), priced long, _seed boolean",
    )
    rows = years.select(*keys, "trips", "spend", "priced", F.lit(False).alias("_seed")).unionByName(seed)
    sums = rows.groupingSets([keys, []], *keys).agg(
        F.sum(F.col("trips").cast("double")).alias("_trips"),
        F.count(F.when(~F.col("_seed"), 1)).alias("_years"),
        F.sum(F.col("spend").cast("double")).alias("_spend"),
        F.count("spend").alias("_spent"),
        F.sum("priced").alias("_priced"),
        F.min(F.col("_seed").cast("int")).alias("_only_seed"),
        F.grouping_id().alias("_g"),
    )
    sums = sums.filter((F.col("_g") != 0) | (F.col("_only_seed") == 0))
    return sums.select(
        *keys,
        F.try_divide(F.col("_trips"), F.col("_years").cast("double")).alias("mean_trips"),
        F.try_divide(F.col("_spend"), F.col("_priced").cast("double")).alias("mean_basket"),
        F.try_divide(F.col("_spend"), F.col("_spent").cast("double")).alias("mean_spend"),
    )


def segment_means(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Unweighted trip, basket and spend means per line of business and promo year, and overall."""
    return segment_figures(baskets(Warehouse(spark, warehouse_dir)))


def online_cohort_kpis(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """The online cohort's mean trips, basket and spend and member count per line and promo year."""
    wh = Warehouse(spark, warehouse_dir)
    rows = in_cohort(baskets(wh, days=KPI_DAYS), online_food_cohort(wh))
    years = yearly_trips(rows)
    keys = ["lob_id", "promoyear"]
    members = years.groupBy(*keys).agg(
        _avg("trips").alias("mean_trips"),
        _avg("spend").alias("mean_spend"),
        F.count(F.lit(1)).alias("members"),
    )
    basket_means = rows.groupBy(*keys).agg(_avg("sales").alias("mean_basket"))
    return members.join(basket_means, keys).select(*keys, "mean_trips", "mean_basket", "mean_spend", "members")


def net_sales_members(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """(line, member) pairs with positive or negative net sales over the fuel window."""
    daily = daily_sales(Warehouse(spark, warehouse_dir), days=FUEL_WINDOW)
    net = daily.groupBy("lob_id", "member_id").agg(F.sum("sales").cast("decimal(38,2)").alias("net"))
    sign = F.when(F.col("net") > 0, "positive").when(F.col("net") < 0, "negative")
    return net.select("*", sign.alias("sign")).filter(F.col("sign").isNotNull())


def visit_days(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Fuel visit days in the fuel window with the number of daily-sales rows behind each."""
    daily = daily_sales(
        Warehouse(spark, warehouse_dir), LineSpec(lob_ids=(FUEL,), positive_only=True), FUEL_WINDOW
    )
    return daily.groupBy("member_id", "trs_date").agg(F.count(F.lit(1)).alias("rows"))


def trailing_year_value(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Spend and daily-row count per line and member since 2022-11-01, numbers above 1000."""
    daily = daily_sales(
        Warehouse(spark, warehouse_dir),
        days=CalendarSpec(start=TRAILING_YEAR_START),
        members=MemberSpec(above=STAFF_FLOOR, require_profile=True),
    )
    return daily.groupBy("lob_id", "member_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("sales"),
        F.count(F.lit(1)).alias("rows"),
    )


def category_member_totals(wh: Warehouse, members: MemberSpec) -> DataFrame:
    """Premium wine sales per ``(promoyear, member_id, minor_cat_desc)`` in weeks 9-37."""
    cal = calendar(wh.dim_date, WINE_REPORT_DAYS)
    facts = filter_lines(wh.fact_transline, WINE_REPORT_LINES, date_id_bounds(WINE_REPORT_DAYS, cal))
    items = category_items(wh.dim_item, *PREMIUM_WINE).select("item_id", "minor_cat_desc")
    facts = facts.join(items, "item_id")
    numbers = member_numbers(wh.dim_member_hist, members)
    out = rollup_to_members(
        facts, cal, numbers, keys=("minor_cat_desc",), date_cols=("promoyear",), measures=(total_sales(),)
    )
    return out.select(
        "promoyear", "member_id", "minor_cat_desc", F.col("sales").cast("decimal(28,2)").alias("sales")
    )


def category_member_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Premium wine sales per promo year, member and minor category, all members."""
    return category_member_totals(Warehouse(spark, warehouse_dir), MemberSpec(exclude=()))


def category_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Premium wine sales per promo year and minor category, re-aggregated from member totals."""
    totals = category_member_totals(Warehouse(spark, warehouse_dir), MemberSpec(exclude=()))
    return totals.groupBy("promoyear", "minor_cat_desc").agg(
        F.sum("sales").cast("decimal(38,2)").alias("sales")
    )


NON_MEMBER_SCHEMA = "row_idx int, promoyear int, minor_cat_desc string, sales decimal(28,2)"


def non_member_category_sales(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Shared accounts' premium wine sales by promo year and minor category, written as CSV.

    The report carries a leading 1-based row index; the job returns the
    report as read back from the CSV, without the index.
    """
    totals = category_member_totals(
        Warehouse(spark, warehouse_dir), MemberSpec(include=SHARED_ACCOUNTS, exclude=())
    )
    report = totals.groupBy("promoyear", "minor_cat_desc").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales")
    )
    path = output_path(spark, "non_member_category_sales")
    csv_sink(report, path, index_column="row_idx", order_by=("promoyear", "minor_cat_desc"))
    back = spark.read.options(**CSV_OPTIONS).schema(NON_MEMBER_SCHEMA).csv(path)
    return back.drop("row_idx")


def approx_members_by_lob_month(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Approximate distinct members per line of business and month (HyperLogLog, 1% target error).

    The sketch merges partial results, so no shuffle by member is needed.
    """
    wh = Warehouse(spark, warehouse_dir)
    facts = filter_lines(wh.fact_transline, LineSpec())
    days = wh.dim_date.select("date_id", F.trunc("date", "month").alias("month"))
    pre = facts.select("lob_id", "member_id", "date_id").distinct()
    mapped = pre.join(F.broadcast(days), "date_id").join(member_numbers(wh.dim_member_hist, MemberSpec()), "member_id")
    return mapped.groupBy("lob_id", "month").agg(
        F.approx_count_distinct("membership_number", 0.01).alias("members")
    )


def approx_basket_quantiles(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Approximate median and 90th percentile of basket value per line of business.

    A basket is a (lob_id, transaction_code) with the sum of its sale lines;
    baskets with no known amount are dropped.  Quantile sketches merge
    partial results, with rank error at most 1/10000 of the basket count.
    """
    wh = Warehouse(spark, warehouse_dir)
    rows = (
        filter_lines(wh.fact_transline, LineSpec())
        .groupBy("lob_id", "transaction_code")
        .agg(F.sum("transline_amount").cast("double").alias("sales"))
        .filter(F.col("sales").isNotNull())
    )
    q = F.percentile_approx("sales", [0.5, 0.9], 10000)
    return rows.groupBy("lob_id").agg(q.alias("_q")).select(
        "lob_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def monthly_cohort_retention(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Share of each first-purchase month's members active in each later month."""
    wh = Warehouse(spark, warehouse_dir)
    facts = filter_lines(wh.fact_transline, LineSpec())
    days = wh.dim_date.select("date_id", F.trunc("date", "month").alias("month"))
    active = rollup_to_members(
        facts, days, member_numbers(wh.dim_member_hist, MemberSpec()), date_cols=("month",), by_member=True
    )
    first = F.min("month").over(Window.partitionBy("member_id"))
    tagged = active.select("member_id", "month", first.alias("cohort_month"))
    counts = tagged.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after")
    ).agg(F.count(F.lit(1)).alias("members"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("members"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_after", "members", (F.col("members") / size).alias("share"))

"""Monthly spend of members who start to buy online, against members who stay in stores.

Each member becomes one row with their spend per month, bounded by the months of the
calendar.  The months around a switch are then looked up in that row, so members are never
paired with their peers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_number(day: Column | str) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day)


def monthly_spend(sales: DataFrame) -> DataFrame:
    """``(member_id, store, web, ever_online)``: food spend by month number per channel.

    ``sales`` has a row per ``(member_id, month, food, online)`` with ``sales``.
    """

    def spent(channel: Column) -> Column:
        value = F.struct("month", F.coalesce(F.col("sales").cast("double"), F.lit(0.0)))
        return F.map_from_entries(F.collect_list(F.when(F.col("food") & channel, value)))

    return sales.groupBy("member_id").agg(
        spent(~F.col("online")).alias("store"), spent(F.col("online")).alias("web"), F.max("online").alias("ever_online")
    )


def switch_effect(spend: DataFrame, switches: DataFrame, peers: DataFrame, around: int = 6) -> DataFrame:
    """Mean spend from ``around`` months before a switch to as many after it.

    ``spend`` is a ``monthly_spend`` table, ``switches`` has ``(member_id, switch_month)`` and
    ``peers`` the ``member_id`` of those who may serve for comparison.  A switcher needs
    store sales before the switch month; a peer of that month needs them before and in it,
    and no online sale ever.  Returns ``(months_after, members, store_spend, online_spend,
    peer_spend)``: a switcher's peers count by their mean in the same month.
    """
    after = F.explode(F.sequence(F.lit(-around), F.lit(around))).alias("months_after")
    at = F.col("switch_month") + F.col("months_after")

    def spent(channel: str) -> Column:
        return F.coalesce(F.try_element_at(channel, at), F.lit(0.0))

    started = F.array_min(F.map_keys("store"))
    switchers = spend.join(switches, "member_id").filter(started < F.col("switch_month"))
    own = switchers.select("switch_month", "store", "web", after).groupBy("switch_month", "months_after").agg(
        F.count(F.lit(1)).alias("n"), F.sum(spent("store")).alias("store"), F.sum(spent("web")).alias("web")
    )
    # Every later month with store sales makes a member a peer of those who switched in it.
    stayed = spend.filter(~F.col("ever_online")).join(peers.select("member_id"), "member_id", "left_semi")
    months = F.explode(F.filter(F.map_keys("store"), lambda m: m > started)).alias("switch_month")
    stayed = stayed.select("store", months).join(F.broadcast(switches.select("switch_month").distinct()), "switch_month", "left_semi")
    means = stayed.select("switch_month", "store", after).groupBy("switch_month", "months_after").agg(F.avg(spent("store")).alias("peer"))
    both = own.join(means, ["switch_month", "months_after"], "left")
    with_peers = F.when(F.col("peer").isNotNull(), F.col("n"))
    return both.groupBy("months_after").agg(
        F.sum("n").alias("members"),
        (F.sum("store") / F.sum("n")).alias("store_spend"),
        (F.sum("web") / F.sum("n")).alias("online_spend"),
        (F.sum(F.col("peer") * with_peers) / F.sum(with_peers)).alias("peer_spend"),
    )

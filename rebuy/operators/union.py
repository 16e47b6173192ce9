"""Pharmacy and retail lines as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.lines import PHARMACY, SALE

# The nine columns shared by retail and conformed pharmacy lines.
RETAIL_COLUMNS = (
    "lob_id",
    "store_id",
    "member_id",
    "transaction_code",
    "posdept_id",
    "item_id",
    "record_type",
    "transline_amount",
    "date_id",
)

NO_DEPARTMENT = -1
NO_ITEM = -1


def conform_pharmacy(pharmacy: DataFrame) -> DataFrame:
    """Pad pharmacy lines to the retail shape: pharmacy line of business, no department or item, sale."""
    return pharmacy.select(
        F.lit(PHARMACY).cast("int").alias("lob_id"),
        "store_id",
        "member_id",
        "transaction_code",
        F.lit(NO_DEPARTMENT).cast("int").alias("posdept_id"),
        F.lit(NO_ITEM).cast("bigint").alias("item_id"),
        F.lit(SALE).cast("int").alias("record_type"),
        F.col("sale_amt").alias("transline_amount"),
        "date_id",
    )


def union_lines(retail: DataFrame, pharmacy: DataFrame, distinct: bool = True) -> DataFrame:
    """Union of retail and conformed pharmacy lines on the nine shared columns.

    ``distinct=True`` is SQL ``UNION``: lines equal in all nine columns, such
    as an item scanned twice on one receipt, count once.  ``distinct=False``
    keeps every input row.
    """
    out = retail.select(*RETAIL_COLUMNS).unionByName(pharmacy.select(*RETAIL_COLUMNS))
    return out.distinct() if distinct else out

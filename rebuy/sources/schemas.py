"""Declared schemas of the retail warehouse tables.

The jobs read every table with these schemas and fail early when a column is
missing, rather than letting Parquet fill it with NULLs.
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(18, 2)

FACT_TRANSLINE = _schema(
    ("lob_id", T.IntegerType()),
    ("store_id", T.LongType()),
    ("member_id", T.LongType()),
    ("transaction_code", T.LongType()),
    ("posdept_id", T.IntegerType()),
    ("item_id", T.LongType()),
    ("record_type", T.IntegerType()),
    ("transline_amount", MONEY),
    ("date_id", T.LongType()),
    ("transline_datetime", T.TimestampNTZType()),
    ("cashier", T.IntegerType()),
)

FACT_PH_TRANSLINE = _schema(
    ("store_id", T.LongType()),
    ("member_id", T.LongType()),
    ("transaction_code", T.LongType()),
    ("sale_amt", MONEY),
    ("date_id", T.LongType()),
)

DIM_DATE = _schema(
    ("date_id", T.LongType()),
    ("date", T.DateType()),
    ("finyear", T.IntegerType()),
    ("promoyear", T.IntegerType()),
    ("promoweek", T.IntegerType()),
)

DIM_MEMBER_HIST = _schema(
    ("member_id", T.LongType()),
    ("membership_num", T.StringType()),
)

MX_MEMBERS = _schema(
    ("memberid", T.LongType()),
    ("lv", T.StringType()),
    ("isemployee", T.StringType()),
)

DIM_ITEM = _schema(
    ("item_id", T.LongType()),
    ("major_cat_desc", T.StringType()),
    ("minor_cat_desc", T.StringType()),
)

MEMBER_TARGETING = _schema(
    ("row_idx", T.LongType()),
    ("MemberID", T.LongType()),
    ("TotalQ", T.IntegerType()),
    ("TotalScore", T.DoubleType()),
    ("Cluster", T.IntegerType()),
    ("Freqs", T.IntegerType()),
    ("AvgBasket", T.DoubleType()),
    ("DaysSinceLast", T.IntegerType()),
    ("Segment", T.StringType()),
)

MEMBER_TARGETING_HIST = _schema(
    ("snapshot_id", T.LongType()),
    ("MemberID", T.LongType()),
    ("snapshot_date", T.DateType()),
    ("TotalQ", T.IntegerType()),
    ("TotalScore", T.DoubleType()),
    ("Cluster", T.IntegerType()),
    ("Freqs", T.IntegerType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fact_transline": FACT_TRANSLINE,
    "fact_ph_transline": FACT_PH_TRANSLINE,
    "dim_date": DIM_DATE,
    "dim_member_hist": DIM_MEMBER_HIST,
    "mx_members": MX_MEMBERS,
    "dim_item": DIM_ITEM,
    "member_targeting": MEMBER_TARGETING,
    "member_targeting_hist": MEMBER_TARGETING_HIST,
}

"""Date and membership-number parsing."""

from __future__ import annotations

from datetime import date

from rebuy.functions.dates import parse_mdy, parse_ymd
from rebuy.functions.members import member_number


def test_parsing(spark):
    rows = spark.createDataFrame([("2022-7-31", "7-31-2022", " 0043 "), ("20220731", "7/31/2022", "10001\n"), ("x", "", "1.0")], "a string, b string, c string")
    found = rows.select(parse_ymd("a"), parse_mdy("b"), member_number("c")).collect()
    day = date(2022, 7, 31)
    assert [tuple(r) for r in found] == [(day, day, 43), (day, day, None), (None, None, None)]

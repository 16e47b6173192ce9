"""Date parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day layouts accepted by parse_ymd, tried in this order.
YMD_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd", "yyyy.M.d")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text: Column | str) -> Column:
    """Year-month-day text to DATE with common separators; junk gives NULL."""
    col = F.trim(_col(text).cast("string"))
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in YMD_FORMATS])


def parse_mdy(text: Column | str) -> Column:
    """Month-day-year text such as ``'7-31-2022'`` to DATE; junk gives NULL."""
    col = F.trim(_col(text).cast("string"))
    return F.coalesce(F.try_to_date(col, "M-d-yyyy"), F.try_to_date(col, "M/d/yyyy"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (``end - start``)."""
    return F.datediff(_col(end), _col(start))

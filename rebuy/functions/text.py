"""Category text matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape_like(fragment: str) -> str:
    return fragment.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ignore_case(text: Column | str, fragment: str, ignore_case: bool = True) -> Column:
    """``text LIKE '%fragment%'``, case-insensitive by default; NULL text fails."""
    col = F.col(text) if isinstance(text, str) else text
    pattern = f"%{_escape_like(fragment)}%"
    matched = col.ilike(pattern) if ignore_case else col.like(pattern)
    return F.coalesce(matched, F.lit(False))

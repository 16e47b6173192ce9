"""Right-censoring expressions for time-to-repurchase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_flag(gap: Column) -> Column:
    """1 when the member bought again (positive gap), else 0."""
    return F.when(gap > 0, F.lit(1)).otherwise(F.lit(0))


def censor_duration(gap: Column, censor_at: Column) -> Column:
    """The gap when positive, else the censoring time."""
    return F.when(gap > 0, gap).otherwise(censor_at).cast("int")

"""Constant-daily-rate (geometric) model of the time to repurchase.

A member who has not yet returned comes back on any given day with the same
chance ``p``.  Per segment ``p`` is the censored maximum-likelihood estimate
``sum(purchase) / sum(duration)``.  ``x`` counts the days without a return
before it, so a return on the very next day has ``x = 0``.  ``p = 0`` gives
NULL results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geometric_rate(durations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, p)`` with ``p = sum(purchase) / sum(duration)``."""
    return durations.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("purchase").cast("double")), F.sum(F.col("duration").cast("double"))).alias("p")
    )


def _points(rates: DataFrame, values: Sequence, name: str, dtype: str) -> DataFrame:
    # One row per segment and requested value: the values are parameters,
    # expanded in place on each (small) segment row.
    return rates.withColumn(name, F.explode(F.array(*[F.lit(v).cast(dtype) for v in values])))


def geometric_cdf(rates: DataFrame, days: Sequence[int]) -> DataFrame:
    """Chance of a return after at most ``x`` days without one: ``1 - (1 - p)^(x + 1)``."""
    out = _points(rates, days, "day", "int")
    prob = F.when(F.col("p") > 0, 1.0 - F.pow(1.0 - F.col("p"), F.col("day") + 1))
    return out.withColumn("prob", prob)


def geometric_pmf(rates: DataFrame, days: Sequence[int]) -> DataFrame:
    """Chance of a return after exactly ``x`` days without one: ``p (1 - p)^x``."""
    out = _points(rates, days, "day", "int")
    prob = F.when(F.col("p") > 0, F.col("p") * F.pow(1.0 - F.col("p"), F.col("day")))
    return out.withColumn("prob", prob)


def geometric_quantile(rates: DataFrame, shares: Sequence[float], eps: float = 1e-12) -> DataFrame:
    """Failures before the first return by which share ``q`` has returned.

    ``max(0, ceil(ln(1 - q) / ln(1 - p) - 1 - eps))``; 0 when ``p = 1``.
    """
    out = _points(rates, shares, "q", "double")
    raw = F.ceil(F.log(1.0 - F.col("q")) / F.log(1.0 - F.col("p")) - 1.0 - eps)
    days = F.when(F.col("p") >= 1, F.lit(0)).when(F.col("p") > 0, F.greatest(F.lit(0), raw))
    return out.withColumn("days", days.cast("long"))

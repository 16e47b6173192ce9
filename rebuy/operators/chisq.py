"""Chi-square upper tail probabilities for whole degrees of freedom.

Closed forms: for even ``k`` the tail is a finite Poisson sum, for odd ``k``
an ``erfc`` term plus a finite sum.  Everything is computed in log space so
that very large statistics (common on large data) do not underflow to 0 before
p-values are compared.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so the vectorised UDF below
# runs on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _logsumexp(values: list[float]) -> float:
    top = max(values)
    if top == -math.inf:
        return -math.inf
    return top + math.log(sum(math.exp(v - top) for v in values))


def _log_erfc(z: float) -> float:
    if z < 20.0:
        return math.log(math.erfc(z))
    z2 = z * z
    series = 1.0 - 1.0 / (2 * z2) + 3.0 / (4 * z2 * z2) - 15.0 / (8 * z2**3)
    return -z2 - math.log(z * math.sqrt(math.pi)) + math.log(series)


def chi2_logsf(x: float | None, k: int | None) -> float | None:
    """``log P(X >= x)`` for ``X`` chi-square with ``k`` degrees of freedom."""
    if x is None or k is None or k < 1 or (isinstance(x, float) and math.isnan(x)):
        return None
    if x <= 0:
        return 0.0
    h = x / 2.0
    if k % 2 == 0:
        return -h + _logsumexp([i * math.log(h) - math.lgamma(i + 1) for i in range(k // 2)])
    terms = [_log_erfc(math.sqrt(h))]
    terms += [-h + (i - 0.5) * math.log(h) - math.lgamma(i + 0.5) for i in range(1, (k + 1) // 2)]
    return _logsumexp(terms)


def chi2_sf(x: float | None, k: int | None) -> float | None:
    """``P(X >= x)`` for ``X`` chi-square with ``k`` degrees of freedom."""
    log_p = chi2_logsf(x, k)
    return None if log_p is None else math.exp(log_p)


@F.pandas_udf(T.DoubleType())
def chi2_sf_column(stat: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised ``chi2_sf`` for a small statistics table."""
    out = [
        chi2_sf(None if pd.isna(s) else float(s), None if pd.isna(d) else int(d))
        for s, d in zip(stat, df)
    ]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_logsf_column(stat: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised ``chi2_logsf`` for a small statistics table."""
    out = [None if pd.isna(s) or pd.isna(d) else chi2_logsf(float(s), int(d)) for s, d in zip(stat, df)]
    return pd.Series(out, dtype="float64")

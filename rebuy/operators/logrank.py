"""Log-rank test of whether several repurchase curves differ.

Durations are first counted per day and curve.  At each day the members at risk in all
compared curves share that day's returns in proportion to their numbers, which gives each
curve's expected returns and their covariances.  Only these sums, one row per comparison,
go into the test itself.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators.chisq import chi2_sf
from rebuy.operators.kaplan_meier import risk_table

# Ship this module to Python workers by value, as the chi-square helpers are.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDED = 6
TEST = T.StructType(
    [T.StructField("statistic", T.DoubleType()), T.StructField("df", T.IntegerType()), T.StructField("p_value", T.DoubleType())]
)


def _tested(observed: list[float], expected: list[float], covariance: list[float]) -> tuple[float | None, int, float | None]:
    """Statistic, degrees of freedom and p-value of one comparison."""
    used = [i for i, e in enumerate(expected) if e > 0][1:]  # leaving out any one gives the same
    if not used:
        return None, 0, None
    v = np.reshape(covariance, (len(expected), -1))[np.ix_(used, used)]
    u = np.subtract(observed, expected)[used]
    if np.linalg.matrix_rank(v, hermitian=True) < len(used):
        return None, len(used), None
    statistic = max(0.0, float(u @ np.linalg.solve(v, u)))
    return statistic, len(used), round(chi2_sf(statistic, len(used)), ROUNDED)


@F.pandas_udf(TEST)
def _logrank(observed: pd.Series, expected: pd.Series, covariance: pd.Series) -> pd.DataFrame:
    rows = [_tested(o, e, v) for o, e, v in zip(observed, expected, covariance, strict=True)]
    return pd.DataFrame(rows, columns=["statistic", "df", "p_value"]).astype({"df": "int32"})


def _compared(risk: DataFrame, comparisons: Mapping[str, Sequence[str]], curve: str) -> DataFrame:
    """Per comparison: observed and expected events and their covariances, in the order of its curves."""
    own = [
        F.when(F.col(curve).isin(*curves), F.struct(
            F.lit(comparison).alias("comparison"), F.array(*map(F.lit, curves)).alias("curves"),
            F.array_position(F.array(*map(F.lit, curves)), F.col(curve)).alias("place"),
        ))
        for comparison, curves in comparisons.items()
    ]
    risk = risk.withColumn("own", F.explode(F.array_compact(F.array(*own)))).select("own.*", "time", "n_at", "n_event")
    k = range(max(map(len, comparisons.values())))

    def placed(count: str, i: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("place") == i + 1, F.col(count))), F.lit(0))

    days = risk.groupBy("comparison", "curves", "time").agg(
        *[placed("n_at", i).alias(f"at{i}") for i in k], *[placed("n_event", i).alias(f"event{i}") for i in k]
    )
    # The days of the observed window bound the rows of a comparison.
    later = Window.partitionBy("comparison").orderBy(F.desc("time"))
    days = days.withColumns({f"n{i}": F.sum(f"at{i}").over(later).cast("double") for i in k})
    days = days.withColumns({"n": sum(F.col(f"n{i}") for i in k), "d": sum(F.col(f"event{i}") for i in k).cast("double")})
    spread = F.when(F.col("n") > 1, F.col("d") * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(0.0)
    share = [F.col(f"n{i}") / F.col("n") for i in k]
    return days.groupBy("comparison", "curves").agg(
        F.array(*[F.sum(f"at{i}") for i in k]).alias("members"),
        F.array(*[F.sum(f"event{i}") for i in k]).alias("observed"),
        F.array(*[F.sum(F.col("d") * share[i]) for i in k]).alias("expected"),
        F.array(*[F.sum(spread * share[i] * (float(i == j) - share[j])) for i in k for j in k]).alias("covariance"),
    )


def logrank_test(durations: DataFrame, comparisons: Mapping[str, Sequence[str]], curve: str = "curve") -> DataFrame:
    """Test the curves of each named comparison against each other.

    ``durations`` needs ``curve``, ``duration`` and ``purchase``; a member may be in several
    curves.  Returns a row per comparison and curve that has members: ``members``, returns
    ``observed`` and ``expected`` if the curves were alike, and the comparison's
    ``statistic``, degrees of freedom ``df`` and ``p_value``.  Statistic and p-value are NULL
    where the curves have no returns to compare.
    """
    for comparison, curves in comparisons.items():
        if len(set(curves)) < 2:
            raise ValueError(f"{comparison}: a comparison needs two curves or more")
    tested = _compared(risk_table(durations, [curve]), comparisons, curve)
    tested = tested.withColumn("test", _logrank(F.col("observed").cast("array<double>"), "expected", "covariance"))
    each = F.explode(F.arrays_zip(F.col("curves").alias("curve"), "members", "observed", "expected")).alias("own")
    return tested.select("comparison", each, "test.*").filter("own.members > 0").select(
        "comparison", F.col("own.curve").alias(curve), "own.members", "own.observed", "own.expected", "statistic", "df", "p_value"
    )

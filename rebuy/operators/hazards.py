"""Proportional hazards regression with tied times, fitted by repeated sums over the members.

The partial likelihood needs, for each duration, sums over the members still at risk and
over those who returned on that day.  Spark adds them up per day in one pass; the few
numbers per day go to the driver, which adds days together and takes a Newton step.  The
number of passes does not depend on the number of members.

Ties follow Efron: of ``d`` returns on a day the l-th sees the risk set less ``l/d`` of the
returning members.  The sums over ``l`` have closed forms, so a day with a billion returns
costs what one with twenty costs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.kaplan_meier import Z95

STEPS = 50
#: A Newton step that promises less than this share of a likelihood unit ends the fit.
CLOSE = 1e-12
#: No hazard ratio of one standard deviation goes beyond e to this power; a fit that does has no maximum.
LARGEST = 30.0


def tie_sums(least: float, count: int) -> tuple[float, float, float]:
    """Sums of ``log(x)``, ``1/x`` and ``1/x**2`` over x = least, least + 1, ... (``count`` terms).

    The smallest terms are added one by one, the rest by Stirling's series, written as
    differences so that many members at risk do not cost digits.
    """
    few = [least + i for i in range(min(count, 16))]
    logs, inverse, squares = (math.fsum(f(x) for x in few) for f in (math.log, lambda x: 1 / x, lambda x: 1 / (x * x)))
    count -= len(few)
    if count:
        b = least + len(few)
        a = b + count
        grown = math.log1p(count / b)

        def drop(power: int) -> float:
            return b**-power - a**-power

        logs += (b - 0.5) * grown + count * (math.log(a) - 1) - drop(1) / 12 + drop(3) / 360 - drop(5) / 1260
        inverse += grown + drop(1) / 2 + drop(2) / 12 - drop(4) / 120 + drop(6) / 252
        squares += count / (a * b) + drop(2) / 2 + drop(3) / 6 - drop(5) / 30 + drop(7) / 42
    return logs, inverse, squares


@dataclass
class Likelihood:
    value: float
    slope: np.ndarray
    information: np.ndarray


def _efron(days: np.ndarray, p: int) -> Likelihood:
    """The partial likelihood from one row of sums per day, latest day first.

    Each row has the number of returns, the returning members' summed features and, for
    all members of the day and for the returning ones, the sums of weights, of weighted
    features and of their weighted products.
    """
    upper = np.triu_indices(p)
    width = 1 + p + len(upper[0])
    value, slope, information = 0.0, np.zeros(p), np.zeros((p, p))
    at_risk = np.zeros(width)
    for row in days:
        at_risk = at_risk + row[1 + p : 1 + p + width]
        d, returned = row[0], row[1 + p + width :]
        if not d:
            continue

        def parts(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            products = np.zeros((p, p))
            products[upper] = sums[1 + p :]
            return sums[0], sums[1 : 1 + p], products + np.triu(products, 1).T

        s0, s1, s2 = parts(at_risk)
        e0, e1, e2 = parts(returned)
        # Risk sets of the day's returns are e0 / d times numbers that differ by one.
        unit = d / e0
        logs, inverse, squares = tie_sums(max(s0 * unit - d + 1, 1.0), int(d))
        inverse, squares = inverse * unit, squares * unit * unit
        mean, rest = e1 / e0, s1 - e1 * (s0 / e0)
        value -= logs - d * math.log(unit)
        slope += row[1 : 1 + p] - d * mean - rest * inverse
        cross = np.outer(mean, rest)
        information += d * e2 / e0 + (s2 - e2 * (s0 / e0)) * inverse
        information -= d * np.outer(mean, mean) + (cross + cross.T) * inverse + np.outer(rest, rest) * squares
    return Likelihood(value, slope, information)


def _likelihood(rows: DataFrame, features: Sequence[str], b: np.ndarray) -> Likelihood:
    """Sum the members per day and take the likelihood at coefficients ``b``."""
    x = [F.col(f) for f in features]
    score = sum((c * float(v) for c, v in zip(x, b, strict=True)), F.lit(0.0))
    weighed = rows.withColumns({"_score": score, "_weight": F.exp(score)})
    terms = [F.lit(1.0), *x, *(x[i] * x[j] for i in range(len(x)) for j in range(i, len(x)))]
    event = F.col("purchase") == 1
    sums = [F.sum(F.when(event, 1.0).otherwise(0.0)), *(F.sum(F.when(event, c).otherwise(0.0)) for c in x)]
    sums += [F.sum(F.col("_weight") * t) for t in terms]
    sums += [F.sum(F.when(event, F.col("_weight") * t).otherwise(0.0)) for t in terms]
    sums.append(F.sum(F.when(event, F.col("_score")).otherwise(0.0)))
    # One row per day of the observed window.
    days = weighed.groupBy("duration").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).collect()
    values = np.array([tuple(r)[1:] for r in sorted(days, key=lambda r: -r["duration"])], dtype=float)
    found = _efron(values[:, :-1], len(features))
    return Likelihood(found.value + values[:, -1].sum(), found.slope, found.information)


@dataclass(frozen=True)
class Hazard:
    """A feature's log hazard ratio for one standard deviation, and its standard error."""

    feature: str
    log_ratio: float | None
    std_err: float | None


def fit_hazards(rows: DataFrame, features: Sequence[str]) -> tuple[list[Hazard], int, int]:
    """Fit all ``features`` together; give them in order, with the numbers of rows and events used.

    ``rows`` needs ``duration``, ``purchase`` and the features.  Rows in which one is NULL,
    NaN or infinite are left out.  It is read once for the features' scale and once or twice
    a step, so store it first.  A constant feature stays out of the model, and where the
    likelihood has no unique finite maximum all stay without a ratio.
    """
    finite = [F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double")) & (F.abs(F.col(f).cast("double")) < math.inf) for f in features]
    rows = rows.select(F.col("duration"), "purchase", *[F.col(f).cast("double").alias(f) for f in features])
    for condition in finite:
        rows = rows.filter(condition)
    scale = rows.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("purchase"), F.lit(0)).alias("events"),
        *[f(c).alias(f"{n}{i}") for i, c in enumerate(features) for n, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))],
    ).first()
    used = [(i, f) for i, f in enumerate(features) if scale["n"] and scale[f"low{i}"] < scale[f"high{i}"] and scale[f"dev{i}"] > 0]
    fitted: dict[str, tuple[float, float]] = {}
    if used and scale["events"]:
        names = [f for _, f in used]
        scaled = [((F.col(f) - float(scale[f"mean{i}"])) / float(scale[f"dev{i}"])).alias(f) for i, f in used]
        fitted = _maximum(rows.select("duration", "purchase", *scaled), names)
    hazards = [Hazard(f, *fitted.get(f, (None, None))) for f in features]
    return hazards, int(scale["n"]), int(scale["events"])


def _maximum(rows: DataFrame, names: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Newton's method from 0, halving steps that would lower the likelihood."""
    b = np.zeros(len(names))
    now = _likelihood(rows, names, b)
    for _ in range(STEPS):
        if np.linalg.matrix_rank(now.information, hermitian=True) < len(names):
            return {}
        step = np.linalg.solve(now.information, now.slope)
        if now.slope @ step < CLOSE * max(1.0, abs(now.value)):
            errors = np.sqrt(np.diag(np.linalg.inv(now.information)))
            return {name: (float(v), float(e)) for name, v, e in zip(names, b, errors, strict=True)}
        while True:
            if np.abs(b + step).max() > LARGEST:
                return {}
            after = _likelihood(rows, names, b + step)
            if after.value >= now.value - CLOSE * abs(now.value):
                break
            step = step / 2
        b, now = b + step, after
    return {}


def hazard_ratios(rows: DataFrame, features: Sequence[str], z: float = Z95) -> DataFrame:
    """``(feature, hazard_ratio, lower, upper, n, n_event)``: the effect of one standard deviation."""
    hazards, n, events = fit_hazards(rows, features)

    def limits(h: Hazard) -> tuple[float | None, ...]:
        if h.log_ratio is None:
            return None, None, None
        return tuple(math.exp(h.log_ratio + side * h.std_err) for side in (0, -z, z))

    schema = "feature string, hazard_ratio double, lower double, upper double, n long, n_event long"
    return rows.sparkSession.createDataFrame([(h.feature, *limits(h), n, events) for h in hazards], schema)

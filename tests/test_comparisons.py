"""Log-rank tests and hazard ratios equal plain calculations over rows with ties."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rebuy.operators.hazards import fit_hazards, hazard_ratios, tie_sums
from rebuy.operators.logrank import logrank_test
from rebuy.plans import comparisons

DURATIONS = "member_id long, curve string, duration int, purchase int"


def plain_logrank(rows, curves):
    rows = [r for r in rows if r[1] in curves]
    observed, expected = np.zeros(len(curves)), np.zeros(len(curves))
    v = np.zeros((len(curves), len(curves)))
    for t in {r[2] for r in rows}:
        at = np.array([sum(r[1] == c and r[2] >= t for r in rows) for c in curves])
        back = np.array([sum(r[1] == c and r[2] == t and r[3] for r in rows) for c in curves])
        n, d = at.sum(), back.sum()
        observed, expected = observed + back, expected + d * at / n
        if n > 1:
            v += d * (n - d) / (n - 1) * (np.diag(at / n) - np.outer(at, at) / n**2)
    u = (observed - expected)[:-1]
    return observed, expected, u @ np.linalg.solve(v[:-1, :-1], u)


def test_logrank_equals_a_plain_calculation(spark):
    rng = random.Random(4)
    rows = [(i, c, rng.randint(1, 12) * k, rng.random() < 0.7) for i in range(60) for k, c in enumerate("abc", 1)]
    rows = [(i, c, d, int(p)) for i, c, d, p in rows]
    found = logrank_test(spark.createDataFrame(rows, DURATIONS), {"two": ("c", "a"), "all": ("a", "b", "c")}).collect()
    for name, curves in {"two": ("c", "a"), "all": ("a", "b", "c")}.items():
        observed, expected, statistic = plain_logrank(rows, curves)
        own = {r["curve"]: r for r in found if r["comparison"] == name}
        assert [own[c]["observed"] for c in curves] == observed.tolist()
        assert [own[c]["expected"] for c in curves] == pytest.approx(expected)
        assert {r["members"] for r in own.values()} == {60}
        assert [r["statistic"] for r in own.values()] == pytest.approx([statistic] * len(curves))
        assert {r["df"] for r in own.values()} == {len(curves) - 1}
    # Two curves: the chi-square tail with one degree of freedom.
    two = next(r for r in found if r["comparison"] == "two")
    assert two["p_value"] == pytest.approx(math.erfc(math.sqrt(two["statistic"] / 2)), abs=1e-6)


def test_logrank_without_anything_to_compare(spark):
    rows = [(1, "a", 5, 0), (2, "b", 7, 0), (3, "c", 3, 1), (4, "d", 3, 1)]
    durations = spark.createDataFrame(rows, DURATIONS)
    found = logrank_test(durations, {"none back": ("a", "b"), "one": ("a", "x"), "missing": ("x", "y"), "all at once": ("c", "d")})
    found = {(r["comparison"], r["curve"]): tuple(r)[2:] for r in found.collect()}
    assert found == {
        ("none back", "a"): (1, 0, 0.0, None, 0, None),
        ("none back", "b"): (1, 0, 0.0, None, 0, None),
        ("one", "a"): (1, 0, 0.0, None, 0, None),
        ("all at once", "c"): (1, 1, 1.0, None, 1, None),
        ("all at once", "d"): (1, 1, 1.0, None, 1, None),
    }
    with pytest.raises(ValueError, match="two curves"):
        logrank_test(durations, {"alone": ("a", "a")})


def test_unknown_curves_are_named(spark, data_root):
    with pytest.raises(ValueError, match="bread"):
        comparisons.cohort_curve_comparison(spark, f"{data_root}/sf0.001", {"x": ("food", "bread")})


@pytest.mark.parametrize(("least", "count"), [(1.0, 1), (1.5, 40), (3.2, 5), (1e6, 3), (1e9 + 0.5, 1), (250.25, 100_000)])
def test_sums_over_ties(least, count):
    x = least + np.arange(count)
    plain = [math.fsum(np.log(x)), math.fsum(1 / x), math.fsum(1 / x**2)]
    assert tie_sums(least, count) == pytest.approx(plain, rel=1e-11)


def plain_efron(x, duration, purchase, b):
    """Likelihood, slope and information, adding up each return's own risk set."""
    w = np.exp(x @ b)
    value, slope, information = 0.0, np.zeros(len(b)), np.zeros((len(b), len(b)))
    for t in np.unique(duration[purchase == 1]):
        risk, back = duration >= t, (duration == t) & (purchase == 1)
        d = back.sum()
        for k in range(d):
            share = np.where(back, 1 - k / d, 1.0) * risk * w
            mean = share @ x / share.sum()
            value -= math.log(share.sum())
            slope -= mean
            information += (x * share[:, None]).T @ x / share.sum() - np.outer(mean, mean)
        value, slope = value + (x[back] @ b).sum(), slope + x[back].sum(axis=0)
    return value, slope, information


def test_hazard_ratios_equal_a_plain_fit(spark):
    rng = np.random.default_rng(6)
    n = 400
    x = np.column_stack([rng.normal(5, 3, n), rng.integers(0, 4, n), np.full(n, 2.0)])
    duration = np.ceil(rng.exponential(12 * np.exp(-0.1 * x[:, 0] + 0.3 * x[:, 1]))).astype(int)
    purchase = (rng.random(n) < 0.8).astype(int)
    scaled = (x[:, :2] - x[:, :2].mean(axis=0)) / x[:, :2].std(axis=0)
    b = np.zeros(2)
    for _ in range(20):
        _, slope, information = plain_efron(scaled, duration, purchase, b)
        b = b + np.linalg.solve(information, slope)
    errors = np.sqrt(np.diag(np.linalg.inv(information)))

    rows = [(int(d), int(p), *map(float, f)) for d, p, f in zip(duration, purchase, x, strict=True)]
    rows += [(3, 1, None, 1.0, 2.0), (4, 1, math.nan, 1.0, 2.0), (5, 0, 1.0, math.inf, 2.0)]
    table = spark.createDataFrame(rows, "duration int, purchase int, a double, b double, same double")
    hazards, used, events = fit_hazards(table, ("a", "b", "same"))
    assert (used, events) == (n, purchase.sum())
    assert [h.log_ratio for h in hazards] == [pytest.approx(b[0]), pytest.approx(b[1]), None]
    assert [h.std_err for h in hazards] == [pytest.approx(errors[0]), pytest.approx(errors[1]), None]
    # A feature's unit does not matter.
    first = [tuple(r) for r in hazard_ratios(table, ("a", "b")).collect()]
    other = hazard_ratios(table.withColumn("a", table["a"] * 1000 - 7), ("a", "b")).collect()
    for found, wanted in zip(other, first, strict=True):
        assert tuple(found)[1:] == pytest.approx(wanted[1:])


def test_models_without_a_maximum(spark):
    schema = "duration int, purchase int, a double, b double"
    # Whoever has the larger value returns first; the second feature repeats the first.
    ordered = spark.createDataFrame([(10 - i, 1, float(i), 2.0 * i) for i in range(9)], schema)
    assert [h.log_ratio for h in fit_hazards(ordered, ("a",))[0]] == [None]
    assert [h.log_ratio for h in fit_hazards(ordered, ("a", "b"))[0]] == [None, None]
    assert [tuple(r)[1:] for r in hazard_ratios(ordered.limit(0), ("a",)).collect()] == [(None, None, None, 0, 0)]
    censored = spark.createDataFrame([(5, 0, 1.0, 1.0), (6, 0, 2.0, 1.0)], schema)
    assert fit_hazards(censored, ("a",))[1:] == (2, 0)

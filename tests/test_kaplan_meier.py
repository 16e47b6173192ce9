"""Kaplan-Meier curves and their readers against a plain-Python product-limit estimate.

The durations are small rows built here, with ties, censoring at the same
time as events, an event at day 0, a stratum with only censored members and
a stratum with one member.
"""

from __future__ import annotations

import math
import random

import pytest

from rebuy.operators.kaplan_meier import curve_grid, curve_points, kaplan_meier, survival_at

Z = 1.959963984540054


def brute_curve(rows):
    """{time: (n_risk, n_event, n_censor, survival, std_err)} for (duration, purchase) rows."""
    out, s, g = {}, 1.0, 0.0
    for t in sorted({d for d, _ in rows}):
        n = sum(1 for d, _ in rows if d >= t)
        e = sum(p for d, p in rows if d == t)
        c = sum(1 - p for d, p in rows if d == t)
        s *= 1.0 - e / n
        if n > e:
            g += e / (n * (n - e))
        out[t] = (n, e, c, s, s * math.sqrt(g) if s > 0 else None)
    return out


def brute_at(rows, horizons, extend):
    curve = brute_curve(rows)
    last = max(curve)
    hs = sorted(set(horizons))
    result = {}
    for i, h in enumerate(hs):
        if h > last and not extend:
            continue
        before = [t for t in curve if t <= h]
        prev = hs[i - 1] if i else None
        events = sum(p for d, p in rows if d <= h and (prev is None or d > prev))
        risk = sum(1 for d, _ in rows if d >= h)
        surv = curve[max(before)][3] if before else 1.0
        result[h] = (risk, events, surv)
    return result


def make_rows():
    rng = random.Random(7)
    rows = []
    # Stratum 1: many ties, events and censoring on the same days, an event at day 0.
    rows += [(1, rng.choice([0, 1, 1, 2, 3, 5, 5, 8, 13, 30]), rng.random() < 0.7) for _ in range(60)]
    rows += [(1, 0, True), (1, 5, False), (1, 5, True)]
    # Stratum 2: everyone censored.
    rows += [(2, d, False) for d in (4, 4, 9)]
    # Stratum 3: one member.
    rows += [(3, 12, True)]
    return [(k, d, int(p)) for k, d, p in rows]


@pytest.fixture(scope="module")
def durations(spark):
    return spark.createDataFrame(make_rows(), "k int, duration int, purchase int")


def by_stratum():
    out = {}
    for k, d, p in make_rows():
        out.setdefault(k, []).append((d, p))
    return out


def test_curve_matches_product_limit(durations):
    got = {(r["k"], r["time"]): r for r in kaplan_meier(durations, by=("k",)).collect()}
    expected = {(k, t): v for k, rows in by_stratum().items() for t, v in brute_curve(rows).items()}
    assert set(got) == set(expected)
    for key, (n, e, c, s, se) in expected.items():
        r = got[key]
        assert (r["n_risk"], r["n_event"], r["n_censor"]) == (n, e, c)
        assert r["survival"] == pytest.approx(s, abs=1e-12)
        if se is None:
            assert r["std_err"] is None and r["lower"] is None
        else:
            assert r["std_err"] == pytest.approx(se, abs=1e-12)
            assert r["upper"] <= 1.0


@pytest.mark.parametrize("extend", [False, True])
def test_survival_at_matches_brute_force(durations, extend):
    horizons = [0, 1, 5, 6, 30, 31, 12, 5]
    curve = kaplan_meier(durations, by=("k",))
    got = {(r["k"], r["time"]): r for r in survival_at(curve, horizons, by=("k",), extend=extend).collect()}
    expected = {
        (k, h): v for k, rows in by_stratum().items() for h, v in brute_at(rows, horizons, extend).items()
    }
    assert set(got) == set(expected)
    for key, (risk, events, surv) in expected.items():
        r = got[key]
        assert (r["n_risk"], r["n_event"]) == (risk, events)
        assert r["survival"] == pytest.approx(surv, abs=1e-12)


def test_survival_at_without_strata_and_on_empty_input(spark, durations):
    one = durations.filter("k = 1").drop("k")
    got = {r["time"]: r["survival"] for r in survival_at(kaplan_meier(one), [1, 7, 1000]).collect()}
    expected = brute_at(by_stratum()[1], [1, 7, 1000], False)
    assert got == pytest.approx({h: v[2] for h, v in expected.items()})
    empty = kaplan_meier(one.filter("duration < 0"))
    assert survival_at(empty, [1, 7], extend=True).count() == 0
    assert curve_grid(empty, step=3, until=9).count() == 0


def test_curve_grid_steps_and_carries_last_value(durations):
    curve = kaplan_meier(durations, by=("k",))
    got = {(r["k"], r["day"]): r["survival"] for r in curve_grid(curve, step=4, until=34, by=("k",)).collect()}
    for k, rows in by_stratum().items():
        brute = brute_curve(rows)
        for day in range(0, 35, 4):
            before = [t for t in brute if t <= day]
            assert got[(k, day)] == pytest.approx(brute[max(before)][3] if before else 1.0, abs=1e-12)
    assert len(got) == 3 * 9


def test_curve_points_chain_from_day_zero(durations):
    curve = kaplan_meier(durations, by=("k",))
    points = curve_points(curve, by=("k",)).collect()
    for k, rows in by_stratum().items():
        brute = brute_curve(rows)
        times = sorted(brute)
        mine = sorted((r for r in points if r["k"] == k), key=lambda r: r["time_from"])
        starts = ([0] if times[0] > 0 else []) + times
        assert [r["time_from"] for r in mine] == starts
        assert [r["time_to"] for r in mine] == starts[1:] + [None]
        for r in mine:
            expected = brute[r["time_from"]][3] if r["time_from"] in brute else 1.0
            assert r["survival"] == pytest.approx(expected, abs=1e-12)
            assert r["repurchase_prob"] == pytest.approx(1.0 - expected, abs=1e-12)

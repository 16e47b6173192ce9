"""Durations, curve, scores and a small tree against values worked out by hand.

All members and visit days are made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest

from rebuy.operators.durations import repurchase_durations
from rebuy.operators.kaplan_meier import days_to_repurchase, kaplan_meier

#: Days of January 2023 on which each member bought.
DAYS = {10001: (1, 2, 31), 10002: (1, 8), 10003: (3, 10), 10004: (5, 21), 10005: (2,), 10006: (18,)}


@pytest.fixture(scope="module")
def visits(spark):
    rows = [(m, date(2023, 1, d)) for m, days in DAYS.items() for d in days]
    return spark.createDataFrame(rows, "member_id long, trs_date date")


def _outcomes(df, *keys):
    return {tuple(r[k] for k in keys): (r["duration"], r["purchase"]) for r in df.collect()}


def test_both_censoring_modes(visits):
    returned = {(10001,): (1, 1), (10002,): (7, 1), (10003,): (7, 1), (10004,): (16, 1)}
    # The span ends on day 21: day 31 is a third visit.
    assert _outcomes(repurchase_durations(visits), "member_id") == {**returned, (10005,): (20, 0), (10006,): (20, 0)}
    follow_up = repurchase_durations(visits, "follow_up")
    assert _outcomes(follow_up, "member_id") == {**returned, (10005,): (29, 0), (10006,): (13, 0)}
    # The curve is exactly 0.25 at day 16.
    assert [r["day"] for r in days_to_repurchase(kaplan_meier(follow_up), share=0.75).collect()] == [16]


@pytest.mark.parametrize(
    ("visits_by_line", "together", "apart"),
    [
        # Another line of business four days later: both lines get the return.
        ({1: (1,), 2: (5,)}, {1: (4, 1), 2: (4, 1)}, None),
        # Both lines on the first day fill the first two visits, so the later return does not count.
        ({1: (1, 9), 2: (1,)}, {1: 0, 2: 0}, {1: (8, 1)}),
        # A tie on the second day goes to the smaller line.
        ({1: (1, 5), 2: (5,)}, {1: (4, 1)}, None),
    ],
)
def test_visits_across_lines(spark, visits_by_line, together, apart):
    rows = [(line, 10001, date(2023, 1, d)) for line, days in visits_by_line.items() for d in days]
    visits = spark.createDataFrame(rows, "lob_id int, member_id long, trs_date date")
    got = {k[0]: v for k, v in _outcomes(repurchase_durations(visits, by=("lob_id",)), "lob_id").items()}
    assert {k: v if isinstance(together[k], tuple) else v[1] for k, v in got.items()} == together
    if apart:
        alone = _outcomes(repurchase_durations(visits, by=("lob_id",), per_stratum=True), "lob_id")
        assert all(alone[(k,)] == v for k, v in apart.items())

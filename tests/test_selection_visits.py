"""Visits of several selections from one scan equal the visits selected one at a time."""

from __future__ import annotations

import pytest

from rebuy.operators.durations import repurchase_durations
from rebuy.plans import repurchase
from rebuy.plans.common import selection_visits
from rebuy.sources.warehouse import Warehouse

ONE_AT_A_TIME = {
    "food": repurchase.food_visits,
    "fuel": repurchase.fuel_visits,
    "wine": repurchase.wine_visits,
    "online": repurchase.online_visits,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark, data_root):
    return Warehouse(spark, f"{data_root}/{request.param}")


def _rows(df):
    return sorted((r["member_id"], r["trs_date"]) for r in df.collect())


def test_shared_scan_gives_each_selections_visits(wh):
    shared = selection_visits(wh, repurchase.curve_selections(wh), name="curve").cache()
    try:
        assert sorted(shared.columns) == ["curve", "member_id", "trs_date"]
        for curve, select in ONE_AT_A_TIME.items():
            alone = _rows(select(wh).select("member_id", "trs_date"))
            assert alone, curve
            assert _rows(shared.filter(shared.curve == curve)) == alone, curve
        assert shared.count() == shared.distinct().count()
    finally:
        shared.unpersist()


def test_durations_per_curve_match_each_curve_alone(wh):
    shared = selection_visits(wh, repurchase.curve_selections(wh), name="curve")
    together = repurchase_durations(shared, by=("curve",), per_stratum=True)
    for curve, select in ONE_AT_A_TIME.items():
        alone = sorted(tuple(r) for r in repurchase_durations(select(wh)).collect())
        rows = together.filter(together.curve == curve).select("member_id", "duration", "purchase")
        mine = sorted(tuple(r) for r in rows.collect())
        assert mine == alone, curve

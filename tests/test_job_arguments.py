"""Jobs follow the horizons, windows and features they are given."""

from __future__ import annotations

from datetime import date

from rebuy.operators.lines import CalendarSpec
from rebuy.plans import repurchase


def test_horizons_and_window(spark, data_root):
    folder = f"{data_root}/sf0.01"
    usual = {r["time"]: r for r in repurchase.fuel_repurchase_horizons(spark, folder).collect()}
    (alone,) = repurchase.fuel_repurchase_horizons(spark, folder, horizons=(7,)).collect()
    assert (alone["time"], alone["n_risk"], alone["survival"]) == (7, usual[7]["n_risk"], usual[7]["survival"])
    # A horizon counts the events since the one before it.
    assert alone["n_event"] == usual[1]["n_event"] + usual[7]["n_event"]
    window = CalendarSpec(start=date(2022, 9, 1), end=date(2022, 12, 31))
    short = repurchase.fuel_repurchase_horizons(spark, folder, horizons=(1,), days=window).first()
    assert 0 < short["n_risk"] < usual[1]["n_risk"]

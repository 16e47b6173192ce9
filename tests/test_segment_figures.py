"""Segment means from baskets against a plain-Python computation on built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rebuy.plans.sales import segment_figures

SCHEMA = "lob_id int, member_id long, promoyear int, promoweek int, transaction_code long, sales decimal(28,2)"

ROWS = [
    (1, 10, 2022, 1, 100, Decimal("10.00")),
    (1, 10, 2022, 2, 101, Decimal("30.00")),
    (1, 11, 2022, 1, 102, None),  # a basket without a price
    (1, 11, 2022, 3, 103, Decimal("-5.00")),
    (1, 12, 2023, 4, 104, None),  # a member-year with no priced basket
    (2, 10, 2022, 5, 105, Decimal("7.50")),
    (2, 13, 2023, 6, 106, Decimal("0.00")),
    (2, 13, 2023, 7, 107, Decimal("12.25")),
]


def brute(rows):
    years = {}
    for lob, member, year, _w, _t, sales in rows:
        y = years.setdefault((lob, member, year), [0, None])
        y[0] += 1
        if sales is not None:
            y[1] = (y[1] or 0) + float(sales)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    out = {}
    segments = sorted({(lob, year) for lob, _m, year in years} | {(None, None)}, key=str)
    for seg in segments:
        ys = [v for (lob, _m, year), v in years.items() if seg == (None, None) or (lob, year) == seg]
        bs = [float(r[5]) if r[5] is not None else None for r in rows if seg == (None, None) or (r[0], r[2]) == seg]
        out[seg] = (mean([y[0] for y in ys]), mean(bs), mean([y[1] for y in ys]))
    return out


def collect(df):
    return {(r["lob_id"], r["promoyear"]): (r["mean_trips"], r["mean_basket"], r["mean_spend"]) for r in df.collect()}


def test_segments_and_overall_match_brute_force(spark):
    got = collect(segment_figures(spark.createDataFrame(ROWS, SCHEMA)))
    expected = brute(ROWS)
    assert set(got) == set(expected)
    for key, values in expected.items():
        for g, e in zip(got[key], values):
            assert (g is None and e is None) or g == pytest.approx(e, rel=1e-12)


def test_no_baskets_gives_one_empty_overall_row(spark):
    got = collect(segment_figures(spark.createDataFrame([], SCHEMA)))
    assert got == {(None, None): (None, None, None)}

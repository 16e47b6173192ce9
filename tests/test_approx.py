"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

import pytest

from rebuy.plans import sales
from tests.frames import duckdb_warehouse

EXACT_MEMBERS = """
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
)
SELECT f.lob_id, CAST(date_trunc('month', d.date) AS DATE) AS month, count(DISTINCT n.num) AS members
FROM fact_transline f
JOIN dim_date d ON d.date_id = f.date_id
JOIN numbers n ON n.member_id = f.member_id
WHERE f.record_type = 1 AND n.num NOT IN (43, 76)
GROUP BY ALL
"""

BASKETS = """
SELECT lob_id, CAST(sum(transline_amount) AS DOUBLE) AS sales
FROM fact_transline WHERE record_type = 1
GROUP BY lob_id, transaction_code
HAVING sum(transline_amount) IS NOT NULL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb_warehouse(folder)
    yield folder, con
    con.close()


def test_members_by_lob_month_within_five_percent(spark, warehouse):
    folder, con = warehouse
    exact = {(r[0], r[1]): r[2] for r in con.execute(EXACT_MEMBERS).fetchall()}
    got = {(r["lob_id"], r["month"]): r["members"] for r in sales.approx_members_by_lob_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(got[key] - count) <= 0.05 * count, key


def test_basket_quantiles_within_one_percent_rank(spark, warehouse):
    folder, con = warehouse
    values: dict[int, list[float]] = {}
    for lob, value in con.execute(BASKETS).fetchall():
        values.setdefault(lob, []).append(value)
    got = {r["lob_id"]: r for r in sales.approx_basket_quantiles(spark, folder).collect()}
    assert got.keys() == values.keys()
    for lob, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[lob][col]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            target = q * n
            # Some rank held by the returned value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (lob, col)

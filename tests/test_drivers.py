"""Each item's test equals a plain log-rank calculation, day by day."""

from __future__ import annotations

import math
import random

import pytest

from rebuy.operators.drivers import return_drivers
from rebuy.plans import comparisons, repurchase
from tests.frames import duckdb_warehouse

FIRST_ITEMS = """
WITH lines AS (
    SELECT TRY_CAST(trim(h.membership_num) AS BIGINT) AS member_id, d.date, f.item_id
    FROM fact_transline f JOIN dim_date d USING (date_id) JOIN dim_member_hist h ON h.member_id = f.member_id
    WHERE f.record_type = 1 AND f.lob_id = 1 AND d.finyear >= 2022
      AND regexp_full_match(trim(h.membership_num), '[+-]?[0-9]+') AND TRY_CAST(trim(h.membership_num) AS BIGINT) > 10000
)
SELECT DISTINCT member_id, item_id FROM lines l
WHERE item_id <> -1 AND date = (SELECT min(date) FROM lines f WHERE f.member_id = l.member_id)
"""


def plain_tests(members, owned):
    """``members``: {member: (duration, purchase)}; ``owned``: {item: set of members}."""
    days = sorted({t for t, back in members.values() if back})
    at_risk = {t: [m for m, (u, _) in members.items() if u >= t] for t in days}
    returns = {t: sum(u == t and back for u, back in members.values()) for t in days}
    found = {}
    for item, own in owned.items():
        expected = variance = 0.0
        for t in days:
            n, d = len(at_risk[t]), returns[t]
            m = sum(members[x][0] >= t for x in own)
            expected += d * m / n
            variance += d * (n - d) / (n - 1) * (m / n) * (1 - m / n) if n > 1 else 0
        observed = sum(members[x][1] for x in own)
        statistic = (observed - expected) ** 2 / variance if variance > 0 else None
        p = math.erfc(math.sqrt(statistic / 2)) if variance > 0 else None
        found[item] = [len(own), observed, expected, statistic, p]
    ps = [f[-1] for f in found.values() if f[-1] is not None]
    # Equal p-values may differ in their last digits.
    rates = [(p, p * len(ps) / sum(q <= p * (1 + 1e-9) for q in ps)) for p in ps]
    for f in found.values():
        f.append(None if f[-1] is None else min(1.0, *(rate for p, rate in rates if p >= f[-1] * (1 - 1e-9)), 1.0))
    return found


def compare(rows, wanted):
    found = {r[0]: list(r)[1:] for r in rows}
    assert found.keys() == wanted.keys()
    for item, (members, observed, expected, statistic, p, adjusted) in wanted.items():
        own = found[item]
        assert own[:2] == [members, observed]
        assert own[2] == pytest.approx(expected)
        if statistic is None:
            assert own[3:] == [None] * 3
        else:
            assert own[3] == pytest.approx(statistic, rel=1e-6, abs=1e-9)
            assert own[4:] == pytest.approx([p, adjusted], abs=2e-6)


def test_items_equal_a_plain_calculation(spark):
    rng = random.Random(8)
    members = {i: (rng.randint(1, 15), int(rng.random() < 0.6)) for i in range(80)}
    owned = {item: {i for i in members if rng.random() < 0.3} for item in range(12)}
    # All members; one only; those who leave before anyone returns; a twin of another item.
    members[90] = (0, 0)
    owned |= {20: set(members), 21: {3}, 22: {90}, 23: set(owned[4])}
    durations = spark.createDataFrame([(i, *m) for i, m in members.items()], "member_id long, duration int, purchase int")
    rows = [(item, i, *members[i]) for item, own in owned.items() for i in own]
    items = spark.createDataFrame(rows, "item_id long, member_id long, duration int, purchase int")
    wanted = plain_tests(members, owned)
    wanted[20][3:] = wanted[22][3:] = [None] * 3
    compare(return_drivers(durations, items).collect(), wanted)
    assert return_drivers(durations, items.limit(0)).collect() == []


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_first_baskets_of_the_samples(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    members = {r["member_id"]: (r["duration"], r["purchase"]) for r in repurchase.repurchase_durations(spark, folder).collect()}
    owned: dict[int, set[int]] = {}
    for member, item in duckdb_warehouse(folder).execute(FIRST_ITEMS).fetchall():
        owned.setdefault(item, set()).add(member)
    compare(comparisons.first_basket_drivers(spark, folder).collect(), plain_tests(members, owned))

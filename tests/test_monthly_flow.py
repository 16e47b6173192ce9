"""Monthly flows of members: months without events, missing values, and how the lines are read."""

from __future__ import annotations

import re
from datetime import date

from rebuy.operators.returns import monthly_flow


def test_gaps_and_missing_values(spark):
    rows = [
        (1, 1, 1), (1, 2, 1), (1, 1, 2), (1, 1, 6), (1, None, 6), (1, 3, None),
        (2, 1, 3), (3, 1, None), (None, 1, 1), (None, 1, 3),
    ]
    active = spark.createDataFrame([(lob, member, m and date(2023, m, 1)) for lob, member, m in rows], "lob_id int, member_id long, month date")
    found = {(r[0], r[1].month): tuple(r[2:]) for r in monthly_flow(active).collect()}
    none = (0, 0, 0, 0, 0)
    assert found == {
        (1, 1): (2, 2, 0, 0, 0), (1, 2): (1, 0, 1, 0, 1), (1, 3): (0, 0, 0, 0, 1), (1, 4): none, (1, 5): none, (1, 6): (2, 1, 0, 1, 0),
        (2, 3): (1, 1, 0, 0, 0), (None, 1): none, (None, 2): none, (None, 3): none,
    }
    assert monthly_flow(active.limit(0)).collect() == []

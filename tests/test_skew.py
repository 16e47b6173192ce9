"""A salted join of lines with hot keys returns exactly the plain join's rows."""

from __future__ import annotations

import pytest

from rebuy.operators.skew import balanced_join, hot_keys


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up lines: key 1 holds most rows (with exact repeats), key 3 has no
    # table row, NULL keys never match.
    rows = [(1, i % 5, float(i)) for i in range(300)] + [(1, 0, 0.0)] * 20
    rows += [(2, i, 1.0) for i in range(10)] + [(3, 0, 2.0), (None, 0, 3.0)]
    lines = spark.createDataFrame(rows, "k int, code int, amount double")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, label string")
    return lines, table


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hot_keys_finds_the_heavy_key(frames):
    lines, _ = frames
    assert hot_keys(lines, "k", min_share=0.5) == [1]
    assert set(hot_keys(lines, "k", min_share=0.01)) == {1, 2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_equals_plain_join(frames, how):
    lines, table = frames
    plain = lines.join(table, "k", how)
    salted = balanced_join(lines, table, "k", how, hot=[1], salts=7)
    assert salted.columns == plain.columns
    assert _sorted(salted) == _sorted(plain)
    assert _sorted(balanced_join(lines, table, "k", how, salts=3)) == _sorted(plain)

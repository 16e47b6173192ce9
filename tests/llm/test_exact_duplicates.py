"""Groups of equal texts, compared with a plain grouping."""

from __future__ import annotations

import hashlib
import random

import pytest

from rebuy.llm.exact_duplicates import exact_duplicates

SCHEMA = "text string, doc_id long, row long, digest string, copies int"


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_a_plain_grouping(spark, keep):
    rng = random.Random(3)
    texts = ["Same TEXT", "same text", "Same Text ", "É", "é", "", None, " ", "x" * 3_000_000, "X" * 3_000_000]
    # A third of all rows are copies of one text.
    rows = [(rng.choice(texts) if i % 3 else "SAME text", i, 0, "a", 1) for i in range(900)]
    rng.shuffle(rows)
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(13), keep).collect()
    groups: dict[bytes, list[int]] = {}
    for text, doc_id, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    choose = max if keep == "largest" else min
    wanted = {
        (i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == wanted


def test_missing_and_repeated_ids_keep_one_row_of_each_text(spark):
    rows = [("a", None), ("A", None), ("b", 4), ("b", 4), ("b", None), ("c", None), ("c", 2)]
    found = exact_duplicates(spark.createDataFrame(rows, "text string, doc_id long")).collect()
    kept = sorted((r["text_sha256"][:4], r["keep_id"], r["group_size"]) for r in found if r["kept"] and r["keep_id"])
    names = {c: hashlib.sha256(c.encode()).hexdigest()[:4] for c in "abc"}
    assert kept == sorted([(names["b"], 4, 3), (names["c"], 2, 2)])
    assert [r["group_size"] for r in found if r["kept"] and r["keep_id"] is None] == [2]
    assert len(found) == len(rows)


def test_empty_table_and_unknown_choice(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).collect() == []
    with pytest.raises(ValueError):
        exact_duplicates(empty, "first")

"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from rebuy.llm.near_duplicates import _signature_blocks, near_duplicates
from tests.llm.test_word_hashes import plain_words

SCHEMA = "text string, doc_id long, set_key string, task int"


def invented_texts(seed: int) -> list[str | None]:
    """Made-up texts: families of edited copies of many sizes, and odd texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", "  \n", "one", "one", "One two", "a b c d e", "a b c d e", "a b c d f"]
    for size in (6, 9, 14, 25, 60, 200):
        for _ in range(4):
            base = [f"w{rng.randrange(400)}" for _ in range(size)]
            for copies in range(rng.choice([2, 9, 24])):
                own = list(base)
                for _ in range(rng.randrange(0, 1 + max(1, size // 25) * (1 + copies % 3))):
                    own[rng.randrange(len(own))] = f"x{rng.randrange(9999)}"
                texts.append(" ".join(own[rng.randrange(2) :]))
    return texts


def all_pairs(texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        w = plain_words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g, n) for s, g, n in zip(sets, group, links, strict=True)]


@pytest.mark.parametrize("block_sets", [2048, 5])
def test_groups_match_all_pairs(spark, block_sets):
    texts = invented_texts(block_sets)
    rows = [(t, i, "other", 1) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), block_sets=block_sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_send_their_signatures_once():
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "ab"]

    def sent(rows: list[str | None]) -> int:
        batches = (pa.RecordBatch.from_arrays([pa.array(rows[i : i + 7], pa.string())], ["text"]) for i in range(0, len(rows), 7))
        return sum(len(s) for b in _signature_blocks(batches, 5, 80, 8) for s in b.column("signatures").to_pylist())

    assert sent([*texts, None] * 20) == sent(texts) > 0

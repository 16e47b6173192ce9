"""Neighbour search as a table function against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from rebuy.llm import neighbours
from rebuy.llm.neighbours import nearest_neighbours

SCHEMA = "text string, vec_id long, embedding array<double>"


@pytest.mark.parametrize("spread", [0.0, 0.1, 0.6, 1.0])
def test_recall_for_vectors_of_any_lengths(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 3000)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 48))
    x *= (rng.lognormal(sigma=spread, size=len(x)) / np.linalg.norm(x, axis=1))[:, None]
    vectors = spark.createDataFrame([("a", i, v) for i, v in enumerate(x.tolist())], SCHEMA)
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, vectors.filter("vec_id % 40 = 0")).collect():
        found.setdefault(r["query_id"], []).append(r)
    assert sorted(found) == list(range(0, 6000, 40))
    hits = 0
    for q, rows in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert [r["score"] for r in rows] == pytest.approx([scores[r["vec_id"]] for r in rows], rel=1e-12, abs=1e-15)
        hits += len({r["vec_id"] for r in rows} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_only_the_best_candidates_are_sorted(monkeypatch):
    rng, sorted_rows, lexsort = np.random.default_rng(3), [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_rows.append(len(keys[0])) or lexsort(keys))
    ids = rng.permutation(5000)
    for scores, most in ((rng.normal(size=5000), 20), (rng.integers(0, 500, 5000).astype(float), 60)):
        assert neighbours._best_first(ids, scores, 20).tolist() == lexsort((ids, -scores))[:20].tolist()
        assert sorted_rows.pop() <= most
    scores = np.where(np.arange(5000) < 4990, np.nan, scores)
    for count in (5, 20, 5000, 6000):
        assert neighbours._best_first(ids, scores, count).tolist() == lexsort((ids, -scores))[:count].tolist()


def test_candidates_share_the_longest_prefixes(monkeypatch):
    rng, calls, searchsorted = np.random.default_rng(4), [], np.searchsorted
    centres = rng.normal(size=(4, 16))
    loose = rng.normal(size=(600, 16))
    tight = centres[rng.integers(0, 4, 600)] + 0.001 * loose
    monkeypatch.setattr(np, "searchsorted", lambda *a, **k: calls.append(1) or searchsorted(*a, **k))
    for vectors, wanted in ((loose, 500), (tight, 500), (tight, 600 * neighbours.TREES), (loose[:1], 1)):
        forest = neighbours.PrefixForest(vectors)
        queries = np.vstack([loose[:10], tight[:10]])
        calls.clear()
        found = list(forest.candidates(queries, wanted))
        if vectors is loose:  # a few bits suffice, so longer prefixes are not looked up
            assert len(calls) < neighbours.BITS * neighbours.TREES
        hashes, own = forest.hashes(vectors), forest.hashes(queries)
        for q, rows in enumerate(found):
            differing = hashes ^ own[:, q, None]
            shared = np.array([differing >> (neighbours.BITS - level) == 0 for level in range(neighbours.BITS + 1)])
            level = max(i for i, rows_met in enumerate(shared) if rows_met.sum() >= wanted)
            met = shared[min(level + 1, neighbours.BITS)].copy()
            for tree in range(neighbours.TREES):
                if met.sum() >= wanted:
                    break
                met[tree] = shared[level, tree]
            assert rows.tolist() == np.flatnonzero(met.any(axis=0)).tolist()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]),
            (8, [2.0, 0.0]), (9, [2.0, 0.0]), (10, [-1.0, 1e-300]), (11, [1e200, 0.0])]
    vectors = spark.createDataFrame([("a", *r) for r in rows], SCHEMA)
    found = nearest_neighbours(vectors, vectors.filter("vec_id < 8"), 4).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 11, 1e200), (1, 2, 8, 2.0), (1, 3, 9, 2.0), (1, 4, 10, -1.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []

"""Connected components on chains, stars and random edges."""

from __future__ import annotations

import random

from rebuy.llm.components import connected_components


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    group = {n: n for e in edges for n in e if e[0] != e[1]}
    for a, b in edges:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(group.items())

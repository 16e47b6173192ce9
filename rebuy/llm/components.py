"""Connected components of an edge table, by rounds of local contraction and jumps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.corpus import shuffle_partitions, stored


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of an in-memory edge list and each one's smallest connected node."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        a, b = root[a], root[b]
        open_edges = a != b
        if not open_edges.any():
            return nodes, nodes[root]
        a, b = a[open_edges], b[open_edges]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hang all nodes that a task's edges connect under the smallest of them."""
    held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if held:
        node, up = (np.concatenate(x) for x in zip(*held, strict=True))
        nodes, roots = local_roots(node, up)
        below = nodes != roots
        # A node with several targets has connected them only here: others must hear of it.
        order = np.lexsort((up, node))
        several = node[order][1:][(np.diff(node[order]) == 0) & (np.diff(up[order]) != 0)]
        nodes, roots = nodes[below], roots[below]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(roots), pa.array(np.isin(nodes, several))], ["node", "up", "open"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``, longs) to its component.

    Returns ``node`` and ``component``, the smallest node reachable from it.  Edges point
    from larger to smaller nodes.  Each round gathers a node's own edges and contracts
    them, then lets every node jump to its target's target, until all point at a root.
    Edges are dealt out by their larger node, so a root with very many nodes below it is
    not gathered in one place.  An empty edge table gives an empty result.
    """
    tasks = shuffle_partitions(edges.sparkSession)
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
    while True:
        stars = edges.repartition(tasks, "node").mapInArrow(_contracted, "node long, up long, open boolean")
        stars = stored(stars, "component-edges")
        # Stored, so that Spark can split the many edges below one root in the join.
        above = stored(stars.groupBy(F.col("node").alias("up")).agg(F.min("up").alias("top")), "component-targets")
        jumped = stars.join(above, "up", "left")
        # The edge to the old target stays as the target's own edge.
        edges = stored(
            jumped.select("node", F.coalesce("top", "up").alias("up"), (F.col("open") | F.col("top").isNotNull()).alias("open")),
            "component-edges",
        )
        if not edges.filter("open").limit(1).count():
            below = edges.select("node", F.col("up").alias("component"))
            return below.unionByName(below.select(F.col("component").alias("node"), "component").distinct())
        edges = edges.select("node", "up")

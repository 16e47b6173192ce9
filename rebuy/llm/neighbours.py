"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree hashes vectors to long bit strings and keeps them sorted.  A query goes down
each tree to the longest prefix that it shares with any vector, then up all trees at
once, one bit at a time, until it has met enough candidates.  The stated queries meet
all vectors in blocks, so a task holds a bounded number of vectors and queries.

Hashes know directions only, while a long vector can have the larger inner product.  So a
block has one forest per band of lengths, longest first, and a query skips the bands whose
vectors are too short to beat what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.corpus import corpus_table

NEIGHBOURS = 20
TREES = 48
BITS = 24
#: Places met in all trees, as a share of a block's vectors.  Vectors without any
#: structure need this many for a recall of 0.9; clustered ones need far fewer.
MET = 0.85
#: The longest vector of a band is at most this many times as long as the shortest.
BAND = 1.15
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


class PrefixForest:
    """Sorted hash strings of vectors of similar length."""

    def __init__(self, vectors: np.ndarray, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(vectors.shape[1], TREES * BITS)).astype(np.float32)
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One bit string per tree and vector."""
        bits = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share the longest prefixes with it, at least ``wanted`` places."""
        hashes = self.hashes(queries)
        levels: list[np.ndarray] = []
        deepest = np.full(len(queries), -1)
        for level in range(BITS + 1):
            low = hashes >> (BITS - level) << (BITS - level)
            spans = np.zeros((2, TREES, len(queries)), dtype=np.int64)
            for tree in range(TREES):
                spans[0, tree] = np.searchsorted(self.sorted[tree], low[tree])
                spans[1, tree] = np.searchsorted(self.sorted[tree], low[tree] + (1 << (BITS - level)))
            levels.append(spans)
            enough = (spans[1] - spans[0]).sum(axis=0) >= wanted
            deepest += enough
            if not enough.any():  # longer prefixes are shared by fewer rows still
                break
        for q, own in enumerate(deepest.tolist()):
            wide, narrow = levels[own][:, :, q], levels[min(own + 1, BITS)][:, :, q]
            # The last step up stops in the tree with which enough places have been met.
            few = narrow[1] - narrow[0]
            met = np.cumsum(wide[1] - wide[0] - few) + few.sum()
            last = int(np.searchsorted(met, wanted))
            seen = np.zeros(self.order.shape[1], dtype=bool)
            for tree, (start, end) in enumerate(np.where(np.arange(TREES) <= last, wide, narrow).T.tolist()):
                seen[self.order[tree, start:end]] = True
            yield np.flatnonzero(seen)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Logarithms of the vectors' lengths; squares of very large numbers would overflow."""
    largest = np.abs(vectors).max(axis=1)
    return np.log(largest) + np.log(np.linalg.norm(vectors / largest[:, None], axis=1))


def _best_first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest scores, largest first; ties go to the smaller id."""
    places = np.arange(len(ids))
    if len(ids) > count:
        # Only scores that reach the last wanted one are sorted.  Products that overflowed to NaN come last.
        last = np.partition(-scores, count - 1)[count - 1]
        places = np.flatnonzero(~(-scores > last))
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _nearest(
    base: np.ndarray, base_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, neighbours: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's best candidates, best first."""
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(queries)
    least = np.full(len(queries), -np.inf)
    lengths, own = _lengths(base), _lengths(queries)
    bands = np.floor((lengths.max() - lengths) / np.log(BAND)).astype(np.int64)
    for band in np.unique(bands):
        rows = np.flatnonzero(bands == band)
        # A little more than the largest possible product, for rounding.
        active = np.flatnonzero(least <= np.exp(own + lengths[rows].max() + 1e-9))
        if not len(active):
            continue
        unit = base[rows] / np.exp(lengths[rows])[:, None]
        wanted = min(len(rows) * TREES, max(int(MET * len(rows)), 20 * neighbours))
        asked = queries[active] / np.exp(own[active])[:, None]
        for q, near in zip(active, PrefixForest(unit).candidates(asked, wanted), strict=True):
            near = rows[near]
            near = near[base_ids[near] != query_ids[q]]
            ids, scores = np.append(best[q][0], base_ids[near]), np.append(best[q][1], base.take(near, axis=0) @ queries[q])
            order = _best_first(ids, scores, neighbours)
            best[q] = ids[order], scores[order]
            if len(order) == neighbours:
                least[q] = scores[order[-1]]
    return best


def _search(table: pa.Table, neighbours: int) -> pa.Table:
    """Best candidates of each query among one block's vectors."""
    rows: list[tuple[np.ndarray, ...]] = []
    if table.num_rows:
        is_query, ids = table.column("is_query").to_numpy(), table.column("vec_id").to_numpy()
        flat = table.column("vector").combine_chunks()
        flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
        vectors = flat.to_numpy().reshape(len(ids), -1)
        if is_query.any() and not is_query.all():
            found = _nearest(vectors[~is_query], ids[~is_query], vectors[is_query], ids[is_query], neighbours)
            rows = [(np.full(len(near), q), near, scores) for q, (near, scores) in zip(ids[is_query], found, strict=True)]
    columns = [np.concatenate(x) for x in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each query's neighbours by largest inner product.

    Both tables need ``vec_id`` and ``embedding`` (equally long arrays of numbers); other
    columns are ignored.  Rows whose embedding is null, empty, zero or holds null or
    non-finite numbers take no part.  A query does not find its own ``vec_id``; of
    repeated rows one counts, and an empty table has no result.  Ties go to the smaller
    ``vec_id``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.filter(finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])

    vectors, queries = usable(vectors), usable(queries)
    blocks = -(-vectors.count() // BLOCK_VECTORS)
    query_blocks = -(-queries.count() // BLOCK_QUERIES)
    if not blocks or not query_blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        return df.select("vec_id", "vector", F.lit(is_query).alias("is_query"), block, every)

    met = dealt(vectors, "block", blocks, "query_block", query_blocks, False).unionByName(
        dealt(queries, "query_block", query_blocks, "block", blocks, True)
    )
    found = met.groupBy("block", "query_block").applyInArrow(
        lambda t: _search(t, neighbours), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = corpus_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))

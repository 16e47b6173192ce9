"""Group documents whose word shingles have a high Jaccard similarity.

Similar sets have similar sizes, so sets are put into size bands in which the
similarity bounds how many shingles two linked sets can differ in.  The shingle
domain is cut into partitions, and the contents of chosen subsets of partitions
are a set's signatures.  Linked sets share at least one:

* Small sets take every subset that the bound asks for.  There are more
  partitions, each of three parts, than half the shingles that can differ, so
  some partition differs in one part at most and the other two are equal.
* Larger sets would need hundreds of subsets of two or three shingles, which
  unrelated texts with one passage in common share too.  They take subsets of
  about eight shingles from several partitions of the domain, as many as it takes
  for linked sets to miss each other less than once in ten million.

Sets that share signatures form clusters, in which all pairs are compared:
small clusters in one piece, large ones as pairs of bounded blocks, so that no
task holds an unbounded cluster and no pair of rows is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.components import connected_components, local_roots
from rebuy.llm.corpus import documents, shuffle_partitions, stored, text_slices
from rebuy.llm.word_hashes import mix, shingle_sets

WORDS = 5
SIMILARITY_PERCENT = 80

#: Parts of a domain partition; a signature covers all but one of them.
PARTS = 3
#: Sets up to this size take every subset of partitions.
ALL_SUBSETS_TO = 64
#: Subsets that larger sets take, and the fewest shingles that one must hold.
SUBSETS = 200
TELLING = 5
#: Sets compared with each other in one piece.
BLOCK_SETS = 2048
#: Signatures a map task gathers before it sends them on.
SENT_AT_ONCE = 4_000_000
#: Bytes of a signature that are sent; the rest of it names the shuffle partition.
SIGNATURE_BYTES = 6
#: Shingles of a comparison held as a dense matrix at once.
DENSE_SHINGLES = 4096


class SizeBands:
    """Bands of set sizes such that linked sets lie in the same or adjacent ones."""

    def __init__(self, percent: int) -> None:
        starts = [1, 2]
        while starts[-1] < 1 << 31:
            starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // percent + 1))
        self.starts = np.array(starts, dtype=np.int64)
        #: The largest set of each band, and the most shingles two linked sets up to it differ in.
        self.largest = np.append(self.starts[1:], self.starts[-1] * 2) - 1
        self.differing = 2 * self.largest * (100 - percent) // (100 + percent)
        #: A quarter more than needed, so that signatures of one shingle can be left out.
        self.partitions = -(-5 * (self.differing // 2 + 1) // 4)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def set_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One 64-bit key per set: equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)))
    sizes = np.diff(begins).astype(np.uint64)
    return mix(sums[begins[1:]] - sums[begins[:-1]] + sizes * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _contents(
    shingles: np.ndarray, cell: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many shingles each cell holds, and two sums that stand for which."""
    values = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    low, high = (values & np.uint64(0xFFFFFFFF)).astype(np.float64), (values >> np.uint64(32)).astype(np.float64)
    return tuple(np.bincount(cell, weights, cells) for weights in (None, low, high))


def _every_subset(
    shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray, bands: SizeBands
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all but one part of each partition, and each one's set.

    A signature of fewer than two shingles says little, so it is left out of
    every set that has enough others: more partitions with telling signatures
    than linked sets can differ in by two parts.
    """
    partitions = bands.partitions[band]
    ends = np.cumsum(partitions)
    base = ends - partitions
    cell = ((shingles >> np.uint64(40)) * np.repeat(partitions, sizes).astype(np.uint64) >> np.uint64(24)).astype(np.int64)
    cell = (cell + np.repeat(base, sizes)) * PARTS + (shingles % np.uint64(PARTS)).astype(np.int64)
    sums = (x.reshape(-1, PARTS) for x in _contents(shingles, cell, int(ends[-1]) * PARTS))
    count, low, high = (x.sum(axis=1, keepdims=True) - x for x in sums)
    telling = count >= 2
    enough = np.add.reduceat(telling.all(axis=1), base) > bands.differing[band] // 2
    own = np.repeat(np.arange(len(sizes)), partitions)
    kept = telling | ~enough[own][:, None]
    salt = (np.arange(ends[-1]) - np.repeat(base, partitions)) * 1009 + np.repeat(band, partitions)
    salt = mix((salt[:, None] * PARTS + np.arange(PARTS)).astype(np.uint64))
    value = mix(mix(low.astype(np.uint64) + salt) + high.astype(np.uint64))
    return value[kept], np.broadcast_to(own[:, None], kept.shape)[kept]


def _some_subsets(
    shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray, bands: SizeBands
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures of whole partitions from as many cuts of the domain as needed."""
    partitions = bands.largest[band] // 10
    for cut in range(int((-(-SUBSETS // partitions)).max(initial=0))):
        taken = np.flatnonzero(cut * partitions < SUBSETS)
        own = shingles[np.repeat(cut * partitions < SUBSETS, sizes)]
        place = mix(own + np.uint64(cut)) >> np.uint64(40)
        place = (place * np.repeat(partitions[taken], sizes[taken]).astype(np.uint64) >> np.uint64(24)).astype(np.int64)
        used = place < SUBSETS
        cell = np.repeat(np.arange(len(taken)) * SUBSETS, sizes[taken])[used] + place[used]
        count, low, high = _contents(own[used], cell, len(taken) * SUBSETS)
        kept = np.flatnonzero(count >= TELLING)
        salt = mix((band[taken[kept // SUBSETS]] * 1009 + cut).astype(np.uint64))
        yield mix(mix(low[kept].astype(np.uint64) + salt) + high[kept].astype(np.uint64)), taken[kept // SUBSETS]


def signatures(shingles: np.ndarray, begins: np.ndarray, bands: SizeBands) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures and the sets they belong to, for a set's own band and the next."""
    every = np.diff(begins)
    for step in (0, 1):
        band = bands.of(every) + step
        small = (every > 0) & (bands.largest[band] <= ALL_SUBSETS_TO)
        if small.any():
            value, own = _every_subset(shingles[np.repeat(small, every)], every[small], band[small], bands)
            yield value, np.flatnonzero(small)[own]
        large = bands.largest[band] > ALL_SUBSETS_TO
        for value, own in _some_subsets(shingles[np.repeat(large, every)], every[large], band[large], bands):
            yield value, np.flatnonzero(large)[own]


def _document_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, offsets in text_slices(batch.column(1)):
            shingles, begins = shingle_sets(data, offsets, words)
            sizes = np.diff(begins)
            keys = pa.array(set_keys(shingles, begins), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, last - first), pa.array(sizes), keys], ["doc_id", "n_shingles", "set_key"]
            )


def _signature_blocks(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Signatures by shuffle partition, packed into few rows.

    A task sends those of equal sets once, so that copies of a text do not pile up where
    their signatures meet.
    """
    bands = SizeBands(percent)
    seen: set[int] = set()
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def packed() -> pa.RecordBatch:
        values, keys = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        target = ((values >> np.uint64(48)) * np.uint64(tasks) >> np.uint64(16)).astype(np.uint16)
        order = np.argsort(target, kind="stable")
        values, keys, ends = values[order], keys[order], np.cumsum(np.bincount(target, minlength=tasks))
        rows = []
        for task, (start, end) in enumerate(zip(np.concatenate(([0], ends[:-1])), ends, strict=True)):
            if start < end:
                own = keys[start:end]
                runs = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                lengths = np.diff(np.append(runs, len(own))).astype(np.uint32)
                sent = values[start:end].view(np.uint8).reshape(-1, 8)[:, :SIGNATURE_BYTES]
                rows.append((task, own[runs].tobytes(), lengths.tobytes(), sent.tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)],
            ["task", "keys", "lengths", "signatures"],
        )

    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            shingles, begins = shingle_sets(data, offsets, words)
            keys, sizes = set_keys(shingles, begins), np.diff(begins)
            new = np.zeros(len(keys), dtype=bool)
            new[np.unique(keys, return_index=True)[1]] = True
            new &= np.fromiter((key not in seen for key in keys.tolist()), bool, len(keys))
            seen.update(keys[new].tolist())
            shingles, keys = shingles[np.repeat(new, sizes)], keys[new]
            begins = np.concatenate(([0], np.cumsum(sizes[new])))
            for values, owners in signatures(shingles, begins, bands):
                if len(values):
                    held.append((values, keys[owners]))
            if sum(len(x[0]) for x in held) >= SENT_AT_ONCE:
                yield packed()
    if held:
        yield packed()


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets that share a signature, as few links as connect them."""
    keys, values = [], []
    for batch in batches:
        for own, lengths, sent in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            keys.append(np.repeat(np.frombuffer(own, np.int64), np.frombuffer(lengths, np.uint32)))
            wide = np.zeros((len(sent) // SIGNATURE_BYTES, 8), dtype=np.uint8)
            wide[:, :SIGNATURE_BYTES] = np.frombuffer(sent, np.uint8).reshape(-1, SIGNATURE_BYTES)
            values.append(wide.view(np.uint64)[:, 0])
    if keys:
        key, value = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(value)
        key, value = key[order], value[order]
        shared = (value[1:] == value[:-1]) & (key[1:] != key[:-1])
        nodes, roots = local_roots(key[1:][shared], key[:-1][shared])
        linked = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(roots[linked])], ["a", "b"])


def _comparisons(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, tasks: int, block_sets: int
) -> Iterator[pa.RecordBatch]:
    """Send each clustered set to the comparisons that it takes part in."""
    bands = SizeBands(percent)
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        for first, last, data, offsets in text_slices(columns["text"]):
            shingles, begins = shingle_sets(data, offsets, words)
            keys, band = set_keys(shingles, begins), bands.of(np.diff(begins))
            out: dict[str, list] = {k: [] for k in ("task", "cluster", "side", "node", "copies", "shingles")}
            for i in range(last - first):
                node, key, copies, cluster, size, sizes = (
                    columns[k][first + i].as_py() for k in ("doc_id", "set_key", "copies", "cluster", "size", "bands")
                )
                if keys[i] != key:  # another row under the same doc_id
                    continue
                if size <= block_sets:
                    targets = [(hash(cluster) % tasks, 0)]
                else:
                    blocks = {x["band"]: -(-x["n"] // block_sets) for x in sizes}
                    mine = (int(band[i]), key % blocks[int(band[i])])
                    others = [(b, c) for b in range(mine[0] - 1, mine[0] + 2) for c in range(blocks.get(b, 0))]
                    pairs = [(min(mine, x), max(mine, x)) for x in others]
                    targets = [(hash((cluster, *a, *b)), int(a != b and b == mine)) for a, b in pairs]
                for task, side in targets:
                    own = (task, cluster, side, node, copies, shingles[begins[i] : begins[i + 1]].tobytes())
                    for values, x in zip(out.values(), own, strict=True):
                        values.append(x)
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out.values(), types, strict=True)], [*out])


def shared_counts(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> np.ndarray:
    """How many shingles each left set shares with each right set (or left set)."""
    every = [*left, *(right or [])]
    lengths = np.fromiter(map(len, every), np.int64, len(every))
    _, ids, counts = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    met = counts[ids] > 1
    rows, columns = np.repeat(np.arange(len(every)), lengths)[met], column[ids[met]]
    total = np.zeros((len(left), len(right if right is not None else left)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1, DENSE_SHINGLES):
        own = (columns >= start) & (columns < start + DENSE_SHINGLES)
        dense = np.zeros((len(every), min(DENSE_SHINGLES, int(column[-1]) + 1 - start)), dtype=np.float32)
        dense[rows[own], columns[own] - start] = 1
        total += dense[: len(left)] @ (dense[len(left) :] if right is not None else dense).T
    return total


def _verified(table: pa.Table, percent: int) -> pa.Table:
    """Compare the sets of each cluster; give each its links and a linked root."""
    cluster, side, node, copies = (table.column(k).to_numpy() for k in ("cluster", "side", "node", "copies"))
    order = np.lexsort((node, side, cluster))
    sets = table.column("shingles")
    results: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        rows = rows[np.concatenate(([True], (np.diff(node[rows]) != 0) | (np.diff(side[rows]) != 0)))]
        parts = [r for r in (rows[side[rows] == 0], rows[side[rows] == 1]) if len(r)]
        if len(rows) < 2 or (len(parts) == 1 and side[rows[0]] == 1):
            continue
        held = [[np.frombuffer(sets[i].as_py(), np.uint64) for i in r.tolist()] for r in parts]
        shared = shared_counts(*held)
        a, b = parts[0], parts[-1]
        total = np.add.outer(*(np.fromiter(map(len, x), np.int64, len(x)) for x in (held[0], held[-1])))
        linked = 100 * shared.astype(np.int64) >= percent * (total - shared.astype(np.int64))
        if len(parts) == 1:
            np.fill_diagonal(linked, False)
        i, j = np.nonzero(linked)
        if not len(i):
            continue
        nodes, roots = local_roots(node[a][i], node[b][j])
        links = np.zeros(len(nodes), dtype=np.int64)
        np.add.at(links, np.searchsorted(nodes, node[a][i]), copies[b][j])
        if len(parts) == 2:
            np.add.at(links, np.searchsorted(nodes, node[b][j]), copies[a][i])
        results.append((nodes, roots, links))
    columns = [np.concatenate(x) for x in zip(*results, strict=True)] if results else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(x) for x in columns], names=["node", "root", "links"])


def near_duplicates(
    docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Put each document into the group of documents reachable by links.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Two
    documents link when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred.  Texts with fewer
    words count as one shingle.  Texts that are null or have no words link with
    nothing.  Equal sets are compared once, and clusters of more than
    ``block_sets`` sets in blocks of about that many.  Repeated input rows give repeated
    rows; rows that share a doc_id but not their text keep their own groups.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of
    the group) and ``n_links`` (documents linked with this one).
    """
    spark = docs.sparkSession
    tasks = shuffle_partitions(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    per_document = stored(
        docs.mapInArrow(lambda x: _document_sets(x, words), "doc_id long, n_shingles long, set_key long"),
        "document-sets",
    )
    sets = per_document.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")
    )
    blocks = docs.select("text").mapInArrow(
        lambda x: _signature_blocks(x, words, percent, tasks),
        "task int, keys binary, lengths binary, signatures binary",
    )
    candidates = blocks.repartitionById(tasks, "task").mapInArrow(_candidate_links, "a long, b long")
    clusters = connected_components(candidates).withColumnsRenamed({"node": "set_key", "component": "cluster"})
    clusters = stored(clusters.join(sets, "set_key"), "set-clusters")

    starts = SizeBands(percent).starts.tolist()
    band = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("n_shingles"))) - 1
    sizes = (
        clusters.groupBy("cluster", band.alias("band")).agg(F.count("*").alias("n"))
        .groupBy("cluster").agg(F.sum("n").alias("size"), F.collect_list(F.struct("band", "n")).alias("bands"))
    )
    compared = (
        # Clustered documents grow with the corpus, so their ids are never broadcast.
        clusters.drop("n_shingles").join(sizes, "cluster").hint("merge").join(docs, "doc_id")
        .select("doc_id", "set_key", "copies", "cluster", "size", "bands", "text")
        .mapInArrow(
            lambda x: _comparisons(x, words, percent, 4 * tasks, block_sets),
            "task long, cluster long, side int, node long, copies long, shingles binary",
        )
    )
    verified = stored(
        compared.groupBy("task").applyInArrow(lambda t: _verified(t, percent), "node long, root long, links long"),
        "set-links",
    )
    groups = connected_components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    # Stored, so that Spark can split the many copies of one text in the last join.
    grouped = stored(
        sets.select("set_key", "copies", F.col("doc_id").alias("node"))
        .join(groups, "node", "left").join(links, "node", "left")
        .select(
            "set_key", F.coalesce("component", "node").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        ),
        "set-groups",
    )
    return per_document.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def document_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, corpus_dir))

"""Cut the corpus into contiguous shards whose largest one is as small as possible.

Equal texts are one atomic group.  Groups are ordered by a hash of their text, and
the smallest capacity is found by binary search, filling shards greedily.  The
driver only sees sums over ranges of hashes.  Ranges in which a cut may fall are
split further until the cuts are known exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents, shuffle_partitions, stored

SHARDS = 16
FIRST_BITS = 12
MORE_BITS = 8


@dataclass(frozen=True)
class HashRange:
    """Groups whose hash begins with the same bits; one group is never split."""

    start: int
    bits: int
    size: int
    groups: int


def _fill(ranges: list[HashRange], capacity: int) -> list[int]:
    """Greedy first range of each shard."""
    cuts, room = [0], capacity
    for i, r in enumerate(ranges):
        if r.size > room:
            cuts.append(i)
            room = capacity
        room -= r.size
    return cuts


def smallest_capacity(ranges: list[HashRange], shards: int) -> int:
    """The smallest capacity with which whole ranges fit into ``shards`` shards."""
    low, high = max(r.size for r in ranges), sum(r.size for r in ranges)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(_fill(ranges, middle)) <= shards else (middle + 1, high)
    return low


def _undecided(ranges: list[HashRange], shards: int) -> list[HashRange]:
    """Ranges of several groups in which a cut of the best partition may fall."""
    total = sum(r.size for r in ranges)
    least = max(-(-total // shards), *(r.size for r in ranges if r.groups == 1), 1)
    most = smallest_capacity(ranges, shards)
    ends, sums = [], 0
    for r in ranges:
        sums += r.size
        ends.append(sums)
    spans, low, high = [], 0, 0
    for _ in range(shards - 1):
        high = min(high + most, total)
        low = max((e for e in (0, *ends) if e <= low + least), default=0)
        spans.append((low, high))
    return [
        r for r, end in zip(ranges, ends, strict=True)
        if r.groups > 1 and any(end > a and end - r.size < b for a, b in spans)
    ]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The smallest hash of each shard but the first.

    ``groups`` has a row per group: ``key`` (its hash) and ``size``.
    """

    def summed(part: DataFrame, bits: int) -> list[HashRange]:
        start = F.shiftleft(F.shiftright("key", 64 - bits), 64 - bits)
        rows = part.groupBy(start.alias("start")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        return [HashRange(r["start"], bits, r["size"], r["n"]) for r in rows]

    ranges = sorted(summed(groups, FIRST_BITS), key=lambda r: r.start)
    while ranges and (open_ranges := _undecided(ranges, shards)):
        bits = open_ranges[0].bits if len({r.bits for r in open_ranges}) == 1 else min(r.bits for r in open_ranges)
        split = {r.start for r in open_ranges if r.bits == bits}
        start = F.shiftleft(F.shiftright("key", 64 - bits), 64 - bits)
        finer = summed(groups.filter(start.isin(*split)), min(64, bits + MORE_BITS))
        ranges = sorted([r for r in ranges if r.start not in split or r.bits != bits] + finer, key=lambda r: r.start)
    return [ranges[i].start for i in _fill(ranges, smallest_capacity(ranges, shards))[1:]] if ranges else []


def minimax_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document's
    size is its text's UTF-8 bytes plus one; a null text counts as empty.  Equal
    texts share a shard, so a group larger than an even share makes its shard
    larger.  Repeated rows each get a slot.  An empty table gives no rows.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (always ``bytes``),
    ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (null).
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        ),
        "document-sizes",
    )
    starts = shard_starts(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    shard = sum(((F.col("key") >= start).cast("int") for start in starts), F.lit(0))
    # Slots: places within a bucket of a shard, after the documents of earlier buckets.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(4 * shuffle_partitions(docs.sparkSession)))
    placed = rows.withColumns({"shard": shard, "bucket": bucket})
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    counts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "key"))
    return placed.withColumn("own", own).join(F.broadcast(counts), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("earlier") + F.col("own") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return minimax_shards(documents(spark, corpus_dir))

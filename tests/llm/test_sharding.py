"""Shards against the best contiguous partition found by trying every capacity."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from rebuy.llm.sharding import minimax_shards

SCHEMA = "text string, doc_id long, shard string, size string"


def smallest_by_trial(sizes: list[int], shards: int) -> int:
    capacity = max(max(sizes), -(-sum(sizes) // shards))
    while True:
        used, room = 1, capacity
        for size in sizes:
            used, room = (used, room - size) if size <= room else (used + 1, capacity - size)
        if used <= shards:
            return capacity
        capacity += 1


def test_shards_are_minimax_and_gapless(spark):
    rng = random.Random(3)
    texts = [None, "", "é€", *("x" * rng.randrange(300) for _ in range(700)), *["copy " * 9] * 150]
    df = spark.createDataFrame([(t, i, "a", "b") for i, t in enumerate(texts)], SCHEMA)
    rows = minimax_shards(df).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    held: dict[int, list] = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        held.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in held.values())
    assert len({(texts[r.doc_id] or "") for r in rows}) == len({(texts[r.doc_id] or "", r.shard) for r in rows})
    keyed = df.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("k"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("n"))
    sizes = [r.n for r in keyed.groupBy("k").agg(F.sum("n").alias("n")).orderBy("k").collect()]
    assert max(sum(r.size for r in own) for own in held.values()) == smallest_by_trial(sizes, 16)


def test_empty_table(spark):
    assert minimax_shards(spark.createDataFrame([], SCHEMA)).collect() == []

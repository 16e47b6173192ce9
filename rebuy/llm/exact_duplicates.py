"""Group documents with equal texts by merging sorted runs of digests up a tree.

Each task turns its texts into a run: their digests in order, each with the row that stays
and its number of copies.  Tasks then exchange parts of their runs with a few others at a
time and merge what they get.  After the last round each digest lies in one task.  However
many copies a text has, a task sends it once a round, so it meets at most a few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents, shuffle_partitions, stored

#: Each round merges the runs of two to this power of tasks.
ROUND_BITS = 4
#: Groups above this share of all rows are joined by broadcast; there are at most as many as the divisor.
LARGE_GROUPS = 1000
RUN = "digest binary, doc_id long, row long, copies long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        # Lower-casing bytes changes A to Z only.
        digests = [hashlib.sha256((text.as_py() or b"").lower()).digest() for text in texts]
        ones = pa.array(np.ones(len(digests), np.int64))
        columns = [pa.array(digests, pa.binary()), batch.column("doc_id"), batch.column("row"), ones]
        yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "row", "copies"])


def merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite neighbours with the same whole digest; the first one's row stays."""
    held = None  # the last digest may go on in the next batch
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not len(rows):
            continue
        digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint8).reshape(len(rows), -1)
        starts = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]).any(axis=1)))
        copies = pa.array(np.add.reduceat(rows["copies"].to_numpy(), starts))
        merged = rows.take(pa.array(starts)).set_column(3, "copies", copies)
        held = merged.slice(len(merged) - 1)
        yield from merged.slice(0, len(merged) - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merged_groups(rows: DataFrame, keep: str) -> DataFrame:
    """One row per digest of ``rows`` (which has the columns of a run), with the row that stays."""
    best = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    columns = ["digest", "doc_id", "row", "copies"]

    def merged(runs: DataFrame) -> DataFrame:
        runs = runs.sortWithinPartitions("digest", best, "row").select(*columns)
        return runs.mapInArrow(merge_run, RUN).withColumn("task", F.spark_partition_id())

    bits = max(1, (shuffle_partitions(rows.sparkSession) - 1).bit_length())
    runs = merged(rows)
    for low in range(0, bits, ROUND_BITS):
        # The digest decides these bits of the next task's number; the others stay.
        mask = (1 << min(low + ROUND_BITS, bits)) - (1 << low)
        kept = F.col("task").bitwiseAND(F.lit((1 << bits) - 1 - mask))
        task = kept.bitwiseOR(F.xxhash64("digest").bitwiseAND(F.lit(mask)).cast("int"))
        runs = merged(runs.withColumn("task", task).repartitionById(1 << bits, F.col("task")))
    return runs.select(*columns)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are compared
    whole, however long, by their SHA-256 digests.  A null text counts as empty.  Of each
    group the row with the ``smallest`` or ``largest`` doc_id stays; one without an id stays
    only if none has one, and of repeated ids one row stays.  An empty table gives no rows.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (doc_id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.mapInArrow(_digests, RUN), "text-digests")
    groups = stored(merged_groups(rows, keep), "equal-texts")
    groups = groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    is_large = F.col("group_size") * LARGE_GROUPS > total
    large = F.broadcast(groups.filter(is_large))
    members = rows.join(large, "digest").unionByName(
        rows.join(large.select("digest"), "digest", "left_anti").join(groups.filter(~is_large), "digest")
    )
    return members.select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents with their groups of equal texts, of which the latest (largest doc_id) stays."""
    return exact_duplicates(documents(spark, corpus_dir), keep="largest")

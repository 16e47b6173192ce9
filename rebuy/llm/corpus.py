"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.session import output_path, write_table

#: Text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 4 << 20


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return corpus_table(spark, corpus_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    return write_table(df, output_path(df.sparkSession, name))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document: crc32 of its id's text."""
    return F.crc32(doc_id.cast("string")) % folds


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of whole texts of bounded bytes.

    Yields ``(first, last, data, offsets)``: rows first to last - 1, their UTF-8
    bytes end to end, and where each begins (one more entry than rows).  Null
    texts have no bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last

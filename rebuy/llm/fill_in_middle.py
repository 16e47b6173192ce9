"""Cut texts into prefix, middle and suffix and reorder them for fill-in-the-middle training.

The byte offsets at which a text may be cut form a compressed set: one container for every
65,536 bytes, held as runs, as an array or as a bitmap, whichever is smallest, with the
number of offsets before it.  The k-th offset is found by searching the containers and then
selecting within one, so texts are never decoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents, text_slices

CONTAINER_BYTES = 1 << 16
BITMAP_BYTES = CONTAINER_BYTES // 8
#: A bitmap keeps a running count for each block of this many bytes.
BLOCK_BYTES = 64
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
FILLS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class RunContainer:
    """Offsets that follow each other, as first offsets and how many came before."""

    def __init__(self, first: np.ndarray, before: np.ndarray):
        self.first, self.before = first, before

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


class ArrayContainer:
    """A few offsets, as they are."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class BitmapContainer:
    """Many scattered offsets, one bit for each byte of text."""

    def __init__(self, marks: np.ndarray):
        self.bits = np.packbits(np.append(marks, np.zeros(-len(marks) % (8 * BLOCK_BYTES), bool)))
        counts = np.bitwise_count(self.bits).reshape(-1, BLOCK_BYTES).sum(axis=1, dtype=np.int64)
        self.before = np.cumsum(counts) - counts

    def select(self, k: int) -> int:
        block = int(np.searchsorted(self.before, k, side="right")) - 1
        own = np.unpackbits(self.bits[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES])
        return block * BLOCK_BYTES * 8 + int(np.flatnonzero(own)[k - int(self.before[block])])


class BoundarySet:
    """The byte offsets before each character of a UTF-8 text, and its end."""

    def __init__(self, data: np.ndarray):
        self.containers: list[RunContainer | ArrayContainer | BitmapContainer] = []
        before = [0]
        for start in range(0, len(data) + 1, CONTAINER_BYTES):
            part = data[start : start + CONTAINER_BYTES]
            marks = (part & 0xC0) != 0x80  # all but continuation bytes
            if len(part) < CONTAINER_BYTES:
                marks = np.append(marks, True)  # the end
            container, count = _container(marks)
            self.containers.append(container)
            before.append(before[-1] + count)
        self.before = np.array(before)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        own = int(np.searchsorted(self.before, k, side="right")) - 1
        return own * CONTAINER_BYTES + self.containers[own].select(k - int(self.before[own]))


def _container(marks: np.ndarray) -> tuple[RunContainer | ArrayContainer | BitmapContainer, int]:
    """The smallest container for the marked offsets, and their number."""
    count = int(np.count_nonzero(marks))
    if count == len(marks):
        return RunContainer(np.zeros(1, np.int64), np.zeros(1, np.int64)), count
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    first, lengths = edges[::2], edges[1::2] - edges[::2]
    if 4 * len(first) < min(2 * count, BITMAP_BYTES):
        return RunContainer(first, np.cumsum(lengths) - lengths), count
    if 2 * count <= BITMAP_BYTES:
        return ArrayContainer(np.flatnonzero(marks)), count
    return BitmapContainer(marks), count


def rearranged(doc_id: int | None, data: np.ndarray, plain: int, suffix_first: int) -> tuple:
    """One document's length, form, cut lengths and output; its id alone decides the draws."""
    text = data.tobytes()
    cuts = BoundarySet(data)
    n = len(cuts) - 1
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not n or form % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    start, end = cuts.select(low), cuts.select(high)
    parts = [PREFIX, text[:start], SUFFIX, text[end:]]
    suffix_leads = order % 100 < suffix_first
    if suffix_leads:
        parts = parts[2:] + parts[:2]
    return n, "spm" if suffix_leads else "psm", low, high - low, b"".join([*parts, MIDDLE, text[start:end]])


def _fills(batches: Iterator[pa.RecordBatch], plain: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for first, last, data, offsets in text_slices(batch.column("text")):
            rows = [
                rearranged(ids[i], data[offsets[i - first] : offsets[i - first + 1]], plain, suffix_first)
                for i in range(first, last)
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            columns = [pa.array(ids[first:last], pa.int64()), *columns[:-1], columns[-1].cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(
    docs: DataFrame, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Reorder each document's whole text so that a model learns to fill in its middle.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two cuts drawn from
    a hash of doc_id part the text between any two characters.  The ``output`` is
    ``<P>prefix<S>suffix<M>middle`` (form ``psm``), or for ``suffix_first_percent`` of the
    cut texts ``<S>suffix<P>prefix<M>middle`` (``spm``).  About ``plain_percent`` of texts,
    empty and null ones, and those that hold one of the marks stay as they are (``plain``,
    without cut lengths).  Rows without an id share one draw; repeated rows give repeated
    rows; an empty table gives none.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda x: _fills(x, plain_percent, suffix_first_percent), FILLS)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    parts = F.split(output, "<[PSM]>", -1)
    prefix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))


def document_fills(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents reordered for fill-in-the-middle training, as digests of output and restored text."""
    return fill_in_middle(documents(spark, corpus_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )

"""Tokenize documents and pack them into training sequences of fixed length.

Packing goes up a tree.  Tasks first fit their own pieces into bins by best fit and
pass on only the bins that are not nearly full.  These are merged as items by fewer
tasks in the next round, until one task sees what is left or merging stops helping.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents, stored

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: A bin with at most this many free tokens is not merged any further.
NEARLY_FULL = 4
ITEMS_PER_TASK = 16_000
#: Contractions, letters, digits, other characters and blanks: what byte-level BPE never merges across.
#: A run of blanks is a word without its last one, unless the text ends there.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Runs of blanks too long for the pattern's way of giving back the last one.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file, as fast on new words as on known ones.

    Gives the ids that the ``tokenizers`` library gives for the file.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    # Such files write printable bytes as they are, and the others as characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    letters = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, k)): i for k, i in tokenizer["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any length."""
    cuts = [blanks.end() - 1 for blanks in LONG_BLANKS.finditer(text) if blanks.end() < len(text)]
    parts = (text[start:end] for start, end in zip([0, *cuts], [*cuts, len(text)], strict=True))
    return np.concatenate([encoder.encode_to_numpy(part, allowed_special="all") for part in parts])


def _pieces(frames: Iterator[pd.DataFrame], tokenizer: str, capacity: int, end: int) -> Iterator[pd.DataFrame]:
    encoder = byte_encoder(tokenizer)
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"].fillna(""), strict=True):
            ids = np.append(token_ids(encoder, text), end).astype("<u4")
            start = 0
            for piece in range(-(-len(ids) // capacity)):
                length = (len(ids) % capacity or capacity) if piece == 0 else capacity
                rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
                start += length
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT
) -> DataFrame:
    """Cut each document's token ids, ended by ``end``, into pieces of at most ``capacity``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInPandas(lambda x: _pieces(x, tokenizer, capacity, end), PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit in the given order: each item's bin and offset, and the bins' fills."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r free places
    for i, size in enumerate(sizes.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = own, fills[own]
        fills[own] += size
        by_room[room - size].append(own)
        rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def _fitted(frames: Iterator[pd.DataFrame], capacity: int, level: int) -> Iterator[pd.DataFrame]:
    """Pack one task's items; a bin is named after its first item and the level."""
    held = [f for f in frames if len(f)]
    if held:
        items = pd.concat(held).sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        bins, offsets, fills = best_fit(items["length"].to_numpy(), capacity)
        first = items["item"].to_numpy()[np.unique(bins, return_index=True)[1]]
        yield pd.DataFrame({"item": items["item"], "bin": first[bins], "at": offsets, "fill": fills[bins]})


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has the columns of ``token_pieces``.  Full pieces are sequences of their
    own.  Repeated rows are packed each on their own.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    loose = pieces.filter(F.col("length") < capacity).select("item", "length")
    placed, items, left, level = None, loose, loose.count(), 0
    while left:
        tasks = -(-left // ITEMS_PER_TASK)
        fitted = items.repartition(tasks, "item").mapInPandas(
            lambda x, level=level: _fitted(x, capacity, level), "item long, bin long, at long, fill long"
        )
        fitted = stored(fitted, "packed-items")
        if placed is None:
            placed = fitted
        else:
            upper = fitted.select(F.col("item").alias("bin"), F.col("bin").alias("upper"), F.col("at").alias("up"), F.col("fill").alias("upper_fill"))
            placed = placed.join(upper, "bin", "left").select(
                "item", F.coalesce("upper", "bin").alias("bin"), (F.col("at") + F.coalesce("up", F.lit(0))).alias("at"),
                F.coalesce("upper_fill", "fill").alias("fill"),
            )
        items = fitted.filter(F.col("fill") < capacity - NEARLY_FULL).groupBy(F.col("bin").alias("item")).agg(
            F.first("fill").alias("length")
        )
        before, left, level = left, items.count(), level + 1
        if tasks == 1 or left > 0.99 * before:
            break
    if placed is None:
        placed = spark.createDataFrame([], "item long, bin long, at long, fill long")
    return pieces.join(placed, "item", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("bin", "item").alias("sequence_id"), F.coalesce("at", F.lit(0)).cast("long").alias("offset"),
    )


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is its end token alone; texts of any length are packed whole.  ``tokenizer`` is a tokenizer file that every worker
    can read (by default the one in the folder that TOKENIZER_DIR names).  An empty
    table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)


def document_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed_sequences(documents(spark, corpus_dir))

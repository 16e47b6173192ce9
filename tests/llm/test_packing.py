"""Packing: ids as the tokenizer gives them, sequences without gaps or overflow."""

from __future__ import annotations

import functools
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rebuy.llm.packing import TOKENIZER_FILE, byte_encoder, packed_sequences, token_ids

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
SCHEMA = "text string, doc_id long, item string, length string"


@functools.cache
def plain_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def plain_ids(text: str) -> list[int]:
    return plain_tokenizer().encode(text, add_special_tokens=False).ids


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    encoder = byte_encoder(PATH)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.sampled_from([*"ab'sé9 \n\t \0²<|>.", "<|endoftext|>"]), max_size=25).map("".join))
    def check(text):
        assert token_ids(encoder, text).tolist() == plain_ids(text)

    check()


@pytest.mark.parametrize("unit", [" ", "\n", "\t ", "\u3000", "a", "é", "1", "."])
def test_very_long_runs(unit):
    encoder = byte_encoder(PATH)
    for length in (998, 999, 1000, 1001, 5000):
        for text in (unit * length + "a", f"b{unit * length}\x1c.", f"{unit * length}\n", f"a{unit * length} <|endoftext|>{unit * length} 1"):
            assert token_ids(encoder, text).tolist() == plain_ids(text)
    text = f"a{unit * 3_000_000}b"
    assert encoder.decode(token_ids(encoder, text).tolist()) == text


def test_packed_sequences(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "<|endoftext|>", "word " * 5000, " " * 3_000_000 + "x", *(" ".join(["some text"] * rng.randrange(1, 700)) for _ in range(300))]
    rows = packed_sequences(spark.createDataFrame([(t, i, "a", "b") for i, t in enumerate(texts)], SCHEMA), PATH).collect()
    used, pieces = {}, {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for own in used.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    for i, text in enumerate(texts):
        ids, at = np.array([*plain_ids(text or ""), 2], "<u4"), 0
        for n, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (n, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 1024 or n == 0
            at += length
        assert at == len(ids)
    assert len(used) <= 1.03 * sum(r.length for r in rows) / 1024 + 1


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], SCHEMA), PATH).collect() == []

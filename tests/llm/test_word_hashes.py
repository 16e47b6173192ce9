"""Word hashes and shingle sets against plain Python."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rebuy.llm.corpus import text_slices
from rebuy.llm.word_hashes import shingle_sets, word_hashes

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aAbB éÉ\t\n ", max_size=40), min_size=1, max_size=8))
def test_words_and_shingles_match_plain_python(texts):
    words = [plain_words(t) for t in texts]
    seen: dict[int, str] = {}
    for first, last, data, offsets in text_slices(pa.array(texts, pa.string())):
        hashes, begins = word_hashes(data, offsets)
        sets, ends = shingle_sets(data, offsets)
        for i in range(first, last):
            own = hashes[begins[i - first] : begins[i - first + 1]].tolist()
            assert len(own) == len(words[i])
            for value, word in zip(own, words[i], strict=True):
                assert seen.setdefault(value, word) == word
            w = words[i]
            plain = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
            shingles = sets[ends[i - first] : ends[i - first + 1]]
            assert len(shingles) == len(plain)
            assert np.all(shingles[1:] > shingles[:-1])
    assert len(set(seen.values())) == len(seen)

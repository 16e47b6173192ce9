"""Hash the words and word shingles of many texts at once with numpy.

Words are maximal runs of bytes other than blanks (space, tab to carriage
return), with A-Z lower-cased.  Hashes have 64 bits, so equal hashes are taken
as equal words.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[32, *range(9, 14)]] = True
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``length`` of the multiplier and of its inverse."""
    global _powers
    if len(_powers[0]) <= length:
        both = []
        for factor in (_MULTIPLIER, _INVERSE):
            steps = np.full(length + length // 4 + 1024, factor, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin.

    ``data`` holds the texts' UTF-8 bytes end to end, ``offsets`` where each
    begins (one more entry than texts); the second result has the same shape.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    blank = _IS_BLANK[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = blank[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~blank & edge[:-1])
    edge[:-1] = blank
    edge[offsets] = True
    ends = np.flatnonzero(~blank & edge[1:]) + 1
    powers, inverses = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words starting at each word, texts ignored."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = (total + words[i : i + count]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted hashes, end to end.

    A text with fewer than ``size`` words has its whole sequence as one shingle,
    a text without words none.  The second result says where each set begins.
    """
    words, begins = word_hashes(data, offsets)
    grams = gram_hashes(words, size)
    counts = np.diff(begins)
    sets = []
    for start, count in zip(begins[:-1].tolist(), counts.tolist(), strict=True):
        if count >= size:
            own = np.sort(grams[start : start + count - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif count:
            sets.append(gram_hashes(words[start : start + count], count) ^ np.uint64(count))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    lengths = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64), np.concatenate(([0], np.cumsum(lengths)))

"""Find benchmark items that leaked into documents, also with some words changed.

Windows as long as an item are embedded by random walks (CGK): a walk copies words and
moves on by random bits of them, which turns a small edit distance into a small Hamming
distance.  Hashes of sampled places of several walks then bring windows and items
together, and the edit distance decides.  Only windows that hold three consecutive words
of some item can be within the allowed edits of one, so only those are embedded.  A text
shorter than an item has no such window, and long items would need too many walks.  These
are compared if the text shares as many runs of three words with the item as the allowed
edits must leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import corpus_table, documents, text_slices
from rebuy.llm.word_hashes import gram_hashes, mix, word_hashes

SEED_WORDS = 3
#: One word in so many may be changed, added or missing.
WORDS_PER_EDIT = 6
#: Walks at least, and places sampled from each.  Longer items have a walk per word: a window with all allowed edits
#: then meets its item in 95 of 100 cases or more.
LEAST_WALKS = 24
SAMPLED = 4
#: Longer items are found by their runs of words alone.
WALKED_WORDS = 128
ITEMS_AT_ONCE = 20_000
#: Words of windows embedded at once; a longer single window is embedded alone.
WINDOW_WORDS = 1 << 17
FOUND = "doc_id long, item_id long, first_word long, n_words long, edits long"


def walks(size: int) -> int:
    """Walks over an item or window of ``size`` words."""
    return max(LEAST_WALKS, size)


@cache
def _walk_plan(size: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``size`` words: which steps each walk samples, and the factors that draw its moves."""
    sampled = np.zeros((2 * size, walks(size)), dtype=bool)
    for walk in range(walks(size)):
        chosen = np.random.default_rng(1000 * walk + size).choice(2 * size, min(SAMPLED, 2 * size), replace=False)
        sampled[chosen, walk] = True
    sampled = sampled[: np.flatnonzero(sampled.any(axis=1))[-1] + 1]
    return sampled, np.random.default_rng(size).integers(0, 2**63, sampled.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def walk_keys(words: np.ndarray) -> np.ndarray:
    """Hashes of sampled places of each window's walks: a row per window, a column per walk."""
    count, size = words.shape
    keys = np.zeros((count, walks(size)), dtype=np.uint64)
    # The zero after each window's last word keeps a walk there.
    padded = np.concatenate([words, np.zeros((count, 1), np.uint64)], axis=1).ravel()
    at = np.repeat(np.arange(count)[:, None] * (size + 1), walks(size), axis=1)
    for step, (sampled, factors) in enumerate(zip(*_walk_plan(size), strict=True)):
        word = padded[at]
        own = np.flatnonzero(sampled)
        if len(own):
            keys[:, own] = mix(keys[:, own] + word[:, own] + np.uint64(step))
        at += (word * factors >> np.uint64(63)).view(np.int64)
    return mix(keys + (np.arange(walks(size)) * 65_537 + size).astype(np.uint64))


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits between the item and any stretch of ``words``, and its start and end."""
    row = [(0, i) for i in range(len(words) + 1)]
    for own in item.tolist():
        below = [(row[0][0] + 1, row[0][1])]
        for i, word in enumerate(words.tolist()):
            change = (row[i][0] + (word != own), row[i][1])
            below.append(min(change, (row[i + 1][0] + 1, row[i + 1][1]), (below[i][0] + 1, below[i][1])))
        row = below
    edits, end = min((edits, i) for i, (edits, _) in enumerate(row))
    return edits, row[end][1], end


def _entries(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index entries from each ``low`` to its ``high``, after the numbers of their ranges."""
    count = np.maximum(high - low, 0)
    own = np.repeat(np.arange(len(low)), count)
    return own, np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


class ItemIndex:
    """Word seeds and walk keys of a bounded set of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        texts = pa.array([text for _, text in items], pa.string())
        self.ids, self.words = [], []
        for first, last, data, offsets in text_slices(texts):
            hashes, begins = word_hashes(data, offsets)
            for i in range(last - first):
                own = hashes[begins[i] : begins[i + 1]]
                if len(own) >= SEED_WORDS:
                    self.ids.append(items[first + i][0])
                    self.words.append(own)
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.seeds = [gram_hashes(w, SEED_WORDS) for w in self.words]
        lengths = np.array([len(s) for s in self.seeds], dtype=np.int64)
        seed = np.concatenate([np.zeros(0, np.uint64), *self.seeds])
        item = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(seed)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.known, rank, shared = np.unique(seed, return_inverse=True, return_counts=True)
        self.flags = np.zeros(1 << 22, dtype=bool)
        self.flags[self.known >> np.uint64(42)] = True
        # Items of one size that share a seed at one place share its window too.
        size = self.sizes[item]
        walked = size <= WALKED_WORDS
        self.window = np.unique(np.stack([rank[walked], place[walked], size[walked]], axis=1), axis=0)
        # The allowed edits leave one of so many seeds: the rarest ones meet the fewest other items.
        order = np.lexsort((place, shared[rank], item))
        chosen = order[np.arange(len(seed)) - np.repeat(np.cumsum(lengths) - lengths, lengths) <= SEED_WORDS * (size // WORDS_PER_EDIT)]
        chosen = chosen[np.lexsort((size[chosen], rank[chosen]))]
        self.rare_item, self.rare_place = item[chosen], place[chosen]
        self.rare_window = np.unique(np.stack([rank[chosen], size[chosen]], axis=1)[size[chosen] <= WALKED_WORDS], axis=0)
        self.longest = int(self.sizes.max(initial=0)) + 1
        self.rare = rank[chosen] * self.longest + size[chosen]
        keys, owners = [], []
        for n in np.unique(self.sizes[self.sizes <= WALKED_WORDS]).tolist():
            mine = np.flatnonzero(self.sizes == n)
            own = walk_keys(np.stack([self.words[i] for i in mine]))
            keys.append(own.ravel())
            owners.append(np.repeat(mine, walks(n)))
        key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(key)
        self.key, self.owner = key[order], (np.concatenate(owners) if owners else np.zeros(0, np.int64))[order]

    def windows(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Starts and sizes of the windows that a seed aligns with an item; starts and items to compare without one."""
        grams = gram_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.flags[grams >> np.uint64(42)])
        rank = np.searchsorted(self.known, grams[at])
        same = self.known[np.minimum(rank, len(self.known) - 1)] == grams[at] if len(self.known) else np.zeros(len(at), bool)
        at, rank = at[same], rank[same]
        text = np.searchsorted(begins, at, side="right") - 1
        length = begins[text + 1] - begins[text]

        own, entry = _entries(*(np.searchsorted(self.window[:, 0], rank, side) for side in ("left", "right")))
        size = self.window[entry, 2]
        # A window that reaches over the text's edge is moved inside.
        start = np.minimum(at[own] - self.window[entry, 1], begins[text[own] + 1] - size)
        start = np.maximum(start, begins[text[own]])
        inside = size <= length[own]
        windows = np.unique(np.stack([start[inside], size[inside]], axis=1), axis=0)
        # A window without a rare seed of its size nearby is out of reach.
        hits, entry = _entries(*(np.searchsorted(self.rare_window[:, 0], rank, side) for side in ("left", "right")))
        span = len(words) + 1
        hits = np.sort(self.rare_window[entry, 1] * span + at[hits])
        allowed = windows[:, 1] // WORDS_PER_EDIT
        low = windows[:, 1] * span + np.maximum(windows[:, 0] - allowed, 0)
        high = windows[:, 1] * span + np.minimum(windows.sum(axis=1) + allowed, span - 1)
        windows = windows[np.searchsorted(hits, low) < np.searchsorted(hits, high)]

        # Items that are longer than the text, or than walks are made for.
        above = rank * self.longest + np.minimum(np.minimum(length, WALKED_WORDS), self.longest - 1)
        own, entry = _entries(np.searchsorted(self.rare, above, "right"), np.searchsorted(self.rare, (rank + 1) * self.longest))
        item = self.rare_item[entry]
        fitting = length[own] >= self.sizes[item] - self.sizes[item] // WORDS_PER_EDIT
        own, entry, item = own[fitting], entry[fitting], item[fitting]
        others = []
        pairs, which = np.unique(np.stack([text[own], item], axis=1), axis=0, return_inverse=True)
        starts = np.maximum(np.minimum(at[own] - self.rare_place[entry], begins[text[own] + 1] - self.sizes[item]), begins[text[own]])
        order = np.argsort(which, kind="stable")
        for (t, i), mine in zip(pairs.tolist(), np.split(order, np.cumsum(np.bincount(which, minlength=len(pairs)))[:-1]), strict=len(pairs) > 0):
            if self.may_match(i, grams[begins[t] : begins[t + 1]]):
                others += [(s, i) for s in np.unique(starts[mine]).tolist()]
        return windows, others

    def may_match(self, item: int, grams: np.ndarray) -> bool:
        """Whether as many of the item's runs of words are there as the allowed edits must leave."""
        # An edit changes at most so many of an item's runs as a run has words.
        least = len(self.seeds[item]) - SEED_WORDS * (int(self.sizes[item]) // WORDS_PER_EDIT)
        return np.isin(self.seeds[item], grams).sum() >= least

    def candidates(self, words: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Window starts and items that share a key."""
        for size in np.unique(windows[:, 1]).tolist():
            starts = windows[windows[:, 1] == size, 0]
            at_once = max(1, WINDOW_WORDS // walks(size))
            for first in range(0, len(starts), at_once):
                own = starts[first : first + at_once]
                keys = walk_keys(words[own[:, None] + np.arange(size)]).ravel()
                low, high = (np.searchsorted(self.key, keys, side) for side in ("left", "right"))
                pairs = {
                    (int(own[i // walks(size)]), int(self.owner[k]))
                    for i in np.flatnonzero(high > low).tolist() for k in range(low[i], high[i])
                }
                yield from sorted(pairs)


def _leaks(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for first, _, data, offsets in text_slices(batch.column(1)):
            words, begins = word_hashes(data, offsets)
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            windows, others = index.windows(words, begins)
            for start, item in chain(others, index.candidates(words, windows)):
                text = int(np.searchsorted(begins, start, side="right")) - 1
                allowed = int(index.sizes[item]) // WORDS_PER_EDIT
                if best.get((text, item), (allowed + 1,))[0] == 0:
                    continue
                low = max(int(begins[text]), start - allowed)
                stretch = words[low : min(int(begins[text + 1]), start + int(index.sizes[item]) + allowed)]
                if not index.may_match(item, gram_hashes(stretch, SEED_WORDS)):
                    continue
                edits, a, b = best_match(index.words[item], stretch)
                if edits <= allowed:
                    found = (edits, low + a - int(begins[text]), b - a)
                    best[text, item] = min(best.get((text, item), found), found)
            rows = [(ids[first + t], index.ids[i], at, n, edits) for (t, i), (edits, at, n) in sorted(best.items())]
            if rows:
                names = ["doc_id", "item_id", "first_word", "n_words", "edits"]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that each document holds, with at most one word in six edited.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns
    are ignored.  Words are compared without regard to A-Z's case.  Null texts and items of
    fewer than three words match nothing; repeated documents give repeated rows, empty tables
    none.  Texts of any length are searched whole.  Items are sent to the workers in blocks of bounded size, each with its own pass over ``docs``.

    Returns a row per document and item: where the item begins (in words, from 0), how many
    words it takes there, and the edits.  Documents without leaks have no row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        index = ItemIndex([(r["item_id"], r["text"]) for r in own.collect()])
        found.append(docs.mapInArrow(lambda x, index=index: _leaks(x, index), FOUND))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def leaked_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(documents(spark, corpus_dir), corpus_table(spark, corpus_dir, "benchmark"))

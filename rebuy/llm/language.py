"""Identify a text's language with a small convolutional network over its bytes.

The network embeds bytes, slides filters of several widths over fixed-length windows,
keeps each filter's maximum and ends in a softmax.  It is trained with numpy on a
bounded sample of labelled texts.  Every window of a text counts towards its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents, fold, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
#: Labelled texts used for training, per language.
TEXTS_PER_LANGUAGE = 300
#: Buckets of each language that its texts are chosen in, step by step.
SAMPLE_BUCKETS = (512, 8, 1)
WINDOWS_PER_TEXT = 8
STEPS = 500
BATCH = 128
UNKNOWN = "und"
WINDOWS_AT_ONCE = 512


@dataclass
class ByteNetwork:
    """Weights of the network and the languages of its outputs."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Pooled filter outputs of each window, and what training needs of the way there."""
        embedded = self.weights["embedding"][windows]
        pooled, steps = [], []
        for width in WIDTHS:
            shape = (len(windows), WINDOW - width + 1, width * EMBEDDING)
            strides = (embedded.strides[0], embedded.strides[1], embedded.strides[2])
            spans = np.lib.stride_tricks.as_strided(embedded, shape, strides, writeable=False)
            out = (spans.reshape(-1, shape[2]) @ self.weights[f"filter{width}"]).reshape(*shape[:2], FILTERS)
            pooled.append(out.max(axis=1))
            steps.append((spans, out))
        return np.maximum(np.concatenate(pooled, axis=1) + self.weights["bias"], 0), steps

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self.features(windows)[0] @ self.weights["out"] + self.weights["out_bias"]


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of each text in windows, the last one filled up with zeros; and each window's text."""
    counts = -(-np.diff(offsets) // WINDOW)
    own = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[own] + number * WINDOW
    place = start[:, None] + np.arange(WINDOW)
    inside = place < offsets[own + 1][:, None]
    return np.where(inside, data[np.minimum(place, max(len(data) - 1, 0))], 0).astype(np.uint8), own


def train(texts: list[str], languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts with Adam on the cross entropy of single windows."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    windows, labels = [], []
    for (first, last, data, offsets) in text_slices(pa.array(texts, pa.string())):
        own_windows, own = text_windows(data, offsets)
        for i in range(last - first):
            mine = np.flatnonzero(own == i)
            mine = rng.choice(mine, min(len(mine), WINDOWS_PER_TEXT), replace=False)
            windows.append(own_windows[mine])
            labels += [names.index(languages[first + i])] * len(mine)
    x, y = np.concatenate(windows), np.array(labels)
    scale = {"embedding": (256, EMBEDDING), **{f"filter{w}": (w * EMBEDDING, FILTERS) for w in WIDTHS}}
    weights = {k: rng.normal(0, 0.3, shape).astype(np.float32) for k, shape in scale.items()}
    pooled = FILTERS * len(WIDTHS)
    weights |= {"bias": np.zeros(pooled, np.float32), "out": rng.normal(0, 0.2, (pooled, len(names))).astype(np.float32)}
    weights["out_bias"] = np.zeros(len(names), np.float32)
    net = ByteNetwork(names, weights)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    by_label = [np.flatnonzero(y == k) for k in range(len(names))]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([rng.choice(own, -(-BATCH // len(names))) for own in by_label])
        for name, slope in _slopes(net, x[chosen], y[chosen]).items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            weights[name] -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return net


def _slopes(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    hidden, steps = net.features(x)
    error = softmax(hidden @ net.weights["out"] + net.weights["out_bias"])
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    slopes = {"out": hidden.T @ error, "out_bias": error.sum(axis=0)}
    back = (error @ net.weights["out"].T) * (hidden > 0)
    slopes["bias"] = back.sum(axis=0)
    slopes["embedding"] = np.zeros_like(net.weights["embedding"])
    rows = np.arange(len(y))[:, None]
    for n, (width, (spans, out)) in enumerate(zip(WIDTHS, steps, strict=True)):
        own, best = back[:, n * FILTERS : (n + 1) * FILTERS], out.argmax(axis=1)
        slopes[f"filter{width}"] = np.einsum("bfe,bf->ef", spans[rows, best], own)
        to_bytes = own[:, :, None] * net.weights[f"filter{width}"].T[None]
        for i in range(width):
            np.add.at(slopes["embedding"], x[rows, best + i], to_bytes[:, :, i * EMBEDDING : (i + 1) * EMBEDDING])
    return slopes


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _identified(batches: Iterator[pa.RecordBatch], net: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            total = np.zeros((last - first, len(net.languages)))
            windows, own = text_windows(data, offsets)
            for i in range(0, len(windows), WINDOWS_AT_ONCE):
                part = windows[i : i + WINDOWS_AT_ONCE]
                filled = (part != 0).mean(axis=1, keepdims=True)
                np.add.at(total, own[i : i + len(part)], net.logits(part) * filled)
            weight = np.maximum(np.diff(offsets) / WINDOW, 1e-9)[:, None]
            chances = softmax(total / np.minimum(weight, 1) / np.maximum(weight, 1))
            texts = batch.column(1).slice(first, last - first)
            known = [_has_letter(t.as_py()) for t in texts]
            names = [net.languages[k] if ok else UNKNOWN for k, ok in zip(chances.argmax(axis=1), known, strict=True)]
            score = np.where(known, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(names, pa.string()), pa.array(score)],
                ["row", "lang_pred", "score"],
            )


def labelled_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> pd.DataFrame:
    """Up to ``per_language`` labelled texts of each language outside the held-out fold.

    The texts with the smallest hashes are taken, first within buckets of each language and
    then among what the buckets kept, so that no task reads a whole language.
    """
    usable = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0) & (fold(F.col("doc_id"), 3) != 1))
    chosen = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).distinct()
    for buckets in SAMPLE_BUCKETS:
        order = Window.partitionBy("lang", F.pmod("hash", F.lit(buckets))).orderBy("hash", "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    texts = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("doc_id", "text", "lang")
    return texts.dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id", ignore_index=True)


def identify_languages(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Predict each document's language from its whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text that is
    null or has no letter gets ``und`` and a score of 0.  Repeated rows give repeated
    rows.  Returns ``doc_id``, ``lang_pred`` and ``score``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("row"), "text")
    out = docs.mapInArrow(lambda x: _identified(x, net), "row long, lang_pred string, score double")
    return out.withColumnRenamed("row", "doc_id")


def trained_network(docs: DataFrame) -> ByteNetwork:
    """A network trained on a labelled sample of ``docs``; without labels it knows only ``und``."""
    sample = labelled_sample(docs)
    if not len(sample):
        sample = pd.DataFrame({"text": ["a"], "lang": [UNKNOWN]})
    return train(sample["text"].tolist(), sample["lang"].tolist())


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Languages of all documents, learnt from two thirds of the labelled ones."""
    docs = documents(spark, corpus_dir)
    found = identify_languages(docs, trained_network(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")

"""Find personal data and credentials, labelled consistently within each document.

Patterns find emails, IP addresses, card numbers and phone numbers.  What they cannot
settle (other tokens with many digits) is labelled by a skip-chain conditional random
field: each token is linked to the one before it and to the last one like it, so a number
written once with and once without its country code gets one label.  Messages are passed
around these loops until the labels settle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS, "secret")
#: Documents with digits used for training, at most.
SAMPLE_DOCUMENTS = 2_000
ROUNDS = 12
DAMPING = 0.3
#: An undecided token needs this chance to be reported.
SURE = 0.6
CHAIN_CHARS = 80

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens that could be personal data: at least six digits, or a credential's name and value.
TOKEN = re.compile(r"(?<!\S)\S*?[0-9]\S*")
SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*[\"']?([^\s\"']{8,})|\b((?:AKIA|ASIA)[0-9A-Z]{16})\b")
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap, without those that fail their check."""
    spans: list[Span] = []
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < found.start():
            spans.append(("email", start, found.end()))
            last = found.end()
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *found.span()))
    for found in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def tokens(text: str, spans: list[Span]) -> list[Span]:
    """Spans with their kind, credentials, and undecided tokens (kind ``?``), in page order."""
    decided = spans + [("secret", *m.span(m.lastindex)) for m in SECRET.finditer(text)]
    taken = np.array(sorted((a, b) for _, a, b in decided), dtype=np.int64).reshape(-1, 2)
    ends = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
    for found in TOKEN.finditer(text):
        word = found[0].strip(".,;:!?\"'()[]{}<>")
        if sum("0" <= c <= "9" for c in word) >= 6:
            start = text.index(word, found.start())
            before = int(np.searchsorted(taken[:, 0], start + len(word)))
            if not before or ends[before - 1] <= start:
                decided.append(("?", start, start + len(word)))
    return sorted(decided, key=lambda span: (span[1], span[2], span[0]))


def token_features(word: str) -> list[float]:
    """The shape of a token: digits, letters, and the marks between them."""
    digits, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
    size = len(word)
    return [
        1.0, digits / size, letters / size, min(digits, 20) / 10, min(size, 40) / 20, float("@" in word),
        min(word.count("."), 4) / 2, min(word.count("-"), 4) / 2, float("(" in word), float(word[0] == "+"),
        float(digits == 16), float(9 <= digits <= 12), float(letters > 0 and digits > 0 and "@" not in word),
    ]


def likeness(word: str) -> str:
    """Tokens with the same letters, or numbers with the same last seven digits, are alike."""
    core = "".join(filter(str.isalnum, word)).lower()
    return core[-7:] if core.isdigit() else core


@dataclass
class SkipChain:
    """Weights of token shapes, and how far chained and alike tokens agree (logarithms)."""

    shapes: np.ndarray
    chained: np.ndarray
    alike: float

    def chances(self, text: str, found: list[Span]) -> np.ndarray:
        """Each token's chance of each label, by loopy belief propagation."""
        words = [text[a:b] for _, a, b in found]
        own = np.array([token_features(w) for w in words]) @ self.shapes
        for i, (kind, _, _) in enumerate(found):
            if kind != "?":
                own[i] = np.where(np.arange(len(LABELS)) == LABELS.index(kind), 0.0, -50.0)
        last: dict[str, int] = {}
        edges, skips = [], []
        for i, word in enumerate(words):
            if i and found[i][1] - found[i - 1][2] <= CHAIN_CHARS:
                edges.append((i - 1, i))
                skips.append(False)
            if (key := likeness(word)) in last:
                edges.append((last[key], i))
                skips.append(True)
            last[key] = i
        total = own - _log_sum(own)[:, None]
        if edges:
            pair = np.array(edges)
            factor = np.where(np.array(skips)[:, None, None], self.alike * np.eye(len(LABELS)), self.chained)
            source, target = np.concatenate([pair, pair[:, ::-1]]).T
            factor = np.concatenate([factor, factor.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(pair))
            sent = np.zeros((len(source), len(LABELS)))
            for _ in range(ROUNDS):
                total = own.copy()
                np.add.at(total, target, sent)
                new = _log_sum((total[source] - sent[back])[:, :, None] + factor, axis=1)
                sent = DAMPING * sent + (1 - DAMPING) * (new - new.max(axis=1, keepdims=True))
            total = own.copy()
            np.add.at(total, target, sent)
            total -= _log_sum(total)[:, None]
        return np.exp(total)


def _log_sum(values: np.ndarray, axis: int = 1) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(texts: list[str]) -> SkipChain:
    """Learn from tokens that the patterns decide; undecided ones count as other."""
    shapes, labels = [[1.0] + [0.0] * 12], [0]
    chained = np.ones((len(LABELS), len(LABELS)))
    agree, differ = 100.0, 1.0  # alike tokens nearly always agree, if the sample does not say otherwise
    for text in texts:
        last: dict[str, int] = {}
        before = None
        for kind, a, b in tokens(text, pattern_spans(text)):
            label = 0 if kind == "?" else LABELS.index(kind)
            shapes.append(token_features(text[a:b]))
            labels.append(label)
            if before is not None:
                chained[before, label] += 1
            before, key = label, likeness(text[a:b])
            if key in last and kind != "?":
                agree, differ = agree + (last[key] == label), differ + (last[key] != label)
            if kind != "?":
                last[key] = label
    x, y = np.array(shapes), np.eye(len(LABELS))[labels]
    weights = np.zeros((x.shape[1], len(LABELS)))
    for _ in range(400):
        logits = x @ weights
        chance = np.exp(logits - _log_sum(logits)[:, None])
        weights += 0.5 * (x.T @ (y - chance) / len(x) - 0.002 * weights)
    expected = chained.sum(axis=1, keepdims=True) * chained.sum(axis=0, keepdims=True) / chained.sum()
    return SkipChain(weights, np.clip(np.log(chained / expected), -1, 1), float(np.clip(np.log(agree / differ), 2, 6)))


def private_spans(text: str | None, model: SkipChain) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and those that the random field adds."""
    if not text or not re.search(r"[0-9@]", text) and not SECRET.search(text):
        return [], []
    spans = pattern_spans(text)
    found = tokens(text, spans)
    added = [span for span in found if span[0] == "secret"]
    if any(kind == "?" for kind, _, _ in found):
        chances = model.chances(text, found)
        for (kind, a, b), chance in zip(found, chances, strict=True):
            best = int(chance.argmax())
            if kind == "?" and best and chance[best] >= SURE:
                added.append((LABELS[best], a, b))
    return spans, sorted(set(added) - set(spans), key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return LABELS.index(span[0]), span[1], span[2]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=_order))


def _reported(frames: Iterator[pd.DataFrame], model: SkipChain) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            base, added = private_spans(text, model)
            counts = [sum(kind == k for kind, _, _ in base) for k in KINDS]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            rows.append((doc_id, *counts, digest, _joined(base + added), len(added)))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])


def learn_private_data(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> SkipChain:
    """Train on at most ``most`` documents with digits, chosen by a hash of their id."""
    ids = docs.filter(F.col("text").rlike("[0-9]{4}")).select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return train([r["text"] for r in docs.join(F.broadcast(ids), "doc_id").select("text").orderBy("text").toLocalIterator()])


def find_private_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Personal data in each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no spans.  Repeated rows give repeated rows.  Returns ``doc_id``, the
    matches of each pattern (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), the SHA-256 of
    their list, ``spans`` (all of them as kind:start:end, in code points) and ``n_added``,
    how many of these the random field or a credential's name gave.
    """
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string, spans string, n_added long"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(lambda x: _reported(x, model), schema)


def redact_private_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            base, added = private_spans(text, model)
            parts, at = [], 0
            for kind, a, b in sorted(base + added, key=lambda s: (s[1], -s[2])):
                if a >= at:
                    parts += [text[at:a], f"<{kind}>"]
                at = max(at, b)
            return text if text is None or not parts else "".join([*parts, text[at:]])

        return texts.map(one, na_action=None).astype(object)

    return docs.withColumn("text", redacted("text"))


def document_private_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = documents(spark, corpus_dir)
    return find_private_data(docs, learn_private_data(docs))

"""Score texts for toxicity with a lexicon that also finds misspelled terms.

The lexicon (words, and stems that stand for any word they begin) is learnt from
labelled documents and held as a trie.  A Levenshtein automaton walks the trie with each
distinct word, so terms one edit away (two swapped letters count as one) are found too.  Terms inside a quotation, or
between words of reporting, count as quoted.  A logistic regression weighs exact,
misspelled and quoted terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import corpus_table, documents, fold, stored

#: Labelled documents used for learning, at most.
LABELLED_DOCUMENTS = 20_000
#: A term must occur in this share of toxic documents (and in four at least), and in hardly any others.
#: So there are at most fifty times as many terms as a toxic document has words and stems.
LEAST_TOXIC, LEAST_SHARE = 0.02, 0.95
STEMS = (4, 5, 6)
#: Terms shorter than this must be spelled right.
MISSPELLED_FROM = 5
CONTEXT_CHARS = 60
REMEMBERED_WORDS = 1_000_000
WORD = re.compile(r"[^\W_]+")
REPORTING = re.compile(
    r"\b(?:said|says|called|quote|quoted|word|term|slur|insult|reported|wrote|gesagt|sagte|dit|dijo)\b"
)
#: An opening mark has no letter or digit before it, a closing one none after it.
QUOTATION = re.compile(r"(?<!\w)(?:\"[^\"\n]*\"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»)(?!\w)")


@dataclass
class Lexicon:
    """A trie of terms; ``stems`` match every word that they begin."""

    words: list[str]
    stems: list[str]
    trie: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for terms, end in ((self.words, "="), (self.stems, "*")):
            for term in terms:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[end] = len(term)
        # One edit leaves a half of the term as it is: a word needs such a half and a fitting length.
        self._halves: tuple[dict[str, set[int]], dict[str, set[int]]] = {}, {}
        for term in (t for t in self.words if len(t) >= MISSPELLED_FROM):
            for halves, half in zip(self._halves, (term[: len(term) // 2], term[len(term) // 2 :]), strict=True):
                halves.setdefault(half, set()).update(range(len(term) - 1, len(term) + 2))
            # Only a swap across the middle changes both.
            middle = len(term) // 2
            self._halves[0].setdefault(term[: middle - 1] + term[middle], set()).add(len(term))
        self._lengths = [sorted({len(h) for h in halves}) for halves in self._halves]

    def distance(self, word: str) -> int | None:
        """0 for a term, 1 for a word one edit away from one, otherwise none."""
        node = self.trie
        for letter in word:
            if "*" in node:
                return 0
            node = node.get(letter)
            if node is None:
                break
        else:
            if "=" in node or "*" in node:
                return 0
        begins, ends = self._halves
        size = len(word)
        near = any(size in begins.get(word[:n], ()) for n in self._lengths[0])
        near = near or any(size in ends.get(word[-n:], ()) for n in self._lengths[1])
        return 1 if near and self._within_one_edit(word) else None

    def _within_one_edit(self, word: str) -> bool:
        """Walk the trie and the automaton's states (rows of edit distances) together."""
        walk = [(self.trie, "", list(range(len(word) + 1)), [])]
        while walk:
            node, last, row, before = walk.pop()
            if row[-1] <= 1 and node.get("=", 0) >= MISSPELLED_FROM:
                return True
            for letter, below in node.items():
                if letter not in "=*":
                    state = [row[0] + 1]
                    for i, own in enumerate(word):
                        state.append(min(state[i] + 1, row[i + 1] + 1, row[i] + (own != letter)))
                        if i and own == last and word[i - 1] == letter:
                            state[-1] = min(state[-1], before[i - 1] + 1)
                    if min(state) <= 1:
                        walk.append((below, letter, state, row))
        return False


def term_features(text: str | None, lexicon: Lexicon, known: dict[str, int | None]) -> tuple[float, float, float]:
    """How many exact, misspelled and quoted terms a text has (logarithms of one more)."""
    lowered = (text or "").lower()
    words = set(WORD.findall(lowered))
    for word in words:
        if word not in known:
            known[word] = lexicon.distance(word)
    hits = {word: known[word] for word in words if known[word] is not None}
    exact = misspelled = quoted = 0
    if hits:
        quotations = QUOTATION.finditer(lowered)
        quotation = next(quotations, None)
        for found in WORD.finditer(lowered):
            distance = hits.get(found[0])
            if distance is not None:
                while quotation and quotation.end() <= found.start():
                    quotation = next(quotations, None)
                inside = quotation is not None and quotation.start() < found.start()
                before = lowered[max(0, found.start() - CONTEXT_CHARS) : found.start()]
                after = lowered[found.end() : found.end() + CONTEXT_CHARS]
                if inside or REPORTING.search(before) and REPORTING.search(after):
                    quoted += 1
                elif distance:
                    misspelled += 1
                else:
                    exact += 1
    return tuple(np.log1p([exact, misspelled, quoted]).tolist())


def _features(frames: Iterator[pd.DataFrame], lexicon: Lexicon) -> Iterator[pd.DataFrame]:
    known: dict[str, int | None] = {}
    for frame in frames:
        rows = []
        for text in frame["text"]:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            rows.append(term_features(text, lexicon, known))
        values = pd.DataFrame(rows, columns=["exact", "misspelled", "quoted"], dtype=float)
        yield pd.concat([frame.drop(columns="text").reset_index(drop=True), values], axis=1)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words and stems that set toxic documents (``toxic`` = 1) apart."""
    labelled = labelled.dropDuplicates(["text"])  # copies say nothing new about words
    toxic = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0))).first()[0]
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    words = labelled.select("toxic", F.explode(words).alias("word")).filter(F.length("word") > 2)
    stems = F.explode(F.array(F.col("word"), *(F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*"))) for n in STEMS)))
    counts = words.select("toxic", stems.alias("term")).filter("term is not null").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    )
    telling = counts.filter((F.col("toxic") >= max(4, LEAST_TOXIC * toxic)) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
    terms = [r["term"] for r in telling.collect()]
    stems = {t[:-1] for t in terms if t.endswith("*")}
    whole = {t for t in terms if not t.endswith("*")}
    # A stem that only ever stood for one known word adds nothing but risk.
    stems = {s for s in stems if sum(w.startswith(s) for w in whole) != 1 and not any(s[:n] in stems for n in range(3, len(s)))}
    # Words that a stem covers stay too: only whole words are compared with misspelled ones.
    return Lexicon(sorted(whole), sorted(stems))


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards a prior where data are silent."""
    x = np.column_stack([features, np.ones(len(features))])
    prior = np.array([6.0, 1.0, 0.5, -3.0])
    weights = prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + 0.05 * (weights - prior)
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.05 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learn from the texts of at most ``most`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; only 0 and 1 count.  The chosen labels are few
    enough to be sent to the texts, so that no text moves but theirs.
    """
    chosen = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    lexicon = learn_lexicon(sample)
    found = sample.mapInPandas(
        lambda x: _features(x, lexicon), "toxic long, exact double, misspelled double, quoted double"
    ).toPandas()
    values = found[["exact", "misspelled", "quoted"]].to_numpy()
    return ToxicityModel(lexicon, fit_weights(values, found["toxic"].to_numpy(dtype=float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no terms and gets the score of such a text.  Texts of any length are read
    whole.  Repeated rows give repeated rows, an empty table none.  Returns ``doc_id``,
    ``score`` (0 to 1) and ``predicted`` (1 from 0.5).
    """
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        lambda x: _features(x, model.lexicon), "doc_id long, exact double, misspelled double, quoted double"
    )
    logit = sum((F.col(c) * float(w) for c, w in zip(("exact", "misspelled", "quoted"), model.weights, strict=False)), F.lit(float(model.weights[-1])))
    score = 1 / (1 + F.exp(-logit))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones."""
    docs = documents(spark, corpus_dir)
    labels = corpus_table(spark, corpus_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")

"""Find licence statements by the positions of their rarest words.

Each licence is known by a phrase.  Of a phrase's words, the ones that occur in the
fewest documents are its anchors.  A document is only searched at the places of
anchors: each gives a start at which the phrase could stand, the other anchors must
stand at their distances from it, and so must the phrase's mandatory words.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import documents

#: Characters between words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHORS = 3

#: Phrases reported as places, with their labels; every word is mandatory.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence statements: label, phrase, and the part of it that must stand word for word.
STATEMENTS = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache-2.0", "distributed under the license is distributed on an as is basis", "license is distributed on an as is"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later expressions use many times; the optimizer would repeat their work."""
    return df.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))


def document_frequencies(worded: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the (small) vocabulary occurs."""
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = worded.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {word: 0 for word in vocabulary} | {row["word"]: row["count"] for row in counts}


def _starts(phrase: str, mandatory: str, frequencies: dict[str, int]) -> Column:
    """Where a phrase's mandatory words stand, looked up by its rarest words."""
    words, required = phrase.split(), mandatory.split()
    at = next(i for i in range(len(words)) if words[i : i + len(required)] == required)
    rarest = sorted(range(at, at + len(required)), key=lambda i: (frequencies[words[i]], i))[:ANCHORS]
    first, others = rarest[0], rarest[1:]
    starts = F.transform(F.filter("hits", lambda hit: hit["word"] == words[first]), lambda hit: hit["place"] - first)

    def stands(start: Column) -> Column:
        found = start + at >= 0
        for i in others:
            found &= F.get("words", start + i) == words[i]
        return found & (F.slice("words", F.greatest(start + at + 1, F.lit(1)), len(required)) == F.array(*map(F.lit, required)))

    return F.filter(starts, lambda start: F.coalesce(stands(start), F.lit(False)))


def _coverage(starts: Column, phrase: str) -> Column:
    """The largest share of the phrase's words found in their places."""
    words = phrase.split()
    found = F.transform(
        starts,
        lambda start: sum(
            (F.coalesce((F.get("words", start + i) == word).cast("int"), F.lit(0)) for i, word in enumerate(words)), F.lit(0)
        ) / len(words),
    )
    return F.coalesce(F.array_max(found), F.lit(0.0))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Report licence phrases and statements in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no words, no places and no labels.  Texts of any length are
    searched whole.  Repeated rows give repeated rows, an empty table none.
    Word frequencies are counted over all of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases in ``PHRASES``),
    ``first_word`` and ``last_word`` (the smallest and largest of them, words counted
    from 0), ``base_labels``, ``labels`` (with those of licence statements) and
    ``score``, the largest share of a statement's or phrase's words found in place.
    """
    worded = computed_once(docs.select(F.col("doc_id").cast("long"), "text"), {"words": words_of(F.col("text"))}).drop("text")
    known = [(label, phrase, phrase) for phrase, label in PHRASES.items()]
    vocabulary = sorted({word for _, phrase, _ in (*known, *STATEMENTS) for word in phrase.split()})
    frequencies = document_frequencies(worded, vocabulary)
    anchors = sorted({min(m.split(), key=lambda w: (frequencies[w], m.split().index(w))) for _, _, m in (*known, *STATEMENTS)})
    places = F.transform("words", lambda word, i: F.when(word.isin(*anchors), F.struct(word.alias("word"), i.alias("place"))))
    has_anchor = F.arrays_overlap("words", F.array(*map(F.lit, anchors)))
    hits = F.when(has_anchor, F.filter(places, lambda hit: hit.isNotNull()))
    found = computed_once(worded, {"hits": F.coalesce(hits, F.array().cast("array<struct<word:string,place:int>>"))})
    found = computed_once(found, {f"at{i}": _starts(p, m, frequencies) for i, (_, p, m) in enumerate((*known, *STATEMENTS))})
    base = F.concat(*(F.col(f"at{i}") for i in range(len(known))))

    def labels(entries: range) -> Column:
        every = [label for label, _, _ in (*known, *STATEMENTS)]
        present = F.array(*(F.when(F.size(f"at{i}") > 0, F.lit(every[i])) for i in entries))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(present))), ",")

    scores = [_coverage(F.col(f"at{i}"), phrase) for i, (_, phrase, _) in enumerate((*known, *STATEMENTS))]
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(range(len(known))).alias("base_labels"), labels(range(len(known) + len(STATEMENTS))).alias("labels"),
        F.greatest(*scores).cast("double").alias("score"),
    )


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Licence phrases and statements in all documents."""
    return scan_licences(documents(spark, corpus_dir))

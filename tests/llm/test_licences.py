"""Licence scan against a plain search of word sequences."""

from __future__ import annotations

import random
import re

from rebuy.llm.licences import PHRASES, STATEMENTS, scan_licences

SCHEMA = "text string, doc_id long, words string, hits int"


def test_scan_matches_plain_search(spark):
    rng = random.Random(2)
    parts = ["CC-BY", "cc by nc 4.0", "all rights", "All Rights Reserved.", "general public", "GNU General Public License, version 3",
             "Licensed under the", "license", "reserved", "é", "the MIT license", "by", "x"]
    texts = [None, "", "...", "ÉA b", *(" ".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(300))]
    rows = {r.doc_id: r for r in scan_licences(spark.createDataFrame([(t, i, "a", 1) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

        def places(phrase, words=words):
            w = phrase.split()
            return [k for k in range(len(words)) if words[k : k + len(w)] == w]

        base = {label: places(phrase) for phrase, label in PHRASES.items()}
        every = sorted(k for own in base.values() for k in own)
        found = {label for label, own in base.items() if own}
        labels = found | {label for label, _, mandatory in STATEMENTS if places(mandatory)}
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(every))
        assert (r.first_word, r.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert r.base_labels == ",".join(sorted(found))
        assert found <= set(r.labels.split(",")) | ({""} if not found else set())
        assert set(r.labels.split(",")) - {""} <= labels
        assert 0 <= r.score <= 1


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []

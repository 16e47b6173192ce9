"""Scores learnt from made-up labelled texts, and what counts as a quotation."""

from __future__ import annotations

import math

import pytest

from rebuy.llm.toxicity import Lexicon, learn_toxicity, score_toxicity, term_features

SCHEMA = "toxic long, text string, doc_id long, score string, exact int"


@pytest.mark.parametrize(
    ("text", "exact", "quoted"),
    [
        ('"Hello" you idiot "bye"', 1, 0),
        ('He wrote "you idiot" to me', 0, 1),
        ("„Du Idiot“, rief er", 0, 1),
        ('a 5" pipe for an idiot with a 6" one', 1, 0),
        ('he said that idiot is no word for it', 0, 1),
        ('id="a" idiot, "idiot" and idiot', 2, 1),
    ],
)
def test_only_terms_inside_a_quotation_are_quoted(text, exact, quoted):
    # Made-up sentences.
    assert term_features(text, Lexicon(["idiot"], []), {}) == pytest.approx((math.log1p(exact), 0, math.log1p(quoted)))


def test_scores_of_a_table(spark):
    # Made-up texts: every third one insults, half of those misspelled or among long ones.
    insults = ("you idiot", "what a moron", "you idoit", "an utter MORON " + "and more words " * 50_000)
    rows = [(int(i % 3 == 0), f"text {i} " + (insults[i // 3 % 4 if i % 2 else i // 3 % 2] if i % 3 == 0 else "is harmless"), i) for i in range(240)]
    rows += [(None, None, 900), (None, "", 901), (None, "text 0 you idiot", 902), (None, "text 0 you idiot", 902)]
    docs = spark.createDataFrame([(t, text, i, "x", 9) for t, text, i in rows], SCHEMA)
    model = learn_toxicity(docs, docs)
    assert {"idiot", "moron"} <= {*model.lexicon.words}
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    wanted = {i: t for t, _, i in rows} | {900: 0, 901: 0, 902: 1}
    assert {r["doc_id"]: r["predicted"] for r in found} == wanted
    assert score_toxicity(docs.limit(0), model).collect() == []
    # Without any label nothing is learnt, and nothing is toxic.
    blank = learn_toxicity(docs, docs.filter("toxic is null"))
    assert not any(r["predicted"] for r in score_toxicity(docs, blank).collect())

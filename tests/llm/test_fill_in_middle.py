"""Cuts fall between characters and outputs give back their texts."""

from __future__ import annotations

import numpy as np
import pytest

from rebuy.llm.fill_in_middle import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
    fill_in_middle,
    restored_text,
)

#: Texts whose offsets are held as runs, as an array, as a bitmap and as several containers.
TEXTS = {
    "plain letters": (RunContainer, "letters " * 30_000),
    "short": (ArrayContainer, "é" * 100),
    "mixed": (BitmapContainer, "aé𝄞" * 20_000),
    "long runs": (RunContainer, ("a" * 500 + "é") * 100),
    "container without its own start": (BitmapContainer, "a" + "𝄞" * 40_000),
    "ends with a container": (RunContainer, "a" * 65_536),
    "empty": (RunContainer, ""),
}


@pytest.mark.parametrize("name", TEXTS)
def test_offsets_of_characters(name):
    kind, text = TEXTS[name]
    data = text.encode()
    cuts = BoundarySet(np.frombuffer(data, np.uint8))
    assert isinstance(cuts.containers[0], kind)
    assert len(cuts) == len(text) + 1
    for k in {0, len(text) // 3, len(text) // 2, max(0, len(text) - 1), len(text)}:
        assert cuts.select(k) == len(text[:k].encode())


def test_outputs_give_back_their_texts(spark):
    texts = [None, "", "x", "a <P> mark", "<<S", "line\nline\r\n\0", *(t for _, t in TEXTS.values()), *("word é " * n for n in range(300))]
    rows = [(text, i, "psm", 3) for i, text in enumerate(texts)] + [("no id", None, "", 0), ("x" * 99, 60, "", 0), ("x" * 99, 60, "", 0)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, form string, n int")
    found = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    assert sorted(r["restored"] for r in found) == sorted(text or "" for text, *_ in rows)
    forms = [r["form"] for r in found]
    assert forms.count("psm") > forms.count("spm") > 20 and forms.count("plain") > 20
    for r in found:
        text = r["restored"]
        assert r["n"] == len(text)
        if r["form"] == "plain":
            assert (r["prefix_chars"], r["middle_chars"], r["output"]) == (None, None, text)
            continue
        start, end = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        prefix, suffix = f"<P>{text[:start]}", f"<S>{text[end:]}"
        assert r["output"] == (prefix + suffix if r["form"] == "psm" else suffix + prefix) + f"<M>{text[start:end]}"
    assert len({(r["output"], r["form"]) for r in found if r["doc_id"] == 60 and r["restored"] == "x" * 99}) == 1


def test_shares_and_empty_table(spark):
    docs = spark.createDataFrame([("text " * 9, i) for i in range(50)], "text string, doc_id long")
    assert {r["form"] for r in fill_in_middle(docs, plain_percent=0, suffix_first_percent=100).collect()} == {"spm"}
    assert {r["form"] for r in fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).collect() == []

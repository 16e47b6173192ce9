"""Page extraction, leak search, neighbour search and the toxicity lexicon on built data."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rebuy.llm.decontamination import WORDS_PER_EDIT, ItemIndex, _leaks, walk_keys
from rebuy.llm.main_text import main_text
from rebuy.llm.neighbours import MET, TREES, PrefixForest
from rebuy.llm.toxicity import Lexicon, learn_lexicon


def test_deeply_nested_page():
    # A hundred thousand open elements; walking up the page at each tag would take hours.
    assert main_text("<div>" * 100_000 + "<p>One</p><p>Two" + "</div>" * 100_000) == "One\nTwo"


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy this now</div>"
        "<article><h1>A &amp; B</h1><p><b>First\n  part.<br><p>Second <a href=y>part</a>.</article>"
        "<div id=comments>I agree</div><footer>&copy; x</footer>"
    )
    assert main_text(page) == "A & B\nFirst part.\nSecond part."
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def _paragraphs(name: str, count: int, chars: int) -> list[str]:
    return [(f"{name} {i} " + "word " * chars)[:chars].strip() for i in range(count)]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_keeps_all_parts_of_an_article(tag):
    sections = [_paragraphs(f"section {s}", 6, 300) for s in range(3)]
    items, cells, beside = _paragraphs("item", 20, 100), _paragraphs("cell", 8, 80), _paragraphs("beside", 3, 100)
    bodies = {
        "sections": ("".join(f"<section>{''.join(f'<p>{p}</p>' for p in s)}</section>" for s in sections), sum(sections, [])),
        "list": ("".join(f"<p>{p}</p>" for p in beside) + f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>", beside + items),
        "table": (
            f"<p>{beside[0]}</p><table>{''.join(f'<tr><td>{c}</td></tr>' for c in cells)}</table><p>{beside[1]}</p><p>End.</p>",
            [beside[0], *cells, beside[1], "End."],
        ),
    }
    for body, wanted in bodies.values():
        page = f"<body><nav>Home</nav><div><a href=x>Other page</a></div><{tag}><h1>Headline</h1>{body}</{tag}><div>Imprint</div>"
        assert main_text(page).split("\n") == ["Headline", *wanted]


def test_names_of_page_furniture_do_not_drop_the_article():
    paragraphs = _paragraphs("part", 4, 200)
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    text = "\n".join(paragraphs)
    for name in ("content-sidebar-wrap", "layout no-sidebar"):
        for inner in (body, f"<article>{body}</article>", f"<div>{body}</div><div class=sidebar>Buy this now</div>"):
            assert main_text(f"<div class='{name}'>{inner}</div><div id=comments><p>I agree</p></div>") == text
        assert main_text(f"<div class='{name}'>Text<br>only</div>") == main_text(f"<div class='{name}'><p>Text only</div>") == "Text only"
    for tag, heading in (("article", "h1"), ("article", "h2"), ("div", "h1")):
        header = f"<div class='article-header'><{heading}>Headline</{heading}></div>"
        assert main_text(f"<{tag}>{header}{body}<div class=share>Share</div></{tag}>") == f"Headline\n{text}"
    short = "<div class=ad>An advertisement that is longer than all of the article</div><article><h1>A</h1><p>B</article>"
    assert main_text(short) == "A\nB"


def test_edited_items_are_found():
    rng = np.random.default_rng(1)
    items = [(i, " ".join(f"w{x}" for x in rng.integers(0, 900, 30))) for i in range(60)]
    index = ItemIndex([*items, (98, None), (99, "two words")])
    texts = [None, "", "two words"]
    for i, text in items:
        words = text.split()
        words[rng.integers(30)] = "changed"
        if i % 2:
            del words[rng.integers(30)]
        texts.append(f"before it {' '.join(words)} and after")
    texts += [" ".join(f"w{x}" for x in rng.integers(0, 900, 300)) for _ in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
    found = {(d, i) for b in _leaks(iter([batch]), index) for d, i in zip(*(b.column(k).to_pylist() for k in (0, 1)), strict=True)}
    wanted = {(i + 3, i) for i, _ in items}
    assert found <= wanted
    assert len(found) >= 0.95 * len(wanted)


@pytest.mark.parametrize("size", [6, 18, 30, 59, 90, 128])
def test_windows_with_all_allowed_edits_meet_their_items(size):
    rng = np.random.default_rng(size)
    items = rng.integers(1, 2**63, (300, size)).astype(np.uint64)
    windows = items.copy()
    for words in windows:
        edited = words.tolist()
        for edit in range(size // WORDS_PER_EDIT):
            at = int(rng.integers(len(edited)))
            # Adds, changes or drops a word.
            edited[at : at + (edit % 3 > 0)] = [int(rng.integers(1, 2**62))] * (edit % 3 < 2)
        words[:] = (edited + [1] * size)[:size]
    assert (walk_keys(items) == walk_keys(windows)).any(axis=1).mean() >= 0.95


def test_texts_shorter_than_an_item_are_compared():
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"w{x}" for x in rng.integers(0, 900, n))) for i, n in enumerate([6, 7, 12, 30, 59] * 8)]
    texts, wanted = [], set()
    for i, text in items:
        size = len(text.split())
        for missing in (1, size // 6, size // 6 + 1):
            gaps = set(rng.choice(size, missing, replace=False).tolist())
            if missing <= size // 6:
                wanted.add((len(texts), i, missing))
            texts.append(" ".join(w for k, w in enumerate(text.split()) if k not in gaps))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
    found = {row for b in _leaks(iter([batch]), ItemIndex(items)) for row in zip(*(b.column(k).to_pylist() for k in (0, 1, 4)), strict=True)}
    assert found == wanted


def test_items_with_a_common_opening_take_little_memory():
    rng = np.random.default_rng(7)
    opening = "which of the following statements is true"
    items = [(i, f"{opening} {' '.join(f'w{x}' for x in rng.integers(0, 9000, 10 + i % 40))}") for i in range(20_000)]
    index = ItemIndex(items)
    # A page of such questions, two of them items, and short texts that are only the opening.
    page = " ".join(f"{opening} {' '.join(f'v{x}' for x in rng.integers(0, 9000, 30))}" for _ in range(200))
    texts = [f"{page} {items[5][1]} {page} {items[77][1].replace('w', 'W', 3)}", *[f"{opening} or not"] * 500]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    found = [row for b in _leaks(iter([batch]), index) for row in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(0, 5, 0), (0, 77, 0)]
    assert peak < 200 << 20


def test_long_items_are_found_with_all_allowed_edits():
    rng = np.random.default_rng(4)
    words = [f"w{x}" for x in rng.integers(0, 900, 300)]
    edited = list(words)
    for at in rng.choice(299, 50, replace=False):
        edited[at] = "changed"
    texts = [f"before it {' '.join(edited)} and after", " ".join(words[:200])]
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(texts)], ["doc_id", "text"])
    assert [b.to_pylist() for b in _leaks(iter([batch]), ItemIndex([(7, " ".join(words))]))] == [
        [{"doc_id": 0, "item_id": 7, "first_word": 2, "n_words": 300, "edits": 50}]
    ]


def test_forest_recall():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = PrefixForest(x).candidates(x[:60], min(len(x) * TREES, int(MET * len(x))))
    best = [set(np.argsort(-(x @ q))[:21].tolist()) for q in x[:60]]
    assert np.mean([len(b & set(f.tolist())) / 21 for b, f in zip(best, found, strict=True)]) >= 0.9


def test_lexicon_finds_misspelled_terms():
    lexicon = Lexicon(["stupid", "scum"], ["lowe"])
    words = ("stupid", "stupyd", "stupd", "sstupid", "stuppidd", "scum", "scam", "loweiheit", "low")
    assert [lexicon.distance(w) for w in words] == [0, 1, 1, 1, None, 0, None, 0, None]


def test_misspelled_terms_are_found_below_a_learnt_stem(spark):
    # Made-up labelled texts: two forms of one term, and harmless ones.
    rows = [(f"you {word} number{i}", 1) for i in range(6) for word in ("idiot", "idiots")]
    rows += [(f"you friend number{i} again{i}", 0) for i in range(12)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic long"))
    assert "idio" in lexicon.stems
    assert [lexicon.distance(w) for w in ("idiot", "idiotic", "idoit", "iidot", "idjot", "idots", "dioit", "friend")] == [
        0, 0, 1, 1, 1, 1, None, None
    ]

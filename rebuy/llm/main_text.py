"""Extract the main text of web pages by composite text density.

For every element of a page, the density is its characters per tag, lowered when much
of its text is links.  The element whose children's densities have the largest sum
holds the core of the article, and the lowest density on its path up to the body is the
threshold.  From the body down, every branch that reaches it gives its own element with
the largest sum, so that sections, lists and tables all stay.  What belongs to these parts
(the rest of their article element, headlines, text beside or between them) is taken with
them.  Blocks under the threshold that are mostly links are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text, wherever they stand.
NOT_CONTENT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe svg canvas object "
    "audio video dialog menu title".split()
)
NOT_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words in class names and ids of page furniture.  Layout wrappers carry them too, so they only lower an element's standing.
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal "
    "newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus related "
    "share sharing social footer header login signup".split()
)
#: What the density of an element with such a name counts for.
NAMED_STANDING = 0.25
ARTICLE = frozenset(["article", "main"])
#: Elements that hold text themselves; beside a part of the article they belong to it.
TEXT = INLINE | frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements that end an open paragraph or an open sibling of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}


class Element:
    """A tag with its place in the page; text is kept as strings among the children."""

    __slots__ = (
        "article", "chars", "children", "density", "depth", "dropped", "headed", "link_chars", "link_tags", "named", "parent", "tag", "tags", "total"
    )

    def __init__(self, tag: str, parent: Element | None, dropped: bool, named: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.depth: int = parent.depth + 1 if parent else 0
        #: The nearest article that it is or stands in.
        self.article: Element | None = self if tag in ARTICLE else parent and parent.article
        #: Whether it is or holds a headline or an article.
        self.headed = tag == "h1" or tag in ARTICLE
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class PageParser(HTMLParser):
    """Builds the elements of a page, closing what authors left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, dropped=False)
        self.elements = [self.root]
        #: Open elements below the root by tag, inner ones last, so that no tag walks up the page.
        self.opened: dict[str, list[Element]] = {}

    def _innermost(self, names: frozenset[str]) -> Element | None:
        found = [self.opened[name][-1] for name in names if self.opened.get(name)]
        return max(found, key=lambda node: node.depth, default=None)

    def _close(self, names: frozenset[str], stop: frozenset[str]) -> None:
        """Close the innermost element of these names, unless one of ``stop`` is open inside it."""
        node, border = self._innermost(names), self._innermost(stop)
        if node is not None and (border is None or border.depth < node.depth):
            self._leave(node)

    def _leave(self, node: Element) -> None:
        while self.open is not node.parent:
            self.opened[self.open.tag].pop()
            self.open = self.open.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if self.open.tag == "head" and tag not in ("title", "style", "script", "noscript", "template", *VOID):
            self._leave(self.open)
        if tag in ENDS_PARAGRAPH:
            self._close(frozenset(["p"]), frozenset(["td", "th", "button", "table"]))
        if tag in SIBLINGS:
            self._close(frozenset(SIBLINGS[tag].split()), frozenset(["ul", "ol", "dl", "table", "select"]))
        given = dict(attrs)
        names = set(re.split(r"[^a-z0-9]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower()))
        inside = self.open.dropped
        inside_article = self.open.article is not None
        if inside_article:
            names.discard("header")
        page_header = tag == "header" and not inside_article
        dropped = (
            inside or tag in NOT_CONTENT or page_header or "hidden" in given
            or (given.get("role") or "").lower() in NOT_CONTENT_ROLES
        )
        element = Element(tag, self.open, dropped, named=not names.isdisjoint(NOT_CONTENT_NAMES))
        self.open.children.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open = element
            self.opened.setdefault(tag, []).append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close(frozenset([tag]), frozenset())

    def handle_data(self, data: str) -> None:
        if not self.open.dropped:
            self.open.children.append(data)


def _measure(elements: list[Element]) -> None:
    """Characters, tags and densities of all elements, children before parents."""
    for node in reversed(elements):
        if node.dropped:
            continue
        node.chars += sum(len("".join(c.split())) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
            node.parent.headed |= node.headed
    body = elements[0]
    share = body.link_chars / max(body.chars, 1)
    for node in elements:
        if node.chars and not node.dropped:
            links, link_tags, tags = max(node.link_chars, 1), max(node.link_tags, 1), max(node.tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + share * node.chars + math.e)
            node.density = node.chars / tags * math.log(node.chars / links * tags / link_tags + 1) / math.log(base + 1)


def _core(elements: list[Element]) -> tuple[Element, float]:
    """The element with the largest density sum, and the lowest density on its path up to the body."""
    own = {n: NAMED_STANDING if n.named and not n.headed else 1.0 for n in elements}
    standing: dict[Element, float] = {}
    best, largest = elements[0], -1.0
    for node in elements:
        if not node.dropped:
            standing[node] = own[node] * (standing[node.parent] if node.parent is not None else 1.0)
            if node.tag not in INLINE:
                node.total = sum(c.density * own[c] for c in node.children if isinstance(c, Element) and c.tag not in INLINE)
                # Of equals the inner one: a wrapper with one block has the block's density.
                if node.total and node.total * standing[node] >= largest:
                    best, largest = node, node.total * standing[node]
    return best, min(node.density for node in _path(best))


def _path(node: Element | None) -> Iterator[Element]:
    while node is not None:
        yield node
        node = node.parent


def _below(elements: list[Element], tops: set[Element]) -> set[Element]:
    """All elements that stand inside one of ``tops``."""
    inside: set[Element] = set()
    for node in elements:
        if node.parent in tops or node.parent in inside:
            inside.add(node)
    return inside


def _drop_furniture(elements: list[Element], core: Element, threshold: float) -> None:
    """Drop elements named like furniture, unless they hold the core, a headline or an article, or are dense.

    Where the page marks its article, density does not save what stands outside it.  Where it
    does not, an element with most of the core's text is its layout, whatever its name.
    """
    around = set(_path(core))
    inside = _below(elements, {core})
    marked = any(node.tag in ARTICLE and not node.dropped and node.chars for node in elements)
    for node in elements[1:]:
        node.dropped = node.dropped or node.parent.dropped
        if node.named and not (node.dropped or node.headed or node in around):
            outside = marked and node.article is None
            layout = 2 * node.chars > core.chars and node in inside
            node.dropped = outside or (not layout and node.density * NAMED_STANDING < threshold)


def _parts(elements: list[Element], threshold: float) -> set[Element]:
    """The headlines, and the element with the largest density sum of every branch that reaches the threshold."""
    peaks: dict[Element, Element] = {}
    for node in reversed(elements):
        if node.chars and not node.dropped and node.tag not in INLINE:
            own = peaks.get(node, node)
            peaks[node] = node if node.total >= own.total else own
            above = peaks.get(node.parent)
            if node.parent is not None and (above is None or peaks[node].total >= above.total):
                peaks[node.parent] = peaks[node]
    own = {
        peaks[node] for node in elements
        if node in peaks and node.tag not in INLINE and (node.density >= threshold or node.tag == "h1")
    }
    parts = {part.article or part for part in own}
    return parts - _below(elements, parts)


def _beside(children: list[Element | str], around: set[Element]) -> list[Element | str]:
    """The children that are or hold parts of the article, those between them, and text beside them."""
    held = [i for i, child in enumerate(children) if child in around]
    return [c for i, c in enumerate(children) if held[0] <= i <= held[-1] or isinstance(c, str) or c.tag in TEXT]


def _blocks(top: Element, parts: set[Element], threshold: float) -> list[str]:
    """Text of each block of the parts below ``top`` in page order."""
    around: set[Element] = set()
    for part in parts:
        node = part.parent
        while node is not None and node not in around:
            around.add(node)
            node = node.parent
    held = around | parts
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [top]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        elif node.tag == "br":
            blocks[-1].append(" ")
        elif not node.dropped:
            inline = node.tag in INLINE
            if not inline and node not in held and node.density < threshold and 2 * node.link_chars > node.chars:
                continue
            if not inline:
                blocks.append([])
                stack.append(None)
            stack.extend(reversed(_beside(node.children, held) if node in around else node.children))
    return [text for text in (" ".join("".join(strings).split()) for strings in blocks) if text]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has no text."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    _measure(parser.elements)
    core, threshold = _core(parser.elements)
    _drop_furniture(parser.elements, core, threshold)
    return "\n".join(_blocks(parser.root, _parts(parser.elements, threshold), threshold))


def _extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        text = frame["html"].map(main_text, na_action=None) if len(frame) else frame["html"]
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": text, "n_chars": text.map(len)})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null
    or empty page has an empty text.  Pages of any length and depth are read whole, in time
    that grows with their length.  Repeated rows give repeated rows, an empty table none.
    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return pages.mapInPandas(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_main_text(corpus_table(spark, corpus_dir, "pages"))

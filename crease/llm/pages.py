"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into blocks, the lines of
the rendered page.  Each block has a ratio of text to tags; a Gaussian smooths
the ratios along the page, and a threshold between the two clusters of values
selects the content regions.  The text is every block of the elements that
hold those regions, so that a short paragraph is not lost, without the parts
that are never content.  Parts marked as menus, adverts or comments are left
out unless they wrap the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.ngrams import groups

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article's text.
_NEVER = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements that hold a whole article.
_WHOLE = frozenset(["article", "main"])
#: Elements that are parts of an article, never all of it.
_PARTS = _INLINE | frozenset("address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre section table tbody tfoot thead tr ul".split())
#: Words in class, id or role that mark menus, adverts, notices and comments.
_MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "adsbygoogle adsense discussion footer menu nav navbar navigation newsletter notice popup promo promoted related replies reply "
    "respond responses share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Those of them that mark readers' comments, which may be longer than the article.
_REPLIES = frozenset("comment comments discussion disqus replies reply respond responses".split())
_WORDS = re.compile(r"[A-Za-z]+")
#: Names that say what an element is about or has beside it, not what it is.
_ABOUT = re.compile(r"(?<!\S)(?:(?:category|tag|has|no|with)-\S+|\S+-(?:open|closed)(?!\S))")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: How markup starts that the parser could not finish.
_UNCLOSED = re.compile("<[A-Za-z/!?]")
_SMOOTHING = 1.0


class _Element(NamedTuple):
    outer: int  # place of the enclosing element, which comes earlier
    tag: str
    whole: int  # place of the outermost article around or at it, or 0
    mark: int  # place of the nearest marked element around or at it, or 0
    replies: bool  # whether that one is marked as comments


class _Block(NamedTuple):
    parts: list[tuple[str, int]]  # text and the nearest mark
    tags: int
    at: int  # place of the enclosing element


def _joined(parts: list[tuple[str, int]], marks: set[int] | None = None) -> str:
    """The text of a block, or what of it stands under the given marks."""
    return " ".join("".join([text for text, mark in parts if marks is None or mark in marks]).split())


class _Blocks(HTMLParser):
    """Collects blocks and elements; whether marked ones count is open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.elements = [_Element(0, "", 0, 0, False)]  # the page itself
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, whether it is skipped, place
        self.names: Counter[str] = Counter()
        self.parts: list[tuple[str, int]] = []
        self.tags = 0

    def read(self, page: str) -> None:
        """Parse a whole page in time in proportion to its length.

        A comment that never closes reaches to the end of the page.  A tag with
        a quote that never closes ends at its first ``>``, or with the page.
        """
        self.feed(page.replace("<![", "<! "))  # marked sections are comments in HTML
        while not self.cdata_elem and _UNCLOSED.match(self.rawdata):
            rest, self.rawdata = self.rawdata, ""
            end = -1 if rest.startswith("<!--") else rest.find(">")
            if end >= 0:
                self.feed(rest[end + 1 :])
        if not self.cdata_elem:  # the rest of an open script is no text
            self.close()
        self._end_block()

    def _end_block(self) -> None:
        if any(not text.isspace() for text, _ in self.parts):
            self.blocks.append(_Block(self.parts, self.tags, self.open[-1][2]))
            self.tags = 0
        self.parts = []

    @staticmethod
    def _kind(tag: str, attrs: list[tuple[str, str | None]], whole: int) -> tuple[bool, bool, bool]:
        """Whether an element is never content, is marked, and as comments."""
        if tag in _NEVER or tag == "header" and not whole:
            return True, False, False
        if tag in ("html", "body") or not attrs:
            return False, tag == "form", False
        given = dict(attrs)
        named = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
        marks = _MARKS.intersection(_WORDS.findall(named))
        if marks:
            marks = _MARKS.intersection(_WORDS.findall(_ABOUT.sub("", named)))
        return "hidden" in given or bool(_HIDDEN.search(given.get("style") or "")), bool(marks) or tag == "form", not _REPLIES.isdisjoint(marks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self._end_block()
        elif tag == "br":
            self.parts.append((" ", self.elements[self.open[-1][2]].mark))
        if tag in _VOID:
            return
        if tag not in _INLINE and self.open[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            self.names[self.open.pop()[0]] -= 1  # these end where the next one starts
        _, skipped, outer = self.open[-1]
        _, _, whole, mark, replies = self.elements[outer]
        at = len(self.elements)
        if tag in _WHOLE and not whole and not skipped:
            whole = at
        never, marked, as_replies = (True, False, False) if skipped else self._kind(tag, attrs, whole)
        self.elements.append(_Element(outer, tag, whole, at if marked else mark, as_replies if marked else replies))
        self.open.append((tag, never, at))
        self.names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash in a start tag closes nothing

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self._end_block()
        if self.names[tag]:
            while True:
                name = self.open.pop()[0]
                self.names[name] -= 1
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        _, skipped, at = self.open[-1]
        if not skipped:
            self.parts.append((data, self.elements[at].mark))


def _content(ratios: np.ndarray) -> np.ndarray:
    """Which blocks lie above the threshold between low and high ratios."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * _SMOOTHING**2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    smooth = np.convolve(ratios, kernel)[3:-3] / weight
    bar = smooth.mean()
    for _ in range(20):  # two means in one dimension
        low, high = smooth[smooth < bar], smooth[smooth >= bar]
        new = (low.mean() + high.mean()) / 2 if len(low) else bar
        if new == bar:
            break
        bar = new
    return smooth >= bar


def _high(texts: list[str], tags: list[int]) -> np.ndarray:
    """Places of the blocks with much text for their tags."""
    return np.flatnonzero(_content(np.array([len(t) for t in texts]) / np.maximum(tags, 1)))


def _counted(elements: list[_Element], blocks: list[_Block]) -> set[int]:
    """The marked elements that hold the article, and 0 for unmarked text.

    These are wrappers: of the articles under the fewest marks, or of most of
    the text.  Marked parts inside them are judged on their own.  Comments are
    often articles too and count only where the page has hardly any other text.
    """
    marks = [elements[b.at].mark for b in blocks]
    if not any(marks):
        return {0}
    outer = lambda mark: elements[elements[mark].outer].mark
    depth = {0: 0}
    for mark in sorted({e.mark for e in elements} - {0}):
        depth[mark] = depth[outer(mark)] + 1
    articles = {m for b, m in zip(blocks, marks) if (whole := elements[b.at].whole) and elements[whole].mark == m and not elements[whole].replies}
    least = min((depth[m] for m in articles), default=0)
    found = {m for m in articles if depth[m] == least}
    texts = [_joined(b.parts) for b in blocks]
    held: Counter[int] = Counter()
    for k in _high(texts, [b.tags for b in blocks]):
        if elements[blocks[k].at].whole or not articles:
            held[marks[k]] += len(texts[k])
    total = held.total()
    for mark, size in held.items():
        if size > (0.9 if elements[mark].replies else 0.5) * total and not (articles and elements[mark].replies):
            found.add(mark)
    counted = {0}
    for mark in found:
        while mark not in counted:
            counted.add(mark)
            mark = outer(mark)
    return counted


def _container(elements: list[_Element], places: list[int], content: set[int]) -> list[bool]:
    """Which elements lie in the smallest one that can hold a whole article
    and holds all content; both are given by the elements of the blocks."""
    blocks, found = Counter(places), Counter(content)
    at = len(elements) - 1
    while at and (found[at] < len(content) or blocks[at] < 2 or elements[at].tag in _PARTS):
        outer = elements[at].outer
        blocks[outer] += blocks[at]
        found[outer] += found[at]
        at -= 1
    inside = [k == at for k in range(len(elements))]
    for k in range(at + 1, len(elements)):
        inside[k] = inside[elements[k].outer]
    return inside


def _articles(wholes: list[int], texts: list[str], tags: list[int], content: np.ndarray) -> set[int]:
    """The articles that hold content, and others of like size and ratio:
    a story may be cut into several."""
    found = {wholes[k] for k in content} - {0}
    if not found:
        return found
    sizes, passed = Counter(), Counter()
    for whole, text, n in zip(wholes, texts, tags):
        sizes[whole] += len(text)
        passed[whole] += n
    ratio = lambda whole: sizes[whole] / max(passed[whole], 1)
    size, least = max(sizes[w] for w in found), min(map(ratio, found))
    return found | {w for w in sizes if w and 4 * sizes[w] >= size and 2 * ratio(w) >= least}


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by newlines."""
    reader = _Blocks()
    reader.read(page or "")
    elements, counted = reader.elements, _counted(reader.elements, reader.blocks)
    texts, tags, places, passed = [], [], [], 0
    for block in reader.blocks:
        passed += block.tags
        if text := _joined(block.parts, counted):
            texts.append(text)
            tags.append(passed)
            places.append(block.at)
            passed = 0
    if not texts:
        return ""
    content = _high(texts, tags)
    wholes = [elements[at].whole for at in places]
    if kept := _articles(wholes, texts, tags, content):
        return "\n".join(t for t, whole in zip(texts, wholes) if whole in kept)
    inside = _container(elements, places, {places[k] for k in content})
    return "\n".join(t for k, t in enumerate(texts) if inside[places[k]] or k == content[0] - 1)  # with the heading above


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for pages in groups(batch.column(2).to_pylist()):
            part = batch.slice(at, len(pages))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(map(main_text, pages), pa.string())], ["page_id", "url", "text"])
            at += len(pages)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every whole page: ``page_id``, ``url`` and ``text``.

    Character references are decoded and white space inside a block becomes
    one space.  Null and empty pages, and pages without content, give an empty
    text.  Markup need not be well formed.  Other columns are ignored; an empty
    table gives an empty table.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")

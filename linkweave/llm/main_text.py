"""The main text of web pages: text blocks classified by a decision tree.

A page becomes a flat list of text blocks.  A tree decides for each block from
its word count and link density, those of the blocks beside it, and whether it
lies in an article or in an element that is named for something else.  The tree
is trained on the small labelled table below.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkweave.session import ship_package

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_other")

# Labelled blocks: the FEATURES (link density from 0 to 1, flags 0 or 1, in_other
# also 0.5 for doubtful names) and 1 for main text, 0 for the rest.  Made up after
# common page layouts.
LABELLED = """
 40 0.0  12 0.0  60 0.0 1 0 1 |  1 0.0  50 0.0  30 0.0 1 0 1 |  8 0.0   3 0.0  45 0.0 1 0 1 | 120 0.0   8 0.0  90 0.0 1 0 1
  2 0.0   1 0.0   1 0.0 1 0 1 | 15 0.2  80 0.0  70 0.0 1 0 1 | 25 0.5  60 0.0  40 0.0 1 0 1 |  10 0.0  90 0.0   6 0.0 1 0 1
  6 0.0   0 0.0   0 0.0 1 0 1 |  3 1.0  30 0.0  50 0.0 1 0 1 | 70 0.1   5 0.0   0 0.0 1 0 1 |   4 0.0   1 1.0  25 0.0 1 0 1
  3 0.0   6 1.0   8 1.0 1 0 1 |  9 0.0  14 1.0   5 0.9 1 0 1 | 20 0.0   4 1.0   2 1.0 1 0 1 |   2 0.0  10 0.8  12 0.7 1 0 1
 60 0.0  40 0.0   3 0.0 1 1 0 |  5 1.0   4 1.0   6 1.0 1 1 0 | 12 0.0  90 0.0   2 1.0 1 1 0 |   2 0.0  30 0.0  45 0.0 1 1 0
 30 0.0  25 0.0  20 0.0 1 1 0 |  9 0.3  70 0.0   4 0.0 1 1 0 |  1 1.0   1 1.0   1 1.0 0 1 0 |   2 1.0   0 0.0   3 1.0 0 1 0
  7 0.0   1 1.0   9 0.0 0 1 0 | 12 0.0  80 0.0   0 0.0 0 1 0 | 35 0.0   2 0.0  60 0.0 0 1 0 |  90 0.0  70 0.0  50 0.0 0 1 0
 14 0.2  40 0.0   5 1.0 0 1 0 | 50 0.0   7 0.0   6 0.0 0 1 0 |  1 1.0   1 1.0   2 1.0 0 0 0 |   4 0.9   3 1.0   5 0.8 0 0 0
  2 0.0   1 1.0   1 1.0 0 0 0 |  3 0.0   2 0.0   4 0.5 0 0 0 |  6 0.0   5 1.0   3 0.0 0 0 0 |   9 0.6  50 0.0  12 1.0 0 0 0
 45 0.0  10 0.0  60 0.0 0 0 1 | 80 0.1   4 0.0  30 0.0 0 0 1 | 25 0.0  40 0.0  55 0.0 0 0 1 |   7 0.0   2 1.0  70 0.0 0 0 1
  5 0.0  60 0.0  80 0.0 0 0 1 | 10 0.1  45 0.0  35 0.0 0 0 1 | 30 0.0  90 0.0   3 1.0 0 0 1 |  20 0.9  15 0.9  30 0.8 0 0 0
 20 0.1   2 0.0   1 0.0 0 0 1 | 12 0.1   3 0.0  20 0.0 0 0 1 | 22 0.2   8 0.0  15 0.1 0 0 1 |   2 0.0  30 0.0  20 0.0 0 0 1
 40 0.0  20 0.0  30 0.0 1 .5 1 |  1 0.0  60 0.0  35 0.0 1 .5 1 | 12 0.1   2 0.0  50 0.0 1 .5 1 |   7 0.0   1 0.0  40 0.0 1 .5 1
  1 1.0   1 1.0   1 1.0 1 .5 0 |  4 1.0  40 0.0   3 1.0 1 .5 0 |  6 0.9   2 0.0  50 0.0 1 .5 0 |   3 1.0  30 0.0  45 0.0 1 .5 0
"""

#: Elements that hold no running text.  Only scripts and styles without an end
#: tag run to the page's end; of others without one, just the tag is left out.
_SKIPPED = "noscript|template|title|textarea|select|svg|iframe|object|button"
_ATTRIBUTES = r"""(?:\s++[^\s"'>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++(?=\s)))?+)*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:script|style|{_SKIPPED}){_ATTRIBUTES}\s*+/>"""
    r"""|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
    rf"""|<({_SKIPPED})(?=[\s/>])(?:[^'">]|"[^"]*"|'[^']*')*+>[^<]*+(?:<(?!/?\2[\s/>])[^<]*+)*+</\2\s*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[/!?a-z][^>]*(?:>|\Z)""", re.I | re.S)
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
           "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
           "mtext", "munder", "munderover", "semantics"}
_CONTAINERS = {"article", "aside", "blockquote", "dialog", "div", "fieldset", "figure", "footer", "form", "header", "li", "main", "menu",
               "nav", "ol", "section", "span", "table", "ul"}
_OTHER_ELEMENTS = {"aside", "dialog", "fieldset", "footer", "form", "menu", "nav"}
#: Words in class, id or role that name something beside the article.
_OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
                "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "search",
                "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_COMMENTS = {"comment", "comments", "disqus", "replies"}
#: Words that make a longer name speak of the layout, as in "no-sidebar".
_LAYOUT = {"has", "no", "with", "without"}
#: Words for parts of a page, which leave a name's meaning to its other words.
_PARTS = {"area", "bar", "block", "body", "box", "button", "buttons", "card", "container", "content", "form", "icons", "inner",
          "item", "items", "label", "links", "list", "panel", "posts", "row", "section", "slot", "text", "title", "wrap", "wrapper"}
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
# How surely an element is something beside the article.  An article in it ends
# the first two marks, as a wrapper is often named for one of its parts; the
# page's main element also ends the third.
_DOUBTFUL, _PERHAPS, _BESIDE, _HIDDEN = 1, 2, 3, 4
_ENDS = {"article": _PERHAPS, "main": _BESIDE}


@lru_cache(maxsize=4096)
def _name_mark(word: str) -> int:
    """What one word of a class, id or role says of its element."""
    if word in _OTHER_NAMES:
        return _BESIDE
    parts = [x for x in re.split(r"[^a-z]+", word) if x]
    if _LAYOUT.intersection(parts) or not _OTHER_NAMES.intersection(parts):
        return 0
    # "post-comments" and "share-buttons" name such a thing, "search-engine-history" may not.
    if parts[-1] not in _OTHER_NAMES and not _OTHER_NAMES.union(_PARTS).issuperset(parts):
        return _DOUBTFUL
    return _BESIDE if parts[0] in _COMMENTS or parts[-1] in _COMMENTS else _PERHAPS


def _mark(name: str, attributes: str, in_article: bool) -> int:
    mark = _BESIDE if name in _OTHER_ELEMENTS or name == "header" and not in_article else 0
    if name == "form" and not in_article:  # some sites put whole pages into one
        mark = _PERHAPS
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "style" and _NOT_SHOWN.search(value):
            return _HIDDEN
        if key in ("class", "id", "role") and name != "main":
            for word in value.split():
                # Names of whole articles tell of their subject, unless they begin with the comment.
                if name != "article" or re.split(r"[^a-z]", word)[0] in _COMMENTS and _name_mark(word) == _BESIDE:
                    mark = max(mark, _name_mark(word))
    return mark


@dataclass(frozen=True)
class _Open:
    """An open element, with what it and those around it say of its text."""

    name: str
    in_article: bool = False
    mark: int = 0

    def inner(self, name: str, mark: int) -> _Open:
        around = self.mark if self.mark > _ENDS.get(name, 0) else 0
        return _Open(name, self.in_article or name in _ENDS, max(mark, around))


class _Stack:
    """The open elements.  Opening and closing take constant time on average."""

    def __init__(self) -> None:
        self._open, self._places = [_Open("")], defaultdict(list)

    @property
    def top(self) -> _Open:
        return self._open[-1]

    def push(self, name: str, mark: int) -> None:
        self._places[name].append(len(self._open))
        self._open.append(self.top.inner(name, mark))

    def last(self, *names: str) -> int:
        """The place of the innermost element of these names, or 0."""
        return max(self._places[name][-1] if self._places[name] else 0 for name in names)

    def close(self, place: int) -> None:
        while len(self._open) > place:
            self._places[self._open.pop().name].pop()


@dataclass
class Block:
    text: str
    words: int
    links: float
    in_article: bool
    in_other: float


def text_blocks(html: str) -> Iterator[Block]:
    """Blocks with a word, in page order, character references decoded."""
    open_ = _Stack()
    parts: list[str] = []
    linked, link, last = 0, False, 0
    own = 0  # the mark of a paragraph or another block that holds no blocks

    def finish() -> Iterator[Block]:
        nonlocal linked
        words = unescape("".join(parts)).split()
        parts.clear()
        if words:
            top, mark = open_.top, max(open_.top.mark, own)
            yield Block(" ".join(words), len(words), min(linked / len(words), 1.0), top.in_article,
                        0.5 if mark == _DOUBTFUL and top.in_article else float(mark > 0))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text.split()) if link else 0

    for token in _TOKEN.finditer(html):
        add(html[last:token.start()])
        last = token.end()
        closing, name, attributes = (token[3], token[4], token[5]) if token[4] else (token[6], token[7], token[8])
        if not name:
            continue
        name = name.lower()
        if name == "a":
            link = not closing
        if name not in _INLINE:
            yield from finish()
            link = link and name not in _CONTAINERS
            if name not in ("br", "hr"):
                own = 0 if closing or name in _CONTAINERS else _mark(name, attributes, open_.top.in_article)
        if name not in _CONTAINERS:
            continue
        if closing:
            place = open_.last(name)
            if place:
                if name == "span":
                    yield from finish()
                open_.close(place)
            continue
        if name == "li" and open_.last("li") > open_.last("ul", "ol", "menu"):
            open_.close(open_.last("li"))  # an item ends where the next one begins
        mark = _mark(name, attributes, open_.top.in_article)
        if name != "span" or mark:
            if name == "span":
                yield from finish()
            open_.push(name, mark)
    add(html[last:])
    yield from finish()


@dataclass(frozen=True)
class Tree:
    """A leaf has a verdict; other nodes go left below the threshold."""

    verdict: bool
    feature: int = -1
    threshold: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.left:
            node = node.left if row[node.feature] < node.threshold else node.right
        return node.verdict


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A classification tree by least Gini impurity; ties go to the first feature."""
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    verdict, best = bool(labels.mean() >= 0.5), (impurity(labels) - 1e-9, -1, 0.0)
    if depth and best[0] > 0:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < threshold
                cost = impurity(labels[low]) + impurity(labels[~low])
                if cost < best[0] - 1e-9:
                    best = cost, feature, float(threshold)
    if best[1] < 0:
        return Tree(verdict)
    low = rows[:, best[1]] < best[2]
    return Tree(verdict, best[1], best[2], train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def default_tree() -> Tree:
    table = np.array([row.split() for line in LABELLED.strip().splitlines() for row in line.split("|")], float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str, tree: Tree) -> str:
    blocks = list(text_blocks(html))
    sizes = [(0, 0.0), *((b.words, b.links) for b in blocks), (0, 0.0)]
    return " ".join(b.text for i, b in enumerate(blocks) if tree.decide(
        (b.words, b.links, *sizes[i], *sizes[i + 2], b.in_article, b.in_other)))


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row.

    A null or empty html gives an empty text.  Repeated rows are extracted
    each; other columns are left out.
    """
    ship_package(pages.sparkSession)
    tree = tree or default_tree()

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(html or "", tree) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(
                    [len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, T.StructType(
        [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))

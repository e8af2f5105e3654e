"""Main text of web pages from flat text blocks.

A page is cut into blocks of text between block-level tags.  Each block is
described by its word count and link density, those of its neighbours, and the
kind of container it stands in.  A decision tree, trained on the small table of
labelled blocks below, says which blocks are main text.  Forms, adverts,
notices, headers, footers and sidebars are not, however long; only a page
without any other main text is searched for it there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without readable text of the page.
UNREAD = {"script", "style", "template", "svg", "math", "iframe", "object", "canvas", "video", "audio", "select", "textarea", "button", "noscript", "title"}
#: Elements that stand inside a line of text; all others end a block.  A line break is white space.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that HTML never closes.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one whose end tag HTML lets pages leave out; all blocks end a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
#: Elements that may stand in the head of a page; any other one begins the body.
HEAD_ELEMENTS = {"title", "meta", "link", "script", "style", "base", "noscript", "template", "head", "html"}
#: Kinds of containers.  Main text inside furniture stays furniture; an article may stand inside what only looks like it.
MAIN, NEITHER, LIKELY_FURNITURE, FURNITURE = 1, 0, -1, -2
MAIN_ELEMENTS = {"article", "main"}
FURNITURE_ELEMENTS = {"nav", "footer", "aside", "head"}
LIKELY_FURNITURE_ELEMENTS = {"form", "dialog", "menu", "fieldset"}
#: ... and by class, id or role, each of which has to consist of such words: "cookie-notice", but not "has-sidebar".
_PLACES = r"(?:(?:site|page|top|bottom|left|right)[_-])*"
COMMENT_NAMES = re.compile(_PLACES + r"(?:comments?|replies|disqus|respond)(?:[_-](?:comments?|section|area|list|thread|wrapper|container))*", re.I)
_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|header|footer|masthead"
    r"|contentinfo|sidebar|complementary|aside|widgets?|related|recommend\w*|share|sharing|social|newsletter|subscri\w*|signup|login|search|copyright|legal|hidden)"
)
FURNITURE_NAMES = re.compile(rf"{_PLACES}{_WORD}(?:[_-](?:{_WORD}|box|bar|list|links|left|right|top|bottom))*", re.I)

FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after", "container")
#: Labelled blocks: the features, then 1 for main text.  Container: 1 in an article, -2 in furniture, -1 in what looks like it, 0 in neither.
LABELLED_BLOCKS = np.array([
    [1, 0.0, 0, 0.0, 40, 0.0, 1, 1], [8, 0.0, 0, 0.0, 60, 0.0, 1, 1], [60, 0.0, 8, 0.0, 3, 0.0, 1, 1], [3, 0.0, 60, 0.0, 90, 0.0, 1, 1],
    [120, 0.1, 3, 0.0, 0, 0.0, 1, 1], [2, 1.0, 50, 0.0, 50, 0.1, 1, 1], [30, 0.4, 2, 1.0, 1, 0.0, 1, 1], [15, 0.0, 5, 1.0, 9, 0.5, 1, 1],
    [1, 0.0, 1, 0.0, 1, 0.0, 1, 1], [400, 0.0, 1, 0.0, 12, 0.0, 1, 1],
    [1, 1.0, 0, 0.0, 1, 1.0, -2, 0], [2, 1.0, 1, 1.0, 8, 0.0, -2, 0], [8, 0.0, 2, 1.0, 9, 0.0, -2, 0], [12, 0.0, 90, 0.0, 0, 0.0, -2, 0],
    [40, 0.0, 60, 0.0, 12, 0.0, -2, 0], [90, 0.1, 30, 0.0, 4, 0.0, -2, 0], [25, 0.5, 12, 1.0, 2, 1.0, -2, 0], [300, 0.0, 8, 0.0, 50, 0.0, -2, 0],
    [6, 0.0, 40, 0.0, 40, 0.0, -2, 0], [1, 0.0, 3, 0.0, 3, 0.0, -2, 0],
    [3, 0.0, 40, 0.0, 60, 0.0, -1, 0], [12, 0.0, 2, 1.0, 50, 0.0, -1, 0], [24, 0.0, 60, 0.0, 70, 0.0, -1, 0], [2, 1.0, 2, 1.0, 2, 1.0, -1, 0],
    [40, 0.8, 3, 1.0, 60, 0.0, -1, 0], [60, 0.7, 50, 0.0, 4, 0.0, -1, 0], [36, 0.0, 2, 1.0, 40, 0.0, -1, 0], [50, 0.1, 60, 0.0, 3, 0.0, -1, 0],
    [90, 0.0, 12, 0.0, 0, 0.0, -1, 0], [200, 0.2, 0, 0.0, 80, 0.0, -1, 0],
    [45, 0.0, 6, 0.0, 60, 0.0, 0, 1], [80, 0.1, 45, 0.0, 30, 0.0, 0, 1], [30, 0.2, 80, 0.1, 3, 1.0, 0, 1], [22, 0.0, 2, 1.0, 0, 0.0, 0, 1],
    [6, 0.0, 40, 0.0, 50, 0.0, 0, 1], [4, 0.0, 1, 1.0, 70, 0.0, 0, 1], [9, 0.0, 55, 0.0, 2, 1.0, 0, 1], [150, 0.0, 0, 0.0, 0, 0.0, 0, 1],
    [1, 1.0, 0, 0.0, 1, 1.0, 0, 0], [3, 1.0, 1, 1.0, 40, 0.0, 0, 0], [12, 0.9, 4, 1.0, 6, 1.0, 0, 0], [25, 0.8, 60, 0.0, 3, 1.0, 0, 0],
    [45, 1.0, 60, 0.0, 60, 0.0, 0, 0], [90, 0.9, 45, 0.0, 0, 0.0, 0, 0], [60, 0.0, 0, 0.0, 45, 1.0, 0, 1], [60, 0.0, 45, 1.0, 0, 0.0, 0, 1],
    [40, 0.0, 90, 1.0, 30, 1.0, 0, 1], [150, 1.0, 0, 0.0, 80, 0.0, 0, 0],
    [5, 0.0, 2, 1.0, 3, 1.0, 0, 0], [7, 0.0, 3, 0.0, 2, 0.0, 0, 0], [4, 0.0, 6, 0.5, 0, 0.0, 0, 0], [2, 0.0, 0, 0.0, 4, 1.0, 0, 0],
])


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, container) of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # element, container kind, unread
        self.parts: list[str] = []
        self.linked = 0
        self.link: int | None = None  # how many elements were open when the link began

    def close_to(self, depth: int) -> None:
        """Close all but the first ``depth`` open elements, and a link that began inside the closed ones."""
        del self.open[depth:]
        if self.link is not None and self.link > depth:
            self.link = None

    def end_head(self) -> None:
        """Pages may leave out the end tag of their head."""
        if any(tag == "head" for tag, *_ in self.open):
            self.end_block()
            self.close_to([tag for tag, *_ in self.open].index("head"))

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, text.count(" ") + 1, self.linked, self.open[-1][1] if self.open else 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_ELEMENTS and not (self.open and self.open[-1][2]):
            self.end_head()
        if tag in INLINE:
            self.link = len(self.open) if tag == "a" else self.link
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag not in UNREAD and (tag == "hr" or tag not in EMPTY):
            while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in ENDS.get(tag, ())):
                self.close_to(len(self.open) - 1)
        if tag in EMPTY:
            return
        kind, unread = self.open[-1][1:] if self.open else (0, False)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
        if kind == MAIN:
            names = [n for n in names if n.lower() != "header"]  # an article's own header holds its title
        hidden = any(k == "hidden" or k == "style" and v and re.search(r"display\s*:\s*none", v, re.I) for k, v in attrs)
        whole = tag in ("html", "body", *MAIN_ELEMENTS)
        if kind == FURNITURE or tag in FURNITURE_ELEMENTS or hidden or not whole and any(map(COMMENT_NAMES.fullmatch, names)):
            kind = FURNITURE
        elif tag in MAIN_ELEMENTS:
            kind = MAIN
        elif tag in LIKELY_FURNITURE_ELEMENTS or tag == "header" and kind != MAIN or not whole and any(map(FURNITURE_NAMES.fullmatch, names)):
            kind = LIKELY_FURNITURE
        self.open.append((tag, kind, unread or tag in UNREAD))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link = None if tag == "a" else self.link
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_to(i)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            if data.strip():
                self.end_head()
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Blocks of a page in order; a tag that the end of the page cuts off is dropped."""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"</?[a-zA-Z!]", html[cut : cut + 3]):
        html = html[:cut]
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    own = np.array([(0, 0, 0), *((w, k / w, c) for _, w, k, c in blocks), (0, 0, 0)], float)
    return np.column_stack([own[1:-1, :2], own[:-2, :2], own[2:, :2], own[1:-1, 2]])


@dataclass
class Tree:
    """A split (rows with ``feature`` up to ``cut`` go left), or a leaf with its answer."""

    answer: bool
    feature: int = -1
    cut: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.left is None or self.right is None:
            return np.full(len(x), self.answer)
        return np.where(x[:, self.feature] <= self.cut, self.left.predict(x), self.right.predict(x))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
    """Split where the Gini impurity falls most, until the leaves are pure or ``depth`` is reached."""
    tree = Tree(bool(y.mean() >= 0.5))
    best = 0.0
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    for feature in range(x.shape[1] - 1, -1, -1) if depth else ():
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, feature] <= cut
            gain = impurity(y) - impurity(y[left]) - impurity(y[~left])
            if gain > best + 1e-9:
                best, tree.feature, tree.cut = gain, feature, float(cut)
    if best:
        left = x[:, tree.feature] <= tree.cut
        tree.left, tree.right = grow_tree(x[left], y[left], depth - 1), grow_tree(x[~left], y[~left], depth - 1)
    return tree


def main_blocks(features: np.ndarray, tree: Tree) -> np.ndarray:
    """Which blocks are main text.

    If the tree finds none, the page is either short -- then all its unlinked
    blocks outside furniture count -- or keeps its text where furniture is to be expected,
    which has to be several times as long to be believed.
    """
    keep = tree.predict(features)
    if keep.any():
        return keep
    words, density, container = features[:, 0], features[:, 1], features[:, -1]
    short = (container > LIKELY_FURNITURE) & (density < 0.5)
    as_neither = np.column_stack([features[:, :-1], np.where(container == LIKELY_FURNITURE, NEITHER, container)])
    looks_like_furniture = tree.predict(as_neither)
    return looks_like_furniture if words[looks_like_furniture].sum() > 5 * words[short].sum() else short


def main_text(html: str | None, tree: Tree) -> str:
    """Main blocks of a page in order, one a line; empty if there are none."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    return "\n".join(text for (text, *_), keep in zip(blocks, main_blocks(block_features(blocks), tree)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html), from the whole html.

    White space inside a block becomes one space and character references are
    decoded.  Null, empty and tag-only pages have an empty text.  Broken markup
    is read as far as it goes.  Other columns are ignored.
    """
    tree = grow_tree(LABELLED_BLOCKS[:, :-1], LABELLED_BLOCKS[:, -1])

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, tree) for h in html], dtype=object)

    return pages.select("page_id", F.col("url").cast("string").alias("url"), text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))

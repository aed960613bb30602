"""Main text of web pages: boosted trees over features of DOM nodes, decoded along the tree.

The trees give each node a chance of being main text, boilerplate or a frame around both. Node by
node these guesses may contradict each other, so the page takes the best labelling in which
nothing below boilerplate is main text and frames lie below frames only.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.boosting import BoostedTrees
from encore.llm.page_layouts import MARK, labelled_pages
from encore.llm.tables import per_batch

MAIN, FRAME, BOILERPLATE = 0, 1, 2
TRAINING_PAGES = 400

#: Elements that start a block of their own.
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead
tr ul center summary menu""".split())
#: Elements whose content is never text of the page. A head needs no entry: all it may hold is hidden by itself,
#: and anything else belongs to the body, also if no tag says so.
HIDDEN = frozenset("""script style template noscript noframes svg iframe object canvas select textarea button
title""".split())
#: Parts of a drawing that may hold blocks. Elsewhere in a drawing left open, a block ends it.
IN_SVG = frozenset("foreignobject desc".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag closes these open elements, up to the nearest element of the second set.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Kinds of parts of a page, with the words in tags, classes, ids and roles that point to them.
TOKENS = {
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs sitemap",
    "header": "header masthead topbar branding logo banner",
    "footer": "footer foot copyright legal colophon bottom",
    "side": "aside sidebar side rail widget complementary secondary",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion dfp",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay subscribe newsletter signup paywall",
    "form": "form search login input fieldset",
    "comments": "comment comments disqus respond reply replies discussion reader",
    "links": "related recommended share sharing social more popular trending tags meta byline",
    "main": "article main content post entry story body text article-body page",
}
_KINDS = list(TOKENS)
_KIND_OF = {word: _KINDS.index(kind) for kind, words in TOKENS.items() for word in words.split()}


class Node:
    __slots__ = ("tag", "kinds", "parent", "children", "text", "linked", "label")

    def __init__(self, tag: str, parent: int, attrs=()):
        self.tag, self.parent, self.children = tag, parent, []
        self.text, self.linked, self.label = [], 0, None
        self.kinds = {_KIND_OF[tag]} if tag in _KIND_OF and tag != "body" else set()
        if attrs:
            values = dict(attrs)
            self.label = values.get(MARK)
            names = " ".join(values.get(a) or "" for a in ("class", "id", "role"))
            names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            self.kinds.update(_KIND_OF[n] for n in names if n in _KIND_OF)


class PageParser(HTMLParser):
    """A page as a list of blocks in page order; runs of text in a block are ``#text`` nodes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1)]
        self.open, self.links, self.run = [0], 0, None
        self.hidden: list[tuple[str, int]] = []  # open hidden elements, and how many blocks were open before each

    def _close(self, names, until=frozenset(), above: int = 1) -> None:
        """End the nearest open block of these names, with all that is open in it."""
        for i in range(len(self.open) - 1, above - 1, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in names:
                del self.open[i:]
                while self.hidden and self.hidden[-1][1] > i:
                    self.hidden.pop()
                return
            if tag in until:
                return

    def _add(self, tag: str, attrs=()) -> int:
        parent = self.open[-1]
        self.nodes.append(Node(tag, parent, attrs))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN or self.hidden and tag in IN_SVG:
            self.hidden.append((tag, len(self.open)))
        elif tag in BLOCKS:
            if tag == "body":
                self.hidden.clear()
            elif self.hidden and self.hidden[-1][0] == "svg":
                self.hidden.pop()
            self.run = None
            # blocks in a hidden element end none around it, but a new table cell ends all that the last one holds
            inside = [n for kind, n in self.hidden if kind == "template" or tag not in ("tr", "td", "th")]
            self._close({"p"}, BLOCKS - {"p"}, max(inside, default=1))
            if tag in CLOSED_BY:
                self._close(*CLOSED_BY[tag], max(inside, default=1))
            if tag not in VOID:
                self.open.append(self._add(tag, attrs))
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.handle_data(" ")

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in HIDDEN or tag in IN_SVG:
            kinds = [kind for kind, _ in self.hidden]
            if tag in kinds:
                del self.hidden[kinds.index(tag):]
        elif tag == "head":
            self.hidden.clear()
        elif tag in BLOCKS:
            self.run = None
            self._close({tag})
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data):
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            self.run, self.links = self._add("#text"), self.links
        node = self.nodes[self.run]
        node.text.append(data)
        if self.links:
            node.linked += len(data)


def parse_page(html: str) -> list[Node]:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    for node in parser.nodes:
        node.text = " ".join("".join(node.text).split())
    return parser.nodes


def features(nodes: list[Node]) -> np.ndarray:
    """Features of each node: of its subtree, its attributes, its ancestors and its siblings."""
    n = len(nodes)
    chars, linked, count, stops, paragraphs, depth = np.zeros((6, n))
    own, above = np.zeros((2, n, len(_KINDS)))
    before = np.zeros(n)
    seen = 0
    for i, node in enumerate(nodes):
        before[i] = seen
        seen += len(node.text)
        chars[i], linked[i], count[i] = len(node.text), min(node.linked, len(node.text)), 1
        stops[i] = sum(map(node.text.count, ".,;:?!"))
        paragraphs[i] = node.tag == "p"
        own[i, list(node.kinds)] = 1
        if i:
            depth[i] = depth[node.parent] + 1
            above[i] = np.maximum(above[node.parent], own[node.parent])
    inside = own.copy()
    for i in range(n - 1, 0, -1):
        p = nodes[i].parent
        for total in (chars, linked, count, stops, paragraphs):
            total[p] += total[i]
        inside[p] += inside[i]
    parents = np.array([max(0, x.parent) for x in nodes])
    place = np.zeros(n)
    for node in nodes:
        place[node.children] = np.arange(len(node.children))
    siblings = np.array([len(x.children) for x in nodes])
    kind = lambda *tags: np.array([x.tag in tags for x in nodes], float)
    whole = max(1.0, chars[0])
    safe = np.maximum(chars, 1)
    return np.column_stack((
        np.log1p(chars), linked / safe, np.log1p(chars / count), stops / safe, np.log1p(paragraphs), depth,
        chars / whole, before / whole, place, siblings[parents], siblings, np.log1p(chars[parents]),
        linked[parents] / safe[parents], np.log1p(paragraphs[parents]), chars / safe[parents],
        kind("#text"), kind("p", "blockquote", "pre"), kind("h1", "h2", "h3", "h4", "h5", "h6"), kind("li", "ul", "ol"),
        kind("td", "tr", "table", "tbody"), kind("div", "section"), own, above, np.minimum(inside - own, 3)))


def decode(nodes: list[Node], chances: np.ndarray) -> np.ndarray:
    """Best consistent labels for chances of (main, frame, boilerplate)."""
    logs = np.log(np.maximum(chances, 1e-9)).tolist()
    for i in range(len(nodes) - 1, -1, -1):
        if not nodes[i].children:
            logs[i][FRAME] = -np.inf
        if i:
            main, frame, boilerplate = logs[i]
            above = logs[nodes[i].parent]
            above[MAIN] += max(main, boilerplate)
            above[FRAME] += max(main, frame, boilerplate)
            above[BOILERPLATE] += boilerplate
    allowed = {MAIN: (MAIN, BOILERPLATE), FRAME: (MAIN, FRAME, BOILERPLATE), BOILERPLATE: (BOILERPLATE,)}
    labels = np.zeros(len(nodes), int)
    for i, node in enumerate(nodes):
        options = allowed[labels[node.parent]] if i else allowed[FRAME]
        labels[i] = max(options, key=logs[i].__getitem__)
    return labels


def true_labels(nodes: list[Node]) -> np.ndarray:
    """Labels of a training page, whose elements carry marks where a kind of text begins."""
    labels = np.full(len(nodes), BOILERPLATE)
    for i, node in enumerate(nodes[1:], 1):
        labels[i] = {"main": MAIN, "other": BOILERPLATE}.get(node.label, labels[node.parent])
    for i in range(len(nodes) - 1, 0, -1):
        if labels[i] != BOILERPLATE and labels[p := nodes[i].parent] == BOILERPLATE:
            labels[p] = FRAME
    return labels


@lru_cache(1)
def train(n_pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Fit the trees on generated pages of many layouts."""
    pages = [parse_page(html) for html in labelled_pages(n_pages)]
    return BoostedTrees.fit(np.vstack([features(p) for p in pages]),
                            np.concatenate([true_labels(p) for p in pages]), classes=3)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per page: id, url, ``text`` and ``n_chars``, its length in characters.

    White space inside a block becomes one space, and blocks are joined by one space in page
    order. A null, empty or textless page has the text ``''``. Broken markup is read as browsers
    do: unclosed elements end with their parents. Repeated pages are kept.
    """
    model = pages.sparkSession.sparkContext.broadcast(train())

    def extract(batch: pa.RecordBatch) -> pa.Table:
        texts = []
        html = batch.column("html")
        for first in range(0, len(html), 256):
            parsed = [parse_page(x or "") for x in html[first:first + 256].to_pylist()]
            chances = model.value.chances(np.vstack([features(p) for p in parsed]))
            at = 0
            for nodes in parsed:
                labels = decode(nodes, chances[at:at + len(nodes)])
                at += len(nodes)
                texts.append(" ".join(x.text for x, label in zip(nodes, labels) if x.text and label == MAIN))
        return pa.table({"id": batch.column("id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return per_batch(rows, extract, "id long, url string, text string, n_chars long") \
        .withColumnsRenamed({"id": id_col, "url": url_col})

"""Main text of web pages: boosted trees over DOM nodes, decoded as a hierarchy.

A page becomes a tree of its block elements. Each node is described by its
tag, the tokens of its class, id and role, its depth and siblings, and the
density of text, links and punctuation in its subtree; gradient-boosted trees
give the odds that it belongs to, or holds, the article. The decoder then
takes the likeliest labelling in which nothing below a rejected node is kept:
per node, the better of rejecting its whole subtree or keeping it and deciding
on each child.

The trees are trained on made-up layouts (``page_layouts``), once per session.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.llm.boosting import Trees, fit
from deskdata.llm.page_layouts import page
from deskdata.llm.text import slices

#: What holds no text of the page, and tags. A head may lack its end tag, so only its title is left out, not all up to an end.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*(?<=/)>"""
    r"|<title\b(?:(?!</(?:title|head)\b|<(?:meta|link|script|style|body)\b).)*(?:</title\s*>)?"
    r"|<(script|style|template|noscript|noframes|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a start tag closes if it is open in the same container.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("ul ol dl table td th article section div body aside main".split())
TAGS = ["p", "h1", "h2", "h3", "h4", "ul", "ol", "li", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form", "table", "td", "blockquote", "pre", "body"]
#: Beginnings of attribute tokens, by what they tell.
TOKENS = {
    "article": "article story post entry", "content": "content text body main", "menu": "nav menu breadcrumb pagination pager",
    "header": "header masthead top logo", "footer": "footer copyright legal bottom", "sidebar": "sidebar aside widget related recent popular",
    "notice": "cookie consent notice alert banner popup modal paywall gdpr message", "advert": "ad ads advert sponsor promo",
    "share": "share social tag tags author meta byline", "comments": "comment reply replies disqus discussion respond", "form": "newsletter subscri search contact form login signup",
}
_TOKEN_KIND = {token: k for k, tokens in enumerate(TOKENS.values()) for token in tokens.split()}
_WORD = re.compile(r"[a-z]+")


@lru_cache(100_000)
def _kinds(attributes: str) -> tuple[int, ...]:
    found = set()
    for value in _ATTRIBUTE.findall(attributes):
        for token in _WORD.findall(re.sub("(?<=[a-z])(?=[A-Z])", " ", value).lower()):
            for length in range(len(token), 1, -1):
                if (kind := _TOKEN_KIND.get(token[:length])) is not None and (length > 3 or length == len(token)):
                    found.add(kind)
                    break
    return tuple(found)


class Page:
    """The block elements of a page in order, and its text blocks with the element that holds each."""

    def __init__(self, html: str):
        self.tags, self.parents, self.kinds, self.marked = ["body"], [-1], [()], [False]
        self.blocks: list[tuple[int, str]] = []
        self.links: list[int] = []
        open_nodes, text, linked, in_link, at = [0], [], 0, False, 0

        def flush():
            nonlocal linked
            if text:
                block = " ".join(unescape("".join(text)).split())
                text.clear()
                if block:
                    self.blocks.append((open_nodes[-1], block))
                    self.links.append(min(linked, len(block)))
            linked = 0

        for match in _MARKUP.finditer(html):
            if match.start() > at:
                text.append(html[at : match.start()])
                linked += (match.start() - at) * in_link
            at = match.end()
            closing, tag, attributes = match[2], match[3], match[4]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    in_link = not closing
                continue
            if tag in ("br", "input"):
                text.append(" ")
                continue
            flush()
            if tag in VOID or tag in ("html", "head", "body"):
                continue
            if closing:
                for k in range(len(open_nodes) - 1, 0, -1):
                    if self.tags[open_nodes[k]] == tag:
                        del open_nodes[k:]
                        break
                in_link = False
                continue
            if self.tags[open_nodes[-1]] == "p":  # a block element ends a paragraph
                open_nodes.pop()
            for k in range(len(open_nodes) - 1, 0, -1) if tag in CLOSES else ():
                if (known := self.tags[open_nodes[k]]) in CLOSES[tag]:
                    del open_nodes[k:]
                    break
                if known in CONTAINERS:
                    break
            self.parents.append(open_nodes[-1])
            self.tags.append(tag)
            self.kinds.append(_kinds(attributes) if "=" in attributes else ())
            self.marked.append("data-main" in attributes)
            open_nodes.append(len(self.tags) - 1)
        text.append(html[at:])
        flush()


def features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per node of all pages, each node's parent row (-1: none), and each page's first row."""
    first = np.cumsum([0, *(len(p.tags) for p in pages)])
    n = first[-1]
    start = np.repeat(first[:-1], np.diff(first))
    parent = np.fromiter((q for p in pages for q in p.parents), np.int64, n)
    parent = np.where(parent < 0, -1, parent + start)
    sums = np.zeros((n, 5))  # characters, linked characters, sentence marks, blocks, nodes
    sums[:, 4] = 1
    owner = np.array([node + a for p, a in zip(pages, first, strict=False) for node, _ in p.blocks], np.int64)
    texts = [t for p in pages for _, t in p.blocks]
    if len(owner):
        links = np.array([k for p in pages for k in p.links])
        stops = np.array([t.count(".") + t.count(",") + t.count("?") + t.count("!") for t in texts])
        np.add.at(sums, owner, np.stack([np.array([len(t) for t in texts]), links, stops, np.ones(len(texts)), np.zeros(len(texts))], 1))
    own = sums[:, 0].copy()
    depth = np.zeros(n, np.int64)
    level = np.flatnonzero(parent < 0)
    levels, children = [level], np.argsort(parent, kind="stable")
    of = parent[children]
    while len(level):
        low, high = np.searchsorted(of, level, "left"), np.searchsorted(of, level, "right")
        below = children[np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
        depth[below] = len(levels)
        levels.append(below)
        level = below
    for level in reversed(levels[1:]):
        np.add.at(sums, parent[level], sums[level])
    kinds = np.zeros((n, len(TOKENS)))
    for p, a in zip(pages, first, strict=False):
        for i, found in enumerate(p.kinds):
            for k in found:
                kinds[a + i, k] = 1
    tag = np.array([TAGS.index(t) if t in TAGS else len(TAGS) for p in pages for t in p.tags])
    tags = tag[:, None] == np.arange(len(TAGS) + 1)
    inherited, above = np.zeros((n, len(TOKENS))), np.zeros((n, 6))
    boxes = tags[:, [TAGS.index(t) for t in ("article", "aside", "nav", "footer", "form", "header")]]
    for level in levels[1:]:
        inherited[level] = np.maximum(inherited[parent[level]], kinds[parent[level]])
        above[level] = np.maximum(above[parent[level]], boxes[parent[level]])
    brothers = np.bincount(parent + 1, minlength=n + 1)
    top = sums[start]
    place = np.concatenate([[0], np.cumsum(own)])[:-1]
    up = np.maximum(parent, 0)
    rows = np.column_stack([
        tags, kinds, inherited, above, depth, np.where(parent < 0, 1, brothers[parent + 1]), np.arange(n) - up,
        np.log1p(sums[:, 0]), np.log1p(own), sums[:, 1] / np.maximum(sums[:, 0], 1), sums[:, 2] / np.maximum(sums[:, 0], 1) * 100,
        np.log1p(sums[:, 0] / sums[:, 4]), sums[:, 0] / np.maximum(top[:, 0], 1), (place - place[start]) / np.maximum(top[:, 0], 1),
        sums[up, 1] / np.maximum(sums[up, 0], 1), np.log1p(sums[up, 0]), sums[:, 3] / sums[:, 4],
    ])
    return rows, parent, first


@lru_cache(1)
def trained(layouts: int = 2_000) -> Trees:
    """The node model, from that many made-up layouts."""
    pages = [Page(page(seed)) for seed in range(layouts)]
    rows, parent, _ = features(pages)
    labels = np.array([m for p in pages for m in p.marked], np.float64)
    for i in range(len(labels) - 1, 0, -1):  # what holds part of the article is to be kept
        if labels[i] and parent[i] >= 0:
            labels[parent[i]] = 1
    return fit(rows, labels)


def main_texts(htmls: list[str | None], model: Trees) -> list[str]:
    """The main text of each page; empty if it has none."""
    pages = [Page(html or "") for html in htmls]
    rows, parent, first = features(pages)
    odds = np.clip(model.log_odds(rows), -12, 12)
    keep, reject = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    drop, best, up = reject.tolist(), keep.tolist(), parent.tolist()
    kept = [False] * len(drop)
    for i in range(len(drop) - 1, -1, -1):  # children stand behind their parents
        kept[i] = best[i] > drop[i]
        if up[i] >= 0:
            best[up[i]] += max(best[i], drop[i])
            drop[up[i]] += drop[i]
    for i, p in enumerate(up):
        kept[i] = kept[i] and (p < 0 or kept[p])
    return [" ".join(text for node, text in p.blocks if kept[a + node]) for p, a in zip(pages, first.tolist(), strict=False)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row: the article in page order, one space between its blocks.

    Character references are decoded and white space inside a block is one
    space. Null, empty and broken pages without any article text give an empty text.
    """
    given = pages.select("page_id", "url", "html")
    model = trained()

    def extract(batches):
        for batch in slices(batches, "html"):
            texts = pa.array(main_texts(batch["html"].to_pylist(), model), pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return given.mapInArrow(extract, given.select("page_id", "url").withColumn("text", F.lit("")).schema)

"""Take the main text out of web pages by a minimum cut.

A page is a row of text blocks. Each block has a cost for being called
boilerplate and one for being called content, from the elements around it, its
length and its share of link text. Neighbouring blocks, and blocks of the same
parent element, pay a price if they are labelled differently, unless the markup
itself speaks more for one than for the other. The cheapest
labelling is a minimum cut between a source (content) and a sink (boilerplate),
found by maximum flow.

Scripts, styles, comments and the page's title hold no blocks. Null and empty
pages have an empty text. Broken markup is read as far as it goes: an element
without an end ends with its parent.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

# Elements that stay inside the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of a page's text.
SILENT = frozenset("annotation script style title noscript template svg iframe object canvas audio video textarea".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

# Costs, in tenths: positive speaks for content, negative for boilerplate.
ELEMENT_COSTS = {"article": 60, "main": 40, "nav": -200, "aside": -200, "footer": -200, "form": -200, "button": -200,
                 "select": -200, "menu": -200, "dialog": -200}
PAGE_HEADER = -200
HINT = -200
CONTENT_HINT = 30
HINTS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu\w*|footer|side-?bar\w*|aside|"
    r"cookies?\w*|consent|notice|notification|alert|popup|modal|newsletter|subscri\w*|share|sharing|social|related|"
    r"recommend\w*|comments?|respond|repl(?:y|ies)|disqus|login|sign-?up|search|breadcrumbs?|paginat\w*|pager|widget|"
    r"toolbar|copyright|legal)(?![a-z])")
# Classes that tell about a page's layout or an article's subject, not what the element is.
STATES = re.compile(r"(?:^|-)(?:has|is|no|not|with|without|hide|category|cat|tag|topic)-")
# The head of a page is boilerplate; that of an article holds its title.
HEADER_HINTS = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
CONTENT_HINTS = re.compile(r"(?<![a-z])(?:article|content|post|entry|story|main|body|text)(?![a-z])")
LONG_TEXT, SHORT_TEXT, HEADING, LINK_TEXT = 20, 2, 4, -40
# More than the prices of all its neighbours together, so that they cannot take a title away.
TITLE = 28
LONG_WORDS = 15
NEXT_PRICE, PARENT_PRICE = 5, 8

_MARK = re.compile(r"<!--|<!|<\?|<(/?)([a-zA-Z][^\s/>]*)")
_HEAD_END = re.compile(r"</head\b|<body\b", re.I)
_REST_OF_TAG = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_HINT_VALUES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    text: str
    cost: int
    markup: int  # the part of the cost that comes from the elements around the block
    parent: int


class _Element(NamedTuple):
    name: str
    cost: int
    number: int
    in_article: bool
    hinted: int  # number of the nearest element, this one included, whose class or id hints at boilerplate; 0 if none


def _is_hinted(hints: re.Pattern, classes: list[str]) -> bool:
    """Whether a class is a hint or, unless another one plainly says content, has one among its words."""
    content = any(CONTENT_HINTS.fullmatch(c) for c in classes)
    return any(hints.fullmatch(c) or not content and hints.search(c) for c in classes)


def _element(name: str, attributes: str, parent: _Element, number: int) -> _Element:
    cost = ELEMENT_COSTS.get(name, 0)
    found = _HINT_VALUES.findall(attributes) if "=" in attributes else []
    # Many sites make the ids of headings, and inside an article those of sections, from the heading's text.
    own_words = name == "section" and parent.in_article or name[0] == "h" and name[1:].isdigit()
    hints = " ".join(a or b or c for kind, a, b, c in found if not own_words or kind.lower() != "id" or HINTS.fullmatch(
        (a or b or c).lower())).lower()
    classes = [] if name in ("html", "body") else [c for c in hints.replace("_", "-").split() if not STATES.search(c)]
    if not parent.in_article and name == "header":
        cost += PAGE_HEADER
    hinted = name not in ("article", "main") and (
        _is_hinted(HINTS, classes) or not parent.in_article and _is_hinted(HEADER_HINTS, classes))
    if not hinted and any(CONTENT_HINTS.search(c) for c in classes):
        cost += CONTENT_HINT
    return _Element(name, parent.cost + cost, number, parent.in_article or name in ("article", "main"),
                    number if hinted else parent.hinted)


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with its own cost and the number of its parent element."""
    blocks: list[Block] = []
    hinted: list[int] = []  # for each block
    around: dict[int, int] = {}  # for each hinted element the next one around it
    overruled = {0}  # hinted elements that hold the page's article
    stack = [_Element("", 0, 0, False, 0)]
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    state = {"links": 0, "open_links": 0, "number": 0, "articles": 0}

    def end_block() -> None:
        # References are decoded once the block is whole, since markup may stand inside a word.
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            holder = next(e for e in reversed(stack) if e.name not in INLINE)
            cost = LONG_TEXT if text.count(" ") + 1 >= LONG_WORDS else SHORT_TEXT
            cost += TITLE if holder.name == "h1" else HEADING if re.fullmatch("h[2-6]", holder.name) else 0
            cost += LINK_TEXT * min(state["links"], len(text)) // len(text)
            outer = next((e for e in reversed(stack[:-1]) if e.name not in INLINE), stack[0])
            blocks.append(Block(text, stack[-1].cost + cost, stack[-1].cost, outer.number))
            hinted.append(stack[-1].hinted)
        parts.clear()
        state["links"] = 0

    def add(text: str) -> None:
        parts.append(text)
        state["links"] += len(text) * bool(state["open_links"])

    def close(name: str) -> None:
        if not still_open[name]:  # a stray end tag, which long pages may have many of
            return
        depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
        if depth:
            still_open.subtract(e.name for e in stack[depth:])
            if any(e.name not in INLINE for e in stack[depth:]):
                end_block()
            state["open_links"] -= sum(e.name == "a" for e in stack[depth:])
            del stack[depth:]

    at = 0
    while mark := _MARK.search(page, at):
        add(page[at:mark.start()])
        if mark[0] == "<!--":
            end = page.find("-->", mark.end())
            at = len(page) if end < 0 else end + 3
            continue
        rest = _REST_OF_TAG.match(page, mark.end())
        end = page.find(">", rest.end())
        at = len(page) if end < 0 else end + 1
        if not mark[2]:
            continue
        name, attributes = mark[2].lower(), page[mark.end():at - 1]
        if mark[1]:
            close(name)
        elif name == "br":
            add(" ")
        elif name in SILENT:
            if not attributes.endswith("/"):
                found = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(page, at)
                # Without an end, the element ends with the page's head or, outside of it, with the page.
                at = found.end() if found else head_end.start() if (head_end := _HEAD_END.search(page, at)) else len(page)
        elif name in VOID or name == "head":  # all text inside a head is in silent elements; other text ends the head
            if name not in INLINE and name == "hr":
                end_block()
        else:
            if name not in INLINE:
                if name in CLOSED_BY_NEXT and name == next(e.name for e in reversed(stack) if e.name not in INLINE):
                    close(name)
                end_block()
            state["number"] += 1
            state["open_links"] += name == "a"
            element = _element(name, attributes, stack[-1], state["number"])
            if element.hinted == element.number:
                around[element.number] = stack[-1].hinted
            stack.append(element)
            still_open[name] += 1
            if name in ("article", "main"):
                # What holds the main element or the first article is no boilerplate; later articles may be comments or teasers.
                holder = element.hinted if name == "main" or not state["articles"] else 0
                while holder not in overruled:
                    overruled.add(holder)
                    holder = around[holder]
                state["articles"] += 1
    add(page[at:])
    end_block()
    return [b if h in overruled else b._replace(cost=b.cost + HINT, markup=b.markup + HINT)
            for b, h in zip(blocks, hinted, strict=True)]


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """For each node whether it is on the source's side of the cheapest cut.

    A positive cost is the capacity from the source, a negative one that to the
    sink; each edge ``(a, b, price)`` has its price as capacity both ways.
    """
    excess = list(costs)
    links: list[dict[int, int]] = [{} for _ in costs]
    for a, b, price in edges:
        links[a][b] = links[a].get(b, 0) + price
        links[b][a] = links[b].get(a, 0) + price
    while True:
        # One search from all nodes that still have flow to give; paths are the shortest first.
        come: dict[int, int] = {k: -1 for k, e in enumerate(excess) if e > 0}
        queue, pushed = deque(come), False
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                path, flow = [node], -excess[node]
                while come[path[-1]] >= 0:
                    flow = min(flow, links[come[path[-1]]][path[-1]])
                    path.append(come[path[-1]])
                flow = min(flow, excess[path[-1]])
                if flow > 0:
                    pushed = True
                    excess[node] += flow
                    excess[path[-1]] -= flow
                    for b, a in zip(path, path[1:], strict=False):
                        links[a][b] -= flow
                        links[b][a] = links[b].get(a, 0) + flow
                continue
            for other, room in links[node].items():
                if room > 0 and other not in come:
                    come[other] = node
                    queue.append(other)
        if not pushed:
            return [k in come for k in range(len(costs))]


def main_text(page: str | None) -> str:
    """The content blocks of a page, two line feeds between them."""
    blocks = read_blocks(page or "")
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k and blocks[k - 1].markup == block.markup:
            edges.append((k - 1, k, NEXT_PRICE))
        family = block.parent, block.markup
        if family in last:
            edges.append((last[family], k, PARENT_PRICE))
        last[family] = k
    chosen = minimum_cut([b.cost for b in blocks], edges)
    return "\n\n".join(b.text for b, content in zip(blocks, chosen, strict=True) if content)


def with_main_text(df: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of each page; an input column of that name is replaced."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype="object")

    return df.withColumn(out_col, F.pandas_udf(extract, "string").asNondeterministic()(F.col(html_col)))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id and URL, its main text and the length of that text."""
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("html"))
    return with_main_text(rows).select(id_col, url_col, "text", F.length("text").cast("bigint").alias("n_chars"))

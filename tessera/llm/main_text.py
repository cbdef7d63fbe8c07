"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F

# Elements that never hold article text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas audio video map nav footer aside form "
    "button select textarea input dialog menu".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split())
# An opening tag ends an open element of these kinds.
BLOCK_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table td th div section article main body".split())
COMMENTS = "comments?|disqus|discussion|replies|respond"
# Words in class, id or role that mark what surrounds an article; "no-sidebar" and the like describe a page's wrapper.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"overlay|newsletter|subscri\w+|signup|login|sidebar|side|aside|menu|nav\w*|breadcrumbs?|pagination|pager|share|"
    r"sharing|social|related|recommend\w*|widget|toolbar|masthead|footer|header|"
    rf"contentinfo|complementary|search|hidden|skip|{COMMENTS})(?:$|[\s_-])", re.IGNORECASE)
REMARK = re.compile(rf"(?:^|[\s_-])(?:{COMMENTS})(?:$|[\s_-])", re.IGNORECASE)
# How the text of a page's footer starts.
RIGHTS = re.compile(r"\s*(?:©|\(c\)|copyright\s+(?:©|\(c\)|by\b|\d{4})|all rights reserved)", re.IGNORECASE)
CONTENT = frozenset(("article", "main"))
# Elements at which the search for one to close can stop.
STOPS = SCOPES | {"p", *CLOSES}


class _Node:
    """An element. ``stop`` is the nearest one around it, or itself, whose tag is in ``STOPS``."""
    __slots__ = ("tag", "parent", "children", "dropped", "gone", "inside", "stop", "chars", "tags", "link_chars",
                 "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[_Node | str] = []
        self.inside = tag in CONTENT or parent is not None and parent.inside
        self.stop = self if parent is None or tag in STOPS else parent.stop


class _Tree(HTMLParser):
    """Builds the element tree as far as the text needs it; markup may be broken."""

    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = _Node("html", None)
        self.order = [self.root]
        self.open = Counter()
        self.content_seen = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if IE]>`` and unknown ones are comments."""
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in ("html", "body"):
            return
        closes = {"p"} if tag in BLOCK_ENDS_P else CLOSES.get(tag)
        if closes:
            node = self.node.stop
            while node.parent and node.tag not in closes and node.tag not in SCOPES:
                node = node.parent.stop
            if node.parent and node.tag in closes:
                self._leave(node)
        if tag in VOID:
            if tag not in INLINE:
                self.node.children.append(_Node(tag, self.node))
                self.order.append(self.node.children[-1])
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        inside = self.node.inside
        if tag in CONTENT:
            dropped = bool(marks and REMARK.search(marks))
            if not dropped and not self.content_seen:
                self.content_seen = True
                node = self.node
                while node:  # whatever the wrappers of the first article are called, they hold it
                    node.dropped = node.dropped and node.tag in DROPPED
                    node = node.parent
        else:
            dropped = (tag in DROPPED or tag == "header" and not inside or bool(marks and ASIDE.search(marks))
                       and not (inside and tag in ("header", "h1", "h2", "h3", "p") and not REMARK.search(marks))
                       or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs))
        node = _Node(tag, self.node, dropped)
        self.node.children.append(node)
        self.order.append(node)
        self.node = node
        self.open[tag] += 1

    def _leave(self, last: _Node) -> None:
        """Closes all open elements up to and including ``last``."""
        while self.node is not last.parent:
            self.open[self.node.tag] -= 1
            self.node = self.node.parent

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        node = self.node
        while node.parent and node.tag != tag:
            if node.tag in SCOPES and tag in INLINE | {"p", "li"}:
                return
            node = node.parent
        if node.parent:
            self._leave(node)

    def handle_data(self, data: str) -> None:
        if not self.node.inside and self.node.parent and not self.node.children and RIGHTS.match(data):
            self.node.dropped = True
        self.node.children.append(data)


def _measure(order: list[_Node]) -> None:
    """Characters per tag of every node, with linked text left out, and the sum over its children."""
    for node in reversed(order):
        node.chars = node.link_chars = 0
        node.tags, node.link_tags, node.total = 1, node.tag == "a", 0.0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.dropped:
                node.chars += child.chars
                node.tags += child.tags
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags
                node.total += child.density
        if node.tag == "a":
            node.link_chars = node.chars
        node.density = (node.chars - node.link_chars) / max(node.tags - node.link_tags, 1)


def _collect(node: _Node, out: list[str]) -> None:
    """Appends the text under ``node`` to ``out``, with a line feed around every block."""
    stack: list[_Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.dropped:
            if item.tag not in INLINE:
                out.append("\n")
                stack.append("\n")
            stack.extend(reversed(item.children))


def extract_main_text(html: str | None) -> str:
    """The article of one page; see ``main_text``."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _measure(tree.order)
    for node in tree.order:
        node.gone = node.dropped or node.parent is not None and node.parent.gone
    best = max((n for n in tree.order if not n.gone), key=lambda n: n.total or n.density * 1e-6)
    node, threshold = best, best.density
    while node:
        threshold = min(threshold, node.density)
        if node.tag in CONTENT:
            best = node
        node = node.parent
    # Parts of the page beside the best subtree belong to it if no thinner than the path down to it;
    # beside an article, only other articles do.
    chosen = {id(best)}
    node = best
    while node.parent and best.tag != "main":
        chosen.update(id(c) for c in node.parent.children
                      if not isinstance(c, str) and c.density >= threshold and c.chars > 2 * c.link_chars
                      and (best.tag != "article" or c.tag == "article"))
        node = node.parent
    out: list[str] = []
    stack = [tree.root]
    while stack:
        item = stack.pop()
        if id(item) in chosen:
            _collect(item, out)
        elif not item.dropped:
            stack.extend(c for c in reversed(item.children) if not isinstance(c, str))
    return " ".join("".join(out).split())


def main_text(html: Column) -> Column:
    """The article in a page of ``html``, without what surrounds it.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments go by element or by their class, id or role.
    Every other node has a density, its characters outside links per tag. The
    subtree whose children have the largest sum of densities is the article,
    widened to the ``article`` or ``main`` element around it. Neighbours at
    least as dense as the path from the body to it join in; beside an
    ``article`` only others of its kind do.

    White space runs become one space, blocks are joined by one space in page
    order, character references are decoded. Broken markup is read as far as
    it goes. A null or empty page gives an empty string.
    """
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(extract_main_text, na_action=None)

    return extract(html)

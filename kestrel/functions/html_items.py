"""Product items from stored search-result pages.

Pages are parsed with the standard library's ``html.parser`` feeding a small
tree builder that follows the HTML tree-construction rules that matter for
listing pages: void elements, implied end tags (an ``li`` closes an open
``li``, block starts close an open ``p``), end tags that close everything up
to their element, end tags without an open element ignored, script and style
content kept as text, and everything still open closed at the end of a
truncated page. Character references are decoded in text and attributes.

This module is the per-page helper; ``kestrel.operators.documents`` runs it
over a table of pages with ``mapInPandas``, so Spark spreads the pages over
tasks.
"""

from __future__ import annotations

import re
from html.entities import html5
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
IMPLIED_END = {"dd", "dt", "li", "optgroup", "option", "p", "rb", "rp", "rt", "rtc"}
SCOPE_BOUNDARY = {"applet", "caption", "html", "table", "td", "th", "marquee", "object", "template"}
LIST_SCOPE_BOUNDARY = SCOPE_BOUNDARY | {"ol", "ul"}
# Start tags that close an open p element.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "header", "hgroup", "main", "menu", "nav", "ol", "p", "section", "summary",
    "ul", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "listing", "form", "table", "hr", "li", "dd", "dt",
}
# Elements whose end tag closes everything opened inside them.
BLOCK_END = CLOSES_P - {"p", "li", "dd", "dt", "hr"} | {"button"}
SPECIAL = BLOCK_END | {
    "li", "dd", "dt", "p", "body", "head", "html", "table", "tbody", "thead", "tfoot", "tr", "td", "th",
    "caption", "colgroup", "select", "textarea", "title", "script", "style", "template", "iframe", "frameset",
}
HTML_SPACE = re.compile(r"[ \t\n\f\r]+")
UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
NAMED_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*)([;=]?)")


def _keep_literal(reference: re.Match) -> str:
    """In attributes, ``&copy=`` and ``&copyx`` are plain text: only whole names that no ``=`` follows count."""
    name, end = reference.groups()
    is_reference = end != "=" and name + end in html5
    return reference[0] if is_reference else "&amp;" + reference[0][1:]


class _Attributes(HTMLParser):
    """Attributes of one start tag."""

    found: list = []

    def handle_starttag(self, tag, attrs):
        self.found = attrs


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _in_scope(self, tag: str, boundary: set) -> bool:
        for node in reversed(self.stack[1:]):
            if node.tag == tag:
                return True
            if node.tag in boundary:
                return False
        return False

    def _pop_until(self, tag: str) -> None:
        while len(self.stack) > 1:
            node = self.stack.pop()
            if node.tag == tag:
                return

    def _close_implied(self, exclude: str | None = None) -> None:
        while len(self.stack) > 1 and self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != exclude:
            self.stack.pop()

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and self._in_scope("p", SCOPE_BOUNDARY | {"button"}):
            self._close_implied("p")
            self._pop_until("p")
        if tag in ("li", "dd", "dt"):
            names = ("li",) if tag == "li" else ("dd", "dt")
            for node in reversed(self.stack[1:]):
                if node.tag in names:
                    self._close_implied(node.tag)
                    self._pop_until(node.tag)
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
        source = self.get_starttag_text()
        if "&" in source:
            reader = _Attributes()
            reader.feed(NAMED_REFERENCE.sub(_keep_literal, source))
            attrs = reader.found
        # Of a repeated attribute the first counts.
        node = Node(tag, {k: v or "" for k, v in reversed(attrs)}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # As in browsers, a self-closing flag on a non-void element is ignored.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK_END or tag in ("li", "dd", "dt", "p"):
            boundary = LIST_SCOPE_BOUNDARY if tag == "li" else SCOPE_BOUNDARY
            if self._in_scope(tag, boundary):
                self._close_implied(tag)
                self._pop_until(tag)
            return
        for node in reversed(self.stack[1:]):
            if node.tag == tag:
                self._pop_until(tag)
                return
            if node.tag in SPECIAL:
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def close(self):
        # A tag or comment cut off by the end of input is dropped, as browsers
        # do; the standard parser would otherwise hand it over as text.
        if UNFINISHED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()


def parse(html: str) -> Node:
    """The document tree of ``html``; unclosed elements end at the end of input."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _elements(node: Node):
    """Descendant elements in document order (iterative, so deep pages are safe)."""
    pending = [c for c in reversed(node.children) if isinstance(c, Node)]
    while pending:
        el = pending.pop()
        yield el
        pending.extend(c for c in reversed(el.children) if isinstance(c, Node))


def _text(node: Node) -> str:
    """All descendant text, white-space runs collapsed to one space, trimmed."""
    parts: list[str] = []
    pending = list(reversed(node.children))
    while pending:
        item = pending.pop()
        if isinstance(item, Node):
            pending.extend(reversed(item.children))
        else:
            parts.append(item)
    return HTML_SPACE.sub(" ", "".join(parts)).strip(" ")


def _first(node: Node, pred):
    for el in _elements(node):
        if pred(el):
            return el
    return None


def _has_class(name: str):
    return lambda el: name in HTML_SPACE.split(el.attrs.get("class", "").strip(" \t\n\f\r"))


def extract_items(html: str, container_id: str = "J_goodsList") -> list[tuple[str, str, str]]:
    """(title, img, price) of every ``li`` inside the first element with ``container_id``."""
    root = parse(html)
    container = _first(root, lambda el: el.attrs.get("id") == container_id)
    if container is None:
        return []
    items = []
    for li in _elements(container):
        if li.tag != "li":
            continue
        img = _first(li, lambda el: el.tag == "img")
        price = _first(li, _has_class("p-price"))
        name = _first(li, _has_class("p-name"))
        items.append((
            _text(name) if name is not None else "",
            img.attrs.get("data-lazy-img", "") if img is not None else "",
            _text(price) if price is not None else "",
        ))
    return items

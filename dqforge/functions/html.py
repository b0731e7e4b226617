"""Lenient HTML reading for stored pages: a small element tree and the few queries the page jobs need.

Spark's XPath functions reject HTML that is not well-formed XML, so pages are
parsed on executors with the standard library's ``html.parser``: unclosed
tags are allowed, script and style content stays text, entities are decoded.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Start tags that close an open element of the same kind (implied end tags).
SELF_CLOSING_SIBLINGS = {"li", "p", "option", "tr", "td", "th", "dt", "dd"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def walk(self):
        """Everything below this element in document order: elements and pieces of text.

        Keeps its own stack, since unclosed tags can nest without limit.
        """
        waiting = [iter(self.children)]
        while waiting:
            item = next(waiting[-1], None)
            if item is None:
                waiting.pop()
                continue
            yield item
            if isinstance(item, Node):
                waiting.append(iter(item.children))

    def elements(self):
        """Descendant elements in document order."""
        return (item for item in self.walk() if isinstance(item, Node))

    def text(self) -> str:
        return re.sub(r"\s+", " ", "".join(item for item in self.walk() if isinstance(item, str))).strip()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag in SELF_CLOSING_SIBLINGS and self.cur.tag == tag:
            self.cur = self.cur.parent
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    try:
        b.feed(html)
        b.close()
    except Exception:  # malformed markup: keep what was read so far
        pass
    return b.root


def first(root: Node, pred) -> Node | None:
    for el in root.elements():
        if pred(el):
            return el
    return None


def hrefs(container: Node | None, pred=lambda el: True) -> list[str]:
    """Non-empty href attributes of the a elements inside a container, in document order."""
    if container is None:
        return []
    return [el.attrs["href"] for el in container.elements()
            if el.tag == "a" and pred(el) and el.attrs.get("href")]


def paging_links(root: Node) -> list[str]:
    """Paging item links of the first nav whose class list contains ddc-paging."""
    nav = first(root, lambda el: el.tag == "nav" and "ddc-paging" in el.classes())
    return hrefs(nav, lambda el: "ddc-paging-item" in el.classes())


def secondary_paging_links(root: Node) -> list[str]:
    """Paging item links of the first nav whose class attribute is exactly 'ddc-paging ddc-mgb-2'."""
    nav = first(root, lambda el: el.tag == "nav" and el.attrs.get("class") == "ddc-paging ddc-mgb-2")
    return hrefs(nav, lambda el: "ddc-paging-item" in el.classes())


def list_links(root: Node) -> list[str]:
    """Links of the first ul whose class list contains ddc-list-column-2."""
    ul = first(root, lambda el: el.tag == "ul" and "ddc-list-column-2" in el.classes())
    return hrefs(ul)


def _after_label(box: Node, label: str) -> str | None:
    for el in box.elements():
        if el.tag == "b" and el.text() == label and el.parent is not None:
            sibs = el.parent.children
            for sib in sibs[sibs.index(el) + 1:]:
                if isinstance(sib, Node) and sib.tag == "a":
                    return sib.text()
    return None


def drug_details(root: Node) -> tuple[str | None, str | None, str | None]:
    """(name, generic name, class) of a drug detail page; each None when absent."""
    h1 = first(root, lambda el: el.tag == "h1")
    name = h1.text() if h1 is not None else None
    box = first(root, lambda el: "drug-subtitle" in el.classes())
    if box is None:
        return name, None, None
    return name, _after_label(box, "Generic name:"), _after_label(box, "Drug class:")


def resolve(base: str, href: str) -> str:
    return urljoin(base, href)

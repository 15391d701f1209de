"""A small, forgiving element tree for stored archive pages (per-row helper).

Built on the standard library's ``html.parser``: entities are decoded, comments dropped, void
elements never nest, an open ``<p>`` closes at the next block-level start tag, an open ``<li>``
closes at the next ``<li>`` of the same list, and an end tag closes everything opened after
its element (a stray end tag is ignored). That is enough to follow fixed position rules on
pages with unclosed ``<li>`` and ``<p>`` tags without failing.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self):
        """Descendant elements in document order."""
        waiting = self.elements()[::-1]
        while waiting:
            e = waiting.pop()
            yield e
            waiting += e.elements()[::-1]

    def text(self) -> str:
        parts: list[str] = []
        waiting: list = [self]
        while waiting:
            c = waiting.pop()
            if isinstance(c, str):
                parts.append(c)
            else:
                waiting += c.children[::-1]
        return "".join(parts)


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![x[ ... ]]>`` like comments; one left open runs to the end."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def _close_to(self, tag: str, boundary: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close_to("li", frozenset({"ul", "ol"}))
        if tag in CLOSES_P:
            self._close_to("p", frozenset({"div", "article", "section", "td", "li", "body"}))
        el = Element(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        self._close_to(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html_text: str) -> Element:
    b = _Builder()
    b.feed(html_text)
    b.close()
    return b.root


def first(elements, pred):
    for e in elements:
        if pred(e):
            return e
    return None


def child_elements(e: Element, tag: str, cls: str | None = None) -> list[Element]:
    return [c for c in e.elements() if c.tag == tag and (cls is None or cls in c.classes)]


def first_link_under_h2(e: Element) -> Element | None:
    """First ``a`` element whose parent is an ``h2`` (``h2 > a``) inside ``e``."""
    return first(e.iter(), lambda x: x.tag == "a" and x.parent is not None and x.parent.tag == "h2")


_BREAKS = re.compile(r"\r\n|\r|\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
# Trimming removes spaces and control characters at both ends, like the JVM's String.trim.
_EDGE = "".join(chr(i) for i in range(33))


def trim(s: str) -> str:
    return s.strip(_EDGE)


def joined_lines(s: str) -> str:
    """Each line trimmed and stripped of control characters, non-empty lines joined by a space."""
    pieces = [trim(_CONTROL.sub("", line)) for line in _BREAKS.split(s)]
    return " ".join(p for p in pieces if p)


def archive_headlines(html_text: str, columns: tuple[int, ...] = (3, 4), max_article: int = 9) -> list[str]:
    """Headlines of one archive page by position rules, or ``[]`` when a required one is missing.

    Rules in order: (1, required) the first ``h2`` in ``section.apertura``, its lines joined;
    (2, required) ``h2 > a`` in the second ``article`` child of the ``div`` in
    ``section#principales``; then optional, for each of 1..``max_article`` in turn, ``h2 > a`` in the article of
    that number in each of the ``div.columna`` children number ``columns`` of ``section#rejilla``.
    """
    root = parse(html_text)
    sections = [e for e in root.iter() if e.tag == "section"]
    lead = None
    for s in sections:
        if "apertura" in s.classes:
            lead = first(s.iter(), lambda x: x.tag == "h2")
            if lead is not None:
                break
    if lead is None:
        return []
    first_text = joined_lines(lead.text())
    if not first_text:
        return []
    main = first(sections, lambda s: s.attrs.get("id") == "principales")
    second = None
    if main is not None:
        div = first(main.elements(), lambda x: x.tag == "div")
        if div is not None:
            articles = child_elements(div, "article")
            if len(articles) >= 2:
                link = first_link_under_h2(articles[1])
                second = trim(link.text()) if link is not None else None
    if not second:
        return []
    out = [first_text, second]
    grid = first(sections, lambda s: s.attrs.get("id") == "rejilla")
    if grid is not None:
        cols = child_elements(grid, "div", "columna")
        articles = [child_elements(cols[n - 1], "article") for n in columns if n <= len(cols)]
        for i in range(max_article):
            links = [first_link_under_h2(column[i]) for column in articles if i < len(column)]
            texts = [trim(link.text()) for link in links if link is not None]
            out += [t for t in texts if t]
    return out

"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to its ancestors, in
full to its parent and less to those above; an element's points are discounted by the share of its
text that lies in links. The element with the most points shows where the article is: the article or
main element around it is returned whole, and without one, its siblings with prose are kept too.
Navigation, forms, adverts, notices and reader comments are left out before anything is scored. An element
that only looks like one of them by its name stays: one that holds the article, a part of it with prose, or a heading.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a declaration or a tag with its attributes; quantifiers don't give back, so a broken
# page costs linear time.
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>?", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
# Elements whose content is raw text, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
LEFT_OUT = {"button", "select", "datalist", "head", "canvas", "object", "audio", "video"}
ASIDES = {"nav", "footer", "aside", "dialog", "menu"}
FIELD_NAMES = {"label", "legend"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "td", "blockquote", "li", "dd", *HEADINGS}
# Elements that a new block of the same kind, or for p any block, closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
STOPS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "html", "aside", "nav", "form", "td", "th"}
UNLIKELY = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|subscription|"
    r"comments?|commentlist|disqus|respond|replies|sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|footer|header|masthead|"
    r"related|recommended|share|sharing|social|widget|pagination|pager|toolbar|login|signup|alert|skip-link)(?:$|[\s_-])", re.I)
# Text of others than the author; it is never the article, however long it is.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|comments?|commentlist|disqus|respond|replies)(?:$|[\s_-])", re.I)
# Classes that say what else is on the page (has-sidebar), and those of an element with content.
STATES = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without)[_-]\S+", re.I)
CONTENT = re.compile(r"(?:^|\s)(?:article|content|entry|main|page|post|site|story|wrapper|container)(?:$|\s)", re.I)
#: Characters of prose outside links with which a part of an article is no side block, whatever its name.
OWN_PROSE = 100
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}


# What an element's tag and attributes say of it: part of the article for all they tell, a side block
# unless it holds the article, text of others or an aside, and never to be shown.
PLAIN, SIDE, OTHER, NEVER = range(4)


class Element:
    __slots__ = ("tag", "parent", "children", "kind", "out", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, kind: int = PLAIN):
        self.tag, self.parent, self.kind, self.out = tag, parent, kind, False
        self.children: list[Element | str] = []
        self.points = self.chars = self.linked = 0.0


def _tree(html: str) -> tuple[Element, list[Element]]:
    """Forgiving element tree and its elements in page order (parents first); text is a child."""
    top = here = Element("", None)
    order, open_tags, at, low = [top], {}, 0, None
    while (m := MARKUP.search(html, at)) is not None:
        if m.start() > at:
            here.children.append(html[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            if open_tags.get(tag):
                while here.tag != tag:
                    open_tags[here.tag] -= 1
                    here = here.parent
                open_tags[tag] -= 1
                here = here.parent
            elif tag in ("p", "br"):
                here.children.append(Element("br", here))
            continue
        if tag not in INLINE and tag not in VOID and open_tags.get("p"):
            up = here  # a block ends an open paragraph, if no other block lies between
            while up.tag != "p" and up.tag not in STOPS and up.parent:
                up = up.parent
            if up.tag == "p":
                while here is not up.parent:
                    open_tags[here.tag] -= 1
                    here = here.parent
        if tag in CLOSES and any(open_tags.get(t) for t in CLOSES[tag]):
            up = here
            while up.parent and up.tag not in CLOSES[tag] and up.tag not in STOPS - CLOSES[tag]:
                up = up.parent
            if up.tag in CLOSES[tag]:
                while here is not up.parent:
                    open_tags[here.tag] -= 1
                    here = here.parent
        node = Element(tag, here, _kind(tag, m[3], open_tags))
        here.children.append(node)
        order.append(node)
        if tag in RAW:
            if low is None:
                low = html.lower() if len(html.lower()) == len(html) else re.sub("[A-Z]", lambda x: x[0].lower(), html)
            end = low.find(f"</{tag}", at)
            at = len(html) if end < 0 else end
            if end >= 0:
                close = html.find(">", end)
                at = len(html) if close < 0 else close + 1
        elif tag not in VOID:
            here = node
            open_tags[tag] = open_tags.get(tag, 0) + 1
    here.children.append(html[at:])
    return top, order


def _kind(tag: str, attributes: str, open_tags: dict[str, int]) -> int:
    in_article = bool(open_tags.get("article"))
    if tag in RAW or tag in LEFT_OUT or tag in FIELD_NAMES and open_tags.get("form"):
        return NEVER
    kind = OTHER if tag in ASIDES else SIDE if tag == "form" or tag == "header" and not in_article else PLAIN
    if tag in ("html", "body", "main") or not attributes or tag in HEADINGS and in_article:
        return kind
    names = []
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), next((v for v in values if v), "")
        if tag != "article" and (name == "hidden" or name == "aria-hidden" and value.lower() == "true"):
            return NEVER
        if name == "role" and value.lower() in ROLES and tag != "article":
            kind = max(kind, SIDE)
        elif name == "class" or name == "id" and tag not in HEADINGS:  # a heading's id repeats its words
            names.append(STATES.sub("", value))
    if any(map(FOREIGN.search, names)) and not any(map(CONTENT.search, names)):
        return OTHER if tag != "article" or in_article else kind
    return max(kind, SIDE) if tag != "article" and any(map(UNLIKELY.search, names)) else kind


def _leave_out(order: list[Element]) -> None:
    """Set ``out`` for what isn't the article. A side block stays if it holds the page's article or
    main element or, on a page without one, most of the prose; its own side blocks still go. Inside an article
    element a name isn't enough: a section with prose of its own stays."""
    prose, depth, text, inside = {}, {}, {}, set()
    for node in order:  # parents first
        up = node.parent
        if up is not None and (up.tag == "article" or up in inside):
            inside.add(node)
        node.out = node.kind == NEVER or up is not None and up.out
        depth[node] = (node.kind != PLAIN) + (depth[up] if up is not None else 0)
    if not any(depth.values()):
        return
    unmarked = 0
    for node in reversed(order):
        held = 0 if node.out else sum(len(c.strip()) for c in node.children if isinstance(c, str))
        text[node] = held + sum(text[c] for c in node.children if isinstance(c, Element))
        own = 0 if node.tag == "a" else held
        unmarked += 0 if depth[node] else own
        prose[node] = 0 if node.tag == "a" else own + sum(
            prose[c] for c in node.children if isinstance(c, Element) and not (c.kind == OTHER and c.tag not in ASIDES))
    total = prose[order[0]]
    # The page's article lies in the fewest side blocks; a teaser among longer text isn't it.
    articles = [n for n in order if n.tag in ("article", "main") and n.kind == PLAIN and not n.out and prose[n]]
    article = min(articles, key=lambda n: (depth[n], -prose[n]), default=None)
    if article is not None and (prose[article] <= unmarked if depth[article] else 10 * prose[article] < total):
        article = None
    around, up = set(), article
    while up is not None:
        around.add(up)
        up = up.parent
    for node in order:
        if node.parent is not None and node.parent.out:
            node.out = True
        elif node.kind in (SIDE, OTHER):
            most = 2 * prose[node] > total
            if node in around:
                node.out = node.tag in ASIDES and not most
            elif node.kind == SIDE and node in inside:
                node.out = prose[node] < OWN_PROSE or 2 * prose[node] < text[node]
            else:
                node.out = node.kind == OTHER or article is not None or not most


def _score(order: list[Element]) -> None:
    for node in reversed(order):  # children before parents
        if node.out:
            continue
        own = "".join(c for c in node.children if isinstance(c, str))
        node.chars += len(own.strip())
        if node.tag == "a":
            node.linked = node.chars
        if node.tag in PARAGRAPHS or own.strip():
            length = node.chars if node.tag in PARAGRAPHS else len(own.strip())
            earned = (length > 0) + length / 100 + own.count(",")
            up, share = node.parent if node.tag in PARAGRAPHS else node, 1.0
            while up is not None:
                up.points += earned * share
                up, share = up.parent, share / 2
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked


def _value(node: Element) -> float:
    bonus = 1.25 if node.tag in ("article", "main") else 1.0
    return bonus * node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _prose(nodes: list[Element | str], most_linked: float) -> bool:
    """Whether the nodes have text, and less than the share ``most_linked`` of it in links."""
    inner = [n for n in nodes if isinstance(n, Element) and not n.out]
    chars = sum(len(n.strip()) for n in nodes if isinstance(n, str)) + sum(n.chars for n in inner)
    return chars > 0 and sum(n.linked for n in inner) < most_linked * chars


def extract_main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by a line feed.

    White space inside a block becomes one space and character references are decoded. A page
    without prose, an empty page and null give the empty text. Broken markup is read as far as it
    makes sense; every character of the article is kept.
    """
    if not html:
        return ""
    top, order = _tree(html)
    _leave_out(order)
    _score(order)
    best = max((n for n in order if not n.out and n.tag not in INLINE), key=_value)
    kept = [best]
    while best.parent is not None and best.tag in PARAGRAPHS:  # a lone paragraph isn't a container
        best = best.parent
        kept = [best]
    around, up = {}, best
    while up is not None:
        around[up.tag] = up  # the outermost of each tag
        up = up.parent
    whole = around.get("article") or around.get("main")
    if whole is not None:
        best, kept = whole, [whole]
    if best.parent is not None:
        least = 0.2 * _value(best)
        # Bare text and the inline elements in it are judged together, so that prose keeps its links.
        runs = groupby(best.parent.children, lambda c: None if isinstance(c, str) or c.tag in INLINE or c.tag == "br" else id(c))
        kept = []
        for block, run in ((key, list(nodes)) for key, nodes in runs):
            if best in run or _prose(run, 0.5 if whole is None else 0.25) and (whole is None or block is not None and (_value(run[0]) >= least or run[0].tag in PARAGRAPHS)):
                kept += run
    blocks: list[list[str]] = [[]]
    stack: list = kept[::-1]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        elif node.tag == "br":
            blocks[-1].append(" ")
        elif not node.out:
            if node.tag not in INLINE:
                blocks.append([])
                stack.append(None)
            stack.extend(reversed(node.children))
    lines = (" ".join(entities.unescape("".join(parts)).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (empty if a page has none) and ``n_chars`` (its code points) instead
    of the HTML column; other columns stay. Each page is parsed alone, whatever its size."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(extract_main_text)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*kept, extract(F.col(html_col)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))

"""Blocks of an HTML page as a tree, with the features that tell its main text apart."""

from __future__ import annotations

import re
from html import unescape

INSIDE_TAG = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*"
#: An svg ends with itself, at its end tag or, without one, at the first element that only a page can hold.
DRAWING = (rf"<svg(?=[\s/>]){INSIDE_TAG}(?:(?<=/)>|>(?:[^<]+|<foreignobject(?=[\s/>]).*?(?:</foreignobject\s*>|\Z)"
           r"|<(?!/svg\s*>|/?(?:body|div|p|h[1-6]|ul|ol|dl|li|dt|dd|table|pre|blockquote|center|img|span|br|hr|article|section|main|nav|header|footer|aside)[\s/>]))*"
           r"(?:</svg\s*>)?)")
#: Comments, elements without page text, and tags. A head has no text but its title, and may lack its end tag.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|{DRAWING}|<(script|style|noscript|noframes|template|textarea|select|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({INSIDE_TAG})>?", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that start a block of their own, by the group the model sees.
BLOCKS = {
    "html": 1, "body": 1, "div": 2, "section": 2, "center": 2, "article": 3, "main": 3,
    "p": 4, "blockquote": 4, "pre": 4, "h1": 5, "h2": 5, "h3": 5, "h4": 5, "h5": 5, "h6": 5,
    "ul": 6, "ol": 6, "dl": 6, "li": 7, "dt": 7, "dd": 7, "table": 8, "tbody": 8, "thead": 8, "tfoot": 8, "tr": 8,
    "td": 9, "th": 9, "caption": 9, "figure": 10, "figcaption": 10, "details": 2, "summary": 4, "address": 11, "hr": 2,
    "nav": 12, "header": 13, "footer": 14, "aside": 15, "form": 16, "fieldset": 16, "button": 17, "dialog": 18, "menu": 12,
}
VOID = {"hr"}
#: Open elements that a new one of the same set ends.
SELF_ENDING = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}]
ENDED_BY = {tag: group for group in SELF_ENDING for tag in group}
#: Blocks inside which an unclosed paragraph cannot go on when they start.
ENDS_PARAGRAPH = set(BLOCKS) - {"button"}

#: Words in class, id and role that speak for each kind of part; the first kind is main text.
NAME_GROUPS = [
    {"article", "content", "post", "entry", "story", "main", "body", "text", "prose"},
    {"nav", "navigation", "menu", "menubar", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "tabs", "toolbar"},
    {"header", "masthead", "banner", "topbar", "branding", "logo", "hero"},
    {"footer", "foot", "bottom", "copyright", "colophon", "contentinfo", "legal", "imprint"},
    {"sidebar", "side", "aside", "widget", "related", "recommended", "recommendations", "more", "trending", "popular", "complementary", "tags", "share",
     "sharing", "social", "follow"},
    {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "promoted", "outbrain", "taboola"},
    {"comment", "comments", "commentlist", "reply", "replies", "respond", "discussion", "disqus", "reader", "feedback", "reviews"},
    {"notice", "cookie", "cookies", "consent", "gdpr", "alert", "popup", "modal", "overlay", "warning", "privacy", "paywall", "message"},
    {"form", "search", "newsletter", "subscribe", "subscription", "signup", "login", "register", "contact"},
]
GROUP_OF = {word: i for i, words in enumerate(NAME_GROUPS) for word in words}
FEATURES = ["tag", "depth", "children", "place", "places_left", "same_before", "text_size", "text_share", "link_share", "density", "runs",
            "is_text", "own_good", "own_bad", "above_good", "above_bad", "above_kind", "named_share", "named_links"]


def parse(html: str) -> tuple[list[list], list[str]]:
    """Nodes ``[parent, tag, attributes, text, characters in links]`` in page order.

    A node is a block element or, with tag "", an unbroken run of text in one. Elements
    that end by rule (paragraphs, list items, cells) are closed; stray end tags are ignored.
    """
    nodes: list[list] = [[-1, "html", "", "", 0]]
    open_at, held, linked, link, at = [0], [], 0, False, 0

    def flush() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(held)).split()):
            nodes.append([open_at[-1], "", "", text, min(linked, len(text))])
        held.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            held.append(html[at:token.start()])
            linked += link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            flush()
            if token[2]:
                for i in range(len(open_at) - 1, 0, -1):
                    if nodes[open_at[i]][1] == tag:
                        del open_at[i:]
                        break
            elif tag not in ("html", "body") or len(nodes) == 1:
                top = nodes[open_at[-1]][1]
                if top == "p" and tag in ENDS_PARAGRAPH:
                    open_at.pop()
                if tag in ENDED_BY:
                    for i in range(len(open_at) - 1, 0, -1):
                        above = nodes[open_at[i]][1]
                        if above in ENDED_BY[tag]:
                            del open_at[i:]
                            break
                        if above in ("ul", "ol", "dl", "table", "div", "article", "section"):
                            break
                nodes.append([open_at[-1], tag, token[4], "", 0])
                if tag not in VOID:
                    open_at.append(len(nodes) - 1)
    held.append(html[at:])
    flush()
    return nodes, [node[3] for node in nodes]


def name_groups(attributes: str, known: dict[str, tuple[bool, int]]) -> tuple[bool, int]:
    """Whether the names in a start tag speak for main text, and the other kind they speak for (0: none)."""
    if not attributes or attributes.isspace():
        return False, 0
    if attributes not in known:
        words = {w.lower() for value in ATTRIBUTE.findall(attributes) for w in NAME_PART.findall(value)}
        groups = {GROUP_OF[w] for w in words if w in GROUP_OF}
        if len(known) > 10_000:
            known.clear()
        known[attributes] = 0 in groups, max(groups, default=0)
    return known[attributes]


def features(nodes: list[list], known: dict[str, tuple[bool, int]]) -> list[tuple]:
    """One row of :data:`FEATURES` per node.

    ``named_share`` and ``named_links`` describe the innermost block, the node itself included, that
    is named or tagged like a side part: its share of the page's text, and of links in its
    text. They tell a side column from the layout that is named after having one.
    """
    n = len(nodes)
    size, linked, runs, below, children = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    for i in range(n - 1, -1, -1):
        parent, tag, _, text, in_links = nodes[i]
        if not tag:
            size[i], linked[i], runs[i] = len(text), in_links, 1
        if parent >= 0:
            size[parent] += size[i]
            linked[parent] += linked[i]
            runs[parent] += runs[i]
            below[parent] += below[i]
            children[parent] += 1
    rows, depth, met, above, total = [], [0] * n, [0] * n, [(0, 0, 0)] * n, max(1, size[0])
    named: list[tuple[float, float]] = [(-1.0, -1.0)] * n
    alike: dict[tuple[int, str], int] = {}
    for i, (parent, tag, attributes, _, _) in enumerate(nodes):
        good, bad = name_groups(attributes, known)
        kind, place, up = BLOCKS.get(tag, 0), 0, (0, 0, 0)
        if parent >= 0:
            place, up = met[parent], above[parent]
            met[parent] += 1
            depth[i] = depth[parent] + 1
            named[i] = named[parent]
        if bad or kind >= 12:
            named[i] = size[i] / total, linked[i] / max(1, size[i])
        before = alike.get((parent, tag), 0)
        alike[parent, tag] = before + 1
        above[i] = (max(up[0], good or kind == 3), up[1] or bad, max(up[2], kind if kind >= 12 else 0))
        rows.append((kind, depth[i], children[i], place, children[parent] - place - 1 if parent >= 0 else 0, before,
                     size[i], size[i] / total, linked[i] / max(1, size[i]), size[i] / below[i], runs[i],
                     not tag, good, bad, *above[i], *named[i]))
    return rows

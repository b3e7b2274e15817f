"""Main text of web pages by the distribution of text over lines.

Markup and page furniture (menus, adverts, forms and the like) are stripped and
each block element becomes a line, which weighs its length without links. The
weight summed over a sliding window of lines surges where the article begins
and dives where it ends; the lines in between are kept, light ones too. Where a
page marks its article itself, only lines inside it weigh.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3

# Text beside the article is left out if it weighs less than this share of the article.
LEAST_SHARE = 0.1
# Text outside paragraphs, headings, lists and tables weighs nothing if shorter.
LEAST_LOOSE = 80

# A tag that lacks its > ends at the next <.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.I)

# Elements whose content is kept as it stands until their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
# Elements that never hold article text.
FURNITURE = RAW | {
    "nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "svg", "canvas", "object",
    "audio", "video", "datalist"}
# Classes, ids and roles that mark such content in other elements, alone or after other words ("cookie-notice").
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "notification", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that may follow a mark ("sidebar-left").
PLACES = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "item",
    "items", "left", "link", "links", "list", "posts", "right", "section", "slot", "stories", "top", "unit", "wrapper", ""}
# Words that turn the meaning of a mark or show that an id repeats a heading.
OTHERWISE = {"and", "has", "no", "of", "the", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold running text.
TEXTUAL = HEADINGS | {"p", "li", "dt", "dd", "blockquote", "pre", "td", "th", "figcaption", "summary"}
# Elements that do not interrupt a line.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
# Elements that wrap a whole page or article, whatever their class says.
WRAPPERS = ARTICLE | {"html", "body"}

# Elements that end an open paragraph where they begin.
BLOCKS = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
    "li", "listing", "main", "menu", "nav", "ol", "p", "plaintext", "pre", "search", "section", "summary", "table", "ul",
    "xmp"}
CELLS = {"td", "th", "caption", "colgroup"}
GROUPS = {"tbody", "thead", "tfoot"}
# What each start tag ends if its end tag is missing.
ENDS = dict.fromkeys(BLOCKS, {"p"}) | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "optgroup": {"option", "optgroup"}, "td": CELLS, "th": CELLS, "tr": CELLS | {"tr"}
} | dict.fromkeys(GROUPS, CELLS | GROUPS | {"tr"})
# Elements whose end tag may be missing.
OPTIONAL = set().union(*ENDS.values())
# Elements out of which a tag ends nothing: for parts of tables, for items of lists and for others.
TABLES = {"table", "template"}
SCOPES = TABLES | {"td", "th", "caption", "object", "marquee", "applet"}
ITEM_SCOPES = SCOPES | {"button"} | BLOCKS - {"address", "div", "p"}


def _is_mark(token: str) -> bool:
    parts = re.split(r"[^a-z]+", token)
    if not OTHERWISE.isdisjoint(parts):
        return False
    while len(parts) > 1 and parts[-1] in PLACES:
        parts.pop()
    return parts[-1] in MARKS


def _is_furniture(name: str, attributes: str) -> bool:
    if name in FURNITURE:
        return True
    if name in WRAPPERS and name != "article" or not attributes:
        return False
    return any(_is_mark(token) for kind, value in ATTRIBUTE.findall(attributes)
               if name not in HEADINGS or kind.lower() != "id" for token in value.strip("\"'").lower().split())


class _Opened:
    """The open elements around a place, outermost first."""

    def __init__(self, names: list[str]):
        self.names = names
        self.counts = Counter(names)
        self.textual = sum(name in TEXTUAL for name in names)

    def push(self, name: str) -> None:
        self.names.append(name)
        self.counts[name] += 1
        self.textual += name in TEXTUAL

    def close(self, left: int) -> None:
        while len(self.names) > left:
            name = self.names.pop()
            self.counts[name] -= 1
            self.textual -= name in TEXTUAL

    def left_by(self, closing: str, name: str) -> int:
        """How many elements a tag leaves open."""
        names = self.names
        ends = {name} if closing else ENDS.get(name, ())
        if not any(self.counts[end] for end in ends):
            return len(names)
        if closing:
            scopes = TABLES if name in CELLS | GROUPS | {"tr", "table"} else SCOPES | {"ul", "ol"} if name == "li" else SCOPES
        else:
            scopes = TABLES if ends >= CELLS else ITEM_SCOPES if name in ("li", "dt", "dd") else SCOPES | {"button"}
        left = len(names)
        for k in range(len(names) - 1, -1, -1):
            if names[k] in ends:
                left = k
                if closing:
                    break
            elif names[k] in scopes:
                break
        return left


class _Tags:
    """The tags of a page, with the place where each element ends."""

    def __init__(self, html: str):
        self.all = [(m.start(), m.end(), m[1], (m[2] or "").lower(), m[3] or "") for m in TAG.finditer(html)]
        self.ends: dict[int, int] = {}
        waiting: dict[str, list[int]] = {}
        for i, (_, _, closing, name, _) in enumerate(self.all):
            if not closing:
                waiting.setdefault(name, []).append(i)
            elif waiting.get(name):
                # The first end tag ends a raw element, whatever looks like tags inside it.
                for k in waiting.pop(name) if name in RAW else [waiting[name].pop()]:
                    self.ends[k] = i
        self.articles = [i for i, tag in enumerate(self.all) if tag[3] in ARTICLE and not tag[2]]

    def after(self, i: int) -> tuple[int, int | None]:
        """Index of the tag behind the element that tag ``i`` opens, and where the text goes on.

        An element that is never closed ends where the next article begins, or
        with the page (no place).
        """
        end = self.ends.get(i)
        return self.next_article(i + 1) if end is None else (end + 1, self.all[end][1])

    def next_article(self, i: int) -> tuple[int, int | None]:
        k = bisect_left(self.articles, i)
        return (self.articles[k], self.all[self.articles[k]][0]) if k < len(self.articles) else (len(self.all), None)

    def after_optional(self, i: int, opened: _Opened) -> tuple[int, int | None]:
        """Like :meth:`after` for an element inside ``opened`` that may lack its end tag.

        It then ends before the tag that implies its end: the next of its kind,
        a block after a paragraph, or the end of an element around it.
        """
        outer = len(opened.names)
        inner, j = _Opened([*opened.names, self.all[i][3]]), i + 1
        while j < len(self.all):
            start, end, closing, tag, _ = self.all[j]
            j += 1
            if not tag or tag in INLINE:
                continue
            left = inner.left_by(closing, tag)
            if left <= outer:
                return (j, end) if closing and left == outer else (j - 1, start)
            inner.close(left)
            if tag in RAW and not closing:
                j, _ = self.after(j - 1)
            elif not closing and tag not in VOID:
                inner.push(tag)
        return self.next_article(i + 1)


def lines_of(html: str) -> tuple[list[str], np.ndarray]:
    """Lines of text without page furniture, and their weights.

    Inside an article or main element all text weighs, and text outside it is
    left out. In pages without one, links and short loose text weigh nothing.
    """
    tags = _Tags(html)
    lines, linked, inside, loose = [[]], [0], [False], [True]
    opened = _Opened([])
    at = links = articles = 0

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            lines[-1].append(text)
            if text.strip():
                linked[-1] += len(text.strip()) if links else 0
                inside[-1] |= articles > 0
                loose[-1] &= not opened.textual

    i = 0
    while i < len(tags.all):
        start, end, closing, name, attributes = tags.all[i]
        add(html[at:start])
        at, i = end, i + 1
        if not name:
            continue
        if name not in INLINE:
            lines.append([]), linked.append(0), inside.append(False), loose.append(True)
            opened.close(opened.left_by(closing, name))
        if closing:
            links -= name == "a" and links > 0
            articles -= name in ARTICLE and articles > 0
        elif name not in VOID and not attributes.endswith("/") and _is_furniture(name, attributes):
            i, at = tags.after_optional(i - 1, opened) if name in OPTIONAL else tags.after(i - 1)
            if at is None:
                at = len(html)
        else:
            if name not in INLINE and name not in VOID:
                opened.push(name)
            links += name == "a"
            articles += name in ARTICLE
    add(html[at:])
    texts = [" ".join("".join(line).split()) for line in lines]
    lengths = np.array([len(t) for t in texts])
    if any(inside):
        used = np.array(inside) & (lengths > 0)
        weights = lengths
    else:
        used = lengths > 0
        weights = np.maximum(0, lengths - np.array(linked))
        running = np.where(np.array(loose) & (weights < LEAST_LOOSE), 0, weights)
        weights = running if running.any() else weights
    return [t for t, ok in zip(texts, used) if ok], weights[used]


def main_text(html: str | None, window: int = WINDOW) -> str:
    """The article of one page: its lines joined by a space, empty if none."""
    lines, weights = lines_of(html or "")
    if not lines:
        return ""
    total = np.convolve(weights, np.ones(window, int))
    # Window k covers lines k - window + 1 to k. It surges at the first line
    # that weighs and dives to nothing once it has left the last one.
    above = np.r_[False, total > 0, False]
    surges, dives = np.flatnonzero(above[1:] & ~above[:-1]), np.flatnonzero(~above[1:] & above[:-1])
    parts = [(a, b - window + 1) for a, b in zip(surges, dives)]
    sizes = [weights[a:b].sum() for a, b in parts]
    return " ".join(t for (a, b), size in zip(parts, sizes) if size >= LEAST_SHARE * max(sizes) for t in lines[a:b])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page (``page_id``, ``url``, ``html``).

    Null pages give an empty text. White space, whatever its kind, becomes one
    space, and character references are decoded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h).encode("utf-8", "replace").decode() for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")

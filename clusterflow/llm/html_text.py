"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder turns markup into nested elements, closing those whose end tag HTML lets
authors leave out. A renderer walks the elements, skips what a browser does not show, and
keeps blocks apart, list items marked and indented, and the cells of tables aligned.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from clusterflow.llm.words import map_rows

_MARKUP = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>{attributes})>|(?P<text>[^<]+|<)"
MARKUP = re.compile(_MARKUP.format(attributes=r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"), re.DOTALL)
# For the rest of a page after a tag whose quotation marks or end are missing: a tag ends at the next ">".
BROKEN_MARKUP = re.compile(_MARKUP.format(attributes="[^<>]*+"), re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s/=\"'>][^\s/=>]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object svg datalist audio video canvas".split())
RAW = frozenset("script style textarea title iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table ul caption".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu blockquote pre table figure hr".split())
LISTS = frozenset(("ul", "ol", "menu"))
# All that a head may hold; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
MAX_INDENT = 40
MAX_COLSPAN = 1000
# A start tag closes open elements of these names, up to the nearest container named after them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
}
IMPLIED_END |= {"thead": IMPLIED_END["tbody"], "tfoot": IMPLIED_END["tbody"]}
CLOSES_P = (BLOCKS - {"html", "body", "caption", "legend", "summary"}) | {"hr"}


class OpenElements:
    """The open elements from the root inwards, with the places of each tag among them."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def push(self, tag: str) -> None:
        self.places[tag].append(len(self.tags))
        self.tags.append(tag)

    def pop(self) -> str:
        tag = self.tags.pop()
        self.places[tag].pop()
        return tag

    def last(self, tag: str) -> int:
        """Place of the innermost element of a tag, or -1."""
        return self.places[tag][-1] if self.places[tag] else -1

    def close_to(self, place: int) -> Iterator[tuple[str, str, str]]:
        while len(self.tags) > place:
            yield "close", self.pop(), ""

    def implied(self, tag: str) -> int:
        """Place of the outermost element that a start tag closes without an end tag of its own."""
        cut = len(self.tags)
        if cut and self.tags[-1] == "head" and tag not in IN_HEAD:
            cut -= 1
        for names, stops in (IMPLIED_END.get(tag, ((), ())), (("p",) if tag in CLOSES_P else (), ("table", "td", "th", "button"))):
            floor = max(map(self.last, stops), default=-1)
            for name in names:
                if self.last(name) > floor:
                    cut = min(cut, self.places[name][bisect_right(self.places[name], floor)])
        return cut


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """Balanced ``("open" | "close", tag, attributes)`` and ``("text", "", text)`` of a page."""
    opened = OpenElements()
    markup = MARKUP
    at = 0
    while found := markup.match(page, at):
        if found["text"] == "<" and markup is MARKUP and page[at + 1 : at + 2].isalpha():
            markup = BROKEN_MARKUP
            continue
        at = found.end()
        tag = (found["tag"] or "").lower()
        if found["text"] is not None:
            if opened.tags and opened.tags[-1] == "head" and not found["text"].isspace():
                yield "close", opened.pop(), ""
            yield "text", "", html.unescape(found["text"])
        elif found["end"]:
            place = opened.last(tag)
            if place >= 0 and (tag == "table" or opened.last("table") < place):
                yield from opened.close_to(place)
        elif tag:
            yield from opened.close_to(opened.implied(tag))
            yield "open", tag, found["attrs"]
            if tag in VOID:
                yield "close", tag, ""
                continue
            opened.push(tag)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>|\Z", re.I).search(page, at)
                yield "text", "", html.unescape(page[at : end.start()]) if tag == "textarea" else page[at : end.start()]
                yield "close", opened.pop(), ""
                at = end.end()
    yield from opened.close_to(0)


def attributes_of(attributes: str) -> dict[str, str]:
    """Names and values of a start tag's attributes; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def own_display(attributes: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether an element takes part in the layout, and whether its own style shows or hides its text."""
    # The last declaration of a property counts, or the last important one.
    style: dict[str, tuple[bool, str]] = {}
    for declaration in STYLE_COMMENT.sub("", attributes.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.partition("!")
        if bool(mark) >= style.get(name.strip(), (False, ""))[0]:
            style[name.strip()] = bool(mark), value.strip()
    visibility = style.get("visibility", (False, ""))[1]
    shown = {"visible": True, "hidden": False, "collapse": False}.get(visibility)
    return "hidden" not in attributes and style.get("display", (False, ""))[1] != "none", shown


@dataclass
class Flow:
    """Text under construction: finished lines and the line being filled."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    space: bool = False
    gap: bool = False
    prefix: str = ""

    def add(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *more = text.split("\n")
            self._put(first)
            for part in more:
                self.end_line(always=True)
                self._put(part)
            return
        found = text.split()
        if not found:
            self.space = self.space or bool(text)
            return
        if self.line and (self.space or text[0].isspace()):
            self._put(" ")
        self._put(" ".join(found))
        self.space = text[-1].isspace()

    def _put(self, text: str) -> None:
        if text:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            if not self.line and self.prefix:
                self.line.append(self.prefix)
                self.prefix = ""
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip())
        self.line, self.space = [], False

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines whose columns begin at the same place."""
    cells = [[" ".join(c.split()) for c in row] for row in rows]
    widths = [max((len(row[i]) for row in cells if i < len(row)), default=0) for i in range(max(map(len, cells), default=0))]
    lines = ("  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip() for row in cells)
    return [x for x in lines if x]


def visible_text(page: str | None) -> str | None:
    """All text that a browser would show, block by block; null for a null page."""
    if page is None:
        return None
    flow = Flow()
    outer: list[Flow] = []  # flows around open cells
    tables: list[list[list[str]]] = []
    lists: list[int | None] = []  # the next number of each open list, null for bullets
    hidden = pre = 0
    # For each open element: left out of the layout, text visible, showing no more than its summary, columns.
    opened: list[tuple[bool, bool, bool, int]] = [(False, True, False, 1)]
    for kind, tag, content in elements(page):
        _, visible, folded, columns = opened[-1]
        if kind == "text":
            if visible and not hidden and not folded:
                flow.add(content, pre > 0)
            continue
        if kind == "open":
            attributes = attributes_of(content) if content else {}
            displayed, shown = own_display(attributes) if content else (True, None)
            unseen = tag in UNSEEN or not displayed or folded and tag != "summary" or tag == "dialog" and "open" not in attributes
            span = attributes.get("colspan", "").strip()
            opened.append(
                (
                    unseen,
                    visible if shown is None else shown,
                    tag == "details" and "open" not in attributes,
                    min(int(span), MAX_COLSPAN) if span.isdecimal() else 1,
                )
            )
            hidden += unseen
            if hidden:
                continue
            if tag in BLOCKS:
                flow.end_line()
                flow.gap = flow.gap or tag in SPACED and not (tag in LISTS and lists)
            if tag == "br":
                flow.end_line(always=True)
            elif tag == "pre":
                pre += 1
            elif tag in LISTS:
                lists.append(1 if tag == "ol" else None)
            elif tag == "li":
                number = lists[-1] if lists else None
                flow.prefix = "  " * min(len(lists) - 1, MAX_INDENT) + ("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1] = number + 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                outer.append(flow)
                flow = Flow()
            elif tag == "img" and opened[-1][1]:
                flow.add(attributes.get("alt", ""), False)
            continue
        was_hidden = hidden > 0
        hidden -= opened.pop()[0]
        if was_hidden:
            continue
        if tag in ("td", "th") and tables:
            cell, flow = flow.text(), outer.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1] += [cell, *[""] * (columns - 1)]
        elif tag == "table":
            for line in aligned(tables.pop()):
                flow.add(line, True)
                flow.end_line()
        elif tag == "pre":
            pre -= 1
        elif tag in LISTS:
            lists.pop()
        if tag in BLOCKS:
            flow.end_line()
            flow.gap = flow.gap or tag in SPACED and not (tag in LISTS and lists)
            flow.prefix = "" if tag == "li" else flow.prefix
    return flow.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page of ``pages`` (``page_id, url, html``).

    A null page has a null text; an empty page, or one that shows nothing, has an empty one. Reading a page
    takes time in proportion to its length, also if its tags are never closed.
    """

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, page in source:
            yield page_id, url, visible_text(page)

    kind = dict(pages.dtypes)["page_id"]
    return map_rows(pages, ["page_id", "url", "html"], rows, f"page_id {kind}, url string, text string")

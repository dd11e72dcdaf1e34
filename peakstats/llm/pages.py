"""Visible text of web pages, laid out as a browser would lay it out.

Tags build the tree of open elements, with the end tags that HTML lets authors leave out implied.
Hidden elements give no text. Blocks stand on lines of their own, paragraphs and headings between
empty lines; list items get a bullet or number and an indent; the cells of a table are aligned in
columns. All visible text is kept, navigation and footers included.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_OPENING = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/<>]*+))")
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_TAG_ENDS = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"([^\s/=>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)  # spares most tags the parsing of their attributes
_HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, and those that browsers don't show.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist object audio video canvas svg select".split())
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())  # all else ends an open head
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = SPACED | frozenset("address article aside body center details dialog dd div dt fieldset figcaption footer form "
                           "header hgroup html legend li main menu nav section summary caption tr".split())
# An opening tag ends these open elements, up to the nearest element that holds them.
_CELLS, _PARTS = frozenset(("td", "th", "caption")), frozenset(("thead", "tbody", "tfoot", "colgroup"))
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "option": ({"option"}, {"select"}), "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"}),
          "tr": (_CELLS | {"tr"}, {"table"}), "body": ({"head"}, {"html"})} | {
          t: (_CELLS | _PARTS | {"tr"}, {"table"}) for t in _PARTS} | {
          t: ({"p"}, {"td", "th", "li", "button", "table"}) for t in BLOCK - {"li", "dt", "dd", "tr", "body", "html", "caption"}}

# Elements nested deeper than this stand beside each other instead, as in browsers.
DEEPEST = 512


@dataclass
class _Flow:
    """Lines of one container: the page, a list item or a table cell."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    gap: int = 0  # empty lines that are due before the next text

    def end_line(self, gap: int = 0) -> None:
        if self.line:
            text = "".join(self.line)
            self.line = []
            text = _SPACES.sub(" ", text).strip(" ")
            if text:
                self.put([text])
        self.gap = max(self.gap, gap)

    def put(self, lines: list[str]) -> None:
        if self.lines and self.gap:
            self.lines.append("")
        self.gap = 0
        self.lines += lines

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class _Element:
    tag: str
    unseen: bool
    flow: _Flow | None = None  # its own container, if it has one
    rows: list[list[list[str]]] | None = None  # of a table: the lines of each cell
    number: int = 0  # of an ordered list: the last item's


def _hidden(attributes: str) -> bool:
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # of repeated attributes the first counts
    return "hidden" in values or bool(_HIDING_STYLE.search(unescape(values.get("style", ""))))


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *map(len, cell), 0)
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip())
    return lines


class _Page:
    def __init__(self) -> None:
        self.page = _Flow()
        self.open = [_Element("", False, self.page)]
        self.flows = [self.page]
        self.held = Counter()  # open elements by tag
        self.preformatted = 0

    def leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self.close(len(self.open) - 1)

    def text(self, text: str) -> None:
        if text.strip(" \t\n\r\f"):
            self.leave_head()
        if self.open[-1].unseen or not text:
            return
        if "&" in text:
            text = "&".join(unescape(t) if "&" in t else t for t in text.split("&amp;"))
        if self.preformatted and "\n" in text:
            *whole, last = text.split("\n")
            for line in whole:
                self.flows[-1].put(["".join([*self.flows[-1].line, line]).rstrip()])
                self.flows[-1].line = []
            text = last
        self.flows[-1].line.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in CLOSES:
            closed, holders = CLOSES[tag]
            for i in range(len(self.open) - 1, 0, -1) if any(self.held[t] for t in closed) else ():
                if self.open[i].tag in holders:
                    break
                if self.open[i].tag in closed:
                    self.close(i)
        top = self.open[-1]
        if tag == "br" and not top.unseen:
            if not self.flows[-1].line:
                self.flows[-1].line.append("\x00")  # an empty line that counts
            self.flows[-1].end_line()
        if tag in VOID:
            if tag == "hr":
                self.flows[-1].end_line(1)
            return
        element = _Element(tag, top.unseen or tag in UNSEEN or _hidden(attributes))
        if len(self.open) > DEEPEST:
            self.close(DEEPEST)
        if not element.unseen:
            if tag in BLOCK:
                self.flows[-1].end_line(tag in SPACED and self.depth(tag) == 0)
            if tag == "table":
                element.rows = []
            elif tag == "tr" and (table := self.nearest("table")):
                table.rows.append([])
            if tag in ("li", "td", "th"):
                element.flow = _Flow()
                self.flows.append(element.flow)
            self.preformatted += tag == "pre"
        self.held[tag] += 1
        self.open.append(element)

    def depth(self, tag: str) -> int:
        """Lists inside lists have no empty lines around them."""
        return sum(e.tag in ("ul", "ol") for e in self.open[-4:]) if tag in ("ul", "ol") else 0

    def nearest(self, *tags: str) -> _Element | None:
        return next((e for e in reversed(self.open) if e.tag in tags and not e.unseen), None)

    def end(self, tag: str) -> None:
        if not self.held[tag] and tag != "p":
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                return self.close(i)
            if self.open[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "td", "th", "tbody", "thead", "tfoot", "body", "html"):
                return None  # an end tag doesn't reach out of a cell
        if tag == "p":  # an end tag alone makes an empty paragraph
            self.flows[-1].end_line(1)
        return None

    def close(self, at: int) -> None:
        """End the open elements from place ``at`` on."""
        while len(self.open) > at:
            element = self.open.pop()
            self.held[element.tag] -= 1
            if element.unseen:
                continue
            if element.tag == "pre" and self.flows[-1].line:
                self.flows[-1].put(["".join(self.flows[-1].line).rstrip()])
                self.flows[-1].line = []
            if element.flow:
                self.flows.pop()
                lines = element.flow.done()
                table = self.nearest("table") if element.tag != "li" else None
                if table:
                    if not table.rows:
                        table.rows.append([])
                    table.rows[-1].append(lines)
                elif lines:
                    mark = ""
                    if element.tag == "li":
                        parent = self.nearest("ol", "ul", "menu")
                        if parent and parent.tag == "ol":
                            parent.number += 1
                        mark = f"{parent.number}. " if parent and parent.tag == "ol" else "- "
                    self.flows[-1].put([(mark if i == 0 else " " * len(mark)) + t if t else t for i, t in enumerate(lines)])
            elif element.rows:
                self.flows[-1].put(_aligned(element.rows))
            if element.tag in BLOCK:
                self.flows[-1].end_line(element.tag in SPACED and self.depth(element.tag) == 0)
            self.preformatted -= element.tag == "pre"


class _Tags:
    """Where the tags of a page end: at the next ``>`` that isn't inside quotes. Pages with a tag that
    never ends are looked through once for all their tags."""

    def __init__(self, html: str):
        self.html, self.last = html, html.rfind(">")
        self.places: list[int] = []
        self.ends: list[int] = []

    def end(self, at: int) -> int:
        """The place of the ``>`` for attributes that begin at ``at``, or -1."""
        if at > self.last:
            return -1
        if not self.places:
            if match := _ATTRIBUTES.match(self.html, at):
                return match.end() - 1
            self._find_all()
        i = bisect_left(self.places, at)
        return self.ends[i] if i < len(self.places) else -1

    def _find_all(self) -> None:
        self.places = [m.start() for m in _TAG_ENDS.finditer(self.html)]
        self.ends = [-1] * (len(self.places) + 1)
        closing: dict[str, int] = {}  # the next quote of each kind
        for i in range(len(self.places) - 1, -1, -1):
            mark = self.html[self.places[i]]
            if mark == ">":
                self.ends[i] = self.places[i]
            else:
                self.ends[i] = self.ends[closing[mark] + 1] if mark in closing else -1
                closing[mark] = i


def visible_text(html: str) -> str:
    """Lay out one page in a time that grows with its length. Broken markup never fails: what
    isn't a tag is text."""
    page, tags, done, at = _Page(), _Tags(html), 0, 0
    while match := _OPENING.search(html, at):
        start, at = match.start(), match.end()
        tag = match[2]
        if html.startswith("<!--", start):
            stop = html.find("-->", at)
            stop = len(html) if stop < 0 else stop + 3
        elif tag:
            stop = tags.end(at) + 1
        else:
            stop = html.find(">", at) + 1 if at <= tags.last else 0
        if not stop:
            at = start + 1
            continue
        page.text(html[done:start])
        attributes, done, at = html[at:stop - 1], stop, stop
        if tag:
            tag = tag.lower()
            if match[1]:
                page.end(tag)
                continue
            page.start(tag, attributes)
            if tag in RAW:
                end = re.compile(f"</{tag}\\b", re.I).search(html, at)
                stop = html.find(">", end.end()) + 1 if end else 0
                page.text(html[at:end.start() if stop else len(html)])
                page.end(tag)
                done = at = stop or len(html)
    page.text(html[done:])
    page.close(1)
    return "\n".join(page.page.done()).replace("\x00", "").strip("\n")


def extract(html: Column) -> Column:
    """Visible text of a column of pages; null pages and those without visible text: empty."""

    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([visible_text(page) if page else "" for page in column.to_pylist()], pa.string())

    return of(html)

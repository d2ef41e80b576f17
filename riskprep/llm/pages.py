"""Visible text of HTML pages, laid out as a browser would stack it.

The parser's events drive a stack of open elements with HTML's implied end
tags. Text in hidden elements is skipped, the rest keeps its block spacing;
list items get their marker. Tables whose cells are single lines are aligned in
columns; in others, which lay out a page, each cell keeps its own lines."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskprep.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD = frozenset("base head html link meta noscript script style template title".split())
HIDDEN = frozenset("audio canvas datalist head iframe noscript object script style template title video".split())
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("clippath defs desc marker mask metadata pattern symbol".split())
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer form header hr html legend li main menu nav "
    "option section summary tr".split())
#: Elements that a start tag closes if they are open, and the elements that the search for them stops at.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
}
#: Longer cells do not widen their column, which would pad every row.
WIDEST_COLUMN = 60
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\f\r]+")


class _Flow:
    """Lines of text, with pending spaces and line ends collapsed."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False

    def write(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if words.strip(" "):
            if self.line and (self.space or words[0] == " "):
                self.line.append(" ")
            self.start()
            self.line.append(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def start(self) -> None:
        if self.blank and not self.line and self.lines:
            self.lines.append("")
        self.blank = False

    def end_line(self) -> None:
        if self.line:
            self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def put(self, lines: list[str]) -> None:
        self.end_line()
        self.start()
        self.lines += lines

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def _span(value: str | None) -> int:
    """Columns that a cell covers, at most 1,000 as in HTML."""
    return min(int(value), 1000) or 1 if value and re.fullmatch("[0-9]{1,9}", value) else 1


class _Table:
    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, list[str]]]] = []  # column, columns covered, lines
        self.spans: list[int] = []  # of the open cells

    def add(self, lines: list[str]) -> None:
        if not self.rows:
            self.rows.append([])
        row = self.rows[-1]
        row.append((row[-1][0] + row[-1][1] if row else 0, self.spans.pop(), lines))

    def write(self, flow: _Flow) -> None:
        cells = [cell for row in self.rows for cell in row]
        single = all(len(lines) < 2 for _, _, lines in cells)
        widths: dict[int, int] = {column: 0 for column, _, _ in cells}
        for column, span, lines in cells:
            if single and span == 1 and lines and len(lines[0]) <= WIDEST_COLUMN:
                widths[column] = max(widths[column], len(lines[0]))
        starts, start = {}, 0
        for column in sorted(widths):
            starts[column] = start
            start += widths[column] + 2 if widths[column] else 0
        for row in self.rows:
            if any(len(lines) > 1 for _, _, lines in row):
                for _, _, lines in row:
                    if lines:
                        flow.blank = True
                        flow.put(lines)
                flow.blank = True
                continue
            line: list[str] = []
            length = 0
            for column, _, lines in row:
                if lines:
                    gap = max(starts[column] - length, 2 if line else 0)
                    line += [" " * gap, lines[0]]
                    length += gap + len(lines[0])
            if line:
                flow.put(["".join(line)])


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where each element is open
        self.unseen: list[int] = []  # depths of the open hidden elements
        self.flows = [_Flow()]
        self.tables: list[_Table] = []
        self.counters: list[int | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and self.depths["head"]:
            self.end("head", set())
        if tag in CLOSES:
            ends, stops = CLOSES[tag]
            self.close_any(ends, stops)
        if tag in BLOCKS and tag != "html":
            self.close_any({"p"}, {"td", "th", "table", "button", "caption"})
        given = dict(attrs)
        hidden = tag in HIDDEN or (tag in UNDRAWN and bool(self.depths["svg"])) or "hidden" in given or bool(_UNSEEN.search(given.get("style") or ""))
        if tag in VOID:
            if not self.unseen and tag in ("br", "hr"):
                self.flows[-1].end_line()
            return
        self.depths[tag].append(len(self.open))
        self.open.append(tag)
        if hidden:
            self.unseen.append(len(self.open))
        if self.unseen:
            return
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.end_line()
            flow.blank |= tag in SPACED and not (tag in ("ul", "ol") and len(self.counters) > 0)
        if tag in ("ul", "ol", "menu"):
            self.counters.append(0 if tag == "ol" else None)
        elif tag == "li":
            depth, marker = max(len(self.counters) - 1, 0), "-"
            if self.counters and self.counters[-1] is not None:
                self.counters[-1] += 1
                marker = f"{self.counters[-1]}."
            flow.start()
            flow.line = ["  " * depth + marker]
            flow.space = True
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag in ("td", "th") and self.tables:
            self.tables[-1].spans.append(_span(given.get("colspan")))
            self.flows.append(_Flow())
        elif tag == "text" and self.depths["svg"]:  # labels stand apart
            flow.space = True

    def close_any(self, ends: set[str], stops: set[str]) -> None:
        """Close the outermost open element of ``ends`` inside the nearest of ``stops``."""
        stop = self.innermost(stops)
        inside = [depths[i] for depths in map(self.depths.__getitem__, ends) if (i := bisect_right(depths, stop)) < len(depths)]
        if inside:
            self.close_from(min(inside))

    def end(self, tag: str, stops: set[str]) -> None:
        """Close the innermost ``tag`` unless one of ``stops`` is open inside it."""
        if self.depths[tag] and self.depths[tag][-1] > self.innermost(stops):
            self.close_from(self.depths[tag][-1])

    def innermost(self, tags: set[str]) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=-1)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.pop()

    def handle_endtag(self, tag: str) -> None:
        self.end(tag, set() if tag in ("table", "body", "html") else {"table"})

    def pop(self) -> None:
        tag = self.open.pop()
        self.depths[tag].pop()
        if self.unseen:
            if self.unseen[-1] > len(self.open):
                self.unseen.pop()
            return
        if tag in ("td", "th") and self.tables:
            self.tables[-1].add(self.flows.pop().finished())
        elif tag == "table":
            self.tables.pop().write(self.flows[-1])
        elif tag in ("ul", "ol", "menu"):
            self.counters.pop()
        elif tag == "text" and self.depths["svg"]:
            self.flows[-1].space = True
        if tag in BLOCKS:
            self.flows[-1].end_line()
            self.flows[-1].blank |= tag in SPACED and not (tag in ("ul", "ol") and self.counters)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and data.strip(" \t\n\f\r"):
            self.end("head", set())
        if self.unseen or (self.depths["svg"] and not self.depths["text"] and not self.depths["foreignobject"]):
            return
        if self.depths["pre"]:
            first, *rest = data.split("\n")
            flow = self.flows[-1]
            for number, line in enumerate([first, *rest]):
                if number:
                    flow.lines.append("".join(flow.line))
                    flow.line = []
                if line:
                    flow.start()
                    flow.line.append(line)
        else:
            self.flows[-1].write(data)


def visible_text(html: str) -> str:
    """The text that a reader of the page sees, line by line."""
    page = _Page()
    page.feed(html)
    page.close()
    while page.open:
        page.pop()
    return "\n".join(page.flows[0].finished())


@F.arrow_udf(StringType())
def _texts(pages: pa.Array) -> pa.Array:
    return pa.array([None if p is None else visible_text(p) for p in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages``: its visible text. An
    empty page has an empty text, a null page a null text. Repeated rows each
    give their own; other columns are ignored."""
    return pages.select("page_id", "url", _texts("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))

"""Readable text from web pages, laid out as a browser would.

Pages become element trees with the tags that HTML lets authors leave out;
the trees are rendered without what the page hides. Blocks stand on lines of
their own, lists keep their marks and nesting, and table cells line up in
columns, with lines of their own and across as many columns and rows as they span.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:-->|--!>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|</[^>]*>?", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_REMOVED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup. Only that of textarea shows.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set(
    "head script style title template noscript iframe noembed noframes datalist audio video canvas "
    # of drawings and formulas: what is defined but not drawn, and notes
    "defs desc metadata symbol annotation annotation-xml".split()
)
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = SPACED | set(
    "html body address article aside center details dialog dd div dt fieldset figcaption footer form header hgroup legend li main menu nav "
    "optgroup option section search summary caption tr thead tbody tfoot".split()
)
#: A start tag ends these open elements, looked for up to the nearest of the given containers.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
_ENDS_PARAGRAPH = BLOCK - set("html body dd dt li option optgroup legend summary caption tr thead tbody tfoot".split())
_PARAGRAPH_SCOPE = set("td th caption button html body table li".split())


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        if self.tag in HIDDEN:
            return True
        if not self.attributes:
            return False
        low = self.attributes.lower()
        if "hidden" not in low and "none" not in low and "collapse" not in low:
            return False
        found = self.named()
        return "hidden" in found or bool(_REMOVED.search(found.get("style", ""))) or self.tag == "input"

    def visibility(self) -> bool | None:
        """Whether the element says that it, and what it holds, can be seen or not; None leaves it as it is."""
        if "visibility" not in self.attributes.lower():
            return None
        said = _VISIBILITY.findall(self.named().get("style", ""))
        return said[-1].lower() == "visible" if said else None

    def span(self, name: str, most: int) -> int:
        found = re.match(r"\s*\d{1,9}", self.named().get(name, "")) if name in self.attributes.lower() else None
        return min(int(found[0]), most) if found else 1

    def named(self) -> dict[str, str]:
        found: dict[str, str] = {}
        for name, *values in _ATTRIBUTE.findall(self.attributes):
            found.setdefault(name.lower(), unescape("".join(values)))
        return found


def build_tree(html: str) -> Element:
    """The page's elements. Missing end tags are implied, stray ones are ignored; rows and cells get the parents they lack."""
    root = Element("html")
    path = [root]
    opened: Counter[str] = Counter()

    def close(tags: set[str], until: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag in tags:
                opened.subtract(element.tag for element in path[depth:])
                del path[depth:]
                return
            if path[depth].tag in until:
                return

    def enter(tag: str, attributes: str = "") -> None:
        element = Element(tag, attributes)
        path[-1].children.append(element)
        path.append(element)
        opened[tag] += 1

    def leave() -> Element:
        opened[path[-1].tag] -= 1
        return path.pop()

    at = 0
    while match := _TOKEN.search(html, at):
        if match.start() > at:
            path[-1].children.append(unescape(html[at : match.start()]))
        at = match.end()
        slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            if tag == "p" or tag not in VOID:
                close({tag}, {"table"} if tag not in ("table", "html", "body") else set())
            continue
        if tag in ("html", "body"):
            path[0].attributes += attributes
            close({"head"}, set())
            continue
        if tag in _ENDS_PARAGRAPH:
            close({"p"}, _PARAGRAPH_SCOPE)
            if path[-1].tag == "head":
                leave()
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        if tag == "tr" or tag in ("td", "th"):
            if tag != "tr" and path[-1].tag in ("table", "thead", "tbody", "tfoot"):
                enter("tr")
        enter(tag, attributes)
        if tag in VOID:
            leave()
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            content = html[at : end.start() if end else len(html)]
            leave().children.append(unescape(content) if tag in ("textarea", "title") else content)
            at = end.end() if end else len(html)
    if at < len(html):
        path[-1].children.append(unescape(html[at:]))
    return root


class Page:
    """Lines of text under way. ``gap`` is how many line ends the next text needs before it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.indent, self.mark = 0, False, 0, ""

    def text(self, value: str, keep: bool) -> None:
        if keep:
            pieces = value.replace("\r\n", "\n").split("\n")
        else:
            pieces = [_BLANKS.sub(" ", value)]
        for i, piece in enumerate(pieces):
            if i:
                self.line()
            if not keep:
                self.space |= piece.startswith(" ")
                ends = piece.endswith(" ")
                piece = piece.strip(" ")
            if not piece:
                continue
            self.begin()
            self.parts.append(piece)
            if not keep:
                self.space = ends

    def begin(self) -> None:
        if self.gap or not self.parts:
            self.parts.append("\n" * (self.gap if self.parts else 0) + "  " * (self.indent - bool(self.mark)) + self.mark)
            self.mark = ""
        elif self.space:
            self.parts.append(" ")
        self.gap, self.space = 0, False

    def line(self) -> None:
        self.gap, self.space = self.gap + 1, False

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False


def render(root: Element) -> str:
    """The visible text of a tree. Elements are visited with a stack of their own, however deeply they nest."""
    pages, tables, lists, seen = [Page()], [], [], [True]
    keep = 0
    todo: list[tuple[Element | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            if seen[-1]:
                page.text(node, keep > 0)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden():
                continue
            if (visible := node.visibility()) is not None:
                seen.append(visible)
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            if tag == "br":
                page.line()
            elif tag == "text":  # a label in a drawing
                page.block(1)
            elif tag in ("td", "th") and tables:
                pages.append(Page())
                keep, node.children = 0, [keep]
            elif tag in BLOCK:
                page.block(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("pre", "textarea"):
                keep += 1
            elif tag in ("ul", "ol", "menu"):
                start = node.named().get("start", "") if node.attributes else ""
                lists.append(int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None)
                page.indent += 1
            elif tag == "li":
                number = lists[-1] if lists else None
                page.mark = "- " if number is None else f"{number}. "
                page.indent += not lists
                if number is not None:
                    lists[-1] += 1
            elif tag == "dd":
                page.indent += 1
            continue
        if node.visibility() is not None:
            seen.pop()
        if tag in ("td", "th") and tables:
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(Cell("".join(pages.pop().parts), node.span("colspan", 1000), node.span("rowspan", 65534)))
            keep = node.children[0]
            continue
        if tag == "table":
            for line in lay_out(tables.pop()):
                page.line()
                if line:
                    page.begin()
                    page.parts.append(line)
        elif tag in ("pre", "textarea"):
            keep -= 1
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
            page.indent -= 1
        elif tag == "li":
            page.mark = ""
            page.indent -= not lists
        elif tag == "dd":
            page.indent -= 1
        if tag in BLOCK or tag == "text":
            page.block(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
    return "".join(pages[0].parts)


class Cell:
    """Text of a table cell and how many columns and rows it spans; 0 rows are all that follow."""

    __slots__ = ("lines", "columns", "rows", "start")

    def __init__(self, text: str, columns: int, rows: int):
        self.lines = [line.rstrip() for line in text.split("\n")] if text.strip() else []
        self.columns, self.rows, self.start = max(columns, 1), rows or 65534, 0


def _place(rows: list[list[Cell]]) -> None:
    """Set the column in which each cell starts, past the cells that reach down from rows above."""
    reaching: list[tuple[int, int, int]] = []  # first column, column after the last, first row without it
    for number, row in enumerate(rows):
        reaching = sorted(r for r in reaching if r[2] > number)
        column, passed, new = 0, 0, []
        for cell in row:
            while passed < len(reaching) and reaching[passed][0] <= column:
                column = max(column, reaching[passed][1])
                passed += 1
            cell.start, column = column, column + cell.columns
            if cell.rows > 1:
                new.append((cell.start, column, number + cell.rows))
        reaching += new


def lay_out(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table with its cells in columns. Only in a row with one filled cell do lines stay blank."""
    _place(rows)
    starts = sorted({cell.start for row in rows for cell in row if cell.lines})
    width = dict.fromkeys(starts, 0)
    place = {start: i for i, start in enumerate(starts)}
    follows = lambda cell: bisect_left(starts, cell.start + cell.columns)
    filled = [[cell for cell in row if cell.lines] for row in rows]
    spanning = []
    for cell in (cell for row in filled for cell in row):
        if follows(cell) == place[cell.start] + 1:
            width[cell.start] = max(width[cell.start], *map(len, cell.lines))
        elif follows(cell) < len(starts):
            spanning.append(cell)
    for cell in spanning:  # what does not fit widens the last column it spans
        covered = starts[place[cell.start] : follows(cell)]
        width[covered[-1]] += max(0, max(map(len, cell.lines)) - sum(width[c] + 2 for c in covered) + 2)
    left = dict(zip(starts, accumulate((width[c] + 2 for c in starts), initial=0)))
    lines = []
    for row in filled:
        if len(row) > 1:
            for cell in row:
                cell.lines = [line for line in cell.lines if line]
        for i in range(max((len(cell.lines) for cell in row), default=0)):
            line = ""
            for cell in row:
                if i < len(cell.lines) and cell.lines[i]:
                    line = line.ljust(left[cell.start]) + cell.lines[i]
            lines.append(line)
    return lines


def html_to_text(html: str | None) -> str:
    """Visible text of one page; a null page is empty."""
    return render(build_tree(html)) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the whole visible ``text`` of each row of ``pages``.

    A null page has an empty text, repeated rows are rendered each time, other
    columns are ignored, and an empty table gives an empty result.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": frame["html"].map(html_to_text)})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of all ``pages``."""
    return extract_text(spark.read.parquet(os.path.join(root, "pages.parquet")))

"""Visible text of HTML pages, laid out roughly as a browser shows it.

A tree builder closes elements that HTML lets authors leave open.  The text of
every visible element is written: blocks on lines of their own with blank
lines where margins would be, list items with markers, preformatted text as it
is, and table cells in aligned columns, also where cells span several columns
or rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.support import text_of

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = set("head title script style template noscript iframe object canvas audio video datalist".split())
# What drawings and formulas hold besides what they show.
UNSEEN_WITHIN = dict.fromkeys("defs desc metadata symbol clippath mask marker pattern".split(), "svg") | dict.fromkeys(("annotation", "annotation-xml"), "math")
# Formula parts whose children stand apart, and would otherwise read as one number.
APART = {"mfrac", "mroot", "mtable", "mtr"}
# Blocks, with the blank lines around them.
BLOCKS = dict.fromkeys("html body div section article header footer nav main aside address form fieldset legend figcaption li dt dd tr summary details option center".split(), 0)
BLOCKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl menu pre table blockquote figure hr caption".split(), 1)
# What a start tag closes if it is open, and within which elements to look for it.
CLOSES_P = set(BLOCKS) - {"li", "dt", "dd", "tr", "option", "legend", "caption", "html", "body", "summary"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    **dict.fromkeys(CLOSES_P, ({"p"}, {"td", "th", "li", "button", "table", "object"})),
}
CELLS = {"td", "th"}
# Bounds on padding, so that deeply nested lists or tables, one long cell or made-up spans do not fill the text with spaces.
DEEPEST_INDENT, WIDEST_COLUMN, DEEPEST_GRID, PLACES_PER_CELL = 64, 100, 16, 16
WIDEST_SPAN, TALLEST_SPAN = 1000, 65534  # the limits that HTML sets
NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})(?![0-9])")
UNENDED = re.compile("<[A-Za-z/!?]")
Cell = tuple[str, int, int]  # text, columns and rows


class Element:
    """A node of the tree; its children are elements and strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def style(self) -> str:
        return "".join((self.attributes.get("style") or "").split()).lower()

    def displayed(self) -> bool:
        """Whether the element takes part in the layout; nothing inside it does otherwise."""
        return self.tag not in INVISIBLE and "hidden" not in self.attributes and "display:none" not in self.style()

    def visible(self, inherited: bool) -> bool:
        """Whether the element's own text is seen; elements inside it may say otherwise."""
        said = re.findall("visibility:([a-z]+)", self.style())
        return said[-1] == "visible" if said and said[-1] in ("visible", "hidden", "collapse") else inherited

    def number(self, attribute: str, default: int) -> int:
        said = NUMBER.match(self.attributes.get(attribute) or "")
        return int(said[1]) if said else default

    def spans(self) -> tuple[int, int]:
        """The columns and rows that a cell takes; 0 rows are all that follow."""
        wide, tall = self.number("colspan", 1), self.number("rowspan", 1)
        return min(max(wide, 1), WIDEST_SPAN), TALLEST_SPAN if tall == 0 else min(max(tall, 1), TALLEST_SPAN)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, with the end tags that HTML implies."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.open_tags = Counter(["html"])

    def close_from(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        self.open_tags.subtract(element.tag for element in self.open[place:])
        del self.open[place:]

    def close_to(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest of ``within``."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        found = None
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in within:
                break
            if self.open[place].tag in tags:
                found = place
        if found:
            self.close_from(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_ENDS:
            self.close_to(*IMPLIED_ENDS[tag])
        if tag == "body":
            self.close_to({"head"}, set())
        element = Element(tag, dict(attrs))
        if tag in UNSEEN_WITHIN and self.open_tags[UNSEEN_WITHIN[tag]]:
            element.attributes["hidden"] = None
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only drawings and formulas have elements that end where they start."""
        self.handle_starttag(tag, attrs)
        if tag not in VOID and (self.open_tags["svg"] or self.open_tags["math"]):
            self.close_from(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self.close_from(place)
                return
            if self.open[place].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![`` up to the next ``>``, whatever it says, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Page:
    """Lines of text; white space collapses and blank lines do not add up."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.spaced, self.blank, self.indent, self.marker = False, 0, 0, ""

    def write(self, text: str) -> None:
        if not text:
            return
        words = text.split()
        if self.words and words and not self.spaced and not text[0].isspace():
            self.words[-1] += words.pop(0)
        self.words += words
        self.spaced = text[-1].isspace()

    def line(self, text: str) -> None:
        """Write one finished line, after the blank lines that are due."""
        if self.lines:
            self.lines += [""] * self.blank
        self.blank = 0
        lead = " " * (min(self.indent, DEEPEST_INDENT) - len(self.marker)) + self.marker
        self.marker = ""
        self.lines.append((lead + text).rstrip())

    def end_line(self, blank: int = 0) -> None:
        if self.words:
            self.line(" ".join(self.words))
            self.words = []
        self.spaced = False
        self.blank = max(self.blank, blank)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def side_by_side(table: Element) -> bool:
    """Whether any row of a table has several cells."""
    rows = [table]
    while rows:
        cells, parts = 0, [rows.pop()]
        while parts:
            for child in parts.pop().children:
                if isinstance(child, str) or child.tag == "table":
                    continue
                if child.tag in CELLS:
                    cells += 1
                elif child.tag == "tr":
                    rows.append(child)
                else:
                    parts.append(child)
        if cells > 1:
            return True
    return False


def first_columns(rows: list[list[Cell]]) -> list[list[int]] | None:
    """The column in which each cell starts, past those that taller cells of earlier rows fill.

    None if the spans of a large table claim more than :data:`PLACES_PER_CELL` places for each cell.
    """
    left = 10 * WIDEST_SPAN + PLACES_PER_CELL * sum(map(len, rows))
    found: list[list[int]] = []
    filled: dict[int, int] = {}  # rows that a cell from above still fills, by column
    for row in rows:
        starts, column, below = [], 0, {}
        left -= len(filled)
        for _, wide, tall in row:
            while column in filled:
                column += 1
            left -= wide
            if left < 0:
                return None
            starts.append(column)
            if tall > 1:
                below |= dict.fromkeys(range(column, column + wide), tall)
            column += wide
        found.append(starts)
        filled = {column: tall - 1 for column, tall in (filled | below).items() if tall > 1}
    return found


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table whose cells start at the same place in every row.

    A cell wider than :data:`WIDEST_COLUMN` moves the rest of its own line only.
    Spans that claim far more room than the table has cells are ignored.
    """
    firsts = first_columns(rows)
    if firsts is None:
        rows = [[(text, 1, 1) for text, _, _ in row] for row in rows]
        firsts = [list(range(len(row))) for row in rows]
    # Columns in which no text starts take no room.
    used = sorted({first for row, starts in zip(rows, firsts) for (text, _, _), first in zip(row, starts) if text})
    grid = [
        [(text.split("\n"), bisect_left(used, first), bisect_left(used, first + wide)) for (text, wide, _), first in zip(row, starts) if text]
        for row, starts in zip(rows, firsts)
    ]
    widths = [0] * len(used)
    for several in (False, True):
        for lines, first, end in (cell for row in grid for cell in row):
            if (end - first > 1) == several:
                width = max((len(line) for line in lines if len(line) <= WIDEST_COLUMN), default=0)
                widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    places = [0, *accumulate(width + 2 for width in widths)]
    written = []
    for row in grid:
        for number in range(max((len(lines) for lines, _, _ in row), default=0)):
            line, moved = "", 0
            for lines, first, _ in row:
                if number < len(lines) and lines[number]:
                    if line:
                        moved = max(moved, len(line) + 2 - places[first])
                    line = line.ljust(places[first] + moved) + lines[number]
            written.append(line)
    return written


def render(root: Element) -> str:
    """Write the visible text of a tree, without recursion, so that nesting may be deep.

    A table with one column is written as plain blocks, and so is one inside
    :data:`DEEPEST_GRID` others with several columns.
    """
    page, pages = Page(), []
    tables: list[list[list[Cell]] | None] = []  # None for those written as blocks
    grids = 0
    lists: list[list[int] | None] = []  # next number and step
    preformatted = 0
    todo: list[tuple[Element | str, bool, bool]] = [(root, True, False)]
    while todo:
        node, seen, leaving = todo.pop()
        if isinstance(node, str):
            if not seen:
                continue
            if preformatted:
                *ended, last = node.split("\n")
                for text in ended:
                    page.line("".join(page.words) + text)
                    page.words = []
                page.words += [last] if last else []
            else:
                page.write(node)
            continue
        tag = node.tag
        if not leaving:
            if not node.displayed():
                continue
            seen = node.visible(seen)
            if tag == "br":
                if page.words:
                    page.end_line()
                elif seen:
                    page.line("")
                continue
            if tag in BLOCKS:
                page.end_line(BLOCKS[tag] if not (lists and tag in ("ul", "ol")) else 0)
            if tag == "ol":
                step = -1 if "reversed" in node.attributes else 1
                items = sum(not isinstance(child, str) and child.tag == "li" for child in node.children)
                lists.append([node.number("start", 1 if step > 0 else items), step])
            elif tag in ("ul", "menu"):
                lists.append(None)
            elif tag == "li":
                numbered = lists[-1] if lists else None
                if numbered:
                    number = node.number("value", numbered[0])
                    numbered[0] = number + numbered[1]
                page.marker = f"{number}. " if numbered else "- "
                page.indent += 4 if numbered else 2
            elif tag in ("blockquote", "dd"):
                page.indent += 2
            elif tag == "pre":
                preformatted += 1
            elif tag == "table":
                tables.append([] if grids < DEEPEST_GRID and side_by_side(node) else None)
                grids += tables[-1] is not None
            elif tag == "tr" and tables and tables[-1] is not None:
                tables[-1].append([])
            elif tag in CELLS and tables:
                pages.append((page, preformatted))
                preformatted = 0
                if tables[-1] is None:
                    page.end_line()
                else:
                    page = Page()
            elif tag == "text":  # a label in a drawing
                page.write(" ")
            todo.append((node, seen, True))
            children = [part for child in node.children for part in (child, " ")] if tag in APART else node.children
            todo += [(child, seen, False) for child in reversed(children)]
            continue
        if tag in CELLS and tables:
            cell = page
            page, preformatted = pages.pop()
            if tables[-1] is None:
                page.end_line()
            else:
                tables[-1] = tables[-1] or [[]]
                tables[-1][-1].append((cell.text(), *node.spans()))
            continue
        if tag in BLOCKS:
            page.end_line(BLOCKS[tag] if not (len(lists) > 1 and tag in ("ul", "ol")) else 0)
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            page.indent -= 4 if lists and lists[-1] else 2
            page.marker = ""
        elif tag in ("blockquote", "dd"):
            page.indent -= 2
        elif tag == "pre":
            preformatted -= 1
        elif tag == "table":
            rows = tables.pop()
            if rows is not None:
                grids -= 1
                for line in aligned(rows):
                    page.line(line)
                page.blank = 1
    return page.text()


def visible_text(html: str) -> str:
    """The visible text of one page; plain text comes back with its white space collapsed.

    A tag or comment that never ends is dropped with all that follows, as in browsers.
    """
    builder = TreeBuilder()
    builder.feed(html)
    if not UNENDED.match(builder.rawdata):
        builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replace the HTML of every row by its visible text; all other columns are kept.

    NULL and empty pages have the empty text.  A column that is already called
    ``text_column`` is replaced.
    """

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text)

    kept = [name for name in pages.columns if name not in (html_column, text_column)]
    return pages.select(*kept, rendered(text_of(html_column)).alias(text_column))

"""Renders web pages to the text that a reader sees.

A small tree builder supplies the tags that HTML lets authors leave out and
drops what a browser hides.  The tree is then laid out as plain text: blocks on
lines of their own, paragraphs apart, list items with their marks, and table
cells aligned in columns.
"""

from __future__ import annotations

import html
import re
import textwrap
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>|(?P<unended><[!?/a-zA-Z])", re.S)
#: For the rest of a page once a tag has no end, as quotes cannot be trusted then.
PLAIN_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>[^>]*+)>"
    r"|<[!?/][^>]*+>|(?P<unended><[!?/a-zA-Z])", re.S)
SPACE = re.compile(r"[ \t\n\f\r]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
SPANS = {name: re.compile(rf"{name}\s*=\s*[\"']?(\d{{1,5}})", re.I) for name in ("colspan", "rowspan")}

#: Elements that are read up to their own end tag, without tags inside.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
IN_HEAD = {"base", "link", "meta", "script", "style", "template", "title", "noscript"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
BLOCK = APART | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                 "figcaption", "footer", "form", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav",
                 "option", "section", "summary", "tr"}
CELLS = {"td", "th"}
PARTS = {"thead", "tbody", "tfoot"}
#: What a start tag ends if it is open, and where the search for it stops.
ENDS = ({"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "option": ({"option"}, {"select"}), "tr": (CELLS | {"tr", "caption"}, {"table"}),
         "td": (CELLS, {"table", "tr"}), "th": (CELLS, {"table", "tr"})}
        | {part: (PARTS | CELLS | {"tr", "caption"}, {"table"}) for part in PARTS})
P_BOUNDS = CELLS | {"table", "caption", "button"}
MAX_DEPTH = 200
MAX_COLUMN = 40
#: Columns in which cells over several rows keep their place in the rows below.
SPANNED_COLUMNS = 200


class Element:
    __slots__ = ("tag", "children", "span", "rows")

    def __init__(self, tag: str, span: int = 1, rows: int = 1):
        self.tag, self.children, self.span, self.rows = tag, [], span, rows


def cell_spans(attributes: str) -> tuple[int, int]:
    """Columns and rows that a cell takes.  No rows means all that follow."""
    columns, rows = (int(found[1]) if (found := SPANS[name].search(attributes)) else 1 for name in ("colspan", "rowspan"))
    return min(max(columns, 1), 1000), rows or 1 << 30


def parse(source: str) -> Element:
    """The tree of visible elements and texts."""
    root = Element("html")
    stack = [root]
    opened: defaultdict[str, int] = defaultdict(int)
    hidden = 0  # depth of the outermost hidden element, 0 if none is open
    at = 0

    def close(upto: int) -> None:
        nonlocal hidden
        for element in stack[upto:]:
            opened[element.tag] -= 1
        del stack[upto:]
        if hidden and hidden >= len(stack):
            hidden = 0

    def end_open(tags: set[str], bounds: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                close(depth)
                if tags is CELLS or "li" in tags:
                    return
            elif stack[depth].tag in bounds:
                return

    def text(upto: int) -> None:
        if upto > at and not hidden:
            stack[-1].children.append(html.unescape(source[at:upto]))

    token = TOKEN
    while match := token.search(source, at):
        if match["unended"]:
            if token is PLAIN_TOKEN:
                break
            token = PLAIN_TOKEN
            continue
        text(match.start())
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag == "table" and tag not in BLOCK:
                    break
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close(len(stack) - 1)
        if tag in BLOCK:
            end_open({"p"}, P_BOUNDS)
        if tag in ENDS:
            end_open(*ENDS[tag])
        if tag in CELLS and stack[-1].tag in PARTS | {"table"}:
            row = Element("tr")
            stack[-1].children.append(row)
            stack.append(row)
            opened["tr"] += 1
        attributes = match["attributes"]
        element = Element(tag, *cell_spans(attributes)) if tag in CELLS else Element(tag)
        unseen = tag in UNSEEN or "hid" in attributes.lower() and (
            HIDDEN_ATTRIBUTE.search(re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)) or HIDDEN_STYLE.search(attributes)
        ) or "none" in attributes.lower() and HIDDEN_STYLE.search(attributes)
        if tag in VOID:
            if not hidden and not unseen:
                stack[-1].children.append(element)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(source, at)
            stop, after = (end.start(), end.end()) if end else (len(source), len(source))
            if not hidden and not unseen:
                element.children.append(html.unescape(source[at:stop]))
                stack[-1].children.append(element)
            at = after
            continue
        if len(stack) >= MAX_DEPTH:  # deeper elements are followed, but laid out as one
            element.children = stack[-1].children
        elif not hidden and not unseen:
            stack[-1].children.append(element)
        stack.append(element)
        opened[tag] += 1
        if unseen and not hidden:
            hidden = len(stack) - 1
    text(len(source))
    return root


class Lines:
    """Text laid out so far: finished lines, the open one, and blank lines due."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.open: list[str] = []
        self.apart = False
        self.indent = ""
        self.mark = ""

    def write(self, text: str) -> None:
        if not self.open:
            text = text.lstrip(" ")
        elif self.open[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.open.append(text)

    def line(self, apart: bool = False, keep: bool = False) -> None:
        text = "".join(self.open).rstrip()
        self.open = []
        if text or keep:
            if self.apart and self.done:
                self.done.append("")
            self.apart = False
            lead = self.indent[:len(self.indent) - len(self.mark)] + self.mark if self.mark else self.indent
            self.done.append((lead + text).rstrip())
            self.mark = ""
        self.apart |= apart


def lay_out(element: Element, lines: Lines, pre: bool = False) -> None:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            if pre:
                first, *more = child.replace("\r\n", "\n").split("\n")
                lines.open.append(first)
                for part in more:
                    lines.line(keep=True)
                    lines.open.append(part)
            else:
                lines.write(SPACE.sub(" ", child.replace("\xa0", " ")))
            continue
        tag = child.tag
        if tag == "br":
            lines.line(keep=bool(lines.open))
        elif tag == "table":
            lines.line(apart=True)
            lay_out_table(child, lines)
            lines.line(apart=True)
        elif tag in BLOCK:
            apart = tag in APART and not (tag in ("ul", "ol") and lines.indent)
            lines.line(apart)
            before = lines.indent
            if tag == "li":
                number += 1
                lines.mark = f"{number}. " if element.tag == "ol" else "- "
                lines.indent += " " * len(lines.mark)
            elif tag in ("blockquote", "dd"):
                lines.indent += "  "
            lay_out(child, lines, pre or tag == "pre")
            lines.line(apart)
            lines.indent, lines.mark = before, ""
        else:
            if tag in CELLS:
                lines.write(" ")
            lay_out(child, lines, pre)


def wrapped(lines: list[str]) -> list[str]:
    """Lines that fit a column; only a longer word exceeds it."""
    return [part for line in lines for part in (
        [line] if len(line) <= MAX_COLUMN else
        textwrap.wrap(line, MAX_COLUMN, expand_tabs=False, replace_whitespace=False, break_long_words=False, break_on_hyphens=False))]


def lay_out_table(table: Element, lines: Lines) -> None:
    """Cells side by side.  Long texts are wrapped within their column, but for
    the last of a row, which has nothing beside it."""
    rows: list[list[tuple[int, list[str]]]] = []
    taken: dict[int, tuple[int, int]] = {}  # first column of a cell: its first free row and column
    parts = [table]
    while parts:
        part = parts.pop()
        if part.tag == "tr":
            row, column = [], 0
            for cell in part.children:
                own = Lines()
                box = Element("tr")
                is_cell = isinstance(cell, Element) and cell.tag in CELLS
                box.children = cell.children if is_cell else [cell]
                lay_out(box, own)
                own.line()
                if own.done or is_cell:
                    while column in taken and taken[column][0] > len(rows):
                        column = taken[column][1]
                    row.append((column, own.done))
                    span = cell.span if is_cell else 1
                    if is_cell and cell.rows > 1 and column < SPANNED_COLUMNS:
                        taken[column] = len(rows) + cell.rows, column + span
                    column += span
            last = max((nth for nth, (_, cell) in enumerate(row) if cell), default=0)
            rows.append([(column, wrapped(cell) if nth < last else cell) for nth, (column, cell) in enumerate(row)])
            continue
        taken.clear()  # no cell reaches into the next group of rows
        loose = [c for c in part.children if isinstance(c, str) or c.tag not in PARTS | {"tr"}]
        if loose:  # a caption, or text outside of cells, stands before the rows
            box = Element("div")
            box.children = loose
            lay_out(box, lines)
            lines.line()
        parts.extend(c for c in reversed(part.children) if isinstance(c, Element) and c.tag in PARTS | {"tr"})
    widths: dict[int, int] = {}
    for column, cell in (x for row in rows for x in row):
        widths[column] = max([widths.get(column, 0), *(len(x) for x in cell if len(x) <= MAX_COLUMN)])
    begins, total = {}, 0
    for column in sorted(widths):
        begins[column] = total
        total += widths[column] + 2 * (widths[column] > 0)
    for row in rows:
        for nth in range(max((len(cell) for _, cell in row), default=0)):
            text = ""
            for column, cell in row:
                if nth < len(cell) and cell[nth]:
                    text = text.ljust(min(begins[column], len(text) + 4 * MAX_COLUMN))
                    text += ("  " if text and not text.endswith("  ") else "") + cell[nth]
            lines.open.append(text)
            lines.line()


def visible_text(source: str | None) -> str | None:
    if source is None:
        return None
    lines = Lines()
    lay_out(parse(source), lines)
    lines.line()
    return "\n".join(lines.done).strip("\n")


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            texts = [visible_text(x.as_py()) for x in part.column("html")]
            yield pa.record_batch([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible text of every page.

    One row per input row: the id and text, null for null html and empty where
    nothing is visible.  Broken markup never fails; text is kept wherever it
    stands.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
    schema = rows.select("id", F.col("html").alias("text")).schema
    return rows.mapInArrow(_rendered, schema).withColumnRenamed("id", id_col)

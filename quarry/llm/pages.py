"""Render web pages as text the way a browser lays them out.

A tree builder supplies the end tags that authors may leave out, visibility
rules drop what a browser doesn't show, and a renderer writes the rest: blocks
on lines of their own, paragraphs and headings apart from their neighbours,
list items with their marks, table cells in aligned columns. A cell that spans
columns or rows keeps its place in all of them.

A null page gives null, an empty one an empty text. Broken markup never fails:
stray end tags are ignored and open elements end with the page. All visible
text is kept, menus and footers included. Other columns pass through, but a
column named ``text`` is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.llm.style_rules import on_screen, screen_rules
from quarry.session import prepare
from quarry.sources.tables import table_path

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object annotation annotation-xml datalist audio video canvas".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = SPACED | set("html body div article aside section nav main header footer address form fieldset li dt dd tr caption "
                     "figcaption details summary thead tbody tfoot td th option".split())
#: What a start tag ends if it is open, and the elements that this doesn't reach beyond.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
               **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tr", "td", "th", "tbody", "thead", "tfoot", "caption"}, {"table"}))}
#: Parts of a drawing that are only used by others; of the rest, text elements hold the text.
UNDRAWN = set("defs symbol clippath mask pattern marker metadata desc".split())
#: What may stand in a page's head; anything else ends it.
HEAD_CONTENT = set("title meta link base basefont bgsound style script noscript noframes template".split())
SHOWN = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)", re.I)


def declared(style: str) -> dict[str, str]:
    """``display`` and ``visibility`` as an element's own style gives them."""
    return {found[1].lower(): found[2].lower() for found in map(SHOWN.match, style.split(";")) if found}


def whole_number(text: str, otherwise: int = 1) -> int:
    return int(text) if re.fullmatch(r"[0-9]{1,9}", text.strip()) else otherwise


class Element:
    """A page's element. ``hidden`` takes all of it away; ``unseen`` only its own text, as parts of it may be visible again."""
    __slots__ = ("tag", "children", "hidden", "unseen", "start", "drawing", "closed", "span")

    def __init__(self, tag: str, hidden: bool = False, unseen: bool = False, start: int = 1, drawing: bool = False, closed: bool = False, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.unseen, self.start, self.drawing, self.closed, self.span = tag, hidden, unseen, start, drawing, closed, span
        self.children: list[Element | str] = []


#: Columns and rows that a cell spans at most in a browser; a span of 0 rows reaches the table's end.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


class TreeBuilder(HTMLParser):
    """Build a tree of visible elements; hidden ones stay in it, marked."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.style_counts = [Element("page")], True
        self.hidden_by_style: dict[str, set[str]] = {"display": set(), "visibility": set()}
        self.visible_by_style: set[str] = set()

    def end_through(self, tags: set[str], barrier: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in barrier:
                return
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return self.end_through(tags, barrier)

    def handle_starttag(self, tag, attrs):
        attrs = {k: v or "" for k, v in attrs}
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            if tag in ("html", "head"):
                return
            self.open.pop()
        if tag in IMPLIED_END:
            self.end_through(*IMPLIED_END[tag])
        elif tag in BLOCK:
            self.end_through({"p"}, {"table", "td", "th", "div", "li", "button"})
        parent, own = self.open[-1], declared(attrs.get("style", ""))
        single = ["#" + attrs.get("id", ""), *("." + c for c in attrs.get("class", "").split())]
        names = {tag, *single, *(tag + x for x in single)}
        # An element's own style counts before rules and the attribute.
        hidden = own["display"] == "none" if "display" in own else "hidden" in attrs or bool(names & self.hidden_by_style["display"])
        hidden |= tag in HIDDEN or parent.closed and tag != "summary"
        if "visibility" in own:
            unseen = own["visibility"] in ("hidden", "collapse") or own["visibility"] == "inherit" and parent.unseen
        else:
            unseen = bool(names & self.hidden_by_style["visibility"]) or parent.unseen and not names & self.visible_by_style
        # Text right inside a drawing isn't shown, only that of its text elements.
        drawing = tag == "svg" or self.open[-1].drawing and tag not in ("text", "foreignobject")
        hidden |= self.open[-1].drawing and tag in UNDRAWN
        if tag == "style":
            self.style_counts = on_screen(attrs.get("media", ""))
        span = min(max(whole_number(attrs.get("colspan", "")), 1), MOST_COLUMNS), whole_number(attrs.get("rowspan", "")) or MOST_ROWS
        element = Element(tag, hidden, unseen, whole_number(attrs.get("start", "")), drawing, tag == "details" and "open" not in attrs, span)
        self.open[-1].children.append(element)
        if tag == "img" and attrs.get("alt") and not unseen:
            element.children.append(attrs["alt"])
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip(" \t\n\f\r"):
            self.open.pop()
        if self.open[-1].tag == "style" and self.style_counts:
            for names, rule in screen_rules(data):
                if found := SHOWN.match(rule):
                    kind, value = found[1].lower(), found[2].lower()
                    # A later rule for the same elements can show them again.
                    change = self.hidden_by_style[kind].update if value in ("none", "hidden") else self.hidden_by_style[kind].difference_update
                    change(names)
                    if kind == "visibility":
                        (self.visible_by_style.update if value == "visible" else self.visible_by_style.difference_update)(names)
        if self.open[-1].drawing or self.open[-1].closed:
            return
        # Text that isn't seen still takes up room between words.
        self.open[-1].children.append(" " if self.open[-1].unseen else data)


def _table(element: Element) -> str:
    """Rows of cells, each column as wide as its widest cell; nested rows are found at any depth."""
    rows, above, waiting = [], [], list(reversed(element.children))
    taken: dict[int, int] = {}
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            above += [node.strip()] if node.strip() else []
        elif node.tag == "tr" and not node.hidden:
            column, cells = 0, []
            for cell in node.children:
                if cell.hidden if isinstance(cell, Element) else not cell.strip():
                    continue
                # Cells of rows above may reach down into this one.
                while taken.get(column, 0) > len(rows):
                    column += 1
                columns, down = cell.span if isinstance(cell, Element) else (1, 1)
                if down > 1:
                    taken.update(dict.fromkeys(range(column, column + columns), len(rows) + down))
                cells.append((column, column + columns, " ".join(render(cell).split()) if isinstance(cell, Element) else cell.strip()))
                column += columns
            if not node.unseen or any(text for _, _, text in cells):
                rows.append(cells)
        elif node.tag in ("tbody", "thead", "tfoot"):
            waiting += [] if node.hidden else reversed(node.children)
        elif not node.hidden:
            above.append(render(node))
    return "\n".join([x for x in above if x] + aligned(rows))


def aligned(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines of cells given by first column, the column after the last, and text. Columns where no cell begins take no room."""
    begins = sorted({first for cells in rows for first, _, _ in cells})
    placed = [[(bisect_left(begins, first), bisect_left(begins, end), text) for first, end, text in cells] for cells in rows]
    widths = [0] * len(begins)
    for first, end, text in sorted((c for cells in placed for c in cells), key=lambda c: c[1] - c[0]):
        widths[end - 1] += max(0, len(text) - sum(widths[first:end]) - 2 * (end - first - 1))
    starts = list(accumulate((w + 2 for w in widths), initial=0))
    lines = []
    for cells in placed:
        parts, length = [], 0
        for first, _, text in cells:
            parts.append(" " * (starts[first] - length) + text)
            length += len(parts[-1])
        lines.append("".join(parts).rstrip())
    return lines


def render(root: Element) -> str:
    """The visible text below an element whose tables are laid out."""
    out: list[str] = []
    # Work is kept on a list, as pages may nest deeper than Python's call stack.
    work: list = [(root, "", False)]
    while work:
        node, mark, kept = work.pop()
        if isinstance(node, str):
            out.append(node if kept else re.sub(r"\s+", " ", node))
            continue
        if node.hidden:
            continue
        if node.tag == "br":
            out.append("\n")
            continue
        edge = "\x02" if node.tag in SPACED else "\x01" if node.tag in BLOCK or node.tag == "text" else ""
        work.append((edge, "", True))
        if node.tag == "table":
            work.append((node.children[0], "", True))
        else:
            number, below = node.start, []
            for child in node.children:
                item = isinstance(child, Element) and child.tag == "li" and not child.hidden
                below.append((child, (f"{number}. " if node.tag == "ol" else "- ") if item and not child.unseen else "", kept or node.tag in ("pre", "textarea")))
                number += item
            work += reversed(below)
        work.append((edge + mark, "", True))
    return re.sub(r"(?<!\s)\s*(?:[\x01\x02]\s*)+", lambda m: "\n\n" if "\x02" in m[0] else "\n", "".join(out)).strip()


def lay_out_tables(root: Element) -> None:
    """Put each table's text in place of its rows, the innermost tables first."""
    tables, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, Element) and not node.hidden:
            tables += [node] if node.tag == "table" else []
            waiting += node.children
    for table in reversed(tables):
        table.children = [_table(table)]


def page_text(html: str | None) -> str | None:
    """A page's visible text."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html.replace("\x01", " ").replace("\x02", " "))
    builder.close()
    lay_out_tables(builder.open[0])
    return render(builder.open[0])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``, in its place."""
    kept = pages.drop("text")

    def render_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [page_text(h if isinstance(h, str) else None) for h in batch.pop("html")]
            yield batch

    fields = [f for f in kept.schema if f.name != "html"]
    return kept.mapInPandas(render_batches, T.StructType([*fields, T.StructField("text", T.StringType())]))


def corpus_pages(spark: SparkSession, data: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(prepare(spark).read.parquet(table_path(data, "pages")).select("page_id", "url", "html"))

"""Plain text of web pages as a reader would see it.

A page is read into a tree: void elements have no content, an opening tag ends
the elements that it implies are over (a paragraph before a block, a cell
before a cell), and a closing tag ends what is still open inside its element.
Rendering then leaves out what is not shown, collapses white space, puts blocks
on lines of their own with blank lines around paragraphs and headings, marks
and indents list items, and pads table cells so that columns align.

Null and empty pages have empty text. Broken markup is read as browsers do:
nothing visible is lost, and a stray ``<`` is text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, column_values

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their closing tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes object audio video canvas "
                   "datalist".split())
#: What is not shown inside a drawing or formula; elsewhere these names mean nothing.
HIDDEN_INSIDE = {
    "svg": frozenset("defs desc metadata symbol clippath mask pattern marker".split()),
    "math": frozenset("annotation annotation-xml mphantom".split()),
}
#: Elements of drawings and formulas with a line of their own, and those whose parts stand apart.
OWN_LINE = frozenset("text mtr mlabeledtr".split())
APART = frozenset("mfrac mtr mlabeledtr".split())
#: Blocks with a blank line around them, and those with a line break only.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption footer "
                            "form header hgroup html legend li main menu nav search section summary tbody td tfoot th "
                            "thead tr option optgroup".split())
LISTS = frozenset("ul ol menu".split())

#: For an opening tag: the elements it ends, and the elements beyond which it ends none.
_ROW_GROUPS = frozenset("tbody thead tfoot".split())
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), LISTS),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "td": (frozenset("td th".split()), frozenset("tr table".split())),
    "th": (frozenset("td th".split()), frozenset("tr table".split())),
    "tr": (frozenset(["tr", "caption", "colgroup"]), frozenset(["table"])),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS | {"caption", "colgroup"}, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset("select datalist".split())),
    "optgroup": (frozenset("option optgroup".split()), frozenset(["select"])),
    "body": (frozenset(["head"]), frozenset()),
}
#: Elements that keep a tag inside them from ending anything outside.
SCOPES = frozenset("table td th caption button object template html select foreignobject".split())
#: Elements nested deeper than this are read as siblings.
MAX_DEPTH = 200
#: Columns wider than this are not padded.
MAX_PADDING = 1000

#: Comments and tags; like a browser, one that is not closed takes all that follows.
_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z) | <[!?/][^a-zA-Z>][^>]*>? | <![^>]*>? |
    <(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)
    """, re.DOTALL | re.VERBOSE)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_UNQUOTED_END = re.compile(r"=\s*[^\s\"'>]+\Z")
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Node:
    """An element; its children are elements and strings."""

    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)
    #: The drawing (svg) or formula (math) that the element is a part of.
    inside: str = ""

    def attribute(self, name: str) -> str | None:
        """Value of an attribute, empty if it has none, or null if it is absent."""
        for found, *values in _ATTRIBUTE.findall(self.attributes):
            if found.lower() == name:
                return unescape("".join(values))
        return None

    @property
    def visible(self) -> bool:
        if self.tag in HIDDEN or self.inside and self.tag in HIDDEN_INSIDE[self.inside]:
            return False
        if not self.attributes:
            return True
        return self.attribute("hidden") is None and not _INVISIBLE.search(self.attribute("style") or "")


def parse(html: str) -> Node:
    """The tree of a page."""
    root = Node("html")
    path, at = [root], 0
    while found := _TOKEN.search(html, at):
        if found.start() > at:
            path[-1].children.append(unescape(html[at : found.start()]))
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        tag = name.lower()
        if closing:
            _close(path, tag)
            continue
        _end_implied(path, tag)
        above = path[-1]
        inside = "" if above.tag == "foreignobject" else above.tag if above.tag in HIDDEN_INSIDE else above.inside
        node = Node(tag, attributes, inside=inside)
        above.children.append(node)
        if (inside or tag in HIDDEN_INSIDE) and attributes.endswith("/") and not _UNQUOTED_END.search(attributes):
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?|\\Z", re.IGNORECASE).search(html, at)
            content = html[at : end.start()]
            node.children.append(unescape(content) if tag == "textarea" else content)
            at = end.end()
        elif tag not in VOID and len(path) < MAX_DEPTH:
            path.append(node)
    path[-1].children.append(unescape(html[at:]))
    return root


def _close(path: list[Node], tag: str) -> None:
    for depth in range(len(path) - 1, 0, -1):
        if path[depth].tag == tag:
            del path[depth:]
            return
        if path[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", *_ROW_GROUPS):
            return


def _end_implied(path: list[Node], tag: str) -> None:
    ends, limits = IMPLIED_ENDS.get(tag, (frozenset(), frozenset()))
    if tag in BLOCKS:
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag == "p":
                del path[depth:]
                break
            if path[depth].tag in SCOPES:
                break
    last = None
    for depth in range(len(path) - 1, 0, -1):
        if path[depth].tag in limits:
            break
        if path[depth].tag in ends:
            last = depth
    if last:
        del path[last:]


class Layout:
    """Lines of text, with pending white space and blank lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []  # pieces of the line that goes on
        self.space = False
        self.blank = False

    def text(self, value: str) -> None:
        collapsed = _SPACE.sub(" ", value)
        if collapsed.strip(" "):
            self.space |= collapsed[0] == " "
            self._write(collapsed.strip(" "))
            self.space = collapsed[-1] == " "
        elif collapsed:
            self.space = True

    def _write(self, value: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        if self.space and self.line:
            self.line.append(" ")
        if value:
            self.line.append(value)

    def _finish(self) -> None:
        self.lines.append("".join(self.line))
        self.line = []

    def verbatim(self, lines: list[str]) -> None:
        """Lines that keep their white space, after a line break."""
        self.end_line()
        if lines:
            self.space = False
            self._write(lines[0])
            self._finish()
            self.lines += lines[1:]

    def end_line(self, blank: bool = False) -> None:
        if self.line:
            self._finish()
        self.space = False
        self.blank |= blank

    def line_break(self) -> None:
        self._write("")
        self._finish()
        self.space = False

    def result(self) -> list[str]:
        """The lines from the first to the last that has text."""
        lines = [*self.lines, "".join(self.line)]
        filled = [i for i, line in enumerate(lines) if line]
        return lines[filled[0] : filled[-1] + 1] if filled else []


def render(node: Node) -> list[str]:
    """The lines that the content of ``node`` shows."""
    layout = Layout()
    _render_into(layout, node)
    return layout.result()


def _render_into(layout: Layout, node: Node) -> None:
    number = int(start) if node.tag == "ol" and re.fullmatch(r"-?\d{1,9}", start := node.attribute("start") or "") else 1
    for child in node.children:
        if isinstance(child, str):
            layout.text(child)
        elif not child.visible:
            continue
        elif child.tag == "br":
            layout.line_break()
        elif child.tag == "img":
            layout.text(child.attribute("alt") or "")
        elif child.tag == "textarea":
            layout.verbatim(_plain_text(child).removeprefix("\n").rstrip().split("\n"))
        elif child.tag == "select":
            for i, option in enumerate(_shown_options(child)):
                if i:
                    layout.end_line()
                layout.text(option)
        elif child.inside and child.tag in OWN_LINE:
            layout.end_line()
            _render_into(layout, child)
            layout.end_line()
        elif child.tag not in BLOCKS:
            _render_into(layout, child)
        else:
            layout.end_line(child.tag in SPACED and not (child.tag in LISTS and node.tag == "li"))
            if child.tag == "table":
                layout.verbatim(_table_lines(child))
            elif child.tag == "pre":
                layout.verbatim(_plain_text(child).removeprefix("\n").rstrip().split("\n"))
            elif child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                layout.verbatim(_indented(mark, render(child)))
            elif child.tag in ("dd", "blockquote"):
                layout.verbatim(_indented("    ", render(child)))
            else:
                _render_into(layout, child)
            layout.end_line(child.tag in SPACED and not (child.tag in LISTS and node.tag == "li"))
        if node.inside and node.tag in APART:
            layout.text(" ")


def _shown_options(select: Node) -> list[str]:
    """The chosen option of a closed menu, or the group names and options of an open list."""
    size = select.attribute("size") or ""
    is_open = select.attribute("multiple") is not None or size.isascii() and size.isdigit() and int(size[:9]) > 1
    options, chosen, enabled = [], [], []

    def collect(node: Node, disabled: bool) -> None:
        for child in node.children:
            if isinstance(child, str):
                continue
            off = disabled or child.attribute("disabled") is not None
            if child.tag == "option":
                text = child.attribute("label") or _SPACE.sub(" ", _plain_text(child)).strip(" ")
                if child.visible:
                    options.append(text)
                if child.attribute("selected") is not None:
                    chosen.append(text)
                if not off:
                    enabled.append(text)
            elif child.visible:
                if child.tag == "optgroup":
                    options.append(child.attribute("label") or "")
                collect(child, off)

    collect(select, False)
    return options if is_open else chosen[-1:] or enabled[:1]


def _indented(mark: str, lines: list[str]) -> list[str]:
    return [((mark if i == 0 else " " * len(mark)) + line).rstrip() for i, line in enumerate(lines)]


def _plain_text(node: Node) -> str:
    return "".join(child if isinstance(child, str) else "\n" if child.tag == "br"
                   else "\n".join(_shown_options(child)) if child.tag == "select" else _plain_text(child)
                   for child in node.children if isinstance(child, str) or child.visible)


def _table_lines(table: Node) -> list[str]:
    """Caption and loose content, then the rows with their columns aligned."""
    loose, rows = Node("div"), []
    below: dict[int, int] = {}  # rows that a cell still reaches down, by column
    for node in _rows_of(table, loose):
        cells: list[list[str]] = []
        reached = {column for column, more in below.items() if more}
        for column in reached:
            below[column] -= 1
        for cell in node.children:
            if isinstance(cell, Node) and cell.tag in ("td", "th"):
                if cell.visible:
                    while len(cells) in reached:
                        cells.append([])
                    columns = range(len(cells), len(cells) + _span(cell, "colspan"))
                    cells += [render(cell), *[[]] * (len(columns) - 1)]
                    if (down := _span(cell, "rowspan")) > 1:
                        below.update(dict.fromkeys(columns, down - 1))
            else:
                loose.children.append(cell)
        rows.append(cells)
    widths: dict[int, int] = {}
    for cells in rows:
        for column, lines in enumerate(cells):
            widths[column] = max(widths.get(column, 0), min(max(map(len, lines), default=0), MAX_PADDING))
    lines = render(loose)
    for cells in rows:
        for i in range(max(map(len, cells), default=0)):
            lines.append("  ".join((cell[i] if i < len(cell) else "").ljust(widths[column])
                                   for column, cell in enumerate(cells)).rstrip())
    return lines


def _span(cell: Node, name: str) -> int:
    """Columns or rows that a cell takes."""
    value = cell.attribute(name) or "1" if cell.attributes else "1"
    return max(1, min(int(value[:9]), 1000)) if value.isascii() and value.isdigit() else 1


def _rows_of(table: Node, loose: Node) -> Iterator[Node]:
    for child in table.children:
        if isinstance(child, str) or child.tag not in _ROW_GROUPS | {"tr", "td", "th"}:
            loose.children.append(child)
        elif not child.visible:
            continue
        elif child.tag in ("td", "th"):
            yield Node("tr", children=[child])
        elif child.tag == "tr":
            yield child
        else:
            yield from _rows_of(child, loose)


def html_to_text(html: str | None) -> str:
    """The visible text of a page."""
    return "\n".join(render(parse(html))) if html else ""


def _texts() -> Callable[[pa.Array], list[list]]:
    return lambda column: [[html_to_text(html) for html in column_values(column)]]


def with_page_text(df: DataFrame, name: str, html: str = "html") -> DataFrame:
    """``df`` with the visible text of every page in the column ``name``."""
    return add_columns(df, html, [T.StructField(name, T.StringType())], _texts)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return with_page_text(pages.select("page_id", "url", "html"), "text").drop("html")

"""All visible text of web pages, laid out as a reader would see it.

A tree builder closes tags that authors leave open and knows which elements are
never shown. The renderer keeps blocks apart by blank lines, marks list items,
and aligns the cells of a table in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S+))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPANS = [re.compile(rf"""{name}\s*=\s*["']?(\d+)""", re.I) for name in ("colspan", "rowspan")]
#: A cell covers at most this many columns and rows.
LONGEST_SPAN = 100
#: Columns are padded up to this width, and only in this part of a line; longer cells run over.
WIDEST_COLUMN, ALIGNED = 80, 400

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = {name: re.compile(rf"</{name}\b[^>]*>?", re.I) for name in ("script", "style", "textarea", "title", "noembed", "noframes", "xmp", "iframe")}
UNSEEN = frozenset("head script style template title noscript noembed noframes iframe object audio video canvas svg datalist dialog".split())
#: What can stand in a page's head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCKS = SPACED | frozenset("address article aside body dd details div dt fieldset figcaption footer form header html legend li main menu nav option search section summary tr caption".split())
#: Open elements that a start tag ends, and the elements beyond which it does not look.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set())}
ENDS |= {name: ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for name in ("thead", "tbody", "tfoot")}
ENDS |= {name: ({"p"}, {"table", "td", "th", "button", "caption"}) for name in BLOCKS - ENDS.keys() - {"caption", "option", "html"}}


def _hides(attributes: str) -> bool:
    """Whether an element is hidden by the attribute of that name or by its style."""
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and HIDING_STYLE.search(value):
            return True
    return False


class _Flow:
    """Running text: white space collapses, and breaks are held until text follows."""

    def __init__(self):
        self.out: list[str] = []
        self.breaks, self.space, self.mark = 0, False, ""

    def text(self, text: str, kept: bool = False) -> None:
        words = text if kept else " ".join(text.split())
        if not words:
            self.space = self.space or bool(text)
            return
        if self.out and self.breaks:
            self.out.append("\n" * self.breaks)
        elif self.out and (self.space or text[0].isspace()) and not kept:
            self.out.append(" ")
        self.out.append(self.mark + words)
        self.breaks, self.space, self.mark = 0, text[-1].isspace(), ""

    def apart(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def result(self) -> str:
        return "".join(self.out)


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns as wide as their longest line, two spaces apart."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths: dict[int, int] = {}
    for row in cells:
        for i, cell in enumerate(row[:-1]):  # nothing follows a row's last cell
            widths[i] = max(widths.get(i, 0), *(min(len(line), WIDEST_COLUMN) for line in cell))
    used = 0
    for i in sorted(widths):
        widths[i] = widths[i] if used < ALIGNED else 0
        used += widths[i]
    lines = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(widths.get(i, 0)) for i, cell in enumerate(row)]
            lines.append("  ".join(parts).rstrip())
    return "\n".join(lines)


class _Table:
    """Rows of cells; what a cell covers below and beside itself stays empty."""

    def __init__(self):
        self.rows: list[list[str]] = []
        self.below: dict[int, int] = {}  # column, and in how many further rows it is covered
        self.covered: set[int] = set()

    def row(self) -> None:
        self.rows.append([])
        self.covered = set(self.below)
        self.below = {column: n - 1 for column, n in self.below.items() if n > 1}

    def cell(self, text: str, across: int, down: int) -> None:
        if not self.rows:
            self.row()
        row = self.rows[-1]
        while len(row) in self.covered:
            row.append("")
        if down > 1:
            self.below.update((len(row) + i, down - 1) for i in range(across))
        row += [text] + [""] * (across - 1)


class _Page:
    def __init__(self):
        self.open: list[tuple[str, bool, list[int], bool]] = []  # name, whether it hides its content, spans, whether it shows
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in it each name stands
        self.flows, self.tables, self.lists = [_Flow()], [], []
        self.hidden = self.kept = 0

    def start(self, name: str, attributes: str) -> None:
        if self.open and self.open[-1][0] == "head" and name not in IN_HEAD:
            if name in ("html", "head"):  # said again
                return
            self.close(len(self.open) - 1)
        ended, beyond = ENDS.get(name, ((), ()))
        if (last := self.last(ended)) > self.last(beyond):
            self.close(last)
        hides = name in UNSEEN or _hides(attributes)
        flow = self.flows[-1]
        if not (self.hidden or hides):
            if name == "br":
                flow.breaks, flow.space = flow.breaks + 1, False
            elif name in BLOCKS:
                flow.apart(2 if name in SPACED and not (self.lists and name in ("ul", "ol")) else 1)
            if name == "img" and (alt := re.search(r"""\balt\s*=\s*(?:"([^"]*)"|'([^']*)')""", attributes)):
                flow.text(html.unescape(alt[1] or alt[2] or ""))
            elif name in ("ul", "ol"):
                self.lists.append(0 if name == "ol" else None)
            elif name == "li":
                if self.lists and self.lists[-1] is not None:
                    self.lists[-1] += 1
                flow.mark = "  " * (len(self.lists) - 1) + (f"{self.lists[-1]}. " if self.lists and self.lists[-1] else "- ")
            elif name == "table":
                self.tables.append(_Table())
            elif name == "tr" and self.tables:
                self.tables[-1].row()
            elif name in ("td", "th") and self.tables:
                self.flows.append(_Flow())
            elif name == "pre":
                self.kept += 1
        if name in VOID:
            return
        spans = [1, 1]
        if name in ("td", "th"):
            spans = [min(max(int(m[1][:4]), 1), LONGEST_SPAN) if (m := span.search(attributes)) else 1 for span in SPANS]
        self.places[name].append(len(self.open))
        self.open.append((name, hides, spans, self.hidden == 0 and not hides))
        self.hidden += hides

    def last(self, names: Collection[str]) -> int:
        """Where the innermost open element of one of these names stands; -1 if none is open."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def end(self, name: str) -> None:
        through = name in ("table", "tr", "tbody", "thead", "tfoot", "body", "html")
        opened, cell = self.last([name]), -1 if through else self.last(("td", "th", "table"))
        if opened >= max(cell, 0):
            self.close(opened)
        elif cell < 0 and name == "p" and not self.hidden:
            self.flows[-1].apart(2)

    def close(self, down_to: int) -> None:
        while len(self.open) > down_to:
            name, hides, spans, shown = self.open.pop()
            self.places[name].pop()
            self.hidden -= hides
            if not shown:
                continue
            if name in ("td", "th") and self.tables and len(self.flows) > 1:
                self.tables[-1].cell(self.flows.pop().result(), *spans)
            elif name == "table" and self.tables:
                if laid := _aligned(self.tables.pop().rows):
                    self.flows[-1].apart(2)
                    self.flows[-1].text(laid, kept=True)
            elif name in ("ul", "ol") and self.lists:
                self.lists.pop()
            elif name == "pre":
                self.kept -= 1
            elif name == "li":
                self.flows[-1].mark = ""
            if name in BLOCKS:
                self.flows[-1].apart(2 if name in SPACED and not (self.lists and name in ("ul", "ol")) else 1)

    def text(self, text: str) -> None:
        if self.hidden and self.open[-1][0] == "head" and text.strip():
            self.close(len(self.open) - 1)
        if not self.hidden and text:
            self.flows[-1].text(html.unescape(text) if "&" in text else text, kept=bool(self.kept))


def visible_text(page: str | None) -> str:
    """The text a reader sees; empty for NULL, empty or fully hidden pages."""
    if not page:
        return ""
    built, at = _Page(), 0
    while found := MARKUP.search(page, at):
        built.text(page[at : found.start()])
        at = found.end()
        if found[2]:
            name = found[2].lower()
            if found[1]:
                built.end(name)
                continue
            built.start(name, found[3])
            if name in RAW:
                ended = RAW[name].search(page, at)
                if name == "textarea":
                    built.text(page[at : ended.start() if ended else len(page)])
                at = ended.end() if ended else len(page)
                built.close(len(built.open) - 1)
    built.text(page[at:])
    built.close(0)
    return built.flows[0].result()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and ``text`` of every row of ``pages`` (page_id, html)."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], texts], names=["page_id", "text"])

    return pages.selectExpr("cast(page_id AS long) AS page_id", "html").mapInArrow(render, "page_id long, text string")

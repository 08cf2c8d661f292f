"""All visible text of web pages, laid out as a browser would show it.

The page is read tag by tag onto a stack of open elements, with the end tags that HTML lets
authors leave out. Hidden elements say nothing. Blocks stand on lines of their own,
paragraphs, headings, lists and tables with a blank line around them; list items carry their
bullet or number; table cells are padded so that columns line up.
"""

from __future__ import annotations

import html
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabml.llm.text import map_columns

#: Elements without content, elements that show nothing, and elements whose content is raw text.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript iframe object audio video canvas datalist".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that may stand in a head; any other ends it.
_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())
#: Elements of formulas and drawings that show nothing.
_FOREIGN_UNSEEN = {"math": frozenset(("annotation", "annotation-xml")), "svg": frozenset("title desc metadata defs symbol clippath mask marker pattern".split())}
#: Elements on lines of their own, and those of them with blank lines around.
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_BLOCKS = _SPACED | frozenset("address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav option search section summary caption tr td th thead tbody tfoot".split())
#: Open elements that a start tag ends, and the elements beyond which it ends none.
_TABLE = frozenset(("table",))
_ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "table"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select", "datalist"))),
    "tr": (frozenset(("tr", "td", "th", "caption")), _TABLE),
    "td": (frozenset(("td", "th")), _TABLE),
    "th": (frozenset(("td", "th")), _TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset(("thead", "tbody", "tfoot", "tr", "td", "th", "caption")), _TABLE)),
}
_ENDS_PARAGRAPH = (frozenset(("p",)), frozenset(("table", "td", "th", "caption", "button", "object")))
_TOKEN = re.compile(r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")


class _Flow:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def add(self, text: str) -> None:
        """Inline text; white space at the start of a line or after a space goes."""
        text = _SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or keep_empty:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append(text)

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


def _width(text: str) -> int:
    """Columns that a text takes on a screen."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Lines of a table whose cells (lines and column span) are padded to common columns."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for lines, span in row:
            if span == 1:
                widths[at] = max(widths.get(at, 0), max(map(_width, lines), default=0))
            at += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            at, parts = 0, []
            for lines, span in row:
                text = lines[i] if i < len(lines) else ""
                room = sum(widths.get(c, 0) for c in range(at, at + span)) + 3 * (span - 1)
                parts.append(text + " " * (room - _width(text)))
                at += span
            out.append(" | ".join(parts).rstrip(" |"))
    return out


class _Page:
    """Open elements, each with its tag, the flow outside it and its list or table state."""

    def __init__(self) -> None:
        self.flow = _Flow()
        self.open: list[tuple[str, _Flow | None, list | None]] = []
        self.counts: dict[str, int] = {}
        self.unseen = 0
        self.preformatted = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _HEAD:
            self.end_head()
        if tag in ("select", "input", "textarea"):
            self.end("select")
        if tag in _BLOCKS and tag not in ("td", "th", "tr"):
            self.end_open(*_ENDS_PARAGRAPH)
        if tag in _ENDS:
            self.end_open(*_ENDS[tag])
        given = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}
        foreign = [t for t in _FOREIGN_UNSEEN if self.counts.get(t)]
        hidden = tag in _UNSEEN or any(tag in _FOREIGN_UNSEEN[t] for t in foreign) or "hidden" in given or bool(_HIDING_STYLE.search(given.get("style", "")))
        if tag in _VOID:
            if not (self.unseen or hidden):
                self.void(tag, given)
            return
        outside, state = None, None
        if self.unseen or hidden:
            self.unseen += 1
            state = ["unseen"]
        else:
            if tag in _BLOCKS or (tag == "text" and foreign):
                self.edge(tag)
            if tag in ("ul", "ol", "menu"):
                start = given.get("start", "")
                state = [int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1]
            elif tag == "table":
                state = []
            elif tag in ("li", "td", "th", "caption", "blockquote"):
                outside, self.flow = self.flow, _Flow()
                span = given.get("colspan", "")
                state = [min(max(int(span), 1), 1000) if re.fullmatch(r"\d{1,4}", span) else 1]
            elif tag == "select":
                size = given.get("size", "")
                outside, self.flow = self.flow, _Flow()
                state = ["multiple" in given or bool(re.fullmatch(r"0*[1-9]\d+|0*[2-9]", size))]
            elif tag == "option" and self.counts.get("select"):
                outside, self.flow = self.flow, _Flow()
                state = [given.get("label"), "selected" in given, "disabled" in given]
            elif tag == "optgroup" and self.counts.get("select"):
                self.around("select").append((given.get("label", ""), False, True))
            elif tag == "tr" and self.counts.get("table"):
                self.around("table").append([])
            self.preformatted += tag == "pre"
        self.open.append((tag, outside, state))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if attributes.endswith("/") and (foreign or tag in _FOREIGN_UNSEEN):
            self.pop()

    def end_head(self) -> None:
        """What comes now may not stand in a head, so an open one ends."""
        if self.open and self.open[-1][0] == "head":
            self.pop()

    def void(self, tag: str, given: dict[str, str]) -> None:
        if tag == "br":
            self.flow.end_line(keep_empty=True)
        elif tag == "hr":
            self.edge(tag)
        elif tag == "img" and given.get("alt"):
            self.flow.add(given["alt"])
        elif tag == "input" and given.get("type", "").lower() in ("button", "submit", "reset"):
            self.flow.add(given.get("value", ""))

    def edge(self, tag: str) -> None:
        """A block starts or ends here."""
        self.flow.end_line()
        self.flow.gap = self.flow.gap or (tag in _SPACED and not (tag in ("ul", "ol") and self.counts.get("li")))

    def around(self, *tags: str) -> list:
        """State of the innermost open element of these tags."""
        return next((state for tag, _, state in reversed(self.open) if tag in tags and state is not None), [])

    def end_open(self, tags: frozenset[str], beyond: frozenset[str]) -> None:
        """End the outermost open element of `tags` that no element of `beyond` encloses."""
        if not any(self.counts.get(t) for t in tags):
            return
        found = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in beyond:
                break
            if self.open[i][0] in tags:
                found = i
        while found is not None and len(self.open) > found:
            self.pop()

    def end(self, tag: str) -> None:
        """An end tag; one that matches nothing open is ignored, and none reaches out of its cell."""
        if tag == "p" and not self.counts.get("p"):
            self.edge(tag)
        if not self.counts.get(tag):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self.pop()
                return
            if self.open[i][0] in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def pop(self) -> None:
        tag, outside, state = self.open.pop()
        self.counts[tag] -= 1
        if state == ["unseen"]:
            self.unseen -= 1
            return
        self.preformatted -= tag == "pre"
        if outside is not None:
            lines, self.flow = self.flow.finish(), outside
            if tag in ("td", "th") and self.counts.get("table"):
                rows = self.around("table")
                if not rows:
                    rows.append([])
                rows[-1].append((lines, state[0]))
                return
            if tag == "option":
                self.around("select").append((state[0] or " ".join(lines), *state[1:]))
                return
            if tag == "select":
                self.choice(*state)
                return
            first = rest = "  " if tag == "blockquote" else ""
            if tag == "li":
                count = self.around("ul", "ol", "menu")
                ordered = next((t for t, _, _ in reversed(self.open) if t in ("ul", "ol", "menu")), "ul") == "ol"
                first = f"{count[0]}. " if ordered else "- "
                rest = " " * len(first)
                if count:
                    count[0] += 1
            self.lines([(first if i == 0 else rest if line else "") + line for i, line in enumerate(lines)])
        elif tag == "table":
            self.lines(_aligned(state))
        if tag in _BLOCKS or (tag == "text" and self.counts.get("svg")):
            self.edge(tag)

    def choice(self, listed: bool, *options: tuple[str, bool, bool]) -> None:
        """A list shows all its options (text, selected, disabled), a closed menu the chosen one."""
        if listed:
            self.lines([text for text, _, _ in options])
            return
        chosen = [text for text, selected, _ in options if selected][-1:] or [text for text, _, disabled in options if not disabled][:1]
        self.flow.add("".join(chosen))

    def lines(self, lines: list[str]) -> None:
        """Finished lines of an inner block."""
        self.flow.end_line()
        for line in lines:
            self.flow.line = [line]
            self.flow.end_line(keep_empty=True)

    def text(self, text: str) -> None:
        if text.strip(" \t\n\r\f"):
            self.end_head()
        if self.unseen or not text or (self.counts.get("svg") and not (self.counts.get("text") or self.counts.get("foreignobject"))):
            return
        text = html.unescape(text).replace("\0", "")
        if not self.preformatted:
            self.flow.add(text)
            return
        first, *rest = text.replace("\r\n", "\n").split("\n")
        self.flow.line.append(first)
        for line in rest:
            self.flow.end_line(keep_empty=bool(self.flow.lines))
            self.flow.line.append(line)


def visible_text(page: str | None) -> str:
    """The visible text of one page; empty for a null, empty or wholly hidden page."""
    out, at, page = _Page(), 0, page or ""
    while match := _TOKEN.search(page, at):
        out.text(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            out.end(tag)
            continue
        out.start(tag, match[3])
        if tag in _RAW and out.open[-1:] and out.open[-1][0] == tag:
            close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>|\\Z", re.I).search(page, at)
            if tag in ("textarea", "xmp"):
                out.text(page[at : close.start()])
            at = close.end()
            out.end(tag)
    out.text(page[at:])
    while out.open:
        out.pop()
    return "\n".join(out.flow.finish()).strip("\n")


def extract_text(df: DataFrame, page: str = "html", carry: list[str] | None = None) -> DataFrame:
    """Add `text`, the visible text of each whole page."""
    return map_columns(df, [page], "text string", lambda pages: [pa.array([visible_text(p) for p in pages.to_pylist()], pa.string())], df.columns if carry is None else carry)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every crawled page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), carry=["page_id", "url"])

"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes elements that authors leave open (paragraphs, list
items, table rows and cells) and opens a row around stray cells. Elements that
a browser does not show are left out with all they contain: scripts, the page
head, ``hidden`` elements, and those that a ``style`` attribute or a simple
style-sheet rule hides on an ordinary screen. What remains is written with blank lines between
paragraphs, markers and indents for lists, and table cells in columns.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEVER_SHOWN = frozenset("head title script style template noscript iframe object audio video canvas datalist "
                        "annotation annotation-xml mphantom defs desc metadata symbol clippath mask marker pattern".split())
# Parts of drawings and formulas that stand apart on the page though nothing separates them in the source.
APART = frozenset("text mfrac mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside main nav header footer address form fieldset legend figcaption li dt dd "
    "details summary tr thead tbody tfoot caption option center".split()
)
# An opening tag ends open elements of these names, as far up as the limit.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "table", "td", "th"}),
    "dt": ({"dt", "dd"}, {"dl", "table", "td", "th"}),
    "dd": ({"dt", "dd"}, {"dl", "table", "td", "th"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tr", "thead", "tbody", "tfoot", "caption", "option"}
CELL_LIMIT = {"table", "td", "th"}
# Cells wider than this do not widen their column, so that one long cell cannot pad a whole table.
WIDEST_COLUMN = 60
_HIDING = re.compile(r"(?:^|[;\s{])(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_SHOWING = re.compile(r"(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)
# A style sheet's text up to the next brace or semicolon outside of quotes.
_PART = re.compile(r"""((?:[^{};"']++|"(?:\\.|[^"\\\n])*+"|'(?:\\.|[^'\\\n])*+'|["'])*+)([{};]|$)""", re.S)
_SIMPLE_SELECTOR = re.compile(r"[a-z][a-z0-9]*|[.#][\w-]+", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


# An ordinary screen, in CSS pixels, and what its media features say.
_SIZES = {"width": 1280, "device-width": 1280, "height": 720, "device-height": 720, "aspect-ratio": 16 / 9, "device-aspect-ratio": 16 / 9,
          "resolution": 1, "-webkit-device-pixel-ratio": 1, "color": 8, "color-index": 0, "monochrome": 0, "grid": 0}
_SETTINGS = {"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "update": "fast",
             "scripting": "enabled", "display-mode": "browser", "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
             "prefers-contrast": "no-preference", "forced-colors": "none"}
_UNITS = {"": 1, "px": 1, "em": 16, "rem": 16, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4, "pt": 96 / 72, "dppx": 1, "x": 1, "dpi": 1 / 96, "dpcm": 2.54 / 96}
_COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}
_NUMBER = re.compile(r"(\d+\.?\d*|\.\d+)\s*(?:/\s*(\d+)|([a-z]*))")
_INNERMOST = re.compile(r"\(([^()]*)\)")


def _size(text: str) -> float:
    """A number with its unit, or the screen's size of that name; not a number if it is neither."""
    if match := _NUMBER.fullmatch(text):
        return float(match[1]) / float(match[2] or 1) if match[2] != "0" and match[3] is None else float(match[1]) * _UNITS.get(match[3], math.nan)
    return _SIZES.get(text, math.nan)


def _has_feature(text: str) -> bool:
    """Whether an ordinary screen meets what stands in a media query's parentheses; unknown features are not met."""
    name, colon, value = (x.strip() for x in text.partition(":"))
    if colon:
        if name in _SETTINGS:
            return _SETTINGS[name] == value
        bare = re.sub(r"^(-webkit-)?(min|max)-", r"\1", name)
        sign = "=" if bare == name else ">=" if "min-" in name else "<="
        return _COMPARE[sign](_SIZES.get(bare, math.nan), _size(value))
    first, *rest = re.split(r"\s*([<>]=?|=)\s*", name)
    if rest:
        sides = [_size(side) for side in (first, *rest[1::2])]
        return all(_COMPARE[sign](a, b) for a, sign, b in zip(sides, rest[::2], sides[1:]))
    return bool(_SIZES.get(name)) or _SETTINGS.get(name, "none") not in ("none", "no-preference")


def _holds(condition: str) -> bool:
    """A media query whose parentheses are replaced by 1 and 0."""
    words = condition.split()
    met = [word in ("1", "all", "screen") for word in words if word not in ("and", "or", "not", "only")]
    return (any(met) if "or" in words else all(met)) != (words[:1] == ["not"])


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds for an ordinary screen."""

    def judged(match: re.Match) -> str:
        logical = set(match[1].split()) <= {"0", "1", "and", "or", "not"}
        return f" {int(_holds(match[1]) if logical else _has_feature(match[1].strip()))} "

    media, n = media.lower(), 1
    while n:
        media, n = _INNERMOST.subn(judged, media)
    return any(map(_holds, media.split(",")))


@dataclass(slots=True)
class Element:
    """An element of the page's tree; children are elements and strings."""

    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list = field(default_factory=list)


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.style: list[str] = []

    def _close(self, names: set[str], limit: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in names:
                del self.open[at:]
                return
            if self.open[at].tag in limit:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            self.root.attrs |= dict(attrs)
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, CELL_LIMIT)
        if self.open[-1].tag == "head" and tag not in NEVER_SHOWN | VOID:
            self.open.pop()  # the head ends at the first element that belongs to the body
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self._push(Element("tr"))
        self._push(Element(tag, dict(attrs)))
        if tag in VOID:
            self.open.pop()

    def _push(self, element: Element) -> None:
        self.open[-1].children.append(element)
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # The closing slash means nothing in HTML, but ends elements of drawings and formulas.
        if tag not in VOID and any(x.tag in ("svg", "math") for x in self.open):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag == "p" and not any(x.tag == "p" for x in self.open):
            self.open[-1].children.append(Element("p"))
        elif tag != "html":
            self._close({tag}, set() if tag in ("table", "body") else CELL_LIMIT - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style" and on_screen(self.open[-1].attrs.get("media") or ""):
            self.style.append(data)
        self.open[-1].children.append(data)


def hiding_selectors(sheet: str) -> set[str]:
    """The tag, class and id selectors that a style sheet hides on an ordinary screen.

    Of several rules for a selector the last one counts, or the last important one.
    """
    sheet = re.sub(r"/\*.*?\*/", "", sheet, flags=re.S)
    last: dict[tuple[str, str], tuple[bool, bool]] = {}  # by selector and property: whether it hides, and is important
    around: list[tuple[bool, list[str] | None]] = [(True, None)]  # blocks: whether they apply, and the selectors they style
    for match in _PART.finditer(sheet):
        text = match[1].strip()
        applies, names = around[-1]
        if match[2] == "{":
            if text[:1] == "@":
                rule = re.match(r"@[\w-]*", text)[0]
                holds = on_screen(text[len(rule):]) if rule.lower() == "@media" else rule.lower() in ("@layer", "@supports")
                around.append((applies and holds, names))
            else:  # a rule inside another one styles only descendants
                around.append((applies, [] if names is not None else [x for part in text.split(",") if _SIMPLE_SELECTOR.fullmatch(x := part.strip())]))
            continue
        if applies and names and (shown := _SHOWING.match(text)):
            hides = shown[2].lower() in ("none", "hidden", "collapse")
            for name in names:
                key = (name, shown[1].lower())
                if shown[3] or not last.get(key, (False, False))[1]:
                    last[key] = (hides, bool(shown[3]))
        if match[2] == "}" and len(around) > 1:
            around.pop()
    return {name for (name, _), (hides, _) in last.items() if hides}


def is_hidden(element: Element, selectors: set[str]) -> bool:
    attrs = element.attrs
    if element.tag in NEVER_SHOWN or "hidden" in attrs or (element.tag == "input" and attrs.get("type") == "hidden"):
        return True
    if _HIDING.search(attrs.get("style") or ""):
        return True
    names = {element.tag, f"#{attrs.get('id')}", *(f".{name}" for name in (attrs.get("class") or "").split())}
    return bool(selectors & names)


class Page:
    """Text under construction: lines, and the white space owed before the next visible character."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0  # line breaks owed
        self.space = False
        self.indent = ""
        self.marker = ""

    def block(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)
        self.space = False

    def write(self, text: str) -> None:
        if self.breaks or not self.parts:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append(self.indent + self.marker)
            self.marker = ""
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def inline(self, text: str) -> None:
        shown = _SPACE.sub(" ", text)
        self.space |= shown[:1] == " "
        if shown := shown[self.space and shown[:1] == " ":]:
            ends = shown[-1] == " "
            if shown.strip(" "):
                self.write(shown.rstrip(" "))
                self.space = ends

    def preformatted(self, text: str) -> None:
        for number, line in enumerate(text.split("\n")):
            if number:
                self.breaks += 1
            if line:
                self.write(line)

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as lines whose cells begin in the same column; cells of several lines stay side by side."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, rows), default=0)
    for row in cells:
        for at, cell in enumerate(row):
            widths[at] = max([widths[at], *(len(line) for line in cell if len(line) <= WIDEST_COLUMN)])
    lines = []
    for row in cells:
        for number in range(max(map(len, row), default=0)):
            shown = ((cell[number] if number < len(cell) else "").ljust(widths[at]) for at, cell in enumerate(row))
            lines.append("  ".join(shown).rstrip())
    return lines


def visible_text(html: str) -> str:
    """The laid-out visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    selectors = hiding_selectors("".join(builder.style))
    page, pages, tables, lists = Page(), [], [], []
    todo: list[tuple[bool, Element | str]] = [(True, builder.root)]
    pre = 0
    while todo:
        entering, node = todo.pop()
        if isinstance(node, str):
            page.preformatted(node) if pre else page.inline(node)
            continue
        tag = node.tag
        if entering:
            if is_hidden(node, selectors):
                continue
            if tag == "br":
                page.breaks, page.space = page.breaks + 1, False
                continue
            if tag in BLOCKS:
                page.block(2 if tag in SPACED and not lists else 1)
            page.space |= tag in APART
            if tag in ("ul", "ol"):
                lists.append([tag, 0, page.indent])
                page.indent += "  " * (len(lists) > 1)
            elif tag == "li":
                if lists:
                    lists[-1][1] += 1
                page.marker = f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- "
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables and tables[-1]:
                pages.append((page, lists))
                page, lists = Page(), []
            todo.append((False, node))
            for child in reversed(node.children):
                todo.append((True, child))
                if tag == "mfrac":
                    todo.append((True, " "))
            continue
        if tag in ("ul", "ol"):
            page.indent = lists.pop()[2]
        elif tag == "li":
            page.marker = ""
        elif tag == "pre":
            pre -= 1
        elif tag in ("td", "th") and tables and tables[-1]:
            cell = page.text()
            page, lists = pages.pop()
            tables[-1][-1].append(cell)
        elif tag == "table":
            for line in aligned([row for row in tables.pop() if any(row)]):
                page.block(1)
                page.write(line)
        if tag in BLOCKS:
            page.block(2 if tag in SPACED and not lists else 1)
        page.space |= tag in APART
    return page.text()


@F.pandas_udf(T.StringType())
def _visible(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for page in pages:
        yield page.map(lambda html: None if html is None else visible_text(html))


def visible_text_of(html: Column | str) -> Column:
    """The visible text of an HTML column; null stays null, an empty page gives an empty text."""
    return _visible(html)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the column ``text`` (replacing one of that name) to every row; all other columns are kept."""
    return pages.withColumn(text, visible_text_of(F.col(html).cast("string")))

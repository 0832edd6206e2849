"""Render the visible text of a web page the way a reader sees it.

Elements are laid out as they close, so nesting may be of any depth: blocks begin on new lines,
paragraphs and headings stand apart, list items get their bullet or number and are indented, and
the cells of a table are aligned in columns. Missing end tags are implied as browsers do it.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from operator import eq, ge, gt, le, lt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.blocks import table
from tastemap.llm.words import slices

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
_APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
_BLOCK = _APART | frozenset("""html body div section article header footer nav main aside address form fieldset legend
    li dt dd tr td th thead tbody tfoot caption figcaption details summary hr center option""".split())
_CELLS = frozenset(["td", "th"])
_PARTS = frozenset(["thead", "tbody", "tfoot"])

#: The most rows that a cell can take, and what a rowspan of 0 asks for.
_ALL_ROWS = 65534

#: Start tags that end an open element, which one, and the elements that shield it.
_ENDS = [(_BLOCK - _CELLS - _PARTS - {"tr", "caption", "body", "html"}, {"p"}, {"table", "td", "th", "button", "object"}),
         ({"li"}, {"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dt", "dd"}, {"dl"}), ({"option"}, {"option"}, {"select"}),
         (_CELLS, _CELLS, {"table", "tr"}), ({"tr"}, {"tr"}, {"table"}), (_PARTS, _PARTS, {"table"}), ({"body"}, {"head"}, set())]
_BY_TAG = {tag: [(ends, shields) for tags, ends, shields in _ENDS if tag in tags] for tag in _BLOCK | {"body"}}

#: End tags that reach out of table cells; all others end nothing beyond the innermost one.
_OUT_OF_CELLS = _CELLS | _PARTS | {"table", "tr", "body", "html"}
_SHOWS = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
_COMPOUND = re.compile(r"(?:\*|[\w-]+)?(?:[.#][\w-]+)*")
_CSS = re.compile(r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^{};"'/]+|.""", re.S)

#: A normal screen: its size in pixels, and the other media features that hold for it.
_SIZE = {"width": 1280, "height": 800}
_FEATURES = frozenset("""all screen color hover pointer width height orientation:landscape hover:hover any-hover:hover pointer:fine
    any-pointer:fine prefers-color-scheme:light prefers-reduced-motion:no-preference scripting:enabled""".split())
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _condition_holds(condition: str) -> bool:
    """Whether a media type or feature, in lower case, holds for a normal screen."""
    text = re.sub(r"[\s()]|device-", "", condition)
    text = re.sub(r"^(min|max)-(width|height):", lambda m: m[2] + (">=" if m[1] == "min" else "<="), text)
    if text in _FEATURES:
        return True
    first, *rest = re.split(r"([<>]=?|=)", text)
    values = []
    for x in (first, *rest[1::2]):
        number = re.fullmatch(r"(\d*\.?\d+)(px|r?em)?", x)
        if not number and x not in _SIZE:
            return False
        values.append(float(number[1]) * (16 if (number[2] or "px") != "px" else 1) if number else _SIZE[x])
    compare = {"<": lt, "<=": le, ">": gt, ">=": ge, "=": eq}
    return bool(rest) and all(compare[sign](a, b) for sign, a, b in zip(rest[::2], values, values[1:]))


def _media_hold(media: str) -> bool:
    """Whether one of the media queries holds for a normal screen."""
    for query in media.lower().split(","):
        negated, rest = re.fullmatch(r"\s*(not\b)?\s*(?:only\b)?(.*)", query, re.S).groups()
        if any(all(map(_condition_holds, re.split(r"\band\b", x))) for x in re.split(r"\bor\b", rest)) != bool(negated):
            return True
    return False


def _said(declaration: str) -> tuple[str, bool, str] | None:
    """Which of display and visibility is declared, if it is important, and its value; None for other properties."""
    said = _SHOWS.match(declaration)
    return said and (said[1].lower(), "!important" in declaration.lower().replace(" ", ""), said[2].lower())


def _declared(css: str) -> Iterator[tuple[list[str], tuple[str, bool, str]]]:
    """What a style sheet says for a normal screen: selectors, and what :func:`_said` reads for them."""
    blocks, text = [(None, True)], ""
    for token in _CSS.findall(css + "}"):
        if token == "{":
            head, (names, holds) = text.strip(), blocks[-1]
            if not head.startswith("@"):
                # A rule inside another one is about elements inside of elements.
                names = [] if names is not None else head.split(",")
            else:
                at, condition = re.match(r"@([\w-]*)(.*)", head, re.S).groups()
                holds = holds and (at.lower() == "layer" or at.lower() == "media" and _media_hold(condition)
                                   or at.lower() == "supports" and not condition.lower().lstrip().startswith("not"))
            blocks.append((names, holds))
        elif token in (";", "}"):
            names, holds = blocks[-1]
            said = _said(text) if names and holds else None
            if said:
                yield names, said
            if token == "}" and len(blocks) > 1:
                blocks.pop()
        if token in ("{", ";", "}"):
            text = ""
        elif not token.startswith("/*"):
            text += token


class _Styles:
    """The style rules of a page, and which of them hold for an element.

    A selector is a chain of steps (``nav > .menu a`` has three). An element matches a step if it has
    all its names and an element around it matches the step before. Selectors with anything but
    tags, classes, ids, descendants and children are left out, so what they hide shows.
    """

    def __init__(self):
        self.steps: dict[tuple, int] = {}
        self.weights: list[tuple[int, int, int]] = []
        # Under one name of each step: its number, all its names, the step before and if that must be the parent.
        self.by_name: dict[str, list[tuple[int, frozenset, int, bool]]] = {}
        self.rules: dict[str, dict[int, tuple]] = {"display": {}, "visibility": {}}
        self.around: Counter[int] = Counter()

    def add(self, selector: str, place: tuple, said: tuple[str, bool, str]) -> None:
        compounds = re.findall(r"(>?)\s*([^\s>]+)", selector)
        if not compounds or compounds[0][0] or selector.rstrip().endswith(">") or not all(_COMPOUND.fullmatch(x) for _, x in compounds):
            return
        last, weight = -1, (0, 0, 0)
        for child, compound in compounds:
            names = frozenset(x if x[0] in ".#" else x.lower() for x in re.findall(r"[.#]?[\w-]+|\*", compound))
            kinds = [x[0] if x[0] in ".#*" else "" for x in names]
            weight = tuple(w + kinds.count(kind) for w, kind in zip(weight, ("#", ".", "")))
            step = (last, bool(child), names)
            if step not in self.steps:
                self.steps[step] = len(self.steps)
                self.weights.append(weight)
                key = max(names, key=lambda x: (".#".find(x[0]), x != "*"))
                self.by_name.setdefault(key, []).append((self.steps[step], names, last, bool(child)))
            last = self.steps[step]
        what, important, value = said
        rule = (important, self.weights[last], place, value)
        self.rules[what][last] = max(rule, self.rules[what].get(last, rule))

    def matched(self, names: set[str], parent: list[int]) -> list[int]:
        """The steps that an element with these names matches, inside a parent that matches ``parent``."""
        return [number for name in names for number, needed, before, child in self.by_name.get(name, ())
                if needed <= names and (before < 0 or (before in parent if child else self.around[before] > 0))]

    def value(self, what: str, matched: list[int], own: str) -> str | None:
        """The strongest value of display or visibility, from rules and the element's ``own`` style."""
        found = [self.rules[what][x] for x in matched if x in self.rules[what]]
        for place, said in enumerate(map(_said, own.split(";"))):
            if said and said[0] == what:
                found.append((said[1], (1 << 30, 0, 0), ((0, 0), place), said[2]))
        return max(found)[-1] if found else None


class _Element:
    """An open element: what it is, whether it shows, and what has been laid out inside it.

    One that is not ``displayed`` is gone with all inside it; in one that is not ``visible`` some elements
    can be. ``folded`` is 2 for closed details, and 1 after their summary. ``parts`` holds text as
    strings, and for line ends the number of line breaks wanted. A tuple holds lines that are laid
    out already, or a table cell or row.
    """

    __slots__ = ("tag", "displayed", "visible", "folded", "matched", "parts", "across", "down", "number")

    def __init__(self, tag: str, displayed: bool = True, visible: bool = True, folded: int = 0, matched: list[int] = (),
                 across: int = 1, down: int = 1, number: int = 1):
        self.tag, self.displayed, self.visible, self.folded, self.matched = tag, displayed, visible, folded, matched
        self.parts, self.across, self.down, self.number = deque(), across, down, number

    @property
    def shown(self) -> bool:
        """Whether text right inside this element can be seen."""
        return self.displayed and self.visible and not self.folded

    def take(self, parts: deque) -> None:
        """Add parts at the end, moving the shorter of the two rows of parts."""
        if len(parts) > len(self.parts):
            parts.extendleft(reversed(self.parts))
            self.parts = parts
        else:
            self.parts.extend(parts)


def _flow(parts: deque) -> str:
    """Text with white space collapsed, apart from lines that are laid out already."""
    out, line, breaks = [], [], 0

    def end_line() -> None:
        nonlocal breaks
        text = _SPACE.sub(" ", "".join(line)).strip(" ")
        line.clear()
        if text:
            out.append(("\n" * breaks if out else "") + text)
            breaks = 0

    for part in parts:
        if isinstance(part, str):
            line.append(part)
        elif isinstance(part, int):
            end_line()
            breaks = max(breaks, part) if part > 0 else breaks + 1
        else:
            end_line()
            out.append(("\n" * max(breaks, 1) if out else "") + part[-1])
            breaks = 1
    end_line()
    return "".join(out)


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells (text, columns and rows they take) in columns that are as wide as their widest cell.

    A table that would be mostly blanks, more than 20 for each character, is not aligned.
    """
    width, taken, lines = {}, {}, []
    room = 1000 + 20 * sum(len(cell[0]) + 1 for row in rows for cell in row)
    for r, row in enumerate(rows):
        at, line = 0, []
        for text, across, down in row:
            while taken.get(at, 0) > r and room > 0:
                at, room = at + 1, room - 1
            if text:
                line.append((at, text))
                width[at] = max(width.get(at, 0), len(text) if across == 1 else 0)
            if down > 1 and room > 0:
                taken.update(dict.fromkeys(range(at, at + across), r + down))
                room -= across
            at += across
        lines.append(line)
    begin, total = {}, 0
    for at in sorted(width):
        begin[at] = total
        total += width[at] + 2 if width[at] else 0
    if sum(begin[line[-1][0]] for line in lines if line) > room:
        return "\n".join("  ".join(text for _, text in line) for line in lines)
    out = []
    for line in lines:
        parts, size = [], 0
        for at, text in line:
            gap = max(begin[at] - size, 2 if parts else 0)
            parts += [" " * gap, text]
            size += gap + len(text)
        out.append("".join(parts))
    return "\n".join(out)


def _span(text: str | None, most: int) -> int:
    """How many columns or rows a cell takes."""
    return min(most, int(text)) if text and text.isdecimal() and len(text) < 10 else 1


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.places = [_Element("")], {}
        self.styles, self.styled = _Styles(), True

    def _innermost(self, tags: Iterable[str]) -> int:
        """Number of the innermost open element with one of these tags; 0 if there is none."""
        return max((self.places[x][-1] for x in tags if self.places.get(x)), default=0)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close(len(self.open) - 1)
        for ends, shields in _BY_TAG.get(tag, ()):
            at = self._innermost(ends)
            if at > self._innermost(shields):
                self._close(at)
        parent = self.open[-1]
        if tag in _VOID:
            if parent.shown and tag in ("br", "hr"):
                parent.parts.append(-1 if tag == "br" else 1)
            return
        given = {name: value or "" for name, value in attributes}
        names = {tag, "*", "#" + given.get("id", ""), *("." + x for x in given.get("class", "").split())}
        matched, own = self.styles.matched(names, parent.matched), given.get("style", "")
        display, visibility = (self.styles.value(x, matched, own) if matched or own else None for x in ("display", "visibility"))
        displayed = parent.displayed and tag not in _HIDDEN and display != "none"
        if display is None:
            displayed = displayed and "hidden" not in given and not (tag == "dialog" and "open" not in given)
        if parent.folded:
            displayed = displayed and tag == "summary" and parent.folded == 2
            parent.folded = 1 if tag == "summary" else parent.folded
        visible = visibility not in ("hidden", "collapse") if visibility in ("hidden", "collapse", "visible", "initial") else parent.visible
        if tag == "style":
            self.styled = _media_hold(given.get("media") or "all")
        self.places.setdefault(tag, []).append(len(self.open))
        if matched:
            self.styles.around.update(matched)
        start = given.get("start", "")
        self.open.append(_Element(tag, displayed, visible, 2 if tag == "details" and "open" not in given else 0, matched,
                                  max(1, _span(given.get("colspan"), 1000)), _span(given.get("rowspan"), _ALL_ROWS) or _ALL_ROWS,
                                  int(start) if start.isdecimal() and len(start) < 10 else 1))

    def handle_endtag(self, tag: str) -> None:
        at = self._innermost([tag])
        if at and (tag in _OUT_OF_CELLS or at > self._innermost(["table", "td", "th"])):
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _SPACE.sub("", data):
            self._close(len(self.open) - 1)
        top = self.open[-1]
        if top.shown:
            top.parts.append(data)
        elif top.tag == "style" and self.styled:
            for place, (selectors, said) in enumerate(_declared(data)):
                for selector in selectors:
                    self.styles.add(selector, (self.getpos(), place), said)

    def _close(self, to: int) -> None:
        """Lay out the open elements from the innermost to number ``to``."""
        while len(self.open) > to:
            done = self.open.pop()
            self.places[done.tag].pop()
            if done.matched:
                self.styles.around.subtract(done.matched)
            if done.displayed:
                self._lay_out(done, self.open[-1])

    def _lay_out(self, done: _Element, parent: _Element) -> None:
        tag, into = done.tag, parent.parts
        if tag in _CELLS:
            into.append(("cell", done.across, done.down, _SPACE.sub(" ", _flow(done.parts))))
        elif tag == "tr":
            cells = [(x[3], x[1], x[2]) for x in done.parts if isinstance(x, tuple) and x[0] == "cell"]
            # What stands between the cells comes before the table.
            into.extend(x for x in done.parts if not (isinstance(x, tuple) and x[0] == "cell"))
            if cells:
                into.append(("row", cells, "  ".join(text for text, *_ in cells)))
        elif tag in _PARTS:
            left = sum(isinstance(x, tuple) and x[0] == "row" for x in done.parts)
            for x in done.parts if left else ():
                if isinstance(x, tuple) and x[0] == "row":
                    # No cell reaches beyond the end of its part of the table.
                    x[1][:] = [(text, across, min(down, left)) for text, across, down in x[1]]
                    left -= 1
            parent.take(done.parts)
        elif tag == "table":
            rows = [x[1] for x in done.parts if isinstance(x, tuple) and x[0] == "row"]
            rest = [x for x in done.parts if not (isinstance(x, tuple) and x[0] == "row")]
            into += [2, *rest, 1, ("lines", _aligned(rows)), 2] if any(t for row in rows for t, *_ in row) else rest
        elif tag == "li":
            text = _flow(done.parts)
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            if text:
                into.append(("lines", mark + text.replace("\n", "\n" + " " * len(mark))))
        elif tag == "pre":
            text = "".join("\n" * abs(x) if isinstance(x, int) else x if isinstance(x, str) else x[-1] for x in done.parts).strip("\n")
            into += [2, ("lines", text), 2] if text.strip() else []
        elif tag in _BLOCK:
            gap = 2 if tag in _APART and parent.tag != "li" else 1
            for add, end in ((done.parts.appendleft, 0), (done.parts.append, -1)):
                if not (done.parts and isinstance(done.parts[end], int) and done.parts[end] >= gap):
                    add(gap)
            parent.take(done.parts)
        else:
            parent.take(done.parts)


def page_text(html: str | None) -> str | None:
    """The visible text of a page; null for a null."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    page._close(1)
    return _flow(page.open[0].parts)


def with_page_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the HTML of whole pages by ``text``, what a reader sees of it.

    All other columns stay as they are, but for one that is called text already. Null HTML has a null
    text; HTML without visible text has an empty one.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            text = pa.array([page_text(x.as_py()) for x in batch["html"]], pa.string())
            yield pa.record_batch([*(batch.column(k) for k in range(len(kept))), text], [*kept, "text"])

    return pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html).alias("html")).mapInArrow(render, schema)


def rendered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page of a data folder."""
    return with_page_text(table(spark, data_dir, "pages").select("page_id", "html"))

"""A lenient HTML parser that keeps only block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

MAX_ORDINAL = 12

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements that hold prose. A page may have any number of them, so their position does not identify them.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary tr ul".split()
)

# Block elements that define the page layout.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup legend main menu nav section "
    "table tbody td tfoot th thead".split()
)

# Elements whose content is never rendered as prose. An unclosed raw text element extends to the end of the page.
RAW_TEXT_TAGS = frozenset("script style".split())
NON_CONTENT_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)

# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    tag: str
    names: tuple[str, ...]
    """Tokens from the class, id and role attributes. Digits are dropped because they often differ by page."""
    parent: int
    path: int
    """A hash of the DOM path from the root, stable for the same position across a site's pages."""
    style: list[str] = field(default_factory=list)
    """The tags of the child elements, including inline ones."""
    chars: int = 0
    link_chars: int = 0


class Page:
    """A parsed page: its `elements`, parents first, and its `blocks` as (element index, text) in document order.

    Unclosed and unmatched tags are repaired much as in a browser. A single `<br>` is whitespace, and two
    in a row end a block. Elements may be nested to any depth.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", (), -1, 0)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("body", 0)]
        self._open_tags = Counter()
        self._never_closed = set()
        self._siblings = Counter()
        self._text: list[str] = []
        self._in_link = self._after_break = False

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif tag not in NON_CONTENT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = self._after_element(html, position, tag)
        self._add_text(html[position:])
        self._end_block()

    def _after_element(self, html: str, position: int, tag: str) -> int:
        if tag not in self._never_closed and (
            end_tag := re.compile(rf"(?i)</{tag}\s*>").search(html, position)
        ):
            return end_tag.end()
        self._never_closed.add(tag)
        return len(html) if tag in RAW_TEXT_TAGS else position

    def _add_text(self, raw: str) -> None:
        self._text.append(text := unescape(raw))
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self.elements[self._open[-1][1]].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                element_idx = self._open[-1][1]
                self.blocks.append((element_idx, text))
                self.elements[element_idx].chars += len(text)
            self._text = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            while (
                (open_tag := self._open[-1][0]) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            parent = self._open[-1][1]
            self._open.append((tag, self._new_element(tag, attributes, parent)))
            self._open_tags[tag] += 1
        else:
            parent = self._open[-1][1]
            if tag == "a":
                self._in_link = "href" in attributes.lower()
            elif tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
                self._after_break = True
        self.elements[parent].style.append(tag)

    def _new_element(self, tag: str, attributes: str, parent: int) -> int:
        names = _extract_names(attributes) if attributes else ()
        ordinal = 0
        if tag in LAYOUT_TAGS:
            self._siblings[parent, tag, names] += 1
            ordinal = min(self._siblings[parent, tag, names], MAX_ORDINAL)
        path = (
            xxhash.xxh3_64_intdigest(
                f"{tag}{names}{ordinal}".encode(), self.elements[parent].path
            )
            >> 1
        )
        self.elements.append(Element(tag, names, parent, path))
        return len(self.elements) - 1

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif (tag in FLOW_TAGS or tag in LAYOUT_TAGS) and (
            self._open_tags[tag] or tag == "p"
        ):
            self._end_block()
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, element_idx = self._open.pop()
        self._open_tags[tag] -= 1
        if self._in_link and "a" in self.elements[element_idx].style[-8:]:
            self._in_link = False
        return tag


def _extract_names(attributes: str) -> tuple[str, ...]:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    tokens = _NAME_PART_PATTERN.findall(
        f"{values.get('class', '')} {values.get('id', '')}"
    )
    names = {token.lower() for token in tokens}
    if role := values.get("role"):
        names.add(f"role={role.lower()}")
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names.add("hidden")
    return tuple(sorted(names))

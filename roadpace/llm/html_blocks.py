"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by parsing behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup html main menu "
    "nav ol section table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Unterminated markup extends to the end of the page, as in a browser, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <[!?][^>]*+>?
    | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{32,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Elements with the same sequence of tags and classes from the root share a `path` ID.

    It contains the blocks from `first_block` (inclusive) to `end_block` (exclusive).
    """

    tag: str
    names: str
    parent: "Element | None"
    path: int
    first_block: int
    end_block: int = 0


class Block(NamedTuple):
    """Whitespace-normalised text between two block boundaries, with its link density (fraction of link text)."""

    text: str
    link_share: float
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    unseen: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements in pre-order, starting at the root, and its visible blocks in document order."""
    parser, position = _PageParser(), 0
    while token := _MARKUP.search(html, position):
        parser.add_text(html[position : token.start()])
        position = token.end()
        tag = (token["tag"] or "").lower()
        if token["closing"]:
            parser.close_tag(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag:
            parser.open_tag(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(token["rest"])
                },
            )
            if tag in _HIDDEN_TAGS and token["rest"].endswith("/"):
                parser.close_tag(tag)
    parser.add_text(html[position:])
    parser.finish()
    return parser.elements, parser.blocks


class _PageParser:
    """HTML parser that tolerates missing and unmatched end tags and takes constant time per tag at any nesting depth."""

    def __init__(self) -> None:
        self.elements = [Element("html", "", None, 0, 0)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_characters = 0

    def open_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (top_tag := self._stack[-1].element.tag) == "p"
                or top_tag in HEADING_TAGS
                or top_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_from(self._depths[top_tag][-1])
        _, element, in_link, is_parent_hidden = self._stack[-1]
        if tag in _BLOCK_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            path_key = (
                element.path,
                tag,
                attributes.get("class", names if tag == "div" else ""),
            )
            element = Element(
                tag,
                names,
                element,
                self._paths.setdefault(path_key, len(self._paths) + 1),
                len(self.blocks),
            )
            self.elements.append(element)
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                element,
                in_link or "href" in attributes,
                is_parent_hidden or bool(is_hidden),
            )
        )

    def close_tag(self, tag: str) -> None:
        if (depths := self._depths[tag]) and tag not in ("body", "html"):
            open_element = self._stack[depths[-1]]
            if (
                tag in _BLOCK_TAGS
                or open_element.unseen
                or open_element.element is self._stack[-1].element
            ):
                self._close_from(depths[-1])

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].unseen:
            self._pieces.append(
                unescape(
                    _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
                )
            )
            self._link_characters += (
                len(self._pieces[-1].strip()) * self._stack[-1].in_link
            )

    def finish(self) -> None:
        self._end_block()
        self._close_from(1)
        self.elements[0].end_block = len(self.blocks)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
                self._stack[-1].element.end_block = len(self.blocks)
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    text,
                    min(1.0, self._link_characters / len(text)),
                    self._stack[-1].element,
                )
            )
        self._pieces, self._link_characters = [], 0

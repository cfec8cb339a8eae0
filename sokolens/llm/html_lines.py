"""Parse a web page into its visible lines of text and the block elements that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, for elements whose end tags are optional.
IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICIT_CLOSE_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and keywords in class, id and role attributes, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)

# Classes that describe a state or a topic instead of the element, such as `has-sidebar` and `tag-cookies`.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A line's text, the index of its innermost block, and the number of its characters inside links."""

    text: str
    block: int
    link_chars: int


@dataclass
class Block:
    """A block element spanning the lines from `start` (inclusive) to `end` (exclusive)."""

    tag: str
    classes: str
    parent: int
    start: int
    end: int = 0
    is_article: bool = False
    is_furniture: bool = False

    def holds(self, line_index: int | None) -> bool:
        return line_index is not None and self.start <= line_index < self.end


@dataclass
class Page:
    """A parsed page. Blocks are in document order, and the first is the root block spanning the whole page."""

    title: str = ""
    lines: list[Line] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=lambda: [Block("html", "", 0, 0)])


class _OpenElement(NamedTuple):
    tag: str
    block: int
    hidden: bool


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page()
        self._open = [_OpenElement("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].hidden:
                self._end_line()
            return
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        _, block_index, parent_hidden = self._open[-1]
        if tag in BLOCK_TAGS:
            if not parent_hidden:
                self._end_line()
            block_index = self._add_block(tag, attributes)
        hides_content = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        self._open.append(
            _OpenElement(
                tag,
                block_index,
                parent_hidden or bool(hides_content and tag not in ("html", "body")),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data)
        elif self._open[-1].tag == "title" and not self._open_tags["svg"]:
            self.page.title += data

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close_innermost()
        self.page.blocks[0].end = len(self.page.lines)

    def _add_block(self, tag: str, attributes: dict[str, str]) -> int:
        block = Block(
            tag, attributes.get("class", ""), self._open[-1].block, len(self.page.lines)
        )
        words = set()
        if attributes and tag != "body" and tag not in HEADING_TAGS:
            names = _MODIFIER_CLASS_PATTERN.sub(
                "",
                f"{block.classes} {attributes.get('id', '')} {attributes.get('role', '')}",
            )
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        is_site_header = tag == "header" and not (
            self._open_tags["article"] or self._open_tags["main"]
        )
        block.is_furniture = (
            is_site_header
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
        block.is_article = tag == "article" or attributes.get("role") == "article"
        self.page.blocks.append(block)
        return len(self.page.blocks) - 1

    def _close_implied(self, tag: str) -> None:
        while (
            innermost := self.page.blocks[self._open[-1].block].tag
        ) == "p" or innermost in IMPLICIT_CLOSE_TAGS.get(tag, ()):
            self.handle_endtag(innermost)

    def _close_innermost(self) -> str:
        tag, block_index, hidden = self._open[-1]
        if tag in BLOCK_TAGS:
            if not hidden:
                self._end_line()
            self.page.blocks[block_index].end = len(self.page.lines)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.lines.append(
                Line(text, self._open[-1].block, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0


def parse_page(html: str | None) -> Page:
    """Parse HTML into lines, splitting at block elements and line breaks. Malformed markup is tolerated.

    Character references are decoded and whitespace is collapsed to single spaces. Scripts, styles, form
    controls, comments and hidden elements produce no text.
    """
    parser = _LineParser()
    # Browsers treat marked sections as comments, whereas `HTMLParser` rejects those it doesn't recognise.
    parser.feed((html or "").removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    parser.close()
    return parser.page

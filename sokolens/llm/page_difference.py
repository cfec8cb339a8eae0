"""Main content extraction by removing the lines that a page shares with its nearest neighbours.

Diffing detects a site's static template regardless of markup. It can't detect boilerplate that varies
between pages, such as rotating adverts and reader comments. That is removed if the markup identifies it,
or if it lies outside the block where the page's unique text is concentrated.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, compress
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from sokolens.llm.alignment import longest_common_subsequence
from sokolens.llm.html_lines import HEADING_TAGS, Block, Page

# Two articles can share a sentence by chance, so removing one from the article requires this many matching pages.
MIN_REFERENCE_PAGES = 3

CONTAINER_TAGS = frozenset("article body div html main section td".split())
MAX_LINK_DENSITY = 0.7
HEADLINE_BONUS = 3

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*\d*\W*(?:reader |user |leser)?(?:comments|replies|responses|kommentare|commentaires|comentarios)\W*\d*\W*",
    re.IGNORECASE,
)
_MAX_HEADING_CHARS = 40


def _get_titles(page: Page) -> list[str]:
    return [
        page.title,
        *(line.text for line in page.lines if page.blocks[line.block].tag == "h1"),
    ]


def _build_line_mask(blocks: Iterable[Block], n_lines: int) -> list[bool]:
    """Return a boolean mask of the lines contained in any of the blocks."""
    depth_deltas = [0] * (n_lines + 1)
    for block in blocks:
        depth_deltas[block.start] += 1
        depth_deltas[block.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="surrogatepass"))


class PageFingerprint(NamedTuple):
    """Features for comparing pages: each line's hash and prose length, plus hashes of the titles and all prose."""

    lines: list[int]
    prose: list[int]
    titles: int | None
    digest: int

    @classmethod
    def of(cls, page: Page) -> PageFingerprint:
        line_hashes = [_hash_text(line.text) for line in page.lines]
        boilerplate_mask = _build_line_mask(
            (block for block in page.blocks if block.is_furniture), len(line_hashes)
        )
        prose_chars = [
            0 if is_boilerplate else len(line.text) - line.link_chars
            for line, is_boilerplate in zip(page.lines, boilerplate_mask)
        ]
        prose_chars = (
            prose_chars if any(prose_chars) else [len(line.text) for line in page.lines]
        )
        titles = _get_titles(page)
        digest = _hash_text(
            repr(list(compress(zip(line_hashes, prose_chars), prose_chars)))
        )
        return cls(
            line_hashes,
            prose_chars,
            _hash_text(repr(titles)) if any(titles) else None,
            digest,
        )

    def _shares_titles(self, other: PageFingerprint) -> bool:
        return self.titles is not None and self.titles == other.titles

    def has_witness(self, other: PageFingerprint) -> bool:
        """Return whether `other` is a valid reference page for detecting this page's template.

        Empty pages and pages with the same article are not. A page has the same article if it contains
        all of this page's prose, or shares its titles and most of its prose.
        """
        if not (self.lines and other.lines):
            return False
        prose_hashes = compress(self.lines, self.prose)
        other_hashes = iter(other.lines)
        if not self._shares_titles(other):
            return not all(line_hash in other_hashes for line_hash in prose_hashes)
        prose_chars = list(filter(None, self.prose))
        return (
            sum(
                prose_chars[index]
                for index in longest_common_subsequence(list(prose_hashes), other.lines)
            )
            <= sum(prose_chars) / 2
        )

    def is_copy(self, other: PageFingerprint) -> bool:
        """Return whether the pages are duplicates, meaning each contains the other's article."""
        if self.digest == other.digest:
            return True
        return self._shares_titles(other) and not (
            self.has_witness(other) or other.has_witness(self)
        )


class _ContentLayout:
    """The layout of a page's unique text: non-link text that is not shared with any reference page."""

    def __init__(self, page: Page, match_counts: Counter[int]):
        self.lines = page.lines
        self.blocks = page.blocks
        self.sharers = match_counts
        self.links_before = [0, *accumulate(line.link_chars for line in self.lines)]
        self.chars_before = [0, *accumulate(len(line.text) for line in self.lines)]
        self.marked_starts = [
            block.start
            for block in self.blocks
            if block.is_furniture and block.start < block.end
        ]
        self._exclude([])
        self._exclude([block for block in self.blocks if self._is_furniture(block)])

    def article_lines(self) -> list[int]:
        """Return line indices of the marked article, or else the smallest block with the headline and densest text."""
        main_block = self._densest_container()
        region = self._marked_article() or self._enclosing(main_block)
        if not region.holds(main_block.start):
            main_block = region
        boilerplate_mask = _build_line_mask(
            (block for block in self.blocks if self._is_box(block, main_block)),
            len(self.lines),
        )
        return [
            index
            for index in range(region.start, region.end)
            if not (self.excluded[index] or boilerplate_mask[index])
        ]

    def _exclude(self, blocks: list[Block]) -> None:
        self.excluded = _build_line_mask(blocks, len(self.lines))
        unique_mask = [
            not (self.sharers[index] or excluded)
            for index, excluded in enumerate(self.excluded)
        ]
        self.own = [
            (len(line.text) - line.link_chars) * is_unique
            for line, is_unique in zip(self.lines, unique_mask)
        ]
        self.own_before = [0, *accumulate(self.own)]
        headline_indices = (
            index
            for index, line in enumerate(self.lines)
            if self.blocks[line.block].tag == "h1"
        )
        self.headline = next(
            (index for index in headline_indices if unique_mask[index]), None
        )

    def _own_share(self, block: Block) -> float:
        return (self.own_before[block.end] - self.own_before[block.start]) / max(
            1, self.own_before[-1]
        )

    def _bonus(self, block: Block) -> int:
        return HEADLINE_BONUS if block.holds(self.headline) else 1

    def _is_wrapper(self, block: Block) -> bool:
        """Return whether a block marked as boilerplate actually wraps the page content, as some forms do.

        A wrapper contains the headline and most of the unique text, or other marked blocks and nearly all of it.
        """
        n_marked = bisect_left(self.marked_starts, block.end) - bisect_left(
            self.marked_starts, block.start
        )
        unique_fraction = self._own_share(block)
        return (
            unique_fraction > 0.5
            and block.holds(self.headline)
            or unique_fraction > 0.9
            and n_marked > 1
        )

    def _is_furniture(self, block: Block) -> bool:
        if block.is_furniture:
            return not self._is_wrapper(block)
        if (
            block.tag not in ("div", "section")
            or block.end - block.start < 2
            or block.holds(self.headline)
        ):
            return False
        heading = self.lines[block.start].text
        return len(heading) <= _MAX_HEADING_CHARS and bool(
            _COMMENTS_HEADING_PATTERN.fullmatch(heading)
        )

    def _densest_container(self) -> Block:
        """Return the multi-line container with the most unique text, excluding text in nested containers."""
        container_indices = [0] * len(self.blocks)
        for index, block in enumerate(self.blocks):
            is_container = block.tag in CONTAINER_TAGS and block.end - block.start > 1
            container_indices[index] = (
                index if is_container else container_indices[block.parent]
            )
        char_counts = Counter({0: 0})
        for line, n_chars in zip(self.lines, self.own):
            char_counts[container_indices[line.block]] += n_chars
        return self.blocks[
            max(
                char_counts,
                key=lambda index: char_counts[index] * self._bonus(self.blocks[index]),
            )
        ]

    def _marked_article(self) -> Block | None:
        """Return the best block marked up as an article, if any.

        Teasers and comments use the same markup, so it must contain the headline or over a third of the unique text.
        """
        article_blocks = (block for block in self.blocks if block.is_article)
        candidates = (
            block
            for block in article_blocks
            if block.holds(self.headline) or self._own_share(block) > 1 / 3
        )
        return max(
            candidates,
            key=lambda block: (block.holds(self.headline), self._own_share(block)),
            default=None,
        )

    def _is_twin(self, block: Block, main_block: Block) -> bool:
        """Return whether the block is a sibling of `main_block` with the same style, as article sections are."""
        is_styled = (
            main_block.classes
            or main_block.tag == "section"
            or not main_block.holds(self.headline)
        )
        return bool(is_styled) and (block.parent, block.tag, block.classes) == (
            main_block.parent,
            main_block.tag,
            main_block.classes,
        )

    def _enclosing(self, main_block: Block) -> Block:
        required_lines = [
            block.start
            for block in self.blocks
            if self._is_twin(block, main_block) and self._own_share(block)
        ]
        required_lines += [] if self.headline is None else [self.headline]
        region = main_block
        for line in required_lines:
            while not region.holds(line):
                region = self.blocks[region.parent]
        return region

    def _is_box(self, block: Block, main_block: Block) -> bool:
        """Return whether the block is a link list, or a secondary container that starts with a template line."""
        contains_main = block.start <= main_block.start and main_block.end <= block.end
        if (
            block.tag not in CONTAINER_TAGS
            or block.start == block.end
            or contains_main
            or block.holds(self.headline)
        ):
            return False
        link_chars = self.links_before[block.end] - self.links_before[block.start]
        if link_chars > MAX_LINK_DENSITY * (
            self.chars_before[block.end] - self.chars_before[block.start]
        ):
            return True
        is_article_section = (
            block.tag in ("section", "td")
            and not block.classes
            or block.classes
            and self._is_twin(block, main_block)
        )
        return self.sharers[block.start] > 0 and not is_article_section


def extract_article_text(page: Page, neighbours: Sequence[Page]) -> str:
    """Return the page's article as newline-separated text, without template lines shared with its neighbours."""
    fingerprint = PageFingerprint.of(page)
    return extract_unique_text(
        page,
        fingerprint,
        list(filter(fingerprint.has_witness, map(PageFingerprint.of, neighbours))),
    )


def extract_unique_text(
    page: Page, fingerprint: PageFingerprint, references: Sequence[PageFingerprint]
) -> str:
    """Extract text as `extract_article_text` does, given fingerprints of the page and its reference pages."""
    match_counts = Counter(
        index
        for reference in references
        for index in longest_common_subsequence(fingerprint.lines, reference.lines)
    )
    line_indices = _ContentLayout(page, match_counts).article_lines()

    def get_style(index: int) -> tuple[str, str]:
        block = page.blocks[page.lines[index].block]
        return block.tag, block.classes

    prose_styles = {
        get_style(index) for index in line_indices if not match_counts[index]
    } | {(tag, "") for tag in HEADING_TAGS}

    def is_template(index: int) -> bool:
        return match_counts[index] >= (
            max(len(references), MIN_REFERENCE_PAGES)
            if get_style(index) in prose_styles
            else 1
        )

    return "\n".join(
        page.lines[index].text for index in line_indices if not is_template(index)
    )

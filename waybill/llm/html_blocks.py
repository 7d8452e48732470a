"""Parse possibly malformed HTML into text blocks and extract features from each block, its neighbours and ancestors."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from waybill.llm.arrays import changes, offsets, row_indices

FEATURES = (
    "in_furniture",
    "in_header",
    "in_article",
    "article_elsewhere",
    "heading_level",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
)

# HTML element categories: block-level, void, raw text, and elements that display no prose.
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = {*_HEADINGS} | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in class, id and role attributes, that identify the sections of a page.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login menu
    modal nav navbar navigation newsletter notice pager pagination paywall popup promo recommended related replies reply
    respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_WORDS = {"header", "masthead", "topbar"}
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# How strongly a tag indicates the article container; a class or id match has rank 1.
_ARTICLE_RANKS = {"main": 2, "article": 3}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to 8 digits, more than any code point has. Longer numbers could exceed Python's int conversion limit.
_NUMERIC_CHAR_REF = re.compile(r"(?<=&#)0*+([0-9]{0,8})[0-9]*+(?<=[0-9])")


@dataclass(slots=True)
class _Region:
    """An element whose markup indicates a semantic role. After parsing, it also inherits its ancestors' roles."""

    parent: _Region | None = None
    is_furniture: bool = False
    is_header: bool = False
    article_rank: int = 0
    holds_title: bool = False
    words: int = 0


class _Element(NamedTuple):
    tag: str
    region: _Region
    block_tag: str = ""
    heading_level: int = 0
    is_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    words: int
    link_density: float
    element: _Element


class _BlockParser:
    """A single-pass, linear-time parser for one HTML page."""

    def __init__(self) -> None:
        self.regions = [_Region()]
        self.stack = [_Element("", self.regions[0])]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.texts: list[str] = []
        self.link_texts: list[str] = []

    def read(self, page: str) -> list[Block]:
        """Parse a page and return its blocks in document order."""
        offset = 0
        while match := _MARKUP.search(page, offset):
            self._add_text(page[offset : match.start()])
            offset = match.end()
            closing_slash, tag, raw_attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._close(tag)
            elif raw_attributes.endswith("/") and (
                tag in _RAW_TEXT_END_PATTERNS or tag in _HIDDEN_TAGS
            ):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, offset)
                offset = end_match.end() if end_match else len(page)
            elif tag not in _VOID_TAGS:
                self._open(tag, raw_attributes)
        self._add_text(page[offset:])
        self._end_block()
        self._settle_regions()
        return self.blocks

    def _add_text(self, text: str) -> None:
        if text and not self.stack[-1].is_unseen:
            if "&#" in text:
                text = _NUMERIC_CHAR_REF.sub(lambda match: match[1] or "0", text)
            self.texts.append(html.unescape(text))
            if self.stack[-1].is_link:
                self.link_texts.append(self.texts[-1])

    def _end_block(self) -> None:
        if words := "".join(self.texts).split():
            n_link_words = len(" ".join(self.link_texts).split())
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(1.0, n_link_words / len(words)),
                    self.stack[-1],
                )
            )
            self.stack[-1].region.words += len(words)
        self.texts, self.link_texts = [], []

    def _close(self, tag: str) -> None:
        while self.open_tags[tag]:
            if self.stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            (enclosing_tag := self.stack[-1].block_tag) == "p"
            or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close(enclosing_tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self.stack[-1]
        region = (
            self._region_of(tag, attributes, parent.region)
            if is_block
            else parent.region
        )
        region.holds_title |= tag in ("h1", "main")
        is_hidden = tag not in ("html", "body") and (
            "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        self.open_tags[tag] += 1
        self.stack.append(
            _Element(
                tag,
                region,
                block_tag=tag if is_block else parent.block_tag,
                heading_level=(
                    _HEADINGS.get(tag, 0) if is_block else parent.heading_level
                ),
                is_link=parent.is_link or (tag == "a" and "href" in attributes),
                is_unseen=parent.is_unseen or is_hidden or tag in _HIDDEN_TAGS,
            )
        )

    def _region_of(
        self, tag: str, attributes: dict[str, str], parent: _Region
    ) -> _Region:
        keywords = set()
        if attributes and tag not in ("html", "body", *_HEADINGS):
            hint_text = _QUALIFIER.sub(
                "",
                " ".join(
                    attributes.get(name, "")
                    for name in ("class", "id", "role", "itemprop")
                ),
            )
            keywords = set(map(str.lower, _NAME_WORD.findall(hint_text)))
        is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_header = tag == "header" or not keywords.isdisjoint(_HEADER_WORDS)
        article_rank = _ARTICLE_RANKS.get(
            tag, int(not is_header and not keywords.isdisjoint(_ARTICLE_WORDS))
        )
        if not (is_boilerplate or is_header or article_rank):
            return parent
        self.regions.append(_Region(parent, is_boilerplate, is_header, article_rank))
        return self.regions[-1]

    def _settle_regions(self) -> None:
        root, *descendants = self.regions
        for region in reversed(descendants):
            region.parent.words += region.words
            region.parent.holds_title |= region.holds_title
        for region in descendants:
            # Some sites wrap the whole page in a form, or in a container named after its sidebar.
            is_wrapper = region.holds_title and 2 * region.words > root.words
            region.is_furniture = region.parent.is_furniture or (
                region.is_furniture and not is_wrapper
            )
            region.is_header = region.parent.is_header or (
                region.is_header and not is_wrapper
            )
            region.article_rank = max(region.article_rank, region.parent.article_rank)


def flatten(page: str) -> list[Block]:
    """Return the visible text blocks of a page in document order."""
    return _BlockParser().read(page.removeprefix("\ufeff"))


def extract_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a matrix of `FEATURES` with one row per block across all pages. Features of a missing neighbour are 0."""
    block_features = np.array(
        [row for blocks in pages for row in _block_features(blocks)], float
    ).reshape(-1, len(FEATURES) - 4)
    is_page_start = changes(row_indices(offsets(list(map(len, pages)))))[:, None]
    text_features = block_features[:, -2:]
    previous_features = np.where(is_page_start, 0, np.roll(text_features, 1, axis=0))
    next_features = np.roll(np.where(is_page_start, 0, text_features), -1, axis=0)
    return np.hstack([block_features, previous_features, next_features])


def _block_features(blocks: Sequence[Block]) -> list[tuple]:
    # The highest-ranked regions form the article. Blocks outside it get its share of non-boilerplate words as a feature.
    words_by_rank: Counter[int] = Counter()
    for block in blocks:
        if not block.element.region.is_furniture:
            words_by_rank[block.element.region.article_rank] += block.words
    max_rank = max([1, *words_by_rank])
    article_share = words_by_rank[max_rank] / max(1, words_by_rank.total())
    rows = []
    for _, n_words, link_density, element in blocks:
        in_article = (
            element.region.article_rank >= max_rank and not element.region.is_furniture
        )
        region_features = (
            element.region.is_furniture,
            element.region.is_header,
            in_article,
            0 if in_article else article_share,
        )
        rows.append((*region_features, element.heading_level, link_density, n_words))
    return rows

"""Parse an HTML page into a flat list of text blocks, each with structural features."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from lanewatch.llm.texts import map_texts

BLOCK_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),  # fraction of the block's characters that are inside links
        "is_heading": pa.bool_(),
        "is_paragraph": pa.bool_(),
        "article_hint": pa.int32(),  # 2 inside an element marked as an article, 1 in the main content area, else 0
        "in_furniture": pa.bool_(),  # inside an element marked as boilerplate, such as a menu or an ad
        "section_share": pa.float64(),  # non-link word count of its section, relative to the page's largest section
        "under_headline": pa.bool_(),  # is the page's headline, or is in the section whose prose follows it
    }
)
_BLOCK_TYPE = (
    "struct<text string, words int, link_density double, is_heading boolean, is_paragraph boolean, "
    "article_hint int, in_furniture boolean, section_share double, under_headline boolean>"
)

# Element categories, based on the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set("blockquote p pre".split())
_SECTION_TAGS = set(
    "article aside body center dialog div footer form header main nav section td".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _SECTION_TAGS
_BLOCK_TAGS |= set(
    "address caption dd details dl dt fieldset figcaption figure hr html legend li menu ol".split()
)
_BLOCK_TAGS |= set("summary table tbody tfoot th thead tr ul".split())
# Elements implicitly closed by a sibling's start tag, and the containers that limit the scope of that rule.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_LIST_TAGS = set("dl menu ol table ul".split())

# Tags, roles, classes and ids that commonly mark article content or boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_ARTICLE_HINTS = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"copyright|crumbs|dialog|disclaimer|discussion|foot(?:er)?|gdpr|legal|login|masthead|menu(?:bar)?|modal|"
    r"nav(?:bar|igation)?|newsletter|notice|pager|pagination|popup|promo\w*|related|repl(?:y|ies)|search|"
    r"shar(?:e|ing)|side(?:bar)?|signup|social|sponsor\w*|subscribe|tags|toolbar|topbar|widget)\b"
)
_HEADER_NAME_PATTERN = re.compile(r"\bhead(?:er)?\b")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Minimum word count of a lead paragraph. Shorter blocks after a headline may be bylines or dates.
_LEAD_WORDS = 10


def extract_text_blocks(column: str | Column = "html") -> Column:
    """Return a page's text blocks (`BLOCK_ARROW_TYPE`) in document order, or an empty array for null input.

    Character references are decoded. Whitespace collapses to a single space, or to a single newline for `<br>`.
    """
    return map_texts(_parse_pages, f"array<{_BLOCK_TYPE}>", column)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_PageParser(html).blocks() for html in pages.to_pylist()],
        pa.list_(BLOCK_ARROW_TYPE),
    )


@dataclass(slots=True)
class _Furniture:
    """An element named like furniture. Some wrap the whole page: `<form>`, or `<div class="with-sidebar">`."""

    outer: "_Furniture | None"
    may_be_wrapper: bool
    holds_headline: bool = False
    words: int = 0
    counts: bool = True


@dataclass(slots=True, eq=False)
class _Section:
    """An element that groups blocks. Similar siblings share a `kind`, which is empty for a `<div>` without a class."""

    outer: "_Section | None" = None
    kind: str = ""

    def family(self) -> tuple:
        return (self.outer, self.kind) if self.kind else (self,)


@dataclass(slots=True)
class _ElementContext:
    """The state that text inherits from its ancestor elements."""

    section: _Section
    inner_section: _Section
    block_tag: str = "body"
    hidden: bool = False
    in_link: bool = False
    article_hint: int = 0
    furniture: _Furniture | None = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: _ElementContext

    def in_furniture(self) -> bool:
        return bool(self.context.furniture and self.context.furniture.counts)

    def prose_words(self) -> float:
        return 0 if self.in_furniture() else self.words * (1 - self.link_density)


def _discount_wrappers(candidates: list[_Furniture], total_words: int) -> None:
    """Unmark page wrappers as boilerplate and roll their content up to the parent. Parents must precede children."""
    for element in reversed(candidates):
        element.counts = not (
            element.may_be_wrapper
            and element.holds_headline
            and 4 * element.words > total_words
        )
        if element.outer and not element.counts:
            element.outer.words += element.words
            element.outer.holds_headline = True
    for element in candidates:
        element.counts |= bool(element.outer and element.outer.counts)


def _places(blocks: list[_Block]) -> list[tuple[float, bool]]:
    """Compute `(section_share, under_headline)` for each block."""
    block_counts, prose_words, sections = (
        Counter(block.context.section for block in blocks),
        Counter(),
        [],
    )
    headline_idx, lead_sections = None, {}
    for block_idx, block in enumerate(blocks):
        block_section = block.context.section
        is_paragraph = block.context.block_tag in _PARAGRAPH_TAGS
        # A classless <div> around a single paragraph is treated as part of its parent section.
        sections.append(
            block_section.outer
            if block_section.outer
            and not block_section.kind
            and block_counts[block_section] == 1
            and is_paragraph
            else block_section
        )
        prose_words[sections[-1]] += block.prose_words()
        if block.context.block_tag == "h1" and not block.in_furniture():
            headline_idx = block_idx
        elif headline_idx is not None and block.prose_words() >= _LEAD_WORDS:
            # The site name is often an <h1> too, but no prose follows it within its section.
            if sections[headline_idx] in (sections[-1], sections[-1].outer):
                lead_sections[headline_idx] = sections[-1]
            headline_idx = None

    headline_idx, lead_section = max(
        lead_sections.items(),
        key=lambda entry: prose_words[entry[1]],
        default=(None, None),
    )
    if lead_section and sections[headline_idx].family() != lead_section.family():
        # Merge similar sibling sections into one article when they follow the headline rather than contain it.
        prose_words[lead_section] = sum(
            word_count
            for section, word_count in prose_words.items()
            if section.family() == lead_section.family()
        )
        sections = [
            lead_section if section.family() == lead_section.family() else section
            for section in sections
        ]
    max_prose_words = max([1, *prose_words.values()])
    return [
        (
            prose_words[section] / max_prose_words,
            section is lead_section or block_idx == headline_idx,
        )
        for block_idx, section in enumerate(sections)
    ]


class _PageParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        root_section = _Section()
        self._open: list[tuple[str, _ElementContext]] = [
            ("", _ElementContext(root_section, root_section))
        ]
        self._depths: dict[str, list[int]] = {}
        self._furniture: list[_Furniture] = []
        self._lines: list[list[str]] = [[]]
        self._linked = 0
        self._done: list[_Block] = []
        self.feed(html)
        # Buffered input that starts like a tag is truncated markup, so do not flush it as text.
        if not re.match(r"<[!/?a-zA-Z]", self.rawdata):
            self.close()
        self._end_block()

    def blocks(self) -> list[tuple]:
        _discount_wrappers(self._furniture, sum(block.words for block in self._done))
        rows = []
        for block, section_features in zip(
            self._done, _places(self._done), strict=True
        ):
            tag = block.context.block_tag
            hint = block.context.article_hint
            rows.append(
                (
                    *block[:3],
                    tag in _HEADING_TAGS,
                    tag in _PARAGRAPH_TAGS,
                    hint,
                    block.in_furniture(),
                    *section_features,
                )
            )
        return rows

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._open[-1][1].hidden:
            self._lines.append([])
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS and not self._depth_of(_NON_TEXT_TAGS):
            self.handle_endtag("p")
            if (
                sibling_depth := self._depth_of(_IMPLICITLY_CLOSED_BY.get(tag, set()))
            ) > self._depth_of(_LIST_TAGS):
                self._close_from(sibling_depth)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append((tag, self._context_inside(tag, dict(attrs))))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][1].hidden:
            self._end_block()
        if tag in self._depths:
            self._close_from(self._depths[tag][-1])

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.hidden:
            self._lines[-1].append(data)
            self._linked += len("".join(data.split())) if context.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _depth_of(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open[-1][0]
            if tag in _BLOCK_TAGS and not self._open[-1][1].hidden:
                self._end_block()
            self._open.pop()
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _context_inside(
        self, tag: str, attributes: dict[str, str | None]
    ) -> _ElementContext:
        parent = self._open[-1][1]
        if (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            return replace(parent, hidden=True)
        if tag not in _BLOCK_TAGS:
            return (
                replace(parent, in_link=True)
                if tag == "a" and "href" in attributes
                else parent
            )
        context = replace(parent, block_tag=tag, section=parent.inner_section)
        if tag in _SECTION_TAGS:
            context.inner_section = _Section(
                context.section,
                tag if tag == "section" else attributes.get("class") or "",
            )
        attr_values = (
            []
            if tag in ("html", "body")
            else [attributes.get(name) or "" for name in ("class", "id", "role")]
        )
        names = " ".join(_NAME_PART_PATTERN.findall(" ".join(attr_values))).lower()
        # A page header is boilerplate, whereas an article header contains the headline.
        is_header = tag == "header" or bool(_HEADER_NAME_PATTERN.search(names))
        if (
            tag in _BOILERPLATE_TAGS
            or _BOILERPLATE_NAME_PATTERN.search(names)
            or (is_header and not parent.article_hint)
        ):
            context.furniture = _Furniture(
                parent.furniture,
                tag in ("div", "form", "main", "article") and not is_header,
            )
            self._furniture.append(context.furniture)
        context.article_hint = max(
            parent.article_hint,
            *(_ARTICLE_HINTS.get(name, 0) for name in (tag, *names.split())),
        )
        if context.furniture and tag in ("h1", "main"):
            context.furniture.holds_headline = True
        return context

    def _end_block(self) -> None:
        lines = [words for line in self._lines if (words := "".join(line).split())]
        if lines:
            text, words = "\n".join(map(" ".join, lines)), sum(map(len, lines))
            context = self._open[-1][1]
            self._done.append(
                _Block(text, words, self._linked / (len(text) - words + 1), context)
            )
            if context.furniture:
                context.furniture.words += words
        self._lines, self._linked = [[]], 0

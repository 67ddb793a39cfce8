"""Extract the main text of web pages using the line-block distribution algorithm.

After markup and boilerplate are removed, a page is represented as a list of lines: one per text
block, with blank lines at container boundaries. Text length summed over a sliding window of lines
rises sharply where an article begins and drops to zero where it ends.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import compress, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import iter_texts


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 240) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text``, without a shuffle.

    A region is a run of lines whose text length, summed over ``window`` lines, stays above zero. The
    main region is kept along with its title and the rest of its container. Regions of similar size
    and markup are also kept if their window sum reaches ``surge`` characters. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Null, empty and textless pages produce an empty string. Long or malformed pages are parsed in
    full. Rows are processed independently and other columns are preserved, except that an existing
    ``text`` column is overwritten. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, window, surge) for html in iter_texts(htmls)], pa.string()
        )

    return pages.withColumn("text", extract_text_udf("html")).drop("html")


def main_text(html: str, window: int = 3, surge: int = 240) -> str:
    regions = _find_text_regions(_lines(_extract_content_blocks(html), window), window)
    if not regions:
        return ""
    main = max(regions, key=lambda region: region.merit(surge))

    def should_keep(region: _TextRegion, next_region: _TextRegion | None) -> bool:
        is_title = (
            next_region is main and region.blocks[0].is_heading and not main.has_heading
        )
        is_continuation = (
            region.container is main.container and main.container.parent is not None
        )
        is_similar = (
            region.container.style == main.container.style
            and 2 * region.weight >= main.weight
        )
        return (
            region is main
            or is_title
            or is_continuation
            or (is_similar and region.peak >= surge)
        )

    selected_regions = compress(
        regions, map(should_keep, regions, [*regions[1:], None])
    )
    return "\n".join(
        block.text for region in selected_regions for block in region.blocks
    )


class _TextRegion:
    """A run of consecutive lines with nonzero window sums."""

    def __init__(self, blocks: list[_Block], peak: int):
        self.blocks = blocks
        self.peak = peak
        self.weight = _total_weight(blocks)
        self.has_heading = any(block.is_heading for block in blocks)
        self.container = max(blocks, key=lambda block: block.weight).element.container

    def merit(self, surge: int) -> int:
        """Score by text length, doubled if the peak reaches ``surge`` and doubled if there is an h1."""
        return self.weight * (1 + (self.peak >= surge)) * (1 + self.has_heading)


def _find_text_regions(lines: list[_Block | None], window: int) -> list[_TextRegion]:
    lengths = [line.weight if line else 0 for line in lines]
    sums = [sum(lengths[i : i + window]) for i in range(len(lines))]
    runs = (
        list(run)
        for has_text, run in groupby(range(len(lines)), lambda i: sums[i] > 0)
        if has_text
    )
    return [
        _TextRegion([lines[i] for i in run if lengths[i]], max(sums[i] for i in run))
        for run in runs
    ]


# HTML tags grouped by role.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote body br caption dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary table th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote p td th".split())
_WRAPPER_TAGS = frozenset("article div form section".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORD_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?"
    r"|header|masthead|topbar|footer|contentinfo|copyright|side|sidebar|complementary|widgets?|related"
    r"|share|social|notice|alert|cookies?|consent|popup|modal|newsletter|subscribe|search|pagination"
    r"|dialog|comments?|reply|replies)(?![a-z])"
)
_BOILERPLATE_EXEMPT_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|with|without|no)[-_]\S*|(?:article|entry|post)\Wheader)"
)

# Every branch consumes the input it scans, even if unterminated, so parsing takes linear time.
_TAG_BODY_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_TAG_BODY_PATTERN})>?|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class _Element:
    tag: str
    parent: _Element | None = None
    furniture: bool = False
    style: str = ""
    depth: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    has_headline: bool = False
    container: _Element | None = None
    story: _Element | None = None


class _Block(NamedTuple):
    text: str
    link_chars: int
    element: _Element
    is_heading: bool

    @property
    def weight(self) -> int:
        """Text length, or 0 for a non-prose block with high link density, which is treated as navigation."""
        in_prose = self.is_heading or (
            self.element.story is not None and self.element.tag in _PROSE_TAGS
        )
        return (
            len(self.text) if in_prose or self.link_chars < 0.6 * len(self.text) else 0
        )


def _is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    """Check if the tag or attributes indicate boilerplate. Article headers hold the title and are exempt."""
    if tag in _BOILERPLATE_TAGS and not (in_content and tag == "header"):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or re.search(
        r"display:\s*none|visibility:\s*hidden", values.get("style", "")
    ):
        return True
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = _BOILERPLATE_EXEMPT_PATTERN.sub(
        "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    )
    keywords = set(_BOILERPLATE_KEYWORD_PATTERN.findall(words))
    return tag not in _HEADING_TAGS and bool(
        keywords - {"header"} if in_content else keywords
    )


class _HtmlBlockParser:
    """Parse a page into text blocks, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self, html: str):
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._stack = list(self.elements)
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._muted = 0
        self._holder = self.elements[0]
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._muted:
            self._parts.append(
                text := unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            )
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._holder
            element.n_blocks += 1
            element.n_chars += len(text)
            self.blocks.append(
                _Block(text, self._link_chars, element, element.tag == "h1")
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._holder.tag == "p":
                self._end("p")
            if tag in _SIBLING_CLOSED_TAGS and self._holder.tag == tag:
                self._end(tag)
        is_ignorable = (
            "href" not in attributes.lower() if tag == "a" else attributes.endswith("/")
        )
        if tag in _VOID_TAGS or (is_ignorable and tag not in _BLOCK_TAGS):
            return
        in_content = bool(self._open["article"] or self._open["main"])
        element = _Element(
            tag,
            self._holder,
            _is_boilerplate(tag, attributes, in_content),
            tag + attributes,
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            element.has_headline = tag in ("h1", "main")
            self.elements.append(element)
            self._holder = element
        else:
            self._muted += element.furniture

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_open_count = max(0, self._open[tag] - 1)
        while self._open[tag] > target_open_count:
            element = self._stack[-1]
            if element.tag not in _BLOCK_TAGS:
                self._muted -= element.furniture
            elif tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS:
                self._holder = element.parent
            else:
                return
            self._open[self._stack.pop().tag] -= 1


def _extract_content_blocks(html: str) -> list[_Block]:
    """Return the non-boilerplate blocks, limited to ``<article>`` or ``<main>`` if it holds the content."""
    page = _HtmlBlockParser(html)
    root, *elements = page.elements
    for element in reversed(elements):
        element.parent.n_blocks += element.n_blocks
        element.parent.n_chars += element.n_chars
        element.parent.has_headline |= element.has_headline
    root.container = root
    for element in elements:
        parent, tag = element.parent, element.tag
        # A form or misleadingly named wrapper around the headline and most of the text is not boilerplate.
        wraps_page = (
            tag in _WRAPPER_TAGS
            and element.has_headline
            and 2 * element.n_chars > root.n_chars
        )
        element.furniture = parent.furniture or (element.furniture and not wraps_page)
        in_article = parent.story is not None and parent.story.tag == "article"
        element.story = (
            element if tag in ("article", "main") and not in_article else parent.story
        )
        # Descendants of an <article> and sections without attributes inherit their parent's container.
        is_container = (
            tag in _CONTAINER_TAGS and not in_article and element.style != "section"
        )
        element.container = element if is_container else parent.container
        element.depth = parent.depth + is_container
    blocks = [block for block in page.blocks if not block.element.furniture]
    for tag in ("article", "main"):
        tag_blocks = [
            block
            for block in blocks
            if block.element.story and block.element.story.tag == tag
        ]
        has_title = any(block.is_heading for block in tag_blocks)
        if tag_blocks and (
            has_title or 3 * _total_weight(tag_blocks) >= _total_weight(blocks)
        ):
            return tag_blocks
    return blocks


def _total_weight(blocks: list[_Block]) -> int:
    return sum(block.weight for block in blocks)


def _lines(blocks: list[_Block], window: int) -> list[_Block | None]:
    """Return the blocks with a blank line inserted for each container boundary between them.

    A multi-block container adds two blank lines, since a single-block one may be just a paragraph.
    """
    lines: list[_Block | None] = []
    for block in blocks:
        if lines:
            left = lines[-1].element.container
            right = block.element.container
            n_blanks = 0
            while left is not right and n_blanks < window:
                left, right = sorted(
                    (left, right), key=lambda container: container.depth
                )
                right, n_blanks = right.parent.container, n_blanks + min(
                    right.n_blocks, 2
                )
            lines += [None] * n_blanks
        lines.append(block)
    return lines

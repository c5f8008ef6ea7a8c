"""Extract the main text of web pages with a two-pass, rule-based block classifier.

A page is split into blocks at block-level tags. The first pass classifies each block by its stop-word
density, length and link density. The second pass resolves ambiguous blocks from their nearest good or
bad neighbours. The approach follows Pomikálek, "Removing Boilerplate and Duplicate Content
from Web Corpora" (2011). Between the passes, labels that conflict with the markup become ambiguous, leaving them
to the second pass. Markup alone rejects an element only if it is clearly boilerplate, such as a menu or an advert.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from groundtime.llm.frames import UNSPACED_SCRIPT_RANGES, sanitise_utf8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his if in is it its not of on or she so that the
    their there they this to was we were which will with would you
    als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie sind und von zu
    à au aux avec ce dans de du elle en est et il la le les ne nous ou par pas pour que qui sont sur un une
    al como con del el lo las los más no para pero por se su sus una y
    """.split())

# HTML tags, grouped by how the parser treats them.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("div section td".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Keywords in a class, id or ARIA role that indicate definite boilerplate, possible boilerplate, or only layout.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement breadcrumb breadcrumbs comments complementary consent contentinfo cookie cookies
    footer masthead nav navbar newsletter popup promo replies sidebar sponsored subscribe""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert banner comment dialog menu modal navigation notice related reply search share social sponsor widget".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content form icons inner item items js
    left link links list main page panel post posts right section site slot stories text top wrap wrapper""".split()
)
_SENTENCE_END = re.compile("[.!?。！？।؟][\"'”’»)」]*$")
_UNSPACED = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]")
_BEYOND_LATIN = re.compile(r"[^\W\0-\u024f\u1e00-\u1eff]")
_ATTR_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)-\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

GOOD = "good"
BAD = "bad"
SHORT = "short"
NEARLY_GOOD = "nearly good"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; a character in a script without spaces counts as three."""

    max_link_density: float = 0.2
    max_article_link_density: float = 0.6
    short_length: int = 70
    long_length: int = 140
    low_stop_density: float = 0.15
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``heading`` is the heading level, ``article`` the id of the enclosing article or main element, and ``container``
    the id of the nearest element that groups blocks. ``is_furniture`` flags boilerplate. ``wrapper`` is the id of
    the nearest boilerplate element, if that is a form or is flagged only by its attributes. The level and the ids
    are 0 when not applicable. ``is_doubtful`` is set inside an element whose attributes suggest possible boilerplate.
    """

    text: str
    link_density: float
    heading: int = 0
    is_furniture: bool = False
    article: int = 0
    container: int = 0
    wrapper: int = 0
    is_doubtful: bool = False


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add a ``text`` column with each page's good blocks in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Pages are never truncated,
    and malformed markup is parsed on a best-effort basis. Null or empty HTML, or a page with no good block,
    yields an empty string. Rows are processed independently, so duplicates are kept and there is no shuffle.
    Other columns pass through, but an existing ``text`` column is replaced. Empty input yields empty output.
    """

    @arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), rules) for html in documents], pa.string()
        )

    return pages.withColumn("text", extract(sanitise_utf8(html_col)))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of one page."""
    blocks = _unmark_page_wrapper(_BlockParser.read(html))
    labels = [classify_block(block, rules) for block in blocks]
    if not {GOOD, NEARLY_GOOD} & {
        label
        for block, label in zip(blocks, labels, strict=True)
        if not block.is_furniture
    }:
        labels = [
            classify_block(block, rules, knows_language=False) for block in blocks
        ]
    blocks, has_article = _resolve_article_blocks(blocks, labels)
    adjusted_labels = [
        adjust_label_by_markup(block, label, has_article, rules)
        for block, label in zip(blocks, labels, strict=True)
    ]
    labels = resolve_ambiguous_labels(blocks, adjusted_labels)
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels, strict=True) if label == GOOD
    )


def classify_block(
    block: Block, rules: BlockRules, *, knows_language: bool = True
) -> str:
    """First pass: classify a block by link density, length and stop-word density.

    For non-Latin scripts, or languages that the stop words don't cover, sentence-ending punctuation
    satisfies the stop-word check.
    """
    text = block.text
    if block.link_density > rules.max_link_density:
        return BAD
    is_non_latin = not text.isascii() and 2 * len(_BEYOND_LATIN.findall(text)) > len(
        text
    )
    length = len(text) + 2 * len(_UNSPACED.findall(text)) if is_non_latin else len(text)
    if length < rules.short_length:
        return SHORT
    words = text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if (is_non_latin or not knows_language) and _has_sentence_ending(text):
        stop_density = 1
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return GOOD
    return NEARLY_GOOD if stop_density >= rules.low_stop_density else BAD


def adjust_label_by_markup(
    block: Block, label: str, page_has_article: bool, rules: BlockRules
) -> str:
    """Make a first-pass label ambiguous if the markup contradicts it, so that the second pass resolves it.

    This applies to good blocks outside the article and bad blocks inside it. Inside the article, a link-heavy block
    stays bad unless it is a heading or a sentence. In a possible boilerplate element, it stays bad regardless.
    """
    if block.is_furniture:
        return BAD
    if not block.article:
        if page_has_article:
            return SHORT if label == GOOD and not block.heading else BAD
        return NEARLY_GOOD if label == GOOD and block.is_doubtful else label
    if label != BAD:
        return label
    if block.is_doubtful:
        return BAD if block.link_density > rules.max_link_density else SHORT
    is_text = (
        block.link_density <= rules.max_article_link_density
        or block.heading
        or _has_sentence_ending(block.text)
    )
    return SHORT if is_text else BAD


def resolve_ambiguous_labels(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[str]:
    """Second pass: resolve ambiguous labels using the nearest good or bad block on each side.

    A short block needs two good neighbours, a nearly good block needs one, and a heading needs a good
    block after it. Inside an article, one good neighbour is enough for any block, boilerplate is skipped,
    and the article boundaries count as good.
    """

    def find_neighbour_labels(indices: Sequence[int]) -> list[str]:
        def propagate_label(label: str, pair: tuple[int, int]) -> str:
            previous, current = pair
            if blocks[current].article not in (0, blocks[previous].article):
                return GOOD
            is_article_boilerplate = (
                blocks[previous].article and blocks[previous].is_furniture
            )
            return (
                labels[previous]
                if labels[previous] in (GOOD, BAD) and not is_article_boilerplate
                else label
            )

        boundary_label = GOOD if blocks[indices[0]].article else BAD
        return list(
            accumulate(pairwise(indices), propagate_label, initial=boundary_label)
        )

    def resolve_label(
        block: Block, label: str, prev_label: str, next_label: str
    ) -> str:
        if label in (GOOD, BAD):
            return label
        if label == NEARLY_GOOD or block.article:
            return GOOD if GOOD in (prev_label, next_label) else BAD
        return next_label if block.heading or prev_label == next_label else BAD

    indices = range(len(blocks))
    return (
        list(
            map(
                resolve_label,
                blocks,
                labels,
                find_neighbour_labels(indices),
                reversed(find_neighbour_labels(indices[::-1])),
            )
        )
        if blocks
        else []
    )


def _has_sentence_ending(text: str) -> bool:
    return bool(_SENTENCE_END.search(text[-4:]))


def _unmark_page_wrapper(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate flag for an element that wraps the whole page, such as a page-level form.

    The element must contain most of the text, and the page must have no article or ``h1`` outside boilerplate. The
    element must also contain an ``h1`` or, if there are no headings outside boilerplate, an article with any heading.
    """
    content_blocks = [block for block in blocks if not block.is_furniture]
    if any(block.article or block.heading == 1 for block in content_blocks):
        return blocks
    lengths: Counter[int] = Counter()
    for block in blocks:
        lengths[block.wrapper] += len(block.text)
    is_untitled = not any(block.heading for block in content_blocks)
    titles = (
        block
        for block in blocks
        if block.heading == 1 or (block.heading and block.article and is_untitled)
    )
    titled_wrappers = {block.wrapper for block in titles} - {0}
    page_wrappers = {
        wrapper
        for wrapper, length in lengths.most_common(1)
        if 2 * length > lengths.total()
    } & titled_wrappers
    return [
        block._replace(is_furniture=False) if block.wrapper in page_wrappers else block
        for block in blocks
    ]


def _resolve_article_blocks(
    blocks: list[Block], labels: Sequence[str]
) -> tuple[list[Block], bool]:
    """Return the blocks with article membership resolved, and whether it is reliable enough to reject other blocks.

    If the markup declares several articles, keep the longest and any with an ``h1``. If it declares none,
    fall back to the container with the most prose, which is reliable only if it contains an ``h1``.
    """
    content_blocks = [block for block in blocks if not block.is_furniture]
    has_article_markup = any(block.article for block in content_blocks)
    get_element_id = attrgetter("article" if has_article_markup else "container")
    lengths: Counter[int] = Counter()
    for block, label in zip(blocks, labels, strict=True):
        is_candidate = (
            block.article
            if has_article_markup
            else block.heading == 1 or label in (GOOD, NEARLY_GOOD)
        )
        if is_candidate and not block.is_furniture:
            lengths[get_element_id(block)] += len(block.text)
    longest_ids = {element_id for element_id, _ in lengths.most_common(1)} - {0}
    titled_ids = {
        get_element_id(block) for block in content_blocks if block.heading == 1
    } - {0}
    article_ids = longest_ids | titled_ids if has_article_markup else longest_ids
    resolved = [
        block._replace(
            article=get_element_id(block) if get_element_id(block) in article_ids else 0
        )
        for block in blocks
    ]
    return resolved, has_article_markup or bool(longest_ids & titled_ids)


class _Element(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors."""

    tag: str
    is_unseen: bool = False
    is_link: bool = False
    heading: int = 0
    is_furniture: bool = False
    article: int = 0
    container: int = 0
    wrapper: int = 0
    is_doubtful: bool = False


class _BlockParser(HTMLParser):
    """HTML parser that splits a page into blocks and implicitly closes unclosed elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._n_elements = 0
        self._after_break = False

    @classmethod
    def read(cls, html: str) -> list[Block]:
        parser = cls()
        # Unlike browsers, HTMLParser raises on unknown marked sections and character references with thousands of digits.
        parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
        parser.close()
        parser._end_block()
        return parser._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and self._open_tags["p"] and not self._open[-1].is_unseen:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).is_unseen:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.is_link else 0
            self._after_break &= data.isspace()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_main = tag == "main" or attrs.get("role") == "main"
        is_code = self._open_tags["pre"] or self._open_tags["code"]
        should_check_attrs = attrs and not (
            is_main or is_code or tag in ("html", "body")
        )
        has_boilerplate_attrs, is_ambiguous = (
            _check_boilerplate_attrs(tag, attrs)
            if should_check_attrs
            else (False, False)
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        is_boilerplate = has_boilerplate_attrs or (
            tag in _BOILERPLATE_TAGS and not (tag == "header" and parent.article)
        )
        opens_article = is_main or tag == "article"
        self._n_elements += 1
        wrapper_id = (
            self._n_elements if tag == "form" or tag not in _BOILERPLATE_TAGS else 0
        )
        return _Element(
            tag,
            is_unseen=parent.is_unseen
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or (has_boilerplate_attrs and tag not in _BLOCK_TAGS),
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
            heading=(
                _HEADING_LEVELS.get(tag, 0) if tag in _BLOCK_TAGS else parent.heading
            ),
            is_furniture=is_boilerplate or (parent.is_furniture and not is_main),
            article=self._n_elements if opens_article else parent.article,
            container=self._n_elements if tag in _CONTAINER_TAGS else parent.container,
            wrapper=wrapper_id if is_boilerplate else parent.wrapper,
            is_doubtful=(is_ambiguous and tag in _BLOCK_TAGS)
            or (parent.is_doubtful and not opens_article),
        )

    def _end_block(self) -> None:
        element = self._open[-1]
        if text := " ".join("".join(self._parts).split()):
            context = (
                element.heading,
                element.is_furniture,
                element.article,
                element.container,
                element.wrapper,
            )
            self._blocks.append(
                Block(text, self._link_chars / len(text), *context, element.is_doubtful)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _check_boilerplate_attrs(
    tag: str, attrs: dict[str, str | None]
) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_ambiguous)`` based on an element's class, role and id. At most one is true.

    A name indicates boilerplate if it has a keyword and otherwise only layout words: ``related-posts`` does, but
    ``related-work`` doesn't. In a block-level element's class, one definite keyword is enough. Ids don't get this
    shortcut because they may be title slugs. Heading ids always are, so they are ignored.
    """
    is_boilerplate = is_ambiguous = False
    for attribute in (
        ("class", "role") if tag in _HEADING_LEVELS else ("class", "role", "id")
    ):
        for name in _STATE_CLASS_PATTERN.sub("", attrs.get(attribute) or "").split():
            words = set(map(str.lower, _ATTR_WORD_PATTERN.findall(name)))
            if keywords := (words & _BOILERPLATE_WORDS) | (words & _AMBIGUOUS_WORDS):
                is_definite = (
                    attribute == "class"
                    and tag in _BLOCK_TAGS
                    and not keywords <= _AMBIGUOUS_WORDS
                )
                is_boilerplate = (
                    is_boilerplate or is_definite or words - keywords <= _LAYOUT_WORDS
                )
                is_ambiguous = True
    return is_boilerplate, is_ambiguous and not is_boilerplate

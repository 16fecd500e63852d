"""Extract the main text of web pages by two-pass block classification (based on Pomikálek, "Removing Boilerplate
and Duplicate Content from Web Corpora", 2011).

The first pass classifies each block independently by length, stop word density and link density. The
second resolves ambiguous blocks using their nearest content or boilerplate neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import DataFrame

from rideshed.llm.corpus import extract_text_fields
from rideshed.llm.html_blocks import Block, Element, extract_text_blocks

# The most frequent function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his in is it not of on or she that the they this to was
    we were which will with you

    als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie und von wie zu

    au aux avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui se sur un une

    al como con del el ella las lo los más no para pero por su sus una y""".split()
)

# Sentinel for the boundaries of a marked-up article, which count as content. Page boundaries count as boilerplate.
ARTICLE_BOUNDARY = Block("", 0.0, Element(article=True))


class BlockLabel(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()
    UNCLEAR = auto()


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters. The default stop word density suits the short default list."""

    short: int = 70
    long: int = 200
    stop_word_density: float = 0.12
    link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> BlockLabel:
        """Return the first-pass label. Inside a marked-up article, low stop word density does not imply boilerplate."""
        if block.link_density > self.link_density:
            return (
                BlockLabel.UNCLEAR
                if block.element.heading and block.element.article
                else BlockLabel.BOILERPLATE
            )
        if len(block.text) < self.short:
            return BlockLabel.UNCLEAR
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        if sum(map(self.stop_words.__contains__, words)) < self.stop_word_density * max(
            len(words), 1
        ):
            return (
                BlockLabel.UNCLEAR
                if block.element.article or len(block.text) < self.long
                else BlockLabel.BOILERPLATE
            )
        return BlockLabel.CONTENT if len(block.text) >= self.long else BlockLabel.LIKELY


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the main content of each row's ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace is collapsed, and the blocks are joined in page order.
    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis,
    and long pages are not truncated. Rows are processed independently, with no shuffle. Existing output columns
    are overwritten.
    """

    def extract(html: str) -> tuple[str, int]:
        text = " ".join(
            block.text
            for block in select_content_blocks(extract_text_blocks(html), rules)
        )
        return text, len(text)

    return pages.withColumns(
        extract_text_fields(
            "html", "text string, n_chars long", lambda pages: map(extract, pages)
        )
    )


def select_content_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the content blocks after both passes. If a marked-up article has text, only its blocks are considered."""
    labelled = [(block, rules.classify(block)) for block in blocks]
    has_article = any(
        block.element.article and label is not BlockLabel.BOILERPLATE
        for block, label in labelled
    )
    labelled = _ensure_content_block(
        [
            (block, label)
            for block, label in labelled
            if block.element.article or not has_article
        ]
    )
    boundary = ARTICLE_BOUNDARY if has_article else None
    neighbours = zip(
        _forward_fill_content(labelled, boundary),
        _forward_fill_content(labelled[::-1], boundary)[::-1],
    )

    content_blocks, next_is_content = [], has_article
    for (block, label), (before, after) in reversed(list(zip(labelled, neighbours))):
        if block.element.heading and label in (BlockLabel.LIKELY, BlockLabel.UNCLEAR):
            # Keep an ambiguous heading if the next block is kept or if it starts the article.
            next_is_content = next_is_content or before is ARTICLE_BOUNDARY
        else:
            next_is_content = _is_content(block, label, before, after)
        if next_is_content:
            content_blocks.append(block)
    return content_blocks[::-1]


def _ensure_content_block(
    labelled: list[tuple[Block, BlockLabel]],
) -> list[tuple[Block, BlockLabel]]:
    """Promote the best ambiguous block to ``CONTENT`` if the page is too short to have any content block."""
    if any(label is BlockLabel.CONTENT for _, label in labelled):
        return labelled
    ambiguous = [
        (block, label)
        for block, label in labelled
        if label is not BlockLabel.BOILERPLATE
    ]
    best, _ = max(
        ambiguous,
        key=lambda pair: (pair[1] is BlockLabel.LIKELY, len(pair[0].text)),
        default=(None, None),
    )
    return [
        (block, BlockLabel.CONTENT if block is best else label)
        for block, label in labelled
    ]


def _forward_fill_content(
    labelled: list[tuple[Block, BlockLabel]], boundary: Block | None
) -> list[Block | None]:
    """Forward-fill the most recent content block, resetting to ``None`` at each boilerplate block."""

    def fill(acc: Block | None, pair: tuple[Block, BlockLabel]) -> Block | None:
        return (
            pair[0]
            if pair[1] is BlockLabel.CONTENT
            else None if pair[1] is BlockLabel.BOILERPLATE else acc
        )

    return list(accumulate([boundary, *labelled], fill))[1:]


def _is_content(
    block: Block, label: BlockLabel, before: Block | None, after: Block | None
) -> bool:
    """Classify a block from its neighbours (second pass).

    If the neighbours disagree, the block must be ``LIKELY``, inside an article, or a sibling of the content neighbour.
    """
    if bool(before) == bool(after):
        return bool(before) or (label is BlockLabel.LIKELY and block.element.article)
    return (
        label is BlockLabel.LIKELY
        or block.element.article
        or block.element.parent == (before or after).element.parent
    )

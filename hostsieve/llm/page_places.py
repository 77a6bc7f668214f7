"""Score each block of a page by its position relative to the article, based on the markup."""

import re
from collections import Counter
from enum import IntEnum
from itertools import accumulate

from hostsieve.llm.page_blocks import Block
from hostsieve.llm.page_names import HEADING_TAGS, ContentSignal

# Minimum share of the page's non-link, non-boilerplate text that an article must contain.
MIN_TEXT_SHARE = 0.25

_TEXT_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
# Matches the heading of a comment section in English, German, French or Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\d ]*(comments|replies|kommentare|commentaires|comentarios)[\d ():]*"
)
_MAX_NAME_CHARS = 70


class PositionScore(IntEnum):
    """The score for a block's position relative to the article."""

    OUTSIDE = -5
    AFTER_ARTICLE = -1
    UNKNOWN = 0
    ARTICLE = 3


def score_block_positions(blocks: list[Block]) -> list[PositionScore]:
    """Score each block by its position relative to the article.

    The strongest reliable content signal locates the article, with the title's container as the
    fallback.
    """
    signal = _find_strongest_content_signal(blocks)
    inside_score = PositionScore.ARTICLE if signal else PositionScore.UNKNOWN
    scores = [
        inside_score if block.element.claim >= signal else PositionScore.OUTSIDE
        for block in blocks
    ]
    title_idx = next(
        (i for i, b in enumerate(blocks) if b.is_title and not b.is_furniture), None
    )
    if (
        title_idx is not None
        and scores[title_idx] is PositionScore.OUTSIDE
        and inside_score in scores[title_idx:]
    ):
        *between, first_inside = blocks[
            title_idx + 1 : scores.index(inside_score, title_idx) + 1
        ]
        if first_inside.element.tag not in HEADING_TAGS and all(
            block.plain_chars for block in between
        ):
            scores[title_idx] = PositionScore.ARTICLE
    elif title_idx is not None and signal <= ContentSignal.MAIN:
        for i, score in enumerate(_score_positions_by_title(blocks, title_idx)):
            scores[i] = score if scores[i] is inside_score else PositionScore.OUTSIDE
    copyright_indices = [
        i
        for i, b in enumerate(blocks)
        if "©" in b.text and scores[i] < PositionScore.ARTICLE
    ]
    for i in (
        *copyright_indices,
        *_find_secondary_article_blocks(blocks),
        *_find_trailing_comments(blocks, scores),
    ):
        scores[i] = PositionScore.OUTSIDE
    return scores


def _find_strongest_content_signal(blocks: list[Block]) -> ContentSignal:
    """Return the strongest signal covering the title or enough of the text, to rule out teasers.

    A name-based signal on a single block must cover most of the text, because a name such as
    `post-lead` marks only part of the article.
    """
    candidates = [block for block in blocks if not block.is_furniture]

    def is_reliable(signal: ContentSignal) -> bool:
        covered = [block for block in candidates if block.element.claim >= signal]
        n_body_blocks = sum(b.element.tag not in HEADING_TAGS for b in covered)
        share = _text_share(covered, candidates)
        if signal is ContentSignal.NAMED_ARTICLE:
            return share > (MIN_TEXT_SHARE if n_body_blocks > 1 else 2 * MIN_TEXT_SHARE)
        return share > MIN_TEXT_SHARE or (
            n_body_blocks > 0 and any(block.is_title for block in covered)
        )

    return max(
        filter(is_reliable, {block.element.claim for block in candidates}),
        default=ContentSignal.NONE,
    )


def _score_positions_by_title(
    blocks: list[Block], title_idx: int
) -> list[PositionScore]:
    """Treat the title's container as the article if it has paragraphs and enough of the text.

    Other containers with several paragraphs may also be part of the article, whereas a lone
    paragraph is assumed to be a notice.
    """
    container = blocks[title_idx].element.parent
    while container.tag in ("header", "hgroup"):
        container = container.parent
    article_range = range(title_idx, container.blocks.stop)
    paragraph_indices = [i for i in article_range if blocks[i].element.tag == "p"]
    has_enough_text = (
        paragraph_indices
        and _text_share(blocks[title_idx : article_range.stop], blocks) > MIN_TEXT_SHARE
    )
    if container.tag in ("", "html", "body") or not has_enough_text:
        return []
    paragraph_counts = Counter(
        block.element.parent for block in blocks if block.element.tag == "p"
    )
    body = blocks[paragraph_indices[0]].element.parent
    body_end = max(i for i in paragraph_indices if blocks[i].element.parent is body) + 1
    comment_indices = _find_signed_comment_blocks(blocks, title_idx, body_end)

    def score_block(i: int, block: Block) -> PositionScore:
        if i in comment_indices:
            return PositionScore.OUTSIDE
        if i in article_range and block.element.tag in _TEXT_TAGS:
            return PositionScore.ARTICLE
        if i in container.blocks or paragraph_counts[block.element.parent] > 1:
            return PositionScore.UNKNOWN
        return PositionScore.OUTSIDE if i < title_idx else PositionScore.AFTER_ARTICLE

    return [score_block(i, block) for i, block in enumerate(blocks)]


def _find_signed_comment_blocks(
    blocks: list[Block], title_idx: int, start: int
) -> set[int]:
    """Return the block indices of containers that look like reader comments.

    Such a container starts with an author name and is no longer than the text from the title to it.
    """
    char_offsets = [0, *accumulate(block.plain_chars for block in blocks)]
    comment_indices = set()
    for i, block in enumerate(blocks[start:], start):
        element = block.element
        container = element if element.n_blocks > 1 else element.parent
        is_name = len(block.text) < _MAX_NAME_CHARS and not block.is_sentence
        starts_container = container.first_block == i and element.tag not in _TEXT_TAGS
        is_shorter = container.plain_chars <= char_offsets[i] - char_offsets[title_idx]
        if is_name and starts_container and is_shorter and i not in comment_indices:
            comment_indices.update(container.blocks)
    return comment_indices


def _find_secondary_article_blocks(blocks: list[Block]) -> list[int]:
    """The teasers and comments: where a fair `article` has the title, the blocks of all others."""
    titled_articles = {block.element.article for block in blocks if block.is_title} - {
        None
    }
    if (
        _text_share(
            [block for block in blocks if block.element.article in titled_articles],
            blocks,
        )
        <= MIN_TEXT_SHARE
    ):
        return []
    allowed_articles = {None, *titled_articles}
    return [
        i
        for i, block in enumerate(blocks)
        if block.element.article not in allowed_articles
    ]


def _find_trailing_comments(blocks: list[Block], scores: list[PositionScore]) -> range:
    """Return the block indices of a headed comment section, unless an article heading follows."""
    for i in reversed(range(len(blocks))):
        block = blocks[i]
        container = blocks[i].element.parent
        if block.element.tag in HEADING_TAGS and not block.is_furniture:
            if (
                _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
                and container.first_block == i > 0
            ):
                return range(0) if block.is_title else container.blocks
            if scores[i] is PositionScore.ARTICLE:
                break
    return range(0)


def _text_share(subset: list[Block], blocks: list[Block]) -> float:
    subset_chars, total_chars = (
        sum(b.plain_chars for b in group if not b.is_furniture)
        for group in (subset, blocks)
    )
    return subset_chars / max(total_chars, 1)

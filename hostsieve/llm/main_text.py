"""Extract the main text of web pages with a two-pass block classifier.

The first pass scores every visible block on its length, link density, stop-word density and
surrounding markup. High-scoring blocks are labeled content and low-scoring blocks boilerplate. In
the second pass, the remaining blocks inherit a label from the nearest labeled block on each side.
The approach follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora"
(2011).
"""

import re
import string
from dataclasses import dataclass
from enum import IntEnum
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.batches import derive_columns
from hostsieve.llm.page_blocks import Block, split_blocks
from hostsieve.llm.page_names import HEADING_TAGS, BoilerplateSignal
from hostsieve.llm.page_places import PositionScore, score_block_positions
from hostsieve.llm.word_bags import UNSPACED_SCRIPTS

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about all also an and are as at be been but by can for from had has have he her his i if in
    into is it its not of on one or she so that the their there they this to was we were what when
    which who will with would you
    à au aux avec ce ces comme dans de des du elle en est et il ils je la le les leur mais ne nous
    on ou par pas plus pour que qui sa se ses son sont sur un une vous
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es
    für hat ich im in ist mit nach nicht sich sie sind um und von war wie wird zu zum zur
    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin
    sobre su sus un una y ya
    """.split())

# Inclusive score thresholds: the minimum for content and the maximum for boilerplate.
CONTENT, BOILERPLATE = 4, -2

_BOILERPLATE_SCORES = {
    BoilerplateSignal.PERHAPS: -1,
    BoilerplateSignal.YES: -9,
    BoilerplateSignal.COMMENTS: -9,
}
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[%s]" % "".join(f"{chr(a)}-{chr(z)}" for a, z in UNSPACED_SCRIPTS)
)
_LAST_LATIN_CHAR = "\u024f"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters, and an ideograph counts as three.

    If `stop_words` make up less than `min_listed_share` of a page's words, the list is assumed not
    to cover its language. On such pages, and for non-Latin scripts, words of up to
    `short_word_chars` characters are used as fallback stop words.
    """

    short_chars: int = 70
    long_chars: int = 200
    max_link_density: float = 0.5
    min_stop_word_density: float = 0.12
    stop_words: frozenset[str] = STOP_WORDS
    min_listed_share: float = 0.25
    short_word_chars: int = 3


class _TextScore(IntEnum):
    """Score for a block's text content."""

    LINKS = -7
    LONG_WITHOUT_STOP_WORDS = -2
    UNCLEAR = 0
    PROSE = 2
    LONG_PROSE = 4


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, with one content block per line.

    The text is empty if `html` is null, empty or has no content. Malformed markup is parsed on a
    best-effort basis, with no limit on page length or nesting depth. Null IDs and URLs are passed
    through, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    html_df = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    )
    return derive_columns(
        html_df, ["html"], lambda html: (extract_page_text(html, rules),), "text string"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    If no block reaches the content threshold, fall back to the blocks with the highest positive
    score, then to paragraphs with a score of zero.
    """
    blocks = split_blocks(html)
    position_scores = score_block_positions(blocks)
    scores = [
        text_score
        + position_score
        + _BOILERPLATE_SCORES.get(block.element.furniture, 0)
        for block, text_score, position_score in zip(
            blocks, _score_block_text(blocks, rules), position_scores
        )
    ]
    if max(scores, default=0) == 0:
        scores = [
            score or int(block.element.tag == "p")
            for block, score in zip(blocks, scores)
        ]
    threshold = min(CONTENT, max([1, *scores]))
    labels = [
        True if score >= threshold else False if score <= BOILERPLATE else None
        for score in scores
    ]
    in_article = [
        position_score is PositionScore.ARTICLE and not block.is_furniture
        for block, position_score in zip(blocks, position_scores)
    ]
    for likely_content in (True, False):
        unlabeled = [
            i
            for i, score in enumerate(scores)
            if labels[i] is None and (score > 0) == likely_content
        ]
        labels = _label_from_neighbours(
            blocks, in_article, labels, unlabeled, likely_content
        )
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _score_block_text(blocks: list[Block], rules: BlockRules) -> list[_TextScore]:
    """Score each block on its own text.

    Stop-word density is ignored if no block outside boilerplate markup meets the threshold.
    """
    scores, lengths, words = [], {}, {}
    for i, block in enumerate(blocks):
        allows_links = block.is_title or (
            block.element.tag == "p" and block.is_sentence
        )
        is_link_heavy = block.link_density > rules.max_link_density
        scores.append(
            _TextScore.LINKS
            if is_link_heavy and not allows_links
            else _TextScore.UNCLEAR
        )
        spaced_text = (
            block.text
            if block.text.isascii()
            else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", block.text)
        )
        if len(spaced_text) >= rules.short_chars and not is_link_heavy:
            lengths[i] = len(spaced_text)
            words[i] = list(
                map(str.strip, spaced_text.lower().split(), repeat(string.punctuation))
            )
    stop_word_counts = {
        i: sum(map(rules.stop_words.__contains__, block_words))
        for i, block_words in words.items()
    }
    is_known_language = sum(stop_word_counts.values()) >= rules.min_listed_share * sum(
        map(len, words.values())
    )

    def is_fallback_stop_word(word: str) -> bool:
        is_short = len(word) <= rules.short_word_chars and word[:1].isalpha()
        return (
            is_short
            and word not in rules.stop_words
            and (not is_known_language or word > _LAST_LATIN_CHAR)
        )

    def is_prose(i: int) -> bool:
        n_missing = rules.min_stop_word_density * len(words[i]) - stop_word_counts[i]
        return n_missing <= 0 or sum(map(is_fallback_stop_word, words[i])) >= n_missing

    prose_indices = set(filter(is_prose, words))
    ignore_stop_words = all(blocks[i].is_furniture for i in prose_indices)
    for i, length in lengths.items():
        if i in prose_indices or ignore_stop_words:
            scores[i] = (
                _TextScore.LONG_PROSE
                if length >= rules.long_chars
                else _TextScore.PROSE
            )
        elif length >= rules.long_chars and blocks[i].element.tag != "pre":
            scores[i] = _TextScore.LONG_WITHOUT_STOP_WORDS
    return scores


def _label_from_neighbours(
    blocks: list[Block],
    in_article: list[bool],
    labels: list,
    unlabeled: list[int],
    likely_content: bool,
) -> list:
    """Label the `unlabeled` blocks from the nearest labeled block on each side.

    Article boundaries count as content and page boundaries as boilerplate. If the two sides
    disagree, a heading takes the label of the section it introduces. Any other block is content if
    its own score makes it `likely_content`, or if it is a sibling of its content neighbour.
    """
    indices = range(len(blocks))
    prev_labeled = _find_nearest_labeled(labels, indices)
    next_labeled = _find_nearest_labeled(labels, indices[::-1])
    new_labels = list(labels)
    for i in unlabeled:
        block, neighbours = blocks[i], (prev_labeled[i], next_labeled[i])
        if in_article[i]:
            content_before, content_after = (
                j is None or labels[j] or not in_article[j] for j in neighbours
            )
        else:
            content_before, content_after = (
                j is not None and labels[j] for j in neighbours
            )
        if in_article[i] and block.is_title:
            new_labels[i] = True
        elif content_before == content_after:
            new_labels[i] = content_before
        elif block.element.tag in HEADING_TAGS:
            new_labels[i] = content_after or (
                in_article[i] and next_labeled[i] != i + 1
            )
        else:
            new_labels[i] = likely_content or _are_siblings(
                block, blocks[neighbours[content_after]]
            )
    return new_labels


def _find_nearest_labeled(labels: list, indices: range) -> dict[int, int | None]:
    """Map each index to the nearest labeled index that precedes it in `indices`, or None."""
    nearest, last_labeled = {}, None
    for i in indices:
        nearest[i] = last_labeled
        if labels[i] is not None:
            last_labeled = i
    return nearest


def _are_siblings(block: Block, other: Block) -> bool:
    return (
        block.element.parent is other.element.parent
        and block.element.tag == other.element.tag
    )

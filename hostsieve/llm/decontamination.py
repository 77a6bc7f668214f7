"""Detect benchmark contamination in training documents by winnowing, using only Spark built-ins.

Documents and benchmark items are both fingerprinted with the minimum k-gram hash of each sliding
window (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A shared span that covers a full window
has the same minimum k-gram on both sides, so joining on fingerprints has no false negatives. Each
match is then expanded to the few candidate windows around it, which are joined on their exact words
with the deduplicated benchmark windows. This removes hash collisions and avoids join fan-out when
many items share the same passage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.documents import (
    DOCUMENT_KEY,
    ascii_lower,
    bind_once,
    select_with_key,
    find_all_matches,
    text_or_empty,
)
from hostsieve.scale.joins import lookup_join, measured_join
from hostsieve.scale.scratch import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 6
# Matches runs of ASCII digits, ASCII letters and non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_PLACE_BITS = 2**31 - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Flag document spans that match `window_words` consecutive words of a benchmark item.

    Shorter items must match in full. Matching is case-insensitive for ASCII letters. `benchmark`
    has the columns `item_id` and `text`. Returns one row per row of `docs`, with `doc_id`,
    `DOCUMENT_KEY`, `n_words`, the maximal `spans` of flagged words (zero-based, end exclusive),
    their total word count `n_hit`, and the sorted matching `item_ids`. `gram_words` only affects
    performance.

    Null and empty texts have no words in either input. An item with a null ID flags words but is
    omitted from `item_ids`, and duplicate item IDs are listed once. Duplicate rows and rows with a
    null ID are each evaluated on their own text, regardless of length. Other columns are ignored.
    An empty benchmark flags nothing, and empty `docs` returns no rows.
    """
    keyed_docs = select_with_key(docs, "text")
    items = materialize(
        benchmark.select("item_id", "text")
        .withColumn("needed", F.least(_word_count(), F.lit(window_words)))
        .filter(F.col("needed") > 0)
        .withColumn("guarantee", _guarantee_threshold(F.col("needed"), window_words))
    )
    thresholds = sorted(
        row.guarantee for row in items.select("guarantee").distinct().collect()
    )
    thresholds = thresholds or [window_words]
    fingerprint_index = materialize(
        _build_fingerprint_index(items, thresholds, gram_words)
    )
    candidates = materialize(
        _find_candidate_documents(
            keyed_docs, fingerprint_index, _compute_fingerprints(thresholds, gram_words)
        )
    )
    passages = measured_join(keyed_docs, candidates, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, _explode_passages(F.col("windows"))
    )
    matches = _merge_overlapping_windows(
        measured_join(passages, materialize(_build_item_windows(items)), "passage")
    )

    word_counts = keyed_docs.select(
        "doc_id", *DOCUMENT_KEY, _word_count().cast("long").alias("n_words")
    )
    return lookup_join(word_counts, matches, DOCUMENT_KEY, "left").select(
        *word_counts.columns,
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _tokenize() -> Column:
    return find_all_matches(ascii_lower(text_or_empty()), WORD)


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD))


def _guarantee_threshold(match_length: Column, window_words: int) -> Column:
    """Return an item's winnowing guarantee threshold: the span length that is always detected.

    Documents are winnowed once per distinct threshold, so short items round down to a power of two.
    """
    power_of_two = F.pow(2, F.length(F.bin(match_length)) - 1).cast("int")
    return F.when(match_length == window_words, match_length).otherwise(power_of_two)


def _compute_fingerprints(thresholds: list[int], gram_words: int) -> Column:
    """Return the fingerprints of the `text` column for all guarantee thresholds."""
    return bind_once(
        _tokenize(),
        lambda words: F.concat(
            *(_winnow(words, n, min(n, gram_words)) for n in thresholds)
        ),
    )


def _winnow(words: Column, threshold: int, k: int) -> Column:
    """Select the leftmost minimum k-gram hash in each window of `threshold` words.

    Returns an array of structs with the hash as `fingerprint` and its position as `at`.
    """

    def select_fingerprints(hashes: Column) -> Column:
        def to_fingerprint(packed_min: Column) -> Column:
            pos = packed_min.bitwiseAND(_PLACE_BITS).cast("int")
            return F.struct(hashes[pos].alias("fingerprint"), pos.alias("at"))

        # Pack the position into the low bits to recover the argmin and break ties to the left.
        packed = F.transform(
            hashes, lambda hash_, pos: hash_.bitwiseAND(~_PLACE_BITS).bitwiseOR(pos)
        )
        return F.transform(
            F.array_distinct(_sliding_reduce(packed, threshold - k + 1, F.least)),
            to_fingerprint,
        )

    gram_hashes = _sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), k, F.xxhash64
    )
    return F.when(
        F.size(words) >= threshold, bind_once(gram_hashes, select_fingerprints)
    ).otherwise(F.array())


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves.

    The cost is linear in the array length.
    """
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        left, right = (
            F.slice(halves, start, F.size(halves) - shift) for start in (1, 1 + shift)
        )
        return F.zip_with(left, right, lambda x, y: combine(x, y))

    return bind_once(_sliding_reduce(values, width - shift, combine), combine_halves)


def _build_fingerprint_index(
    items: DataFrame, thresholds: list[int], gram_words: int
) -> DataFrame:
    """Map each benchmark `fingerprint` to the `lengths` of the windows that may contain it."""
    item_fingerprints = (
        F.when(F.col("guarantee") == n, _compute_fingerprints([n], gram_words))
        for n in thresholds
    )
    max_offset = F.col("needed") - F.least("guarantee", F.lit(gram_words))
    return (
        items.select(
            "needed",
            max_offset.alias("slack"),
            F.inline(F.coalesce(*item_fingerprints)),
        )
        .groupBy("fingerprint")
        .agg(F.collect_set(F.struct("needed", "slack")).alias("lengths"))
    )


def _find_candidate_documents(
    keyed_docs: DataFrame, fingerprint_index: DataFrame, fingerprints: Column
) -> DataFrame:
    """Return documents that match a benchmark fingerprint, with the `windows` around each match."""
    pos, start = F.col("at"), F.col("start")
    return (
        measured_join(
            keyed_docs.select(*DOCUMENT_KEY, F.inline(fingerprints)),
            fingerprint_index,
            "fingerprint",
        )
        .select(*DOCUMENT_KEY, pos, F.inline("lengths"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(pos - F.col("slack"), F.lit(0)), pos)),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(_pack_window(start)).alias("windows"))
    )


def _build_item_windows(items: DataFrame) -> DataFrame:
    """Return each distinct benchmark window as `passage`, with the `item_ids` that contain it."""
    starts = F.sequence(F.lit(0), _word_count() - F.col("needed"))
    return (
        items.select("item_id", _explode_passages(F.transform(starts, _pack_window)))
        .groupBy("passage")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _pack_window(start: Column) -> Column:
    """Pack a window's end and start into one long, which is a quarter of the size of a struct."""
    return F.shiftleft((start + F.col("needed")).cast("long"), 32) + start


def _explode_passages(windows: Column) -> Column:
    """Explode windows into (`start`, `end`, `passage`) rows, dropping any that overrun the text."""

    def extract_passages(words: Column) -> Column:
        def to_passage(window: Column) -> Column:
            start = window.bitwiseAND(_PLACE_BITS).cast("int")
            end = F.shiftright(window, 32).cast("int")
            text = F.array_join(F.slice(words, start + 1, end - start), " ")
            return F.struct(
                start.alias("start"), end.alias("end"), text.alias("passage")
            )

        return F.filter(
            F.transform(windows, to_passage),
            lambda passage: passage.end <= F.size(words),
        )

    return F.inline(bind_once(_tokenize(), extract_passages))


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge the overlapping windows of each document."""
    window_positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda window: F.sequence(window.start, window.end - 1),
    )
    hit_positions = F.col("hit")
    next_positions = F.transform("hit", lambda pos: pos + 1)
    spans = F.zip_with(
        F.array_except(hit_positions, next_positions),
        F.array_except(next_positions, hit_positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return (
        windows.groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(window_positions))).alias("hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .select(
            *DOCUMENT_KEY,
            spans.alias("spans"),
            F.size(hit_positions).cast("long").alias("n_hit"),
            "item_ids",
        )
    )

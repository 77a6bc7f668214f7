"""Mine collocations: phrases that occur far more often than their parts would by chance.

Phrases are counted exactly, one n-gram length at a time. Each block of texts is pre-aggregated into
quotient filters, one per shard (a range of permuted keys), and the filters are shuffled by shard
and merged. A frequent phrase takes one counter per block and the permutation balances the shards,
so no language, phrase or group of duplicates causes task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.batches import to_bytes_and_offsets, rebatch_by_bytes
from hostsieve.llm.documents import text_or_empty
from hostsieve.llm.quotient_filter import Counts, PhraseKeySpace
from hostsieve.llm.word_ids import (
    BLOCK_BYTES,
    SEPARATOR_ID,
    HEAD_BYTES,
    EncodedTexts,
    encode_words,
)
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import add_row_number
from hostsieve.scale.scratch import materialize, run_with_scratch_cleanup
from hostsieve.session import get_parallelism
from hostsieve.sources.tasks import Batches, rows_to_batches, batches_to_rows

UNDETERMINED_LANG = "und"
SCORE_SCALE = 1000

_FILTERS_SCHEMA = "shard long, filter binary"


@dataclass(frozen=True)
class TaskLimits:
    """Per-task memory limits. They do not affect results."""

    block_bytes: int = BLOCK_BYTES
    # Size limit for the lookup table of most frequent words in each task. Other words are joined.
    head_bytes: int = HEAD_BYTES
    # Target number of keys per shard, assuming the worst case in which every phrase is distinct.
    shard_keys: int = 1 << 20
    # A task splits its counts into at most 2 ** split_bits filters. More shards need more merges.
    split_bits: int = 10
    # The broadcast bitmap marks which of 2 ** sieve_bits quotients have a frequent phrase.
    sieve_bits: int = 26


def mine_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Rank phrases of 2 to `max_words` words that occur at least `min_count` times in a `lang`.

    Returns `lang`, `rank`, `phrase`, its count `a`, the counts `l` and `r` of its left and right
    parts, the language's word count `n`, and the exact `score` floor(1000 a n / (l r)). The parts
    come from the lowest-scoring split, with ties going to the first. A phrase is dropped if a
    longer frequent phrase containing it has at least `absorbed_percent` of its count. Phrases are
    ranked by score, then count, then byte order.

    Phrases may overlap but never cross punctuation or line breaks. Matching is case-sensitive
    except for A to Z. A null `lang` is treated as `und` and a null text as empty. Long texts are
    not truncated, duplicate rows are all counted, and invalid UTF-8 is replaced with U+FFFD. Other
    columns are ignored, and empty input returns an empty result.
    """

    def job() -> DataFrame:
        texts = docs.select(
            F.coalesce(F.col("lang"), F.lit(UNDETERMINED_LANG)).alias("lang"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        encoded = encode_words(texts, min_count, limits.block_bytes, limits.head_bytes)
        phrases = count_phrases(encoded, min_count, max_words, limits)
        scored = materialize(
            _with_association_score(
                _with_phrase_text(
                    _drop_subsumed_phrases(phrases, absorbed_percent), encoded
                ),
                phrases,
                encoded,
            )
        )
        sort_keys = {"by_score": -F.col("score"), "by_count": -F.col("a")}
        ranked = add_row_number(
            scored.withColumns(sort_keys), ["lang"], [*sort_keys, "phrase"], "rank"
        )
        return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    return run_with_scratch_cleanup(docs.sparkSession, job)


def count_phrases(
    encoded: EncodedTexts,
    min_count: int,
    max_words: int,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the word `ids` and count `a` of every frequent phrase of two or more words.

    Uses Apriori pruning: the prefix and suffix of a frequent phrase are also frequent, so an n-gram
    is counted only if both its (n-1)-grams pass a bitmap filter. The bitmap has a fixed size, and
    saturating it only lets more false positives through to be counted.
    """
    spark = encoded.texts.sparkSession
    n_tokens = encoded.totals.agg(F.sum("n")).first()[0] or 0
    n_shards = max(get_parallelism(spark), n_tokens // limits.shard_keys)
    shard_bits = (n_shards - 1).bit_length()
    bits_per_round = [
        *range(limits.split_bits, shard_bits, limits.split_bits),
        shard_bits,
    ]
    phrase_dfs, bitmap = [], None
    for n_words in range(2, max_words + 1):
        key_space = PhraseKeySpace(n_words, max(encoded.n_ids.bit_length(), 1))
        filters = _build_block_filters(
            encoded, key_space, bitmap, bits_per_round[0], limits
        )
        for bits, next_bits in zip(bits_per_round, bits_per_round[1:]):
            filters = _reshard_filters(filters, key_space, bits, next_bits, limits)
        phrase_dfs.append(
            materialize(
                _extract_frequent_phrases(
                    filters, key_space, shard_bits, min_count, limits
                )
            )
        )
        if n_words == max_words or phrase_dfs[-1].isEmpty():
            break
        bitmap = spark.sparkContext.broadcast(
            _build_quotient_bitmap(phrase_dfs[-1], limits.sieve_bits)
        )
    return reduce(DataFrame.union, phrase_dfs).drop("quotient")


def association_score(
    phrase_count: Column, total_words: Column, left_count: Column, right_count: Column
) -> Column:
    """Score one split of a phrase, using 38-digit decimals as the products can overflow a long."""
    phrase_count, total_words, left_count, right_count = (
        count.cast("decimal(19, 0)")
        for count in (phrase_count, total_words, left_count, right_count)
    )
    return F.call_function(
        "div", phrase_count * total_words * SCORE_SCALE, left_count * right_count
    )


def _build_block_filters(
    encoded: EncodedTexts,
    key_space: PhraseKeySpace,
    bitmap: Broadcast | None,
    shard_bits: int,
    limits: TaskLimits,
) -> DataFrame:
    """Count each text block's phrases into quotient filters, sharded on `shard_bits` bits."""
    id_type = encoded.id_type
    prefix_space = PhraseKeySpace(key_space.n_words - 1, key_space.id_bits)

    def compute_keys(
        starts: np.ndarray, ids: np.ndarray, key_space: PhraseKeySpace
    ) -> np.ndarray:
        return key_space.permute(
            [ids[starts + offset] for offset in range(key_space.n_words)]
        )

    def process_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "ids", limits.block_bytes):
            ids = to_bytes_and_offsets(batch["ids"])[0].view(id_type)
            starts = np.flatnonzero(ids != SEPARATOR_ID)
            for _ in range(prefix_space.n_words - 1):
                starts = _filter_consecutive_starts(starts)
            if bitmap:
                quotients = prefix_space.top(
                    compute_keys(starts, ids, prefix_space), limits.sieve_bits
                )
                starts = starts[
                    bitmap.value[quotients >> 6] >> (quotients & 63) & 1 == 1
                ]
            counts = Counts.of(
                compute_keys(_filter_consecutive_starts(starts), ids, key_space)
            )
            yield from rows_to_batches(
                list(key_space.filters(counts, shard_bits)), _FILTERS_SCHEMA
            )

    return encoded.texts.mapInArrow(process_batches, _FILTERS_SCHEMA)


def _filter_consecutive_starts(starts: np.ndarray) -> np.ndarray:
    """Keep each position `p` for which `p + 1` is also present. `starts` must be ascending."""
    return starts[:-1][np.diff(starts) == 1]


def _reshard_filters(
    filters: DataFrame,
    key_space: PhraseKeySpace,
    shard_bits: int,
    next_shard_bits: int,
    limits: TaskLimits,
) -> DataFrame:
    """Merge each shard's filters in chunks, salted across all tasks, and split into finer shards."""

    def process_batches(batches: Batches) -> Batches:
        for chunks in _merge_batches_by_shard(
            batches, key_space, shard_bits, limits.shard_keys
        ):
            for chunk in chunks:
                yield from rows_to_batches(
                    list(key_space.filters(chunk, next_shard_bits)), _FILTERS_SCHEMA
                )

    n_tasks = get_parallelism(filters.sparkSession)
    salt = F.pmod(F.xxhash64("filter"), F.lit(max(n_tasks >> shard_bits, 1)))
    partitioned = filters.repartition(n_tasks, "shard", salt)
    return partitioned.sortWithinPartitions("shard").mapInArrow(
        process_batches, _FILTERS_SCHEMA
    )


def _extract_frequent_phrases(
    filters: DataFrame,
    key_space: PhraseKeySpace,
    shard_bits: int,
    min_count: int,
    limits: TaskLimits,
) -> DataFrame:
    """Merge all filters of each shard and decode the frequent keys back into word ids."""

    def process_batches(batches: Batches) -> Batches:
        for chunks in _merge_batches_by_shard(
            batches, key_space, shard_bits, limits.shard_keys
        ):
            keys, counts = reduce(
                lambda acc, chunk: Counts.merged([acc, chunk]), chunks
            )
            keys = keys[:, counts >= min_count]
            counts = counts[counts >= min_count]
            ids = key_space.restore(keys).T.ravel().astype(np.int64)
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * key_space.n_words
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                    "a": counts,
                    "quotient": key_space.top(keys, limits.sieve_bits),
                }
            )

    n_tasks = get_parallelism(filters.sparkSession)
    partitioned = filters.repartitionById(
        n_tasks, (F.col("shard") % n_tasks).cast("int")
    )
    sorted_filters = partitioned.sortWithinPartitions("shard")
    return sorted_filters.mapInArrow(
        process_batches, "ids array<long>, a long, quotient long"
    )


def _merge_batches_by_shard(
    batches: Batches, key_space: PhraseKeySpace, shard_bits: int, keys_per_chunk: int
) -> Iterator[Iterator[Counts]]:
    """Yield one iterator per shard, merging its filters in chunks of about `keys_per_chunk` slots."""

    def merge_in_chunks(shard: int, rows: Iterator[dict]) -> Iterator[Counts]:
        partial_counts, n_keys = [], 0
        for row in rows:
            if n_keys >= keys_per_chunk:
                yield Counts.merged(partial_counts)
                partial_counts, n_keys = [], 0
            partial_counts.append(key_space.read(row["filter"], shard, shard_bits))
            n_keys += len(partial_counts[-1].counts)
        yield Counts.merged(partial_counts)

    return (
        merge_in_chunks(shard, rows)
        for shard, rows in groupby(batches_to_rows(batches), itemgetter("shard"))
    )


def _build_quotient_bitmap(phrases: DataFrame, quotient_bits: int) -> np.ndarray:
    """Build a bitmap of the phrases' quotients. Its size is independent of the phrase count."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("quotient") % 64).cast("int")
    )
    nonzero_entries = (
        phrases.groupBy(F.shiftright("quotient", 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(-(-(1 << quotient_bits) // 64), np.int64)
    bitmap[nonzero_entries[0].to_numpy()] = nonzero_entries[1].to_numpy()
    return bitmap


def _drop_subsumed_phrases(phrases: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least `threshold_percent` of their count.

    Checking one-word extensions is enough, as no longer extension can beat the most frequent one.
    """
    n_words = F.size("ids") - 1
    subphrase_ids = F.explode(
        F.array(F.slice("ids", 1, n_words), F.slice("ids", 2, n_words))
    )
    extension_counts = (
        phrases.select(subphrase_ids.alias("ids"), "a")
        .groupBy("ids")
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = F.col("longer").isNull() | (
        100 * F.col("longer") < threshold_percent * F.col("a")
    )
    return (
        phrases.join(extension_counts, "ids", "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _with_phrase_text(phrases: DataFrame, encoded: EncodedTexts) -> DataFrame:
    """Add `lang`, the language's word count `n`, and the `phrase` text."""
    exploded = phrases.select("*", F.posexplode("ids").alias("place", "word_id"))
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    decoded = (
        lookup_join(exploded, encoded.words.drop("n"), "word_id")
        .groupBy("ids", "a", "lang")
        .agg(F.array_join(ordered_words, " ").alias("phrase"))
    )
    return lookup_join(decoded, encoded.totals, "lang")


def _with_association_score(
    candidates: DataFrame, phrases: DataFrame, encoded: EncodedTexts
) -> DataFrame:
    """Add `l`, `r` and `score` for the lowest-scoring split of each phrase.

    The count lookups always match, since every part of a frequent phrase is also frequent.
    """
    counts = phrases.union(encoded.words.select(F.array("word_id"), "n"))
    split_pos, n_words = F.col("cut"), F.size("ids")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), n_words - 1))
    ).withColumns(
        {
            "first": F.slice("ids", 1, split_pos),
            "rest": F.slice("ids", split_pos + 1, n_words - split_pos),
        }
    )
    splits = lookup_join(splits, counts.toDF("first", "l"), "first")
    splits = lookup_join(splits, counts.toDF("rest", "r"), "rest")
    score = association_score(*map(F.col, ("a", "n", "l", "r"))).alias("score")
    return (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )

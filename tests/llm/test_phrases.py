import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostsieve.llm.phrases import TaskLimits, association_score, mine_phrases
from hostsieve.llm.quotient_filter import Counts, PhraseKeySpace
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import documents

# Force blocks of only a few texts, three merges for the shards, and a prefilter that saturates quickly.
TINY_LIMITS = TaskLimits(
    block_bytes=3000, head_bytes=100, shard_keys=500, split_bits=2, sieve_bits=7
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = [
        "new york",
        "New\tYork city",
        "a",
        "a a",
        "b",
        "É",
        "é",
        "😀",
        "￿",
        "x\xa0y",
        "it's",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", " ?! ", ";", ":"]

    def generate_text(n_words: int) -> str:
        sampled_words = (
            rng.choice([*words, f"rare{rng.randrange(999)}"]) for _ in range(n_words)
        )
        return "".join(word + rng.choice(separators) for word in sampled_words)

    rows = [
        (n, generate_text(rng.randrange(60)), rng.choice(["en", "de", "und", None]))
        for n in range(200)
    ]
    rows += [
        (200, None, "en"),
        (201, "", "xx"),
        (202, "...", ""),
        (None, generate_text(9000), "en"),
    ]
    return rows + [(203, "all rights are reserved by their owner", "")] * 100


@pytest.mark.parametrize(("n_words", "id_bits"), [(2, 1), (2, 5), (3, 3), (5, 2)])
def test_key_permutation_is_bijective(n_words, id_bits):
    phrases = np.indices([1 << id_bits] * n_words).reshape(n_words, -1)
    (keys,) = PhraseKeySpace(n_words, id_bits).permute(phrases)
    assert sorted(keys) == list(range(phrases.shape[1]))


@pytest.mark.parametrize("shard_bits", [0, 3, 11])
@pytest.mark.parametrize(
    ("n_words", "id_bits"), [(2, 1), (2, 32), (3, 17), (5, 17), (5, 40)]
)
def test_merged_filters_round_trip_phrases_and_counts(n_words, id_bits, shard_bits):
    rng = np.random.default_rng(id_bits)
    key_space = PhraseKeySpace(n_words, id_bits)
    word_ids = np.append(rng.integers(0, 1 << id_bits, 5), (1 << id_bits) - 1)
    blocks = [rng.choice(word_ids, (n_words, size)) for size in (1, 300, 20_000)]
    partial_counts = [
        key_space.read(content, shard, shard_bits)
        for block in blocks
        for shard, content in key_space.filters(
            Counts.of(key_space.permute(block)), shard_bits
        )
    ]
    keys, counts = Counts.merged(partial_counts)
    actual = dict(
        zip(map(tuple, key_space.restore(keys).T.tolist()), counts, strict=True)
    )
    assert actual == Counter(map(tuple, np.hstack(blocks).T.tolist()))
    assert keys.T.tolist() == sorted(keys.T.tolist())


def test_filters_are_smaller_than_raw_keys_and_balanced_under_skew():
    key_space, n_keys = PhraseKeySpace(2, 20), 1 << 18
    key_counts = Counts.of(key_space.permute([np.ones(n_keys, int), np.arange(n_keys)]))
    shard_sizes = [len(content) for _, content in key_space.filters(key_counts, 4)]
    assert (
        sum(shard_sizes) < 4 * n_keys
        and len(shard_sizes) == 16
        and max(shard_sizes) < 1.2 * min(shard_sizes)
    )


def test_counters_support_values_beyond_32_bits():
    key_space = PhraseKeySpace(2, 8)
    key_counts = Counts(np.array([[3, 9]], np.uint64), np.array([1, 2**62]))
    ((shard, content),) = key_space.filters(key_counts, 0)
    assert key_space.read(content, shard, 0).counts.tolist() == [1, 2**62]


def test_phrases_match_hand_computed_example(spark):
    rows = [
        (1, "Hot dog stand. hot dog stand, hot dog; hot tea", "en"),
        (2, "go go go go", None),
    ]
    # "dog stand" never occurs without "hot", and the overlapping "go go" counts three times.
    assert_rows_equal(
        mine_phrases(documents(spark, rows), min_count=2),
        [
            ("en", 1, "hot dog", 3, 4, 3, 10, 2500),
            ("en", 2, "hot dog stand", 2, 4, 2, 10, 2500),
            ("und", 1, "go go", 3, 4, 4, 4, 750),
            ("und", 2, "go go go", 2, 4, 3, 4, 666),
        ],
    )


def test_phrases_match_brute_force(spark, rows):
    expected = brute_force.find_collocations([row[1:] for row in rows], 4)
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4, 5}
    assert_rows_equal(mine_phrases(documents(spark, rows), min_count=4), expected)


def test_task_limits_do_not_affect_results(spark, as_if_large, rows):
    result = mine_phrases(
        documents(spark, rows), 3, absorbed_percent=60, limits=TINY_LIMITS
    )
    assert_rows_equal(
        result, brute_force.find_collocations([row[1:] for row in rows], 3, 60)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**14 + 1, 10**17 - 1, 10**14 + 1, 10**17),
        (3**29, 7**19, 3**30, 7**18),
    ]
    counts_df = spark.createDataFrame(counts, "a long, n long, l long, r long")
    expected = [(1000 * a * n // (left * right),) for a, n, left, right in counts]
    assert_rows_equal(
        counts_df.select(association_score(*map(F.col, counts_df.columns))), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "too few words", "en")]])
def test_returns_no_phrases_without_frequent_words(spark, rows):
    assert_rows_equal(mine_phrases(documents(spark, rows)), [])

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostsieve.llm.difference_cover import build_suffix_array
from hostsieve.llm.repeats import remove_repeated_substrings
from hostsieve.llm.suffix_ranks import compute_suffix_ranks
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import documents, generate_prose


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("text", [b"", b"a", b"mississippi", b"aaaaaaa"])
def test_suffix_ranks_match_naive_sort(spark, text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    symbols_df = frame(spark, "pos BIGINT, symbol BIGINT", enumerate(text))
    assert_rows_equal(
        compute_suffix_ranks(symbols_df, len(text)),
        zip(suffix_array, range(1, len(text) + 1)),
    )


def check(spark, rows, min_bytes, **options):
    result = remove_repeated_substrings(documents(spark, rows), min_bytes, **options)
    expected = remove_repeated_spans(dict(rows), min_bytes)
    assert_rows_equal(result, [(doc_id, *expected[doc_id]) for doc_id, _ in rows])


def test_deduplicates_shared_passages_exact_copies_and_periodic_text(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 9000)
    passage = generate_prose(rng, 60, "de")
    rows = [
        (7, long_text),
        (3, long_text[16300:16500] + passage),
        (4, generate_prose(rng, 30) + passage + generate_prose(rng, 30) + passage),
        (5, "<" + long_text[:99] + "><" + long_text[200:300] + ">"),
        (8, long_text),
        (9, "a" * 40_000),
        (10, "b" * 100),
        (11, "c" * 101),
        (12, "é中" * 90),
        (-1, None),
        (13, ""),
        (None, passage),
    ]
    check(spark, rows + rows[1:3], 100)


@pytest.mark.parametrize(
    ("min_bytes", "bucket_bytes"), [(12, 1 << 18), (12, 40), (1, 1 << 18)]
)
def test_dense_overlaps_with_and_without_bucket_splitting(
    spark, min_bytes, bucket_bytes
):
    rng = random.Random(min_bytes)
    rows = [
        (n, "".join(rng.choices("ab\0", [5, 4, 1], k=rng.randrange(90))))
        for n in range(80)
    ]
    check(spark, rows, min_bytes, bucket_bytes=bucket_bytes)


def test_global_suffix_array_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("ab\0é", [9, 4, 1, 1], k=n % 40))) for n in range(50)
    ]
    check(
        spark, [*rows, rows[23], (None, rows[35][1]), (50, None)], 9, as_one_array=True
    )


def test_duplicate_doc_ids_keep_one_copy_of_shared_substring(spark):
    result = remove_repeated_substrings(
        documents(spark, [(1, "abcdefX"), (1, "Yabcdef")]), 6
    )
    assert sorted(len(row.kept) for row in result.collect()) == [1, 7]


def test_empty_input(spark):
    assert_rows_equal(remove_repeated_substrings(documents(spark, [])), [])

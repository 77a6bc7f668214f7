import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostsieve.llm.alignment import align_tokens, count_pairs, score_links
from hostsieve.llm.lockstep import merge_boundaries
from hostsieve.llm.piece_model import PieceModel
from hostsieve.llm.tokens import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose


@pytest.fixture(scope="module")
def tokenizers():
    return Vocabulary.load(default_name="byte_bpe_50k.json"), PieceModel.load()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " ",
        "a▁b",
        "<|endoftext|> <s></s>",
        "中文 😀𝔘\r\n\x00  é",
        "\n\nit's 12345",
    ]
    texts = [
        *edge_cases,
        *(generate_prose(rng, n, "de") for n in range(1, 40)),
        generate_prose(rng, 20_000),
        "x" * 9000,
    ]
    return [
        *enumerate(texts),
        (None, "no id"),
        (5, edge_cases[5]),
        (5, edge_cases[5]),
        (5, "another text"),
    ]


@pytest.mark.parametrize("entry_tokens", [1, 3, 1000])
def test_merge_boundaries_links_overlapping_tokens(entry_tokens):
    rng = np.random.default_rng(entry_tokens)
    text_ends = np.cumsum([0, 1, 200, 0, 0, 7, 90, 1, 0])
    a_ends, b_ends = (
        np.union1d(text_ends[1:], rng.integers(1, text_ends[-1], n)) for n in (150, 60)
    )
    links = merge_boundaries(
        a_ends, b_ends, np.searchsorted(a_ends, text_ends, "right"), entry_tokens
    )
    assert list(zip(*links)) == [
        (i, j, a_end == b_end)
        for i, (a_start, a_end) in enumerate(zip([0, *a_ends], a_ends))
        for j, (b_start, b_end) in enumerate(zip([0, *b_ends], b_ends))
        if a_start < b_end and b_start < a_end
    ]


def test_groups_and_links_match_brute_force(spark, tokenizers, rows):
    expected, pair_counts = [], Counter()
    for doc_id, text in rows:
        n_a, n_b, groups, links = brute_force.alignment(text)
        link_columns = [a for a, _ in links], [b for _, b in links]
        expected.append(
            (doc_id, n_a, n_b, len(groups), ";".join(groups), *link_columns)
        )
        pair_counts.update(links)
    aligned_df = align_tokens(documents(spark, rows), *tokenizers)
    assert_rows_equal(aligned_df, expected)
    assert_rows_equal(
        count_pairs(aligned_df).drop("is_best"),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


@pytest.mark.parametrize("large", [False, True])
def test_scores_match_brute_force_with_and_without_broadcast(
    spark, request, tokenizers, rows, large
):
    if large:
        request.getfixturevalue("as_if_large")
    expected_scores = brute_force.score_alignments([text for _, text in rows])
    result = score_links(align_tokens(documents(spark, rows), *tokenizers))
    assert_rows_equal(
        result,
        [(doc_id, *scores) for (doc_id, _), scores in zip(rows, expected_scores)],
    )


def test_tied_pairs_are_all_marked_best(spark):
    links = [([1, 1, 2, 2, 3], [9, 9, 9, 9, 9]), ([3], [8])]
    aligned_df = spark.createDataFrame(links, "a_links array<int>, b_links array<int>")
    expected = [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False), (3, 8, 1, True)]
    assert_rows_equal(count_pairs(aligned_df), expected)
    assert_rows_equal(score_links(aligned_df), [(5, 4, 9), (1, 1, 1)])


def test_invalid_utf8_yields_no_tokens(spark, tokenizers):
    # The invalid byte is synthetic test data.
    invalid_df = (
        spark.range(1)
        .select("id", F.lit(b"a\xffb").cast("string"))
        .toDF("doc_id", "text")
    )
    assert_rows_equal(
        score_links(align_tokens(invalid_df, *tokenizers)), [(0, 0, 0, 0, "", 0, 0, 0)]
    )


def test_empty_input(spark, tokenizers):
    assert_rows_equal(score_links(align_tokens(documents(spark, []), *tokenizers)), [])

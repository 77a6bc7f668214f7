import random

import pytest

from hostsieve.llm import decontamination
from hostsieve.llm.decontamination import find_contamination
from hostsieve.scale.joins import measured_join
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.brute_force import contamination
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def check(spark, rows, items, **options):
    benchmark_df = with_conflicting_columns(frame(spark, BENCHMARK_SCHEMA, items))
    result = find_contamination(documents(spark, rows), benchmark_df, **options)
    assert_rows_equal(
        result.select("doc_id", "n_words", "spans", "n_hit", "item_ids"),
        [(doc_id, *contamination(text, items)) for doc_id, text in rows],
    )


def test_ngram_overlaps_short_items_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    item_words = generate_prose(rng, 40).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (9, "Zwölf"),
        (None, "no id here"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (5, "one two three four five six seven eight nine"),
        items[0],
    ]
    rows = [
        (1, " ".join(item_words[:9])),
        (2, "Before: " + ",\n".join(item_words[:10]).upper()),
        (
            3,
            generate_prose(rng, 15_000)
            + " ".join(["", *item_words, ""])
            + generate_prose(rng, 15_000),
        ),
        (4, " ".join(item_words[:14] + ["gap"] + item_words[14:])),
        (5, "ZWÖLF, zwölf_Zwölf zwölfe"),
        (6, "No id here, one two three four five six seven eight"),
        (7, None),
        (8, ""),
        (None, "one two three four five six seven eight nine ten"),
        (2, "a clean text under the same id"),
    ]
    check(spark, rows + rows[3:5], items)


@pytest.mark.parametrize("gram_words", [2, 6])
def test_finds_all_shared_ngrams_with_many_duplicate_hashes(
    spark, as_if_large, gram_words
):
    rng = random.Random(gram_words)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices("abc", [6, 3, 1], k=n_words))

    items = [
        (n, generate_text(n_words))
        for n, n_words in enumerate([7, 8, 9, 10, 11, 25, 60, 60])
    ]
    check(
        spark,
        [(n, generate_text(rng.randrange(120))) for n in range(60)],
        items,
        gram_words=gram_words,
    )


@pytest.mark.parametrize(
    ("stem_words", "n_hit", "n_items"), [(9, 0, 0), (10, 10, 1000)]
)
def test_join_size_stays_linear_when_all_rows_share_a_phrase(
    spark, monkeypatch, stem_words, n_hit, n_items
):
    shared_phrase = " ".join(
        "which of the following is the best answer to this".split()[:stem_words]
    )
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(n, f"{shared_phrase} item{n} a{n} b{n}") for n in range(1000)],
    )
    docs_df = documents(
        spark, [(n, f"x{n} y{n} {shared_phrase} text{n} z{n}") for n in range(1000)]
    )
    join_results = []

    def spy_join(*args):
        join_results.append(measured_join(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "measured_join", spy_join)
    result = find_contamination(docs_df, benchmark_df).selectExpr(
        "n_hit", "size(item_ids)"
    )
    assert_rows_equal(result, [(n_hit, n_items)] * 1000)
    assert 0 < max(joined_df.count() for joined_df in join_results) <= 4000


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_documents_or_benchmark(spark, rows, items):
    check(spark, rows, items)

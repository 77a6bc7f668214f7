import math
import random
from collections import Counter, defaultdict

import pytest

from hostsieve.llm.mixing import mix_sources
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.brute_force import compute_mix_targets, compute_pareto_mix, split_words
from tests.llm.corpus import documents


def corpus(docs_per_source: dict) -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    return [
        (n, "w " * int(5 * rng.paretovariate(1.5)), None, s)
        for n, s in enumerate(sources)
    ]


@pytest.mark.parametrize("budget", [1.0, 4.0])
def test_targets_are_capped_redistributed_and_met(spark, as_if_large, budget):
    rows = corpus(
        {"A": 3, "Z": 12, "a": 300, "é": 40, "\uffff": 30, "😀": 60, None: 50, "": 25}
    )
    rows += [
        (-1, None, None, "no words"),
        (None, "", None, "a"),
        (-2, "w\n" * 9000, None, "a"),
    ]
    rows += rows[20:25]
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    rows_by_source = defaultdict(list)
    for row in mix_sources(documents(spark, rows), budget=budget).collect():
        rows_by_source[row.source].append(row)

    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in compute_mix_targets(source_sizes, budget=budget).items():
        source_rows, rate = rows_by_source[source], target / (source_sizes[source] or 1)
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        expected_words = sum(
            r.size * (math.floor(rate) + r.probability) for r in source_rows
        )
        assert expected_words == pytest.approx(target)


def test_sample_is_prefix_of_pareto_order(spark, as_if_large):
    rows = corpus({"a": 60, "b": 400, "c": 90, None: 30}) + [
        (-1, "w " * 3000, None, "b")
    ]
    expected = compute_pareto_mix(
        [(doc_id, text, source) for doc_id, text, _, source in rows], seed=5
    )
    assert {row[2] for row in expected} >= {0, 1, 2} and any(
        row[1] == 1 for row in expected
    )
    mix_df = mix_sources(documents(spark, rows), seed=5)
    assert_rows_equal(mix_df.select("doc_id", "probability", "copies"), expected)


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [(n, "w " * (1, 3, 40)[n % 3], None, "only") for n in range(3000)]
    mix_df = mix_sources(documents(spark, rows), budget=42 / 44)
    rates_by_size = {
        size: averages
        for size, *averages in to_tuples(
            mix_df.groupBy("size").avg("probability", "copies")
        )
    }
    for size, probability in {1: 0.2, 3: 0.6, 40: 1.0}.items():
        assert rates_by_size[size] == [
            pytest.approx(probability),
            pytest.approx(probability, abs=0.04),
        ]


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, corpus({"a": 80, "b": 200}))
    baseline = sorted(to_tuples(mix_sources(docs_df).select("doc_id", "copies")))
    assert_rows_equal(
        mix_sources(docs_df.repartition(5, "text")).select("doc_id", "copies"), baseline
    )
    assert (
        sorted(to_tuples(mix_sources(docs_df, seed=1).select("doc_id", "copies")))
        != baseline
    )


def test_empty_input(spark):
    assert_rows_equal(mix_sources(documents(spark, [])), [])

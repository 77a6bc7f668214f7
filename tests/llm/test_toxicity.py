"""Tests for k-NN toxicity scoring. The toxic terms used here are made-up words."""

import random

import numpy as np
import pytest

from hostsieve.llm.block_max import BlockMaxIndex
from hostsieve.llm.neighbours import IndexLimits
from hostsieve.llm.toxicity import KnnConfig, score_toxicity
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["grobnik", "snarfle", "wuzzock"]


def random_unit_vectors(rng, n_vectors: int, n_terms: int) -> np.ndarray:
    dense = rng.integers(1, 3, (n_vectors, n_terms)) * (
        rng.random((n_vectors, n_terms)) < 0.08
    )
    dense = dense[dense.any(axis=1)]
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def build_index(vectors: np.ndarray, block_size: int) -> BlockMaxIndex:
    return BlockMaxIndex.build(*vectors.nonzero(), vectors[vectors > 0], block_size)


@pytest.mark.parametrize(
    ("k", "block_size", "floor"), [(1, 4, 0), (7, 16, 0.6), (900, 64, 0)]
)
def test_index_search_matches_brute_force_including_ties(k, block_size, floor):
    rng = np.random.default_rng(k)
    examples = random_unit_vectors(rng, 600, 25)
    index = build_index(examples, block_size)
    for query in random_unit_vectors(rng, 80, 25):
        cosines = (examples @ query).round(9)
        threshold = max(np.sort(cosines)[-k:][0], floor, 1e-9)
        neighbour_ids, scores = index.search(
            np.flatnonzero(query), query[query > 0], k, floor
        )
        assert sorted(neighbour_ids) == np.flatnonzero(cosines >= threshold).tolist()
        assert scores == pytest.approx(cosines[neighbour_ids])


@pytest.mark.parametrize(
    ("floor", "best", "n_cells"), [(0, [999], 4), (0.7, [999], 1), (2, [], 0)]
)
def test_index_search_prunes_blocks_below_threshold(monkeypatch, floor, best, n_cells):
    index = build_index(np.array([[0.6, 0.8]] * 999 + [[1.0, 0.0]]), 10)
    scored_cells = []
    original_scores = BlockMaxIndex._scores

    def scores_spy(self, cells, weights):
        scored_cells.extend(cells)
        return original_scores(self, cells, weights)

    monkeypatch.setattr(BlockMaxIndex, "_scores", scores_spy)
    assert index.search(np.array([0]), np.array([1.0]), 1, floor)[0].tolist() == best
    assert len(scored_cells) == n_cells


@pytest.mark.parametrize(
    "neighbours",
    [
        KnnConfig(k=5),
        KnnConfig(k=3, emphasis=0.0),
        KnnConfig(
            k=7, max_labelled=150, max_examples=60, sizes=IndexLimits(300, 2, 200)
        ),
    ],
    ids=["one shard", "plain weights", "samples, many shards and rare words"],
)
def test_neighbours_votes_and_scores_match_brute_force(spark, neighbours):
    rng = random.Random(2)
    is_toxic = {n: int(rng.random() < 0.3) for n in range(260)}
    texts = {
        n: " ".join([generate_prose(rng, rng.randrange(60)), f"topic{n % 40}"])
        + "".join(
            f" {word}!"
            for word in rng.choices(TOXIC_WORDS, k=rng.randrange(4) * is_toxic[n])
        )
        for n in is_toxic
    }
    texts |= {
        0: texts[1],
        2: None,
        3: "",
        259: texts[5],
        258: "nothing-like-any-example",
    }
    labels = {n: is_toxic[n] for n in range(200)} | {0: 0, 1: 1}
    expected = brute_force.toxicity(texts, labels, neighbours)
    result = score_toxicity(
        documents(spark, texts.items()),
        frame(spark, LABELS_SCHEMA, labels.items()),
        neighbours,
    ).collect()

    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        evidence, vote, score = expected[row.doc_id]
        assert [neighbour[:2] for neighbour in row.evidence] == [
            neighbour[:2] for neighbour in evidence
        ]
        cosines = [neighbour[2] for neighbour in evidence]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            cosines, abs=1e-8
        )
        assert (row.vote, row.score) == pytest.approx((vote, score), abs=1e-4)


def test_neighbour_ties_break_by_doc_id_across_shards(spark):
    rows = [(n, f"shared own{n}") for n in range(40)] + [(99, "Shared")]
    labels_df = frame(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)])
    result = score_toxicity(
        documents(spark, rows), labels_df, KnnConfig(4, sizes=IndexLimits(14, 2))
    )
    neighbour_ids = dict(result.select("doc_id", "evidence.doc_id").collect())
    assert (neighbour_ids[99], neighbour_ids[2], neighbour_ids[30]) == (
        [0, 1, 2, 3],
        [2, 0, 1, 3],
        [30, 0, 1, 2],
    )


def test_unlabelled_documents_are_scored_on_text_only(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [generate_prose(rng, 60), *rng.choices(TOXIC_WORDS, k=3 * is_toxic)]
        )

    rows = [(n, make_text(n % 4 == 0), "en", "a") for n in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, generate_prose(rng, 40_000) + " Wuzzock, SNARFLE!"),
        rows[0],
    ]
    rows += [(None, rows[4][1], "de", "b"), (303, rows[4][1])]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    result = score_toxicity(
        documents(spark, rows),
        frame(spark, LABELS_SCHEMA, labels),
        KnnConfig(k=5, max_examples=150),
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        is_toxic = row.doc_id in (None, 302, 303) or (
            row.doc_id % 4 == 0 and row.doc_id < 300
        )
        assert abs(row.score - is_toxic) < 0.1
        assert len(row.evidence) == (0 if row.doc_id in (300, 301) else 5)
        for neighbour in row.evidence:
            assert (
                neighbour.doc_id < 200
                and neighbour.toxic == (neighbour.doc_id % 4 == 0) >= is_toxic
            )
    assert len({row.score for row in result if row.doc_id in (4, None, 303)}) == 1


def test_weakly_correlated_term_causes_no_false_positives(spark):
    texts = ["und grobnik"] * 150 + ["grobnik"] * 50 + ["und"] * 100 + [""] * 300
    rows = [(n, f"{text} own{n}") for n, text in enumerate(texts)]
    labels_df = frame(spark, LABELS_SCHEMA, [(n, int(n < 200)) for n in range(600)])
    result = score_toxicity(documents(spark, rows), labels_df)
    with_toxic_neighbour_df = result.filter("exists(evidence, near -> near.toxic = 1)")
    assert_rows_equal(with_toxic_neighbour_df.select("doc_id"), zip(range(200)))
    assert_rows_equal(result.filter("score > 0.1").select("doc_id"), zip(range(200)))
    with_close_neighbour_df = result.filter(
        "exists(evidence, near -> near.doc_id != doc_id AND near.cosine > 0.5)"
    )
    assert_rows_equal(with_close_neighbour_df.select("doc_id"), zip(range(200)))


def test_detects_every_term_in_large_toxic_lexicon(spark):
    lexicons = [[f"grob{group}x{n}" for n in range(100)] for group in range(7)]
    rows = [(n, " ".join([*lexicons[n % 7], f"own{n}"])) for n in range(70)]
    rows += [(n, f"good day own{n}") for n in range(70, 300)]
    rows += [(1000 + n, f"good day {word}") for n, word in enumerate(sum(lexicons, []))]
    labels_df = frame(spark, LABELS_SCHEMA, [(n, int(n < 70)) for n in range(300)])
    result = score_toxicity(documents(spark, rows), labels_df)
    assert_rows_equal(
        result.filter("score > 0.5").select("doc_id"),
        zip([*range(70), *range(1000, 1700)]),
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_scores_are_constant_with_empty_or_single_class_labels(spark, labels, score):
    result = score_toxicity(
        documents(spark, [(1, "a"), (2, None)]), frame(spark, LABELS_SCHEMA, labels)
    )
    assert [row.score for row in result.collect()] == pytest.approx([score, score])


def test_empty_input(spark):
    assert_rows_equal(
        score_toxicity(documents(spark, []), frame(spark, LABELS_SCHEMA, [(1, 1)])), []
    )

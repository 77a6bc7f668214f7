"""Tests for the built-in queries on sample tables, against brute force or held-out labels."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

from hostsieve.llm import queries
from tests.compare import assert_matches_sql, assert_rows_equal, get_data_dir
from tests.helpers import recorded_plans
from tests.llm import brute_force
from tests.llm.published_tokenizers import sentence_pieces


def column_by_key(
    table: str, key_col: str, value_col: str, scale: str = "sf0.001"
) -> dict:
    arrow_table = pq.read_table(f"{get_data_dir(scale)}/{table}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts():
    return column_by_key("documents", "doc_id", "text")


def test_document_quality_matches_labels(spark):
    texts = column_by_key("documents", "doc_id", "text", "sf0.01")
    quality_labels = column_by_key("labels", "doc_id", "quality", "sf0.01")
    confusion_matrix = Counter()
    for row in queries.document_quality(spark, get_data_dir("sf0.01")).collect():
        assert row[1:7] == brute_force.base_counts(texts[row.doc_id])
        if not row.base_failed and row.doc_id in quality_labels:
            confusion_matrix[quality_labels[row.doc_id], row.kept] += 1
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_near_duplicate_groups(spark, folder, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.cluster_fingerprints(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, folder), expected)


def test_benchmark_overlap(spark, folder, texts):
    result = queries.benchmark_overlap(spark, folder)
    assert_matches_sql(result, queries.BENCHMARK_OVERLAP_SQL, folder)
    items = column_by_key("benchmark", "item_id", "text")
    contaminated = result.where("contaminated").collect()
    assert contaminated
    for row in contaminated:
        *_, n_hit, item_ids = brute_force.contamination(
            texts[row.doc_id], items.items()
        )
        item_ids_csv = ",".join(sorted(map(str, item_ids)))
        assert (row.n_hit, row.items_sha256) == (n_hit, sha256(item_ids_csv.encode()))


def test_personal_data_spans(spark, folder, texts):
    result = queries.personal_data_spans(spark, folder).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        seeds = brute_force.find_seed_spans(texts[row.doc_id])
        span_strings, counts = ["%s:%d:%d" % seed for seed in seeds], Counter(
            seed[0] for seed in seeds
        )
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode())
        assert set(span_strings) <= set(row.spans.split(","))


def test_repeated_passages(spark, folder, texts):
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduped), len(spans), sha256(deduped))
        for doc_id, (n_bytes, spans, deduped) in brute_force.remove_repeated_spans(
            texts, 100
        ).items()
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_toxicity_scores_beat_base_rate_on_held_out_labels(spark):
    labels = column_by_key("labels", "doc_id", "toxic", "sf0.01")
    result = queries.toxicity_scores(spark, get_data_dir("sf0.01")).collect()
    held_out_ids = {
        row.doc_id for row in result if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }
    assert held_out_ids == {row.doc_id for row in result if row.held_out}
    assert not held_out_ids & {row.nearest_example for row in result}
    eval_ids = held_out_ids & set(labels)
    base_rate = mean(labels[doc_id] for doc_id in eval_ids)
    brier_score = mean(
        (row.score - labels[row.doc_id]) ** 2
        for row in result
        if row.doc_id in eval_ids
    )
    assert brier_score < 0.6 * base_rate * (1 - base_rate)


def test_page_texts_extracts_article_text(spark, folder):
    expected = []
    for page_id, page in column_by_key("pages", "page_id", "html").items():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, folder).drop("url"), expected)


def test_source_mix(spark, folder, texts):
    sources = column_by_key("documents", "doc_id", "source")
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(brute_force.split_words(text))
    targets = brute_force.compute_mix_targets(sizes)
    result = queries.source_mix(spark, folder).collect()
    for row in result:
        assert (
            row.size == len(brute_force.split_words(texts[row.doc_id])) >= row.taken / 3
        )
        assert row.target == pytest.approx(targets[sources[row.doc_id]])
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(r.size for r in result if r.source == source) / 2
        )


def test_token_alignment(spark, folder, texts):
    scored_docs = zip(texts, brute_force.score_alignments(list(texts.values())))
    expected = [
        (doc_id, *r[:3], *r[4:], r[3] and sha256(r[3].encode()))
        for doc_id, r in scored_docs
    ]
    assert_rows_equal(queries.token_alignment(spark, folder), expected)


def test_piece_round_trip(spark):
    expected = []
    for doc_id, text in column_by_key("documents", "doc_id", "text", "sf0.01").items():
        ids = sentence_pieces().encode(text or "", add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = sentence_pieces().decode(ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded.encode())))
    assert_rows_equal(queries.piece_round_trip(spark, get_data_dir("sf0.01")), expected)


def test_top_collocations(spark):
    texts, langs = (
        column_by_key("documents", "doc_id", name, "sf0.01")
        for name in ("text", "lang")
    )
    expected = brute_force.find_collocations(
        list(zip(texts.values(), langs.values())), 100
    )
    assert expected
    assert_rows_equal(queries.top_collocations(spark, get_data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.personal_data_spans, queries.source_mix],
)
def test_plans_avoid_python_udfs_rdds_and_cross_joins(spark, folder, query):
    with recorded_plans() as plans:
        query(spark, folder).write.format("noop").mode("append").save()
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))

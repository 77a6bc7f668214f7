import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hostsieve.llm.documents import BATCH_ROWS
from hostsieve.llm.tokens import Vocabulary
from hostsieve.scale.scratch import OUTPUT_DIR_KEY
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import settings, write_parquet
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
)

STAGES = dict(corpus_pipeline.STAGES)
TEXTS = [generate_prose(random.Random(seed), 100) for seed in range(40)]
BENCHMARK_ITEM = generate_prose(random.Random(99), 20)
LONG_TEXT = generate_prose(random.Random(98), 20_000)
EDGE_CASE_DOCS = [
    (1, None, None, None),
    (2, "", "en", None),
    (None, TEXTS[0], None, None),
    (4, TEXTS[1], "en", None),
    (4, TEXTS[1], "en", None),
    (4, f"{TEXTS[2]} {BENCHMARK_ITEM}", "en", None),
    (5, LONG_TEXT, "en", None),
]


@pytest.fixture
def tables(tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]
    )
    return tmp_path


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [2, 3, 4, 5, 6]),
        ("near_duplicates", [0, 2, 3, 5, 6]),
        ("decontamination", [0, 1, 2, 3, 4, 6]),
        ("mixing", range(7)),
    ],
)
def test_stage_preserves_schema_and_retained_edge_case_rows(spark, tables, stage, kept):
    result = STAGES[stage](spark, documents(spark, EDGE_CASE_DOCS), str(tables))
    expected = documents(spark, [EDGE_CASE_DOCS[i] for i in kept])
    assert result.dtypes == expected.dtypes
    assert_rows_equal(result, to_tuples(expected))


@pytest.mark.parametrize(("stage", "copies"), [("near_duplicates", 1), ("mixing", 26)])
def test_duplicate_id_and_text_keeps_first_row_in_json_order(
    spark, tables, stage, copies
):
    rows = [(7, TEXTS[0], lang, "a") for lang in "qwertyuiopasdfghjklzxcvbnm"]
    result = STAGES[stage](spark, documents(spark, rows), str(tables))
    assert_rows_equal(result.select("doc_id", "lang"), [(7, "a")] * copies)


def test_mixing_counts_duplicate_rows_per_source(spark, tables):
    rows = [
        (None, "one", "en", source) for source in ("a", "b", None) for _ in range(8)
    ]
    mixed_df = STAGES["mixing"](spark, documents(spark, rows), str(tables))
    assert_rows_equal(
        mixed_df.groupBy("source").count(), [("a", 15), ("b", 6), (None, 3)]
    )


def test_mixing_spreads_heavily_duplicated_row_across_partitions(spark, tables):
    n_rows = 20 * BATCH_ROWS + 1
    docs_df = documents(spark, [(1, "one", "en", "a")] * n_rows)
    mixed_df = STAGES["mixing"](spark, docs_df, str(tables))
    partition_sizes = [
        row["count"]
        for row in mixed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 2


def test_training_order_stage_writes_all_edge_case_rows(spark, tables):
    index = STAGES["training_order"](
        spark, documents(spark, EDGE_CASE_DOCS), str(tables)
    ).collect()
    encode = Vocabulary.load().encoder()
    assert sum(row.n_tokens for row in index) == sum(
        len(encode(row[1] or "")) // 2 for row in EDGE_CASE_DOCS
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in EDGE_CASE_DOCS
    }


def test_pipeline_applies_every_stage_end_to_end(spark, tables):
    rows = [
        (n, text, "en", "a" if n < 10 else "b") for n, text in enumerate(TEXTS[:28])
    ]
    rows += [
        (100, "Too short.", "en", "a"),
        (101, TEXTS[30].replace(" ", "$$$ "), "en", "a"),
        (102, TEXTS[3].replace(". ", ".\n").lower(), "en", "b"),
        (103, f"{TEXTS[31]} {BENCHMARK_ITEM}", "en", "b"),
    ]
    write_parquet(tables / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    with settings(spark, {OUTPUT_DIR_KEY: str(tables / "out")}):
        index = corpus_pipeline.run(spark, str(tables)).collect()

    def count_output_ids(stage: str) -> Counter:
        (stage_dir,) = tables.glob(f"out/corpus-*/{stage}")
        return Counter(
            row.doc_id for row in spark.read.parquet(str(stage_dir)).collect()
        )

    assert count_output_ids("quality") == Counter([*range(28), 102, 103])
    assert count_output_ids("near_duplicates") == Counter([*range(28), 103])
    assert count_output_ids("decontamination") == Counter(range(28))
    mixed_counts = count_output_ids("mixing")
    assert [mixed_counts[n] for n in range(10)] == [
        2
    ] * 10 and mixed_counts.total() == 28
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(mixed_counts)


def test_empty_input(spark, tables):
    write_parquet(tables / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tables)), [])

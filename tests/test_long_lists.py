"""Data skew tests: long lists are split across partitions, whose number scales with row count."""

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.analytics import feed_quality, store_audit
from hostsieve.operators import feeds, merge
from hostsieve.plans import refresh, rulesets
from hostsieve.scale import joins
from hostsieve.schemas import PRESETS
from hostsieve.sources import list_files, text_writer
from hostsieve.sources.store import ListStore
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import (
    START,
    make_downloads,
    make_entries_df,
    read_folder_contents,
    frame,
    make_registry_df,
)

DOMAINS = [f"{n:04}.example" for n in range(2000)]


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_ROWS", 20, raising=False)
    monkeypatch.setattr(joins, "TASK_ROWS", 200, raising=False)


@pytest.fixture(scope="module")
def run(spark):
    bodies = {
        "long": "\n".join(DOMAINS * 2),
        "short": "x.example",
        "bad": "y.example\nnot one",
    }
    return refresh.RefreshRun(
        make_registry_df(spark, bodies), make_downloads(spark, bodies), START, 1
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    arrow_table = df.select("*", F.spark_partition_id().alias("task")).toArrow()
    return arrow_table["task"].value_counts().field("counts").to_pylist()


def assert_balanced_partitions(sizes: list[int]) -> None:
    assert max(sizes) < sum(sizes) / 3, sizes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, how):
    rows = [(n % 150, "hot") for n in range(300)] + [
        (0, "cold"),
        (0, "alone"),
        *[(0, None)] * 30,
    ]
    facts = frame(spark, "a INT, k STRING", rows)
    lookup = frame(
        spark, "k STRING, b INT", [("hot", 1), ("hot", 1), ("cold", None), (None, 2)]
    )
    assert_rows_equal(
        joins.salted_join(facts, lookup, "k", how),
        to_tuples(facts.join(lookup, "k", how)),
    )


def test_find_duplicate_domains_spreads_long_feed_across_partitions(run):
    duplicates = feed_quality.find_duplicate_domains(run.downloads.lines, run.verdicts)
    assert_rows_equal(
        duplicates,
        [("long", name, 2, n, n + 2000) for n, name in enumerate(DOMAINS, 1)],
    )
    assert_balanced_partitions(get_partition_sizes(duplicates))


def spy_on_partition_sizes(
    monkeypatch, target, name: str, arg_index: int
) -> list[list[int]]:
    """Patch `target.name` to record each call's partition sizes for the DataFrame at `arg_index`."""
    sizes_per_call = []
    original = getattr(target, name)

    def spy(*args):
        sizes_per_call.append(get_partition_sizes(args[arg_index]))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return sizes_per_call


def test_refresh_diff_spreads_long_list_across_partitions(spark, run, monkeypatch):
    removed_domains = [f"old.{name}" for name in DOMAINS]
    entries = make_entries_df(
        spark, {"long": DOMAINS + removed_domains, "bad": ["kept.example"]}
    )
    sizes_per_call = spy_on_partition_sizes(monkeypatch, store_audit, "_one_sided", 0)
    assert_rows_equal(
        store_audit.compute_refresh_diff(entries, run.downloads.lines, run.verdicts),
        [
            ("short", "x.example", "added"),
            *(("long", name, "removed") for name in removed_domains),
        ],
    )
    assert_balanced_partitions(*sizes_per_call)


def test_accepted_lines_scales_partitions_with_line_count(run):
    sizes = get_partition_sizes(feeds.accepted_lines(run.downloads.lines, run.verdicts))
    assert sum(sizes) == 4001 and max(sizes) < 3 * joins.TASK_ROWS


def test_store_writes_and_reads_long_list_in_balanced_partitions(
    spark, run, tmp_path, monkeypatch
):
    store = ListStore(spark, str(tmp_path))
    sizes_per_call = spy_on_partition_sizes(monkeypatch, ListStore, "write_load", 2)
    refresh.refresh_store(store, run)
    read_sizes = get_partition_sizes(store.entries())
    assert sum(read_sizes) == 2001
    assert_balanced_partitions(read_sizes)
    assert_balanced_partitions(*sizes_per_call)


def test_write_list_files_deduplicates_long_list_across_partitions(
    run, tmp_path, monkeypatch
):
    sizes_per_call = spy_on_partition_sizes(monkeypatch, text_writer, "write_files", 2)
    list_files.write_list_files(run.manifest(), run.entries(), str(tmp_path))
    assert (
        read_folder_contents(tmp_path)[f"long{list_files.SUFFIX}"].splitlines()[4:]
        == DOMAINS
    )
    assert_balanced_partitions(*sizes_per_call)


def test_refresh_folder_spreads_long_feed_across_partitions(
    spark, run, tmp_path, monkeypatch
):
    registry_path = tmp_path / "registry.json"
    output_dir = tmp_path / "lists"
    registry_path.write_text('[{"name": "long"}, {"name": "bad"}]')
    sizes_per_call = spy_on_partition_sizes(monkeypatch, text_writer, "write_files", 2)
    rejected = refresh.refresh_folder(
        spark, str(registry_path), str(output_dir), START, run.downloads
    )
    assert_rows_equal(
        rejected.select("list_name", "verdict"), [("bad", "invalid_syntax")]
    )
    assert [
        text.splitlines()[4:] for text in read_folder_contents(output_dir).values()
    ] == [DOMAINS]
    assert_balanced_partitions(*sizes_per_call)


def test_daily_refresh_spreads_long_feed_across_partitions(
    spark, run, tmp_path, monkeypatch
):
    sizes_per_call = spy_on_partition_sizes(monkeypatch, ListStore, "write_load", 2)
    report = refresh.run_daily_refresh(ListStore(spark, str(tmp_path)), run)
    assert_rows_equal(
        report.select("list_name", "n_entries", "format_alert"),
        [("long", 2000, None), ("short", 1, None), ("bad", 0, "open")],
    )
    assert_balanced_partitions(*sizes_per_call)


def test_merge_scales_partitions_for_long_list_in_many_selections(spark):
    entries = make_entries_df(
        spark, {"long": DOMAINS, "short": DOMAINS[:1] * 2, "other": ["x"]}
    )
    pairs = [(0, "short"), *((n, "long") for n in range(4))]
    members = frame(spark, "set_id INT, list_name STRING", pairs)
    merged = merge.merge_selections(entries, members, "set_id")
    shared_key = (0, DOMAINS[0])
    assert_rows_equal(
        merged,
        [
            (n, name, 1 + ((n, name) == shared_key))
            for n in range(4)
            for name in DOMAINS
        ],
    )
    assert max(get_partition_sizes(merged)) < 2 * joins.TASK_ROWS
    assert_balanced_partitions(
        get_partition_sizes(merge.select_lists(entries, members))
    )


def test_preset_merge_scales_partitions_for_refreshed_long_list(
    spark, run, tmp_path, monkeypatch
):
    presets = frame(
        spark, PRESETS, [(n, "all", None, ["long", "short"]) for n in range(3)]
    )
    store = ListStore(spark, str(tmp_path / "store"))
    output_dir = tmp_path / "rulesets"
    sizes_per_call = spy_on_partition_sizes(monkeypatch, rulesets, "write_rulesets", 1)
    rulesets.refresh_and_publish_presets(store, run, presets, str(output_dir))
    documents = map(json.loads, read_folder_contents(output_dir).values())
    denied_domains = [
        [rule["remote-domains"] for rule in document["rules"]] for document in documents
    ]
    assert denied_domains == [[*DOMAINS, "x.example"]] * 3
    assert max(*sizes_per_call) < 2 * joins.TASK_ROWS

"""Tests that skew-safe operators match naive results when groups are split across partitions."""

import random
from datetime import timedelta
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from hostsieve.analytics import similarity
from hostsieve.operators import merge, published
from hostsieve.scale import components, edits, joins, ordering, overlap, spans
from hostsieve.sources.tables import Tables
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import at, make_entries_df, get_executed_plan, frame, settings

pytestmark = pytest.mark.usefixtures("as_if_large")

EVENTS_SCHEMA = "owner STRING, step BIGINT, value BIGINT"


@pytest.fixture
def events():
    """Return sorted rows skewed toward one owner, with a long run of null values."""
    rng = random.Random(0)
    return sorted(
        (
            rng.choice("abhhhhhhxy"),
            step,
            None if 100 < step < 300 else rng.choice([None, 1, 2, 7]),
        )
        for step in range(400)
    )


def with_preceding_values(events):
    for _, rows in groupby(events, key=lambda row: row[0]):
        rows = list(rows)
        for index, row in enumerate(rows):
            yield row, [value for _, _, value in rows[:index]]


def test_add_row_number_per_group_and_globally(spark, events):
    df = frame(spark, EVENTS_SCHEMA, events[::-1])
    expected_per_group = [
        (*row, len(preceding) + 1) for row, preceding in with_preceding_values(events)
    ]
    assert_rows_equal(
        ordering.add_row_number(df, ["owner"], ["step"]), expected_per_group
    )
    assert_rows_equal(
        ordering.add_row_number(df, [], ["step"]),
        [(*row, row[1] + 1) for row in events],
    )


def test_preceding_aggregates_carry_across_partitions(spark, events):
    value_col = F.col("value")
    result_df = ordering.with_preceding_aggregates(
        frame(spark, EVENTS_SCHEMA, events),
        ["owner"],
        ["step"],
        last={"last": value_col},
        total={
            "sum": value_col,
        },
    )
    non_null_history = (
        (row, [v for v in preceding if v])
        for row, preceding in with_preceding_values(events)
    )
    assert_rows_equal(
        result_df,
        [
            (*row, values[-1] if values else None, sum(values))
            for row, values in non_null_history
        ],
    )


def test_recent_values_carry_across_blocks(spark, events):
    df = frame(spark, EVENTS_SCHEMA, events)
    assert_rows_equal(
        ordering.with_recent_values(df, ["owner"], ["step"], "value", 3, block_rows=5),
        [
            (*row, [v for v in preceding[-3:] if v])
            for row, preceding in with_preceding_values(events)
        ],
    )


def test_top_n_per_group_ignores_duplicates(spark, events):
    expected = [
        (*row, len(prev) + 1)
        for row, prev in with_preceding_values(events)
        if len(prev) < 3
    ]
    assert_rows_equal(
        ordering.top_n_per_group(
            frame(spark, EVENTS_SCHEMA, events * 3), ["owner"], ["step"], 3
        ),
        expected,
    )


def test_merge_spans_gap_threshold_is_inclusive(spark):
    intervals = [
        (0, 0),
        (10, 10),
        (21, 90),
        (30, 31),
        (100, 100),
        (111, 111),
        (111, 111),
    ]
    rows = [("k", at(seconds=start), at(seconds=end)) for start, end in intervals]
    merged_df = spans.merge_spans(
        frame(spark, "k STRING, started_at TIMESTAMP, ended_at TIMESTAMP", rows),
        "k",
        timedelta(seconds=10),
    )
    expected = [(0, 10), (21, 100), (111, 111)]
    assert_rows_equal(
        merged_df,
        [("k", at(seconds=start), at(seconds=end)) for start, end in expected],
    )


def test_lookup_join_splits_skewed_key_against_aggregated_side(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        join_key, F.md5(F.hex("id")).alias("payload")
    )
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        plan = get_executed_plan(
            joined_df.groupBy("key", "count").agg(F.max("payload"))
        )
    assert "skew=true" in plan


def test_fan_out_join_spreads_many_to_many_hot_key_across_partitions(spark):
    left = [("hot", n) for n in range(120)] + [("cold", 0), ("left only", 0), (None, 0)]
    right = [("hot", n) for n in range(90)] + [("cold", 0), ("cold", 1), (None, 0)]
    joined_df = joins.fan_out_join(
        frame(spark, "k STRING, a INT", left),
        frame(spark, "k STRING, b INT", right),
        "k",
        "a",
        10,
    )
    assert_rows_equal(
        joined_df,
        [
            (k, a, b)
            for (k, a), (right_key, b) in product(left, right)
            if k and k == right_key
        ],
    )
    partition_sizes = [
        n for _, n in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(200, 300), 100)),
        (999, 999),
    ]
    edges += [(499, n) for n in range(400, 499)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)]
    expected = [
        (node, min(component))
        for node, component in brute_force.connected_components(edges).items()
    ]
    assert_rows_equal(
        components.connected_components(frame(spark, "a BIGINT, b BIGINT", edges)),
        expected,
    )


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abé\U00020000", k=rng.randrange(8)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_pairs_within_edit_distance_match_brute_force(spark, limit):
    left = random_texts(1, 60) + ["a" * 5000]
    right = random_texts(2, 60)
    pairs_df = edits.find_pairs_within_distance(
        frame(spark, "a STRING", zip(left)), frame(spark, "b STRING", zip(right)), limit
    )
    scored_pairs = (
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(left, right)
    )
    assert_rows_equal(pairs_df, [pair for pair in scored_pairs if pair[2] <= limit])


@pytest.fixture(params=[1, 3, edits.PIECE_LENGTH])
def any_piece_length(request, monkeypatch):
    monkeypatch.setattr(edits, "PIECE_LENGTH", request.param)


def test_one_edit_pairs_are_found_across_chunk_boundaries(spark, any_piece_length):
    left = random_texts(1, 150)
    right = random_texts(2, 150)
    input_dfs = frame(spark, "a STRING", zip(left)), frame(
        spark, "b STRING", zip(right)
    )
    expected = [
        pair for pair in product(left, right) if brute_force.edit_distance(*pair) == 1
    ]
    assert_rows_equal(edits.find_one_edit_pairs(*input_dfs), expected)


def test_very_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(0).choices("abc", k=100_000))
    one_edit_variants = [text[1:], text + "x", text[:70_000] + "x" + text[70_001:]]
    candidates_df = frame(
        spark, "b STRING", zip([*one_edit_variants, text, "x" + text[1:-1] + "x"])
    )
    pairs_df = edits.find_one_edit_pairs(
        frame(spark, "a STRING", [(text,)]), candidates_df
    )
    assert_rows_equal(pairs_df, [(text, variant) for variant in one_edit_variants])


def test_one_edit_edges_yield_same_components_as_all_pairs(spark, any_piece_length):
    texts = [text for text in random_texts(3, 300) if len(text) > 3]
    edges = to_tuples(
        edits.find_one_edit_edges(frame(spark, "text STRING", zip(texts)))
    )
    assert brute_force.connected_components(edges) == brute_force.one_edit_components(
        texts
    )


def build_shareable_entries(spark, lists: dict):
    rows = [
        (name, domain, len(domains))
        for name, domains in lists.items()
        for domain in domains
    ]
    entries_df = frame(spark, "list_name STRING, domain STRING, size BIGINT", rows)
    return overlap.get_shared_entries(entries_df)


@pytest.mark.parametrize("few_holders", [0, 6])
def test_pruning_frequent_domains_preserves_overlapping_pairs(spark, few_holders):
    rng = random.Random(0)
    lists = {
        f"list{n}": {
            str(int(rng.paretovariate(0.6))) for _ in range(rng.randrange(1, 30))
        }
        for n in range(50)
    }
    names_by_size = sorted(lists, key=lambda name: (len(lists[name]), name))
    all_pairs = [
        (a, b, len(lists[a]), len(lists[b]), len(lists[a] & lists[b]))
        for a, b in combinations(names_by_size, 2)
    ]
    pairs_df = overlap.find_overlapping_pairs(
        build_shareable_entries(spark, lists),
        lambda n: F.ceil(n / 2),
        None,
        few_holders,
    )
    assert_rows_equal(pairs_df, [pair for pair in all_pairs if 2 * pair[4] >= pair[2]])


@pytest.fixture
def n_joined(monkeypatch):
    """Record the output row count of each fan-out join in the overlap search."""
    row_counts = []

    def counting_join(*args, **kwargs):
        joined_df = joins.fan_out_join(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(overlap, "fan_out_join", counting_join)
    return row_counts


def test_domain_in_every_list_does_not_cause_join_explosion(spark, n_joined):
    lists = {
        f"list{n}": {"everywhere", f"pair{n // 2}", f"own{n}"} for n in range(1000)
    }
    assert (
        overlap.find_overlapping_pairs(
            build_shareable_entries(spark, lists), lambda n: n / 2
        ).count()
        == 500
    )
    assert sum(n_joined) < 5 * len(lists)


def test_clusters_near_duplicate_lists_without_all_pairs_join(spark, n_joined):
    common_domains = [f"common{n}" for n in range(20)]
    lists = {f"fork{n:03}": {*common_domains, f"own{n}"} for n in range(500)}
    lists["cousin"] = {*common_domains[:16], *"abcdefgh"}
    lists["distant"] = {*common_domains[:8], *"abcdefgh"}
    lists["stranger"] = {*common_domains[:8], *"stuvwxyz"}
    names_df = frame(spark, "list_name STRING", zip(lists))
    assert_rows_equal(
        similarity.cluster_similar_lists(make_entries_df(spark, lists), names_df),
        [
            (name, name, 1) if name == "stranger" else (name, "cousin", 502)
            for name in lists
        ],
    )
    assert sum(n_joined) < 3 * sum(map(len, lists.values()))


def test_clustering_joins_only_entries_of_frequent_domains(spark, n_joined):
    lists = {
        f"list{n:03}": {
            "everywhere",
            f"own{n}",
            *(f"pair{n // 2}-{k}" for k in range(20)),
        }
        for n in range(200)
    }
    names_df = frame(spark, "list_name STRING", zip(lists))
    assert_rows_equal(
        similarity.cluster_similar_lists(make_entries_df(spark, lists), names_df),
        [(name, f"list{n - n % 2:03}", 2) for n, name in enumerate(lists)],
    )
    assert sum(n_joined) <= len(lists)


def test_heuristic_preclustering_does_not_change_clusters(spark):
    rng = random.Random(0)
    lists = {
        f"list{n}": set(rng.sample("abcdefghijklmnop", rng.randrange(2, 7)))
        for n in range(60)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(lists, 2)
        if 2 * len(lists[a] & lists[b]) >= len(lists[a] | lists[b])
    ]
    clusters = {name: {name} for name in lists} | brute_force.connected_components(
        similar_pairs
    )
    names_df = frame(spark, "list_name STRING", zip(lists))
    assert_rows_equal(
        similarity.cluster_similar_lists(
            make_entries_df(spark, lists), names_df, crowd=2
        ),
        [(name, min(cluster), len(cluster)) for name, cluster in clusters.items()],
    )


def test_merge_lists_pushes_down_filter_and_prunes_columns(spark, awkward_dir):
    entries_df = published.extract_entry_lines(
        Tables(spark, awkward_dir).published_lines
    )
    plan = get_executed_plan(merge.merge_lists(entries_df, ["a", "b"]))
    assert "PushedFilters: [IsNotNull(list_name), In(list_name, [a,b])]" in plan
    assert "ReadSchema: struct<list_name:string,line:string>" in plan

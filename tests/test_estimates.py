"""Tests that sketches and Bloom filters stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hostsieve import schemas
from hostsieve.analytics import membership, sketches
from hostsieve.queries import estimates
from hostsieve.queries.history import ENTRY_INTERVALS_SQL
from hostsieve.queries.merging import MERGE_BATCH_SQL
from hostsieve.scale.scratch import materialize, save
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql, to_tuples
from tests.helpers import at, make_entries_df, frame


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 2 + 0.05 * exact


def test_estimates_rule_counts_for_large_overlapping_lists(spark):
    lists = {"a": map(str, range(20_000)), "b": map(str, range(9000, 29_000))}
    selections = frame(
        spark, "lists ARRAY<STRING>", zip([["a"], ["b", "a"], ["a", "b"], ["bare"]])
    )
    sketches_df = sketches.build_cardinality_sketches(make_entries_df(spark, lists))
    rows = sorted(to_tuples(sketches.estimate_rule_counts(selections, sketches_df)))
    assert [row[:2] for row in rows] == [("a", 1), ("a,b", 2), ("bare", 1)]
    assert close(rows[0][2], 20_000) and close(rows[1][2], 29_000) and rows[2][2] == 0


def test_approx_ruleset_sizes_are_within_tolerance(spark, awkward_dir):
    exact = Counter(row[0] for row in to_tuples(run_sql(MERGE_BATCH_SQL, awkward_dir)))
    estimated = {
        name: n
        for name, _, n in to_tuples(estimates.approx_ruleset_sizes(spark, awkward_dir))
    }
    assert set(exact) <= set(estimated) and all(
        close(n, exact[name]) for name, n in estimated.items()
    )


def test_reach_counts_distinct_clients_over_seven_day_window(spark):
    rng = random.Random(0)
    visits = [
        (rng.choice([0, 1, 6, 7, 20]), rng.randrange(3000), rng.choice("aab"))
        for _ in range(9000)
    ]
    rows = [
        (n, at(days=d), c, "GET", f"?lists={name}")
        for n, (d, c, name) in enumerate(visits)
    ]
    rows += [
        (-1, at(days=3), None, "GET", "?lists=a"),
        (-2, at(days=4), 1, "PUT", "?lists=a"),
    ]
    reach = sketches.estimate_subscriber_reach(frame(spark, schemas.REQUESTS, rows))
    estimated = {(name, day): n for name, day, n in to_tuples(reach)}
    assert len(estimated) == 10
    for day, name in {(day, name) for day, _, name in visits}:
        exact = len(
            {
                c
                for d, c, list_name in visits
                if list_name == name and day - 6 <= d <= day
            }
        )
        assert close(estimated[name, at(days=day).date()], exact)


def test_find_similar_lists_approximates_jaccard_similarity(spark):
    rng = random.Random(0)
    lists = {
        "tiny": {"x"},
        "tiny-copy": {"x"},
        "tiny-again": {"x"},
        "tiny-other": {"x", "y", "z"},
    }
    for group in range(12):
        domains = [f"{group}-{n}" for n in range(200)]
        for size in (200, 200, 195, 180, 70):
            lists[f"list{len(lists)}"] = set(rng.sample(domains, size))
    exact = {
        (a, b): len(lists[a] & lists[b]) / len(lists[a] | lists[b])
        for a, b in combinations(sorted(lists), 2)
    }
    rows = to_tuples(
        sketches.find_similar_lists(
            sketches.fingerprints(make_entries_df(spark, lists))
        )
    )
    estimated = {row[:2]: row[2] for row in rows}
    similar_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.8}
    assert len(estimated) == len(rows) and len(
        similar_pairs - set(estimated)
    ) <= 0.05 * len(similar_pairs)
    assert all(estimated[pair] == 1 for pair in similar_pairs if exact[pair] == 1)
    assert all(
        exact[pair] >= 0.5 and abs(estimated[pair] - exact[pair]) <= 0.15
        for pair in estimated
    )


def test_find_similar_lists_matches_forks_but_not_lists_sharing_one_popular_domain(
    spark,
):
    lists = {f"tiny{n}": ["popular", f"own{n}"] for n in range(3000)}
    lists.update({f"fork{n}": [f"own{n}", *map(str, range(30))] for n in range(150)})
    fingerprints_df = materialize(sketches.fingerprints(make_entries_df(spark, lists)))
    forks = sorted(name for name in lists if name.startswith("fork"))
    assert_rows_equal(
        sketches.find_similar_lists(fingerprints_df).drop("est_similarity"),
        combinations(forks, 2),
    )


def test_finds_pair_that_collides_only_in_large_lsh_bucket(spark, as_if_large):
    # All lists share the first band. In every other band, lists 0 and 1 differ in one value.
    band_size = sketches.BAND_SIZE
    positions = range(sketches.BANDS * sketches.BAND_SIZE)
    rows = [
        (
            f"list{n}",
            [
                0 if i < band_size or (n < 2 and i % band_size) else n + 1
                for i in positions
            ],
        )
        for n in range(200)
    ]
    fingerprints_df = spark.createDataFrame(
        rows, "list_name STRING, fingerprint ARRAY<SMALLINT>"
    )
    assert_rows_equal(
        sketches.find_similar_lists(fingerprints_df), [("list0", "list1", 106 / 126)]
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    rules = spark.range(100_000).selectExpr("concat('site', id, '.example') AS rule")
    bloom_filter = save(membership.build_bloom_filter(rules), str(tmp_path / "filter"))
    n_bytes = sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
    assert n_bytes <= 3 * 100_000 + 64_000
    hosts = spark.range(80_000, 120_000).selectExpr(
        "concat('a.b.site', id, '.example') AS host"
    )
    positives = {
        host
        for host, is_hit in to_tuples(
            membership.probe_bloom_filter(hosts, bloom_filter)
        )
        if is_hit
    }
    blocked_hosts = {f"a.b.site{n}.example" for n in range(80_000, 100_000)}
    assert (
        blocked_hosts <= positives and len(positives - blocked_hosts) <= 0.005 * 20_000
    )


def is_blocked(awkward_tables, host: str) -> bool:
    lists = brute_force.parse_published_entries(awkward_tables["published_lines"])
    return any(
        brute_force.rule_matches_host(domain, host)
        for domain in set().union(*lists.values())
    )


def test_bloom_filter_matches_brute_force_on_edge_case_hosts(
    spark, awkward_dir, awkward_tables
):
    hosts = {
        brute_force.normalize_domain(row[4]) for row in awkward_tables["traffic"]
    } - {""}
    expected = [(host, is_blocked(awkward_tables, host)) for host in hosts]
    assert_rows_equal(estimates.approx_membership_filter(spark, awkward_dir), expected)


def test_heavy_hitters_exclude_blocked_and_rare_hosts(spark):
    hosts = (
        ["Busy.test."] * 3
        + ["borderline.test"] * 2
        + [f"rare{n}.test" for n in range(395)]
    )
    hosts += ["x.blocked.test"] * 500 + [None, "", "."] * 100
    rows = [(n, at(), None, None, host) for n, host in enumerate(hosts)] * 2
    traffic = frame(
        spark, schemas.TRAFFIC, [*rows, (-1, at(hours=21), None, None, "alone.test")]
    )
    assert_rows_equal(
        sketches.find_heavy_hitter_hosts(
            traffic, make_entries_df(spark, {"x": ["blocked.test"]})
        ),
        [(at().date(), "busy.test", 3), (at(days=1).date(), "alone.test", 1)],
    )


def test_lifetime_percentiles_are_within_rank_error(spark, awkward_dir):
    lifetimes = defaultdict(list)
    for name, _, _, start, end in to_tuples(run_sql(ENTRY_INTERVALS_SQL, awkward_dir)):
        if end:
            lifetimes[name].append((end - start).total_seconds() / 3600)
    rows = to_tuples(estimates.approx_entry_lifetimes(spark, awkward_dir))
    assert sorted(row[:2] for row in rows) == [
        (n, p) for n in sorted(lifetimes) for p in (50, 90, 99)
    ]
    for name, percentile, hours in rows:
        exact = lifetimes[name]
        assert 100 * sum(h < hours for h in exact) <= (percentile + 1) * len(exact)
        assert 100 * sum(h <= hours for h in exact) >= (percentile - 1) * len(exact)

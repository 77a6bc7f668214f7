"""Tests that models beat their baselines on held-out data, with no leakage into training."""

import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from hostsieve import schemas
from hostsieve.models import failures, names, subscribers, tampering
from hostsieve.models.common import hash_features
from hostsieve.operators import versions
from hostsieve.queries.dataset import Dataset
from tests.compare import assert_rows_equal, get_data_dir, to_tuples
from tests.helpers import at, make_entries_df, frame

SUBSCRIPTIONS_SCHEMA = "client_id BIGINT, lists ARRAY<STRING>"


def held_out(key) -> bool:
    return zlib.crc32(str(key).encode()) % 5 == 0


@pytest.fixture
def sample(spark):
    return Dataset(spark, get_data_dir("sf0.01"))


def test_categorize_domains_beats_majority_class_baseline(sample):
    result = names.categorize_domains(sample.entries)
    labelled = [
        (label, prediction)
        for _, label, prediction in to_tuples(result.predictions)
        if label
    ]
    accuracy = fmean(label == prediction for label, prediction in labelled)
    baseline_accuracy = max(Counter(label for label, _ in labelled).values()) / len(
        labelled
    )
    assert accuracy >= baseline_accuracy + 0.3
    assert_rows_equal(result.report, [(len(labelled), accuracy, baseline_accuracy)])


def test_held_out_and_conflicting_labels_are_excluded_from_training(spark):
    sites = {
        word: [f"{word}{n}.test" for n in range(60)]
        for word in ("pixel", "login", "banner")
    }
    held_out_sites = [site for site in sites["banner"] if held_out(site)]
    lists = {
        "a-tracking": [*sites["pixel"], "disputed-pixel"],
        "phishing-phishing": [*sites["login"], "disputed-pixel"],
        "a-ads": held_out_sites,
        "ads-malware": ["Login.é.", "..."],
        "roads": sites["pixel"],
    }
    result = names.categorize_domains(make_entries_df(spark, lists))
    actual = {row[0]: row[1:] for row in to_tuples(result.predictions)}
    assert all(
        actual.pop(site) in [("ads", "tracking"), ("ads", "phishing")]
        for site in held_out_sites
    )
    assert actual.pop("...")[1] in names.CATEGORIES
    assert actual == {
        **{site: ("tracking", "tracking") for site in sites["pixel"] if held_out(site)},
        **{site: ("phishing", "phishing") for site in sites["login"] if held_out(site)},
        "disputed-pixel": (None, "tracking"),
        "Login.é.": (None, "phishing"),
    }


def test_host_scores_rank_blocked_hosts_higher(sample):
    result = names.score_hosts(sample.traffic, sample.entries)
    scores = defaultdict(list)
    for host, blocked, is_held_out, score in to_tuples(result.predictions):
        assert (
            is_held_out == held_out(".".join(host.split(".")[-2:])) and 0 <= score <= 1
        )
        if is_held_out:
            scores[blocked].append(score)
    roc_auc = fmean((a > b) + (a == b) / 2 for a in scores[True] for b in scores[False])
    assert roc_auc >= 0.68
    assert result.report.first().roc_area == pytest.approx(roc_auc, abs=0.01)


def test_host_scores_ignore_held_out_labels(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    original = names.score_hosts(data.traffic, data.entries).predictions
    held_out_hosts = [
        host
        for (host,) in to_tuples(
            original.filter("held_out AND host LIKE 'site%'").select("host")
        )
    ]
    extended_entries = data.entries.union(
        make_entries_df(spark, {"more": held_out_hosts})
    )
    relabelled = names.score_hosts(data.traffic, extended_entries).predictions
    assert relabelled.filter("blocked").count() > original.filter("blocked").count()
    assert_rows_equal(relabelled.drop("blocked"), to_tuples(original.drop("blocked")))


def test_forecasts_beat_constant_rate_baseline(sample):
    result = failures.forecast_failures(sample.run_log)
    brier_score = fmean(
        (prob - failed) ** 2 for _, _, failed, prob in to_tuples(result.predictions)
    )
    report = result.report.first()
    assert report.squared_error == pytest.approx(brier_score)
    assert brier_score <= 0.75 * report.constant_squared_error


def test_verdict_affects_only_later_forecasts(spark, awkward_tables):
    def forecast(rows):
        result = failures.forecast_failures(frame(spark, schemas.RUN_LOG, rows))
        return {row[:2]: row[3] for row in to_tuples(result.predictions)}

    day = at(days=12)
    run_log = [row for row in awkward_tables["run_log"] if row[3]] + [
        ("newcomer", 1, day, "ok")
    ]
    before = forecast(run_log)
    after = forecast([(*row[:3], "empty") if row[2] == day else row for row in run_log])
    assert set(before) == {row[:2] for row in run_log if row[2] > at(days=8)}
    assert before != after and all(0 <= prob <= 1 for prob in before.values())
    assert all(
        before.get(row[:2]) == after.get(row[:2]) for row in run_log if row[2] <= day
    )


def test_recommendations_beat_popularity_baseline(sample):
    result = subscribers.recommend_lists(sample.subscriptions, sample.published)
    rows = to_tuples(result.predictions)
    report = result.report.first()
    assert set(Counter(row[0] for row in rows).values()) == {5}
    assert report.hit_rate == pytest.approx(
        sum(row[2] == row[3] for row in rows) / report.n_held_out
    )
    assert report.hit_rate >= report.popularity_hit_rate + 0.1


@pytest.mark.parametrize("n_lists", [4, 60])
def test_recommendations_match_brute_force_ranking(spark, n_lists):
    rng = random.Random(0)
    published = [f"list{n}" for n in range(n_lists)]
    lists_by_client = {
        c: rng.sample(published[1:], rng.randrange(min(n_lists, 19))) for c in range(80)
    }
    holdout = {
        c: lists[-1]
        for c, lists in lists_by_client.items()
        if len(lists) > 1 and held_out(c)
    }
    train = {
        c: set(lists) - {holdout.get(c)}
        for c, lists in lists_by_client.items()
        if lists
    }
    clients_by_list = {
        name: {c for c in train if name in train[c]} for name in published
    }

    def sort_key(client: int, name: str) -> tuple:
        score = max(
            len(clients_by_list[a] & clients_by_list[name])
            / (len(clients_by_list[a]) + 1)
            for a in train[client]
        )
        return -score, -len(clients_by_list[name]), name

    expected = [
        (client, rank, name, holdout.get(client))
        for client in train
        for rank, (*_, name) in enumerate(
            sorted(sort_key(client, name) for name in set(published) - train[client])[
                :5
            ],
            1,
        )
    ]
    subscriptions = frame(
        spark,
        SUBSCRIPTIONS_SCHEMA,
        [(c, [*lists, "gone"]) for c, lists in lists_by_client.items()],
    )
    result = subscribers.recommend_lists(
        subscriptions, frame(spark, "list_name STRING", zip(published))
    )
    assert_rows_equal(result.predictions, expected)


def test_segments_reduce_within_cluster_variance(sample):
    def sum_of_squares(group: list[list[str]]) -> float:
        subscriber_counts = Counter(name for lists in group for name in lists)
        return sum(n * (1 - n / len(group)) for n in subscriber_counts.values())

    lists_by_client = dict(
        to_tuples(
            subscribers.filter_to_published_lists(
                sample.subscriptions, sample.published
            )
        )
    )
    result = subscribers.segment_subscribers(sample.subscriptions, sample.published)
    segments = defaultdict(list)
    segment_by_selection = {}
    for client, n_lists, segment in to_tuples(result.predictions):
        assert n_lists == len(lists_by_client[client]) and 1 <= segment <= 8
        assert (
            segment_by_selection.setdefault(frozenset(lists_by_client[client]), segment)
            == segment
        )
        segments[segment].append(lists_by_client[client])
    assert sum(map(sum_of_squares, segments.values())) <= 0.85 * sum_of_squares(
        list(lists_by_client.values())
    )


def test_segmentation_handles_fewer_distinct_selections_than_segments(spark):
    rows = [(1, ["a", "b"]), (2, ["b", "gone", "a"]), (3, ["c"]), (4, ["gone"])]
    published = frame(spark, "list_name STRING", zip("abc"))
    result = subscribers.segment_subscribers(
        frame(spark, SUBSCRIPTIONS_SCHEMA, rows), published
    )
    assert_rows_equal(result.predictions.drop("segment"), [(1, 2), (2, 2), (3, 1)])
    assert_rows_equal(
        result.report.drop("segment"), [(2, "a", 1.0), (2, "b", 1.0), (1, "c", 1.0)]
    )


def test_segmentation_separates_lists_with_colliding_feature_hashes(spark):
    selections = frame(
        spark, "lists ARRAY<STRING>", [([f"list{n}"],) for n in range(2000)]
    )
    names_by_hash = defaultdict(list)
    for row in hash_features(selections, "lists").collect():
        names_by_hash[row.features.indices[0]] += row.lists
    colliding_names = max(names_by_hash.values(), key=len)[:2]
    result = subscribers.segment_subscribers(
        frame(
            spark,
            SUBSCRIPTIONS_SCHEMA,
            [(n, [colliding_names[n % 2]]) for n in range(6)],
        ),
        frame(spark, "list_name STRING", zip(colliding_names)),
    )
    assert_rows_equal(
        result.report.drop("segment"), [(3, name, 1.0) for name in colliding_names]
    )


def test_host_traffic_stats_handle_many_distinct_programs(spark):
    traffic = [(n, at(), 1, f"program{n % 200}", "a.example") for n in range(400)]
    stats = names.compute_host_traffic_stats(
        frame(spark, schemas.TRAFFIC, traffic)
    ).first()
    assert stats.n_programs == pytest.approx(200, rel=0.1)


@pytest.fixture
def screen(spark):
    """Return a function that screens synthetic feeds for injected domains.

    Lists `d` to `g` are held out.
    """
    extra_domains = {
        ("a", 2): ["bank.example"],
        ("b", 4): ["Popular.example"],
        ("c", 7): [f"shop{n}.example" for n in range(30)],
        ("a", 5): ["tracker.example"],
        ("d", 5): ["tracker.example"],
        ("e", 0): ["bank.example."],
        ("f", 4): ["Popular.example"],
        ("g", 7): [f"shop{n}.example" for n in range(30, 60)],
    }
    rows, visits = [], []
    for name in "abcdefg":
        domains = []
        for day in range(10):
            domains += [
                f"{name}{day}x{n}.example" for n in range(10)
            ] + extra_domains.get((name, day), [])
            if day == 7 and name in "bf":
                domains.remove("Popular.example")
            rows.append((name, day, at(days=day), 200, "\n".join(domains)))
            visits += [
                (client, f"{name}{day}x0.example") for client in range(1 + day % 2)
            ]
    popular_hosts = ("www.popular.example", "tracker.example", "bank.example")
    visits += [(client, host) for client in range(200) for host in popular_hosts] + [
        (None, None)
    ]
    traffic = [(n, at(), client, None, host) for n, (client, host) in enumerate(visits)]
    injected = [
        (name, d)
        for (name, _), added in extra_domains.items()
        for d in added
        if "tracker" not in d
    ]
    # `f` is not reviewed, and its first download is in both archives, once as a failure.
    reviewed = [row for row in rows if row[0] != "f"] * 2 + [("f", 0, at(), 404, None)]
    unreviewed = [row for row in rows if row[0] == "f"] + [
        ("a", 3, at(), 200, "other.example")
    ]

    def run_screening(reported_lists: str) -> tampering.ScreeningResult:
        reports = [
            (0, *entry)
            for entry in [*injected, ("a", None)]
            if entry[0] in reported_lists
        ]
        return tampering.screen_versions(
            tampering.combine_version_archives(
                frame(spark, schemas.REVIEWED_VERSIONS, reviewed),
                frame(spark, schemas.FEED_VERSIONS, unreviewed),
            ),
            frame(spark, schemas.TAMPER_REPORTS, reports * 2),
            make_entries_df(
                spark, {"x": ["Tracker.example"], "y": ["tracker.example"]}
            ),
            frame(spark, schemas.TRAFFIC, traffic),
            frame(
                spark,
                schemas.ALLOWLIST,
                [(n, None, f"shop{n}.example") for n in range(60)],
            ),
        )

    return run_screening


def test_versions_are_quarantined_while_they_contain_injected_domain(screen):
    predictions, suspects, report = screen("abcdefg")
    tampered_ranges = {
        "a": (2, 10),
        "b": (4, 7),
        "c": (7, 10),
        "d": (0, 0),
        "e": (0, 10),
    }
    tampered_ranges |= {"f": tampered_ranges["b"], "g": tampered_ranges["c"]}
    expected = [
        (
            name,
            day,
            None if name == "f" else start <= day < end,
            name >= "d",
            start <= day < end,
        )
        for name, (start, end) in tampered_ranges.items()
        for day in range(name == "f", 10)
    ]
    assert_rows_equal(predictions.drop("score", "suspect_domain"), expected)
    suspect_domains = predictions.filter(
        "list_name IN ('e', 'f') AND held_back"
    ).select("suspect_domain")
    assert_rows_equal(
        suspect_domains.distinct(), [("bank.example.",), ("Popular.example",)]
    )
    quarantined_keys = [row[:2] for row in expected if row[-1]]
    assert_rows_equal(
        suspects.select(*versions.VERSION_KEY).distinct(), quarantined_keys
    )
    assert suspects.filter("list_name = 'g' AND domain LIKE 'shop%'").count() == 3 * 30
    assert_rows_equal(report, [(30, 13, 1.0, 1.0, 1.0)])

    without_held_out_reports = screen("abc").predictions.drop("tampered")
    assert_rows_equal(without_held_out_reports, to_tuples(predictions.drop("tampered")))


def test_popular_domains_are_flagged_without_any_tamper_reports(spark):
    archive = [
        ("d", day, at(days=day), 200, "ad.test\n" + "bank.test" * day) for day in (0, 1)
    ]
    screening = tampering.screen_versions(
        tampering.combine_version_archives(
            *(frame(spark, schemas.FEED_VERSIONS, r) for r in ([], archive))
        ),
        frame(spark, schemas.TAMPER_REPORTS, []),
        make_entries_df(spark, {}),
        frame(
            spark, schemas.TRAFFIC, [(n, at(), n, None, "bank.test") for n in range(40)]
        ),
        frame(spark, schemas.ALLOWLIST, []),
    )
    assert_rows_equal(screening.suspects.drop("score"), [("d", 1, "bank.test")])


def test_screening_meets_f1_threshold_on_held_out_lists(spark):
    data = Dataset(spark, get_data_dir("sf0.1"))
    all_versions = tampering.combine_version_archives(
        data.reviewed_versions, data.feed_versions
    )
    report = tampering.screen_versions(
        all_versions, data.tamper_reports, data.entries, data.traffic, data.allowlist
    ).report.first()
    assert report.n_tampered >= 200 and report.f1 > 0.75

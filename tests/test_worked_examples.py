"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import json
from datetime import date

import pytest

from hostsieve.queries.catalog import discover_queries
from tests import awkward
from tests.compare import assert_rows_equal
from tests.helpers import at


def lines(**files: str) -> list[tuple]:
    return [
        (name, *line)
        for name, text in files.items()
        for line in enumerate(text.split("|"))
    ]


def versions(name: str, *bodies: str) -> list[tuple]:
    feeds = (body.replace(" ", "\n") for body in bodies)
    return [(name, n, at(days=n), 200, feed, at()) for n, feed in enumerate(feeds)]


def runs(name: str, *verdicts: str | None) -> list[tuple]:
    """Build run log rows in reverse order, with two runs per timestamp and every row duplicated."""
    return [(name, n, at(days=n // 2), verdict) for n, verdict in enumerate(verdicts)][
        ::-1
    ] * 2


def request(
    request_id: int, hour: int, client: int | None, lists: str, method="GET"
) -> tuple:
    return (
        request_id,
        at(hours=hour),
        client,
        method,
        f"https://rules.example/?lists={lists}",
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables):
        awkward.write_tables(dict.fromkeys(awkward.SCHEMAS, []) | tables, tmp_path)
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


BLOCKING_TABLES = {
    "published_lines": lines(
        a="AB.test.|x.ab.test|idle.test", b="x.ab.test", c="# nothing"
    ),
    "presets": [
        (1, "both", None, ["a", " b"]),
        (2, "none", None, ["c"]),
        (3, "bad", None, ["z"]),
    ],
    "traffic": [
        (1, at(hours=20, minutes=59), 7, "mail", "Y.X.ab.test."),
        (1, at(hours=20, minutes=59), 7, "mail", "Y.X.ab.test."),
        (2, at(hours=1), None, None, "ab.test"),
        (3, at(hours=21), 7, "mail", "cab.test"),
        (4, at(hours=2), 7, "mail", None),
    ],
}


def test_traffic_match(run):
    expected = [(1, "y.x.ab.test", "x.ab.test", 2), (2, "ab.test", "ab.test", 1)]
    assert_rows_equal(run("traffic_match", **BLOCKING_TABLES), expected)


def test_rule_usage(run):
    expected = [("a", 3, 2, 2, 1), ("b", 1, 1, 1, 0), ("c", 0, 0, 0, 0)]
    assert_rows_equal(run("rule_usage", **BLOCKING_TABLES), expected)


def test_preset_block_rates_groups_by_utc_date(run):
    day1, day2 = date(2025, 3, 2), date(2025, 3, 3)
    expected = [(1, day1, 3, 2, 1, 2 / 3), (2, day1, 3, 0, 0, 0.0)]
    expected += [(1, day2, 1, 0, 0, 0.0), (2, day2, 1, 0, 0, 0.0)]
    assert_rows_equal(run("preset_block_rates", **BLOCKING_TABLES), expected)


def test_preset_gaps(run):
    presets = [*BLOCKING_TABLES["presets"], (4, "light", None, ["b"])]
    forward = [(1, 2, 0, 3, 0), (1, 4, 1, 2, 0), (2, 4, 0, 0, 1)]
    reverse = [(b, a, shared, gained, lost) for a, b, shared, lost, gained in forward]
    assert_rows_equal(
        run("preset_gaps", **BLOCKING_TABLES | {"presets": presets}), forward + reverse
    )


def test_ruleset_with_exceptions(run):
    allowed = [(None, "X.ab.test."), (None, "x.ab.test"), (None, None), (None, "z")]
    allowed += [(7, "idle.test")]
    allowlist = [(n, *entry, at()) for n, entry in enumerate(allowed)]
    assert_rows_equal(
        run("ruleset_with_exceptions", **BLOCKING_TABLES, allowlist=allowlist),
        [(1, "deny", "AB.test."), (1, "deny", "idle.test"), (1, "allow", "x.ab.test")],
    )


def test_false_positive_report_counts_distinct_non_null_clients(run):
    allowed = [
        (None, "x.ab.test"),
        (7, "x.ab.test"),
        (7, "X.ab.test"),
        (8, "www.ab.test"),
    ]
    allowlist = [(n, *entry, at(hours=n)) for n, entry in enumerate(allowed)]
    registry = [(1, "a", None, "old"), (2, "a", None, "new")]
    result = run(
        "false_positive_report",
        **BLOCKING_TABLES,
        allowlist=allowlist,
        registry=registry,
    )
    assert_rows_equal(result, [("a", "AB.test.", 2, at(hours=1), "new")])


def test_subscriber_decisions_effective_time_is_inclusive(run):
    connections = [
        (0, 7, "ab.test"),
        (1, 7, "ab.test"),
        (3, 7, "ab.test"),
        (4, 7, "ab.test"),
    ]
    connections += [(4, 7, None), (4, None, "ab.test")]
    result = run(
        "subscriber_decisions",
        published_lines=BLOCKING_TABLES["published_lines"],
        requests=[
            request(1, 1, 7, "b"),
            request(2, 1, 7, "a"),
            request(3, 2, 7, "unpublished"),
        ],
        allowlist=[(1, 8, "ab.test", at()), (2, 7, "test", at(hours=4))],
        traffic=[
            (n, at(hours=h), client, None, host)
            for n, (h, client, host) in enumerate(connections)
        ],
    )
    expected = [
        (0, None, "no_ruleset"),
        (1, 2, "deny"),
        (2, 2, "deny"),
        (3, 2, "excepted"),
    ]
    assert_rows_equal(result, [*expected, (4, 2, "pass"), (5, None, "no_ruleset")])


def test_late_listed_connections_strictly_precede_listing_time(run):
    result = run(
        "late_listed_connections",
        published_lines=lines(a="old.test"),
        feed_versions=versions("b", "x", "new.test old.test", "x")
        + versions("B", "x", "NEW.test"),
        traffic=[
            (1, at(hours=23), None, None, "W.new.test"),
            (2, at(days=1), 7, None, "new.test"),
            (3, at(), 7, None, "old.test"),
        ],
    )
    assert_rows_equal(result, [(1, None, "w.new.test", at(hours=23), at(days=1), "B")])


def test_preset_rule_changes_ignores_moves_between_member_lists(run):
    result = run(
        "preset_rule_changes",
        registry=[(1, "a"), (2, "new"), (3, "down")],
        fetches=[("a", 200), ("new", 200), ("down", 503)],
        published_lines=lines(a="gone|moved|shared", down="shared"),
        raw_lines=lines(a="Fresh", new="moved", down="unseen"),
        presets=[
            (1, None, None, ["a", "new", "down"]),
            (2, None, None, ["a", "never"]),
        ],
    )
    assert_rows_equal(result, [(1, "Fresh", "added"), (1, "gone", "removed")])


CONFIG_FILES = [
    (
        5,
        "s",
        "registry",
        at(),
        json.dumps([{"name": "a", "url": "x"}, {"name": "a"}, {}]),
    ),
    (1, "s", "registry", at(days=1), "[{]"),
    (2, "s", "registry", at(days=2), "[]"),
    (3, "s", "registry", at(days=2), json.dumps([{"name": "a", "url": "u"}])),
    (
        4,
        "s",
        "registry",
        at(days=3),
        json.dumps([{"name": "a", "url": "u", "license": ""}]),
    ),
    (
        6,
        "s",
        "presets",
        at(days=2),
        json.dumps([{"name": "p"}, {"lists": ["a", " a", None]}]),
    ),
    (7, "t", "presets", at(days=9), json.dumps([{"name": "q", "lists": ["a"]}])),
]


def test_registry_changes_skips_commits_with_malformed_json(run):
    assert_rows_equal(
        run("registry_changes", config_files=CONFIG_FILES),
        [
            (5, "a", "s", "added", None, None, None, None),
            (2, "a", "s", "removed", None, None, None, None),
            (3, "a", "s", "added", None, "u", None, None),
            (4, "a", "s", "changed", "u", "u", None, ""),
        ],
    )


def test_preset_file_scan_uses_site_registry_as_of_commit_time(run):
    assert_rows_equal(
        run("preset_file_scan", config_files=CONFIG_FILES),
        [
            (6, 2, 1, None, "a", 3, True),
            (6, 2, 2, None, " a", 3, False),
            (6, 2, 3, None, None, 3, False),
            (7, 1, 1, "q", "a", None, False),
        ],
    )


def test_store_drift(run):
    header = (
        "# Blocklist: x|# Source: null|# License: Unknown (Unknown)|# Processed: {}"
    )
    current = header.format("2025-03-02T02:59:00Z")
    undated = header.format("never")
    result = run(
        "store_drift",
        registry=[
            (1, "a", None, "old"),
            (2, "a"),
            (3, "b", None, ""),
            (4, "c"),
            (5, "d"),
            (6,),
        ],
        published_lines=lines(a=current, b=undated, c="x.example", e=current),
    )
    expected = [("a", "current", 60), ("b", "drifted", None), ("c", "unreadable", None)]
    assert_rows_equal(
        result, [*expected, ("d", "unpublished", None), ("e", "unregistered", 60)]
    )


def test_published_file_audit(run):
    rows = lines(clean="# z|Z|a||é", messy="b\r|# x|a|a| b") * 2
    expected = [("clean", 5, 0, 3, 0, 0, True), ("messy", 5, 2, 4, 2, 1, False)]
    assert_rows_equal(run("published_file_audit", published_lines=rows), expected)


RUN_LOG = runs(
    "a", "fetch_error", None, "empty", "fetch_error", "invalid_syntax", "ok", "ok", "OK"
)


def test_alert_history(run):
    actions = [("fetch", 0, "open"), ("fetch", 3, "suppress"), ("format", 4, "open")]
    actions += [("fetch", 5, "close"), ("format", 5, "close")]
    expected = [("a", kind, n, at(days=n // 2), action) for kind, n, action in actions]
    assert_rows_equal(run("alert_history", run_log=RUN_LOG), expected)


def test_feed_reliability_ignores_runs_with_null_verdict(run):
    log = RUN_LOG + runs("b", "empty", "empty") + runs("c", None)
    result = run("feed_reliability", run_log=log)
    assert_rows_equal(
        result, [("a", 7, 2, 2 / 7, at(days=3), 4, 1), ("b", 2, 0, 0.0, None, 2, 2)]
    )


def test_list_lead_lag_counts_only_first_additions(run):
    history = versions("a", "own", "own p q", "own r s", "own p") + versions(
        "c", "z", "p q"
    )
    history += versions("b", "z", "r", "s own", "p", "q")
    assert_rows_equal(
        run("list_lead_lag", feed_versions=history), [("a", "b", 4, 2, 1, 24.0)]
    )


def test_suspicious_versions_half_and_double_thresholds_are_exclusive(run):
    sizes = [4, 1, 6, 8, 2, 2, 5]
    bodies = [" ".join(f"d{n}" for n in range(size)) for size in sizes]
    expected = [("a", 4, 2, 5.0, "shrunk"), ("a", 6, 5, 2.0, "swollen")]
    assert_rows_equal(
        run("suspicious_versions", feed_versions=versions("a", *bodies) * 2), expected
    )


def test_frequent_list_sets_counts_latest_valid_request_per_client(run):
    log = [
        request(1, 0, 1, "b,a,c"),
        request(2, 0, 2, "a,b,c"),
        request(3, 1, 2, "x", "POST"),
    ]
    log += [request(4, 0, 3, "a,b,c"), request(5, 0, 3, "a,b,C"), request(6, 0, 4, "z")]
    log += [request(7, 0, None, "a,b,c")]
    assert_rows_equal(
        run("frequent_list_sets", requests=log * 2), [("a,b", 2, 3, 0.75)]
    )


def test_source_admission_runs_all_checks_for_every_candidate(run):
    licenses = {
        "old": "MIT",
        "a": "GPL-3.0",
        "b": "MIT or CC BY-NC",
        "c": "CC BY",
        "d": "mit",
    }
    licenses[None] = None
    result = run(
        "source_admission",
        registry=[
            (
                pos,
                name,
                "Name",
                f"https://feeds.example/{pos}",
                "About",
                license,
                "Terms",
            )
            for pos, (name, license) in enumerate(licenses.items())
        ],
        fetches=[("a", 200), ("b", 200), ("c", 200), ("d", 404)],
        raw_lines=lines(a="x|x|Y|z", b="z", c="x", d="x"),
        published_lines=lines(old="x|y"),
    )
    assert_rows_equal(
        result,
        [
            (1, "a", "ok", "allowed", 0, "admit", 3, 2),
            (2, "b", "ok", "refused", 0, "reject", 1, 1),
            (3, "c", "ok", "unclear", 0, "review", 1, 0),
            (4, "d", "fetch_error", "allowed", 0, "reject", None, None),
            (5, None, "invalid_name", "unclear", 2, "reject", None, None),
        ],
    )

"""Streaming results match the batch results regardless of arrival order or interruptions."""

import json
from collections import Counter

import pytest

from hostsieve import schemas
from hostsieve.plans.refresh import import_issues, import_lines
from hostsieve.queries import streams, views
from hostsieve.queries.dataset import Dataset
from hostsieve.sources.event_log import EventLog
from hostsieve.sources.store import ListStore
from hostsieve.streaming import feeds, requests, runs, traffic
from hostsieve.streaming.runner import FileStreamSource
from tests.awkward import SCHEMAS
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from tests.helpers import (
    at,
    make_entries_df,
    frame,
    make_lines_df,
    stopped_after_writing,
    write_parquet,
)

NEWEST_SQL = f"""WITH {views.VERSIONS}
SELECT list_name, domain FROM held QUALIFY n = max(n) OVER (PARTITION BY list_name)"""


class MicroBatchSource:
    """A file stream source that processes each delivered file as one micro-batch."""

    def __init__(self, folder):
        self.folder = folder / "inbox"
        self.output = str(folder / "output")
        self.arrivals = FileStreamSource(
            str(self.folder), str(folder / "checkpoint"), files_per_batch=1
        )
        self.n_files = 0

    def deliver(self, schema: str, rows) -> None:
        self.n_files += 1
        write_parquet(self.folder / f"{self.n_files}.parquet", schema, rows)


@pytest.fixture
def inbox(tmp_path):
    return MicroBatchSource(tmp_path)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def replay(inbox, awkward_tables):
    """Replay a shuffled table through a job in three micro-batches, interrupting the second."""

    def replay_table(table: str, job, stop_after: str):
        rows = awkward_tables[table]
        inbox.deliver(SCHEMAS[table], rows[0::3])
        job()
        inbox.deliver(SCHEMAS[table], rows[1::3])
        with stopped_after_writing(stop_after):
            job()
        inbox.deliver(SCHEMAS[table], rows[2::3])
        return job()

    return replay_table


def test_alerts(spark, inbox, replay, awkward_dir):
    result = replay(
        "run_log",
        lambda: runs.track_alerts(spark, inbox.arrivals, inbox.output),
        "outcomes",
    )
    assert_matches_sql(result, streams.ALERT_STREAM_SQL, awkward_dir)


def test_stale_feeds(spark, inbox, replay, awkward_dir):
    def job():
        return runs.track_stale_feeds(spark, inbox.arrivals, inbox.output)

    assert_matches_sql(
        replay("run_log", job, "fresh"), streams.STALE_FEED_STREAM_SQL, awkward_dir
    )


def test_new_domains(data, inbox, replay):
    def job():
        return feeds.track_new_domains(inbox.arrivals, data.entries, inbox.output)

    assert_matches_sql(
        replay("feed_versions", job, "output"),
        streams.NEW_DOMAIN_STREAM_SQL,
        data.folder,
    )
    state_df = data.spark.read.format("statestore").load(inbox.arrivals.checkpoint)
    assert (
        state_df.count() == run_sql(streams.NEW_DOMAIN_STREAM_SQL, data.folder).num_rows
    )


def test_block_counts(data, inbox, replay):
    def job():
        return traffic.count_blocked_connections(
            inbox.arrivals, data.entries, inbox.output
        )

    assert_matches_sql(
        replay("traffic", job, "hourly"), streams.BLOCK_COUNT_STREAM_SQL, data.folder
    )


def test_bursts(data, inbox, replay):
    def job():
        return traffic.track_bursts(inbox.arrivals, data.entries, inbox.output)

    assert_matches_sql(
        replay("traffic", job, "hits"), streams.BLOCKED_BURST_STREAM_SQL, data.folder
    )


def test_request_windows(data, inbox, replay):
    def job():
        return requests.count_requests(inbox.arrivals, data.published, inbox.output)

    assert_matches_sql(
        replay("requests", job, "outcomes"),
        streams.REQUEST_WINDOW_STREAM_SQL,
        data.folder,
    )


def test_merged_rules_and_changelog(spark, inbox, replay, awkward_dir):
    merged = feeds.MergedRules(spark, inbox.output)
    replay("feed_versions", lambda: merged.follow(inbox.arrivals), "changes")
    expected = Counter(
        domain for _, domain in to_tuples(run_sql(NEWEST_SQL, awkward_dir))
    )
    assert_rows_equal(merged.rules.read(), expected.items())
    active_rules = set()
    for _, domain, change in sorted(to_tuples(merged.changes.read())):
        assert (change == "removed") == (domain in active_rules)
        active_rules ^= {domain}
    assert active_rules == set(expected)


@pytest.mark.parametrize("stop_after", ["alerts", "run_log"])
def test_store_keeps_latest_versions_and_logs_each_version_once(
    spark, inbox, replay, awkward_dir, stop_after
):
    store = ListStore(spark, inbox.output)
    replay(
        "feed_versions",
        lambda: feeds.stream_feeds_to_store(inbox.arrivals, store),
        stop_after,
    )
    assert_matches_sql(
        store.entries().select("list_name", "domain"), NEWEST_SQL, awkward_dir
    )
    run_log_sql = (
        f"WITH {views.VERSIONS} SELECT * EXCLUDE (n_domains) FROM version_verdicts"
    )
    assert_matches_sql(store.run_log.read(), run_log_sql, awkward_dir)


def test_store_alerts_persist_across_batches_and_ignore_late_versions(spark, inbox):
    store = ListStore(spark, inbox.output)
    import_lines(
        store,
        make_lines_df(spark, {"x": "# Blocklist: x\n# Source: https://x.example\nold"}),
    )
    batches = [
        [(1, 404, None), (3, 500, None)],
        [
            (2, 200, "late"),
            (4, 500, None),
            (5, 200, "a.b c"),
            (6, 200, "good"),
            (7, 503, None),
        ],
    ]
    for batch in batches:
        inbox.deliver(
            schemas.FEED_VERSIONS, [("x", n, at(days=n), *rest) for n, *rest in batch]
        )
        feeds.stream_feeds_to_store(inbox.arrivals, store)
    alerts = sorted(
        to_tuples(store.alerts.read().select("opened_run_id", "closed_at", "body"))
    )
    assert [alert[:2] for alert in alerts] == [
        (1, at(days=6)),
        (5, at(days=6)),
        (7, None),
    ]
    assert "a[.]b c" in alerts[1][2] and "https://x.example" in alerts[1][2]
    assert "503" in alerts[2][2]


@pytest.mark.parametrize("batch_size", [3, 9])
def test_notices_follow_arrival_order_regardless_of_batch_size(
    spark, inbox, batch_size
):
    store = ListStore(spark, inbox.output)
    open_issues = [
        (n, "Invalid Blocklist Format: x", None, "open", at()) for n in (1, 2)
    ]
    import_issues(store.alerts, frame(spark, schemas.ALERT_ISSUES, open_issues))
    # Run 2 would close both alerts, but run 4 arrives first and supersedes it despite being empty.
    downloads = [
        (0, 200, "a b"),
        (1, 404, None),
        (4, 200, ""),
        (5, None, None),
        (2, 200, "late"),
    ]
    downloads += [(7, 200, "good"), (6, 500, None), (8, 200, "ok\n" + "a.b c\r\n" * 7)]
    rows = [
        ("x", n, at(days=n), *rest, at(days=9 + k))
        for k, (n, *rest) in enumerate(downloads)
    ]
    rows.append(rows[1])
    for offset in range(0, len(rows), batch_size):
        inbox.deliver(schemas.FEED_VERSIONS, rows[offset : offset + batch_size])
        if offset == 3:
            with stopped_after_writing("alerts"):
                feeds.stream_feeds_to_store(inbox.arrivals, store, notify="@keeper")
        feeds.stream_feeds_to_store(inbox.arrivals, store, notify="@keeper")
    assert_rows_equal(
        store.notices.read().select("kind", "run_id", "action", "notify", "evidence"),
        [
            ("fetch", 1, "open", "@keeper", "404"),
            ("fetch", 7, "close", None, None),
            ("format", 7, "close", None, None),
            ("format", 8, "open", "@keeper", "\n".join(["a[.]b c"] * 5)),
        ],
    )
    issues_df = store.alerts.read().selectExpr(
        "opened_run_id", "state", "body LIKE '%@keeper'"
    )
    assert_rows_equal(
        issues_df,
        [(None, "closed", None)] * 2 + [(1, "closed", True), (8, "open", True)],
    )


def test_list_first_published_by_stream_gets_registry_attribution(
    spark, inbox, tmp_path
):
    registry_file = tmp_path / "registry.json"
    store = ListStore(spark, inbox.output)
    source = {"name": "x", "url": "https://x.example", "license": "MIT"}
    registry_file.write_text(json.dumps([source]))
    rows = [
        ("x", 1, at(), 404),
        ("x", 2, at(days=1), 200, "a"),
        ("y", 2, at(days=1), 200, "a"),
    ]
    inbox.deliver(schemas.FEED_VERSIONS, rows)
    feeds.stream_feeds_to_store(inbox.arrivals, store, str(registry_file))
    assert_rows_equal(
        store.manifest.read().select("list_name", "url", "license", "license_url"),
        [("x", "https://x.example", "MIT", "Unknown"), ("y", None, None, None)],
    )
    (alert,) = store.alerts.read().collect()
    assert "https://x.example" in alert.body and "fetch succeeded" in alert.closing_note


@pytest.mark.parametrize("job", ["blocks", "bursts", "requests", "alerts", "store"])
def test_late_row_does_not_trigger_full_event_log_scan(spark, inbox, monkeypatch, job):
    entries_df = make_entries_df(spark, {"x": ["test"]})
    names_df = frame(spark, "list_name STRING", [])
    traffic_args = inbox.arrivals, entries_df, inbox.output
    run_job, schema = {
        "blocks": (
            lambda: traffic.count_blocked_connections(*traffic_args),
            schemas.TRAFFIC,
        ),
        "bursts": (lambda: traffic.track_bursts(*traffic_args), schemas.TRAFFIC),
        "requests": (
            lambda: requests.count_requests(inbox.arrivals, names_df, inbox.output),
            schemas.REQUESTS,
        ),
        "alerts": (
            lambda: runs.track_alerts(spark, inbox.arrivals, inbox.output),
            schemas.RUN_LOG,
        ),
        "store": (
            lambda: feeds.stream_feeds_to_store(
                inbox.arrivals, ListStore(spark, inbox.output)
            ),
            schemas.FEED_VERSIONS,
        ),
    }[job]

    def make_event(day: float, key: int) -> tuple:
        event_id = int(1000 * day) + key
        event_time = at(days=day)
        return {
            schemas.RUN_LOG: (f"list{key}", event_id, event_time, "ok"),
            schemas.FEED_VERSIONS: (f"list{key}", event_id, event_time, 200, "a.test"),
        }.get(schema, (event_id, event_time, key, "GET", "a.test"))

    inbox.deliver(
        schema, [make_event(day, key) for day in range(30) for key in range(40)]
    )
    run_job()
    row_counts = []

    def with_row_count(read):
        def read_and_count(*args, **kwargs):
            row_counts.append(read(*args, **kwargs).count())
            return read(*args, **kwargs)

        return read_and_count

    for name in ("read", "read_periods", "read_keys"):
        monkeypatch.setattr(EventLog, name, with_row_count(getattr(EventLog, name)))
    inbox.deliver(
        schema, [make_event(0.04, 0)] + [make_event(30, key) for key in range(40)]
    )
    run_job()
    assert 0 < sum(row_counts) <= 4 * 40


def test_late_outcome_updates_only_affected_alerts(spark, inbox):
    verdicts = {"F": "fetch_error", "S": "invalid_syntax", "o": "ok"}
    batches = [enumerate("FoSF.Fo.F"), [(4, "o")], [(7, "F"), (9, "S")]]
    for batch in batches:
        rows = [
            ("x", n, at(days=n), verdicts[code]) for n, code in batch if code != "."
        ]
        inbox.deliver(schemas.RUN_LOG, rows)
        result = runs.track_alerts(spark, inbox.arrivals, inbox.output)
    assert_rows_equal(
        result.select("kind", "opened_run_id", "closed_at", "n_failures"),
        [
            ("fetch", 0, at(days=1), 1),
            ("format", 2, at(days=4), 1),
            ("fetch", 3, at(days=4), 1),
            ("fetch", 5, at(days=6), 1),
            ("fetch", 7, None, 2),
            ("format", 9, None, 1),
        ],
    )


def test_connection_completes_extends_or_merges_earlier_bursts(spark, inbox):
    early = {
        1: [0, 300],
        2: range(0, 3000, 300),
        3: [0, 1, 2, 602, 603, 604, 9000, 9001, 9002],
    }
    late = {1: [600], 2: [3000], 3: [302]}
    for batch in (early, late):
        hits = [
            (client, second) for client, seconds in batch.items() for second in seconds
        ]
        rows = [
            (10 * s + client, at(seconds=s), client, None, "a.test")
            for client, s in hits
        ]
        inbox.deliver(schemas.TRAFFIC, rows)
        result = traffic.track_bursts(
            inbox.arrivals, make_entries_df(spark, {"x": ["test"]}), inbox.output
        )
    bursts = [(1, 0, 600, 3), (2, 0, 3000, 11), (3, 0, 604, 7), (3, 9000, 9002, 3)]
    assert_rows_equal(
        result, [(c, at(seconds=a), at(seconds=b), n, 1) for c, a, b, n in bursts]
    )

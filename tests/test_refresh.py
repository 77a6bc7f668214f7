"""Tests for the folder-based and store-based refresh jobs."""

import json

import pytest

from hostsieve import schemas
from hostsieve.plans import refresh
from hostsieve.sources.list_files import SUFFIX
from hostsieve.sources.store import ListStore, get_alert_table
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import (
    START,
    at,
    make_downloads,
    read_folder_contents,
    frame,
    make_lines_df,
    make_registry_df,
    stopped_after_writing,
)

FETCH_TITLE = "Error fetching blocklist: "
FORMAT_TITLE = "Invalid Blocklist Format: "


def make_run(spark, day: int, responses: dict) -> refresh.RefreshRun:
    downloads = make_downloads(spark, responses)
    return refresh.RefreshRun(
        make_registry_df(spark, responses), downloads, at(days=day), day, "@someone"
    )


def test_refresh_folder_publishes_valid_feeds_and_preserves_files_of_failed_feeds(
    spark, tmp_path
):
    sources = [
        {"name": "_good", "url": "https://old.example"},
        {"name": "_good", "url": "https://feeds.example/good.txt"},
        {"name": "007", "license": "", "license_url": "https://terms.example"},
        *({"name": name} for name in ("down", "never", "../escape", "x" * 232)),
    ]
    (tmp_path / "registry.json").write_text(json.dumps(sources))
    folder = tmp_path / "lists"
    folder.mkdir()
    unchanged_files = {f"down{SUFFIX}": "\ufeffz\r\na", f"unregistered{SUFFIX}": "x\n"}
    for name, text in {
        **unchanged_files,
        f"_good{SUFFIX}": "dropped.example\n",
    }.items():
        (folder / name).write_bytes(text.encode())
    responses = {
        "_good": "# top\nñ.example\nz.example # why\r\n Z.example\nz.example",
        "007": "a.example",
        "down": 503,
        "never": "a.example\n||b.example^",
        "../escape": "a.example",
        "x" * 232: "a.example",
    }
    args = (
        str(tmp_path / "registry.json"),
        str(folder),
        START,
        make_downloads(spark, responses),
    )
    for _ in range(2):
        rejected_df = refresh.refresh_folder(spark, *args, str(tmp_path / "report"))
        assert read_folder_contents(folder) == {
            **unchanged_files,
            f"_good{SUFFIX}": "# Blocklist: _good\n# Source: https://feeds.example/good.txt\n"
            "# License: Unknown (Unknown)\n# Processed: 2025-03-02T03:00:00Z\n"
            "Z.example\nz.example\nñ.example\n",
            f"007{SUFFIX}": "# Blocklist: 007\n# Source: null\n"
            "# License:  (https://terms.example)\n# Processed: 2025-03-02T03:00:00Z\na.example\n",
        }
    reasons = [
        ("down", "fetch_error"),
        ("never", "invalid_syntax"),
        ("../escape", "invalid_name"),
    ]
    reasons.append(("x" * 232, "name_too_long"))
    for report_df in (rejected_df, spark.read.parquet(str(tmp_path / "report"))):
        assert_rows_equal(report_df.select("list_name", "verdict"), reasons)


def test_fetch_and_publish_writes_files_and_reconciles_alerts(spark, tmp_path):
    too_long_name = "x" * 300
    responses = {"back": (200, b"b\na"), "down": (503, b""), "odd": (200, b"a.b c")}
    responses[too_long_name] = responses["back"]
    sources = [
        {"name": name, "url": f"https://feeds.example/{name}"} for name in responses
    ]
    (tmp_path / "registry.json").write_text(json.dumps(sources))
    alert_table = get_alert_table(spark, str(tmp_path / "alerts"))
    titles = [FETCH_TITLE + "back", FETCH_TITLE + "back", FORMAT_TITLE + too_long_name]
    open_issues = [
        (n, title, None, "open", at(days=-1)) for n, title in enumerate(titles)
    ]
    refresh.import_issues(alert_table, frame(spark, schemas.ALERT_ISSUES, open_issues))

    def fake_transport(url, body, timeout_seconds):
        status, content = responses[url.rpartition("/")[2]]
        body.write(content)
        return status

    paths = str(tmp_path / "registry.json"), str(tmp_path / "lists")
    download_folder = str(tmp_path / "downloads")
    for _ in range(2):
        report_df = refresh.fetch_and_publish(
            *paths, alert_table, 9, START, download_folder, fake_transport
        )
        problems = [None, "fetch_error", "invalid_syntax", "name_too_long"]
        assert_rows_equal(
            report_df.select("list_name", "problem"), zip(responses, problems)
        )
        assert list(read_folder_contents(tmp_path / "lists")) == [f"back{SUFFIX}"]
        assert_rows_equal(
            alert_table.read().select("issue_id", "title", "state", "closing_note"),
            [
                (0, titles[0], "open", None),
                (1, titles[1], "closed", "Blocklist fetch succeeded, closing issue."),
                (2, titles[2], "open", None),
                (None, FETCH_TITLE + "down", "open", None),
                (None, FORMAT_TITLE + "odd", "open", None),
            ],
        )
        responses["down"] = responses["back"]


def test_import_folder_loads_all_list_files_and_ignores_other_files(spark, tmp_path):
    for name, text in {
        f"_a{SUFFIX}": "y\n x \ny",
        f"007{SUFFIX}": "",
        "notes.txt": "z",
    }.items():
        (tmp_path / name).write_text(text)
    store = ListStore(spark, str(tmp_path / "store"))
    refresh.import_folder(store, str(tmp_path))
    assert_rows_equal(
        store.manifest.read().select("list_name", "n_entries"), [("_a", 2), ("007", 0)]
    )
    assert_rows_equal(
        store.entries().select("list_name", "domain"), [("_a", "x"), ("_a", "y")]
    )


def test_refresh_store_is_append_only_and_hides_uncommitted_entries(spark, tmp_path):
    store = ListStore(spark, str(tmp_path))
    refresh.import_lines(
        store, make_lines_df(spark, {"a": "old.test", "b": "b.test", "bare": "# x"})
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    run = make_run(spark, 1, {"a": "new.test", "b": 500})
    with stopped_after_writing("entries"):
        refresh.refresh_store(store, run)
    assert_rows_equal(store.entries().select("domain"), [("old.test",), ("b.test",)])
    refresh.refresh_store(store, run)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    for _ in range(2):
        entries_df = store.entries().select("list_name", "domain", "processed_at")
        assert_rows_equal(
            entries_df, [("a", "new.test", at(days=1)), ("b", "b.test", None)]
        )
        sizes_df = store.manifest.read().select("list_name", "n_entries")
        assert_rows_equal(sizes_df, [("a", 1), ("b", 1), ("bare", 0)])
        store.compact("tidy")


def test_alerts_open_once_and_close_on_recovery(spark, tmp_path):
    store = ListStore(spark, str(tmp_path))
    daily_cases = [
        (404, ("fetch_error", "absent", 0, "open", None)),
        (500, ("fetch_error", "absent", 0, "suppress", None)),
        ("a b", ("invalid_syntax", "absent", 0, None, "open")),
        ("a.test", ("ok", "created", 1, "close", "close")),
        ("", ("empty", "kept", 1, None, None)),
    ]
    for day, (response, expected) in enumerate(daily_cases):
        report_df = refresh.run_daily_refresh(
            store, make_run(spark, day, {"x": response})
        )
        assert_rows_equal(report_df, [("x", *expected)])
    assert_rows_equal(
        store.alerts.read().select("title", "state", "opened_at", "closed_at"),
        [
            (FETCH_TITLE + "x", "closed", at(days=0), at(days=3)),
            (FORMAT_TITLE + "x", "closed", at(days=2), at(days=3)),
        ],
    )
    expected_log = [(day, expected[0]) for day, (_, expected) in enumerate(daily_cases)]
    assert_rows_equal(store.run_log.read().select("run_id", "verdict"), expected_log)


@pytest.mark.parametrize("table", ["entries", "manifest", "alerts", "run_log"])
def test_daily_refresh_is_idempotent_on_restart(spark, tmp_path, table):
    store = ListStore(spark, str(tmp_path))
    issues = [(n, FETCH_TITLE + "back", None, "open", START) for n in (1, 2)]
    refresh.import_issues(store.alerts, frame(spark, schemas.ALERT_ISSUES, issues))
    run = make_run(spark, 1, {"back": "a.test", "down": 404})
    with stopped_after_writing(table):
        refresh.run_daily_refresh(store, run)
    assert_rows_equal(
        refresh.run_daily_refresh(store, run),
        [
            ("back", "ok", "created", 1, "close", None),
            ("down", "fetch_error", "absent", 0, "open", None),
        ],
    )
    states_df = store.alerts.read().select("issue_id", "state")
    assert_rows_equal(states_df, [(1, "closed"), (2, "closed"), (None, "open")])
    assert store.run_log.read().count() == 2


def test_alert_actions_and_new_issue_bodies(spark):
    responses = {
        "new": 418,
        "old": 500,
        "bad": "z z.test\na a.test",
        "back": "a",
        "idle": "",
        "fine": "a",
    }
    issues = [
        (1, FETCH_TITLE + "new", None, "closed"),
        (2, FETCH_TITLE + "new-too", None, "open"),
        (3, FETCH_TITLE + "old", None, "open"),
        (4, FETCH_TITLE + "old", None, "open"),
        (5, FETCH_TITLE + "bad", None, "open"),
        (6, FORMAT_TITLE + "back", None, "open"),
        (7, FETCH_TITLE + "idle", None, "open"),
    ]
    actions_df = make_run(spark, 1, responses).alert_actions(
        frame(spark, schemas.ALERT_ISSUES, issues)
    )
    actions_by_list = {row[0]: row[1:] for row in to_tuples(actions_df)}
    assert {name: row[:-1] for name, row in actions_by_list.items()} == {
        "new": ("fetch", "open", FETCH_TITLE + "new", None),
        "old": ("fetch", "suppress", FETCH_TITLE + "old", 4),
        "bad": ("format", "open", FORMAT_TITLE + "bad", None),
        "back": ("format", "close", FORMAT_TITLE + "back", 6),
    }
    assert all(
        part in actions_by_list["new"][-1]
        for part in ("https://feeds.example/new", "418", "@someone")
    )
    assert "z z[.]test\na a[.]test" in actions_by_list["bad"][-1]
    assert actions_by_list["old"][-1] is None and actions_by_list["back"][-1] is None

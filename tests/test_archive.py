"""Tests for store rollback and incremental loads of the history table."""

from hostsieve import schemas
from hostsieve.operators import versions
from hostsieve.plans import archive, refresh
from hostsieve.queries.history import ENTRY_INTERVALS_SQL
from hostsieve.sources.store import ListStore
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import at, make_downloads, frame, make_lines_df, make_registry_df


def test_rollback_restores_reverts_and_removes_lists(spark, tmp_path):
    store = ListStore(spark, str(tmp_path))
    refresh.import_lines(
        store, make_lines_df(spark, {"a": "a0", "b": "b0", "still": "s0"})
    )
    bodies = [
        ("a", 1, "a1"),
        ("a", 2, "not valid"),
        ("a", 3, "a3"),
        ("b", 3, "b3"),
        ("c", 3, "c3"),
    ]
    rows = [
        (name, day, at(days=day), 200, body)
        for name, day, body in [*bodies, ("d", 2, "d2")]
    ]
    accepted_df = versions.get_accepted_versions(
        frame(spark, schemas.FEED_VERSIONS, rows)
    )
    archive.publish_latest_versions(store, accepted_df, "newest")
    assert_rows_equal(
        store.entries().select("domain"), zip(["a3", "b3", "c3", "d2", "s0"])
    )
    for expected_rewritten in (["a", "b"], []):
        archive.roll_back(store, accepted_df, at(days=2))
        entries_df = store.entries().select("domain", "run_id")
        assert_rows_equal(
            entries_df, [("a1", 1), ("b0", None), ("d2", 2), ("s0", None)]
        )
        last_commit_df = store.manifest.written(store.manifest.labels()[-1])
        assert_rows_equal(last_commit_df.select("list_name"), zip(expected_rewritten))


def test_rollback_restores_earlier_daily_run_with_empty_archive(spark, tmp_path):
    store = ListStore(spark, str(tmp_path))
    registry = make_registry_df(spark, ["a"])
    for day in (1, 2):
        downloads = make_downloads(spark, {"a": f"day{day}"})
        refresh.refresh_store(
            store, refresh.RefreshRun(registry, downloads, at(days=day), day)
        )
    empty_versions_df = versions.get_accepted_versions(
        frame(spark, schemas.FEED_VERSIONS, [])
    )
    archive.roll_back(store, empty_versions_df, at(days=1))
    assert_rows_equal(store.entries().select("domain", "run_id"), [("day1", 1)])


def test_incremental_and_replayed_loads_match_full_load(
    spark, tmp_path, awkward_tables, awkward_dir
):
    sorted_rows = sorted(
        awkward_tables["feed_versions"], key=lambda row: (row[2], row[1])
    )
    history = archive.EntryHistory(spark, str(tmp_path))
    for batch in (sorted_rows[:27], sorted_rows[10:80], sorted_rows, sorted_rows[:50]):
        history.load(
            versions.get_accepted_versions(frame(spark, schemas.FEED_VERSIONS, batch))
        )
    assert_matches_sql(history.read(), ENTRY_INTERVALS_SQL, awkward_dir)


def test_rebuild_backfills_late_arriving_version(spark, tmp_path):
    def make_accepted_df(*bodies):
        rows = [(name, day, at(days=day), 200, body) for name, day, body in bodies]
        return versions.get_accepted_versions(frame(spark, schemas.FEED_VERSIONS, rows))

    history = archive.EntryHistory(spark, str(tmp_path))
    history.load(make_accepted_df(("a", 1, "x"), ("a", 3, "y"), ("b", 1, "z")))
    history.rebuild(make_accepted_df(("a", 1, "x"), ("a", 2, "y"), ("a", 3, "y")))
    intervals_df = history.read().select("domain", "from_run_id", "valid_to")
    assert_rows_equal(
        intervals_df, [("x", 1, at(days=2)), ("y", 2, None), ("z", 1, None)]
    )

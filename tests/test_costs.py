"""Performance regression tests for scan volume, scratch usage and partition skew."""

from pathlib import Path

from pyspark.sql import functions as F

from hostsieve import schemas, session
from hostsieve.analytics import coverage
from hostsieve.operators import merge
from hostsieve.plans import refresh
from hostsieve.plans.serving import serve_request_log
from hostsieve.scale.scratch import materialize, create_scratch_dir, scratch_scope
from hostsieve.sources.paths import Folder
from hostsieve.sources.store import ListStore
from tests.compare import assert_rows_equal
from tests.helpers import (
    START,
    at,
    make_downloads,
    make_entries_df,
    make_lines_df,
    recorded_plans,
    make_registry_df,
    settings,
    write_parquet,
)


def test_merging_two_lists_scans_small_fraction_of_store(spark, as_if_large, tmp_path):
    entries_df = spark.range(200_000).selectExpr(
        "string(id % 2000) AS list_name", "string(id) domain"
    )
    store = ListStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        store.publish(entries_df.select("list_name").distinct(), entries_df, "load")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        selected_df = store.entries(
            merge.select_lists(store.manifest.read(), ["17", "900"])
        )
        assert len(selected_df.collect()) == 200
    scan = selected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 200 <= scan.metrics().apply("numOutputRows").value() < 20_000


def test_second_request_log_does_not_rescan_stored_rules(spark, tmp_path):
    store = ListStore(spark, str(tmp_path / "store"))
    registry = make_registry_df(spark, "ab")
    refresh.import_lines(store, make_lines_df(spark, {"a": "x\ny", "b": "y\nz"}))
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "999"}
    for n, lists in enumerate(["a,b", "b,a"]):
        log_path = tmp_path / f"log{n}.parquet"
        write_parquet(
            log_path, schemas.REQUESTS, [(n, at(), 1, "GET", f"/?lists={lists}")]
        )
        with settings(spark, full_paths_conf), recorded_plans() as plans:
            responses = serve_request_log(
                str(log_path), store, registry, str(tmp_path / "out")
            )
        assert any("rules/commit=00000000" in plan for plan in plans) == (n == 0)
    assert_rows_equal(
        responses.summary().select("request_id", "n_rules"), [(0, 3), (1, 3)]
    )


def test_refresh_invalidates_only_rulesets_of_updated_lists(spark, tmp_path):
    store = ListStore(spark, str(tmp_path / "store"))
    registry = make_registry_df(spark, "abc")
    refresh.import_lines(store, make_lines_df(spark, {"a": "x", "b": "y", "c": "z"}))
    for n in (0, 2):
        requests = [
            (n + offset, at(), 1, "GET", f"/?lists=a,{other}")
            for offset, other in enumerate("bc")
        ]
        write_parquet(tmp_path / "log" / f"{n}.parquet", schemas.REQUESTS, requests)
        responses = serve_request_log(
            str(tmp_path / "log"), store, registry, str(tmp_path / "out")
        )
        entries_df = make_entries_df(spark, {"c": ["v", "w"]})
        store.publish(entries_df.select("list_name").distinct(), entries_df, "refresh")
    assert_rows_equal(
        responses.summary().select("request_id", "n_rules"), enumerate([2, 2, 2, 3])
    )
    assert_rows_equal(responses.sizes.read().select("n_rules"), zip([2, 2, 3]))


def test_preset_pair_join_avoids_partition_skew(spark, monkeypatch):
    members_df = spark.range(2000).selectExpr(
        "id AS preset_id", "1 AS pos", "'a' AS list_name"
    )
    original_join = coverage.fan_out_join
    partition_sizes = []

    def join_spy(*args, **kwargs):
        pairs_df = original_join(*args, **kwargs)
        partition_sizes.extend(
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs_df

    monkeypatch.setattr(coverage, "fan_out_join", join_spy)
    coverage.preset_gaps(materialize(members_df), make_entries_df(spark, {"a": ["x"]}))
    assert sum(partition_sizes) == 2 * 2000**2 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_cluster_session_keeps_default_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    cluster_session = session.configure(spark.newSession())
    assert [cluster_session.conf.get(key, None) for key in session.LOCAL_DEFAULTS] == [
        None
    ] * 5
    assert (
        cluster_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )


def test_job_cleans_up_intermediate_scratch_data(spark, tmp_path):
    (tmp_path / "registry.json").write_text('[{"name": "a"}, {"name": "b"}]')
    paths = str(tmp_path / "registry.json"), str(tmp_path / "lists")
    with scratch_scope(spark):
        scratch_root = Path(
            Folder.at(spark, create_scratch_dir(spark, "probe")).root
        ).parent
        rejected_df = refresh.refresh_folder(
            spark, *paths, START, make_downloads(spark, {"a": "x"})
        )
        assert sorted(path.name.split("-")[0] for path in scratch_root.iterdir()) == [
            "probe",
            "result",
        ]
        assert_rows_equal(
            rejected_df.select("list_name", "verdict"), [("b", "fetch_error")]
        )

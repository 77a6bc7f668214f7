"""Larger inputs increase the number of tasks while peak memory per task stays bounded."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hostsieve import schemas
from hostsieve.queries import merging, publishing, validation
from hostsieve.queries.catalog import Query, get_reference_sql
from hostsieve.scale import joins
from tests.compare import assert_matches_sql
from tests.helpers import settings, write_parquet

FEW_LINES, MANY_LINES = 20_000, 200_000


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_ROWS", 500)
    monkeypatch.setattr(joins, "TASK_ROWS", 5000)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def write_tables(folder: Path, n_lines: int) -> None:
    """Write a large published list and its download, both with duplicates, and an invalid feed."""

    def make_lines(name: str, prefix: str) -> list[tuple]:
        rows = [
            (name, n, f"{prefix}{n % (n_lines - 50)}.example")
            for n in range(1, n_lines)
        ]
        return rows[::-1] + rows[:50]

    tables = {
        "registry": (schemas.REGISTRY, [(1, "long"), (2, "bad")]),
        "fetches": (schemas.FETCHES, [("long", 200), ("bad", 200)]),
        "raw_lines": (
            schemas.LINES,
            make_lines("long", "new") + make_lines("bad", "0.0.0.0 "),
        ),
        "published_lines": (schemas.LINES, make_lines("long", "old")),
        "presets": (schemas.PRESETS, [(1, "all", None, ["long"])]),
        "alert_issues": (schemas.ALERT_ISSUES, []),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", schema, rows)


@contextmanager
def event_log(spark: SparkSession, folder: Path):
    """Write the Spark event log to a new directory while the context manager is active."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()


def get_peak_task_memory(log_dir: Path) -> int:
    lines = (
        line
        for log in log_dir.rglob("events_*")
        for line in log.read_bytes().splitlines()
    )
    metrics = (json.loads(line).get("Task Metrics") for line in lines)
    return max(task["Peak Execution Memory"] for task in metrics if task)


def assert_bounded_memory(spark: SparkSession, query: Query, folder: Path) -> None:
    peaks = []
    for n_lines in (FEW_LINES, MANY_LINES):
        input_dir = folder / str(n_lines)
        output_dir = str(folder / f"result-{n_lines}")
        write_tables(input_dir, n_lines)
        with event_log(spark, input_dir / "log"):
            query(spark, str(input_dir)).write.parquet(output_dir)
        peaks.append(get_peak_task_memory(input_dir / "log"))
        if n_lines == FEW_LINES:
            assert_matches_sql(
                spark.read.parquet(output_dir), get_reference_sql(query), str(input_dir)
            )
    assert peaks[1] < 1.5 * peaks[0], peaks


@pytest.mark.parametrize(
    "query",
    [
        validation.feed_gate,
        validation.feed_duplicates,
        validation.feed_verdict,
        validation.line_classify,
        validation.domain_extract,
        validation.list_dedup,
    ],
)
def test_deduplication_uses_bounded_task_memory(spark, query, tmp_path):
    assert_bounded_memory(spark, query, tmp_path)


def test_list_export_uses_bounded_task_memory(spark, tmp_path):
    assert_bounded_memory(spark, publishing.list_export, tmp_path)


def test_daily_refresh_uses_bounded_task_memory(spark, tmp_path):
    assert_bounded_memory(spark, publishing.refresh_with_alerts, tmp_path)


def test_ruleset_merge_uses_bounded_task_memory(spark, tmp_path):
    assert_bounded_memory(spark, merging.refresh_then_merge, tmp_path)

"""Tests for idempotent, atomic table commits and scratch directory management."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hostsieve.errors import HostsieveError
from hostsieve.scale import scratch
from hostsieve.sources import commits
from hostsieve.sources.commits import AppendTable, KeyedTable
from tests.compare import assert_rows_equal
from tests.helpers import frame

SCHEMA = "name STRING, n BIGINT"


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(frame(spark, SCHEMA, [("a", 1)]), "first")
    assert_rows_equal(
        table.append(frame(spark, SCHEMA, [("b", 2)]), "first"), [("a", 1)]
    )
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stop")).alias("n")
    )
    with pytest.raises(Exception, match="stop"):
        table.append(failing_df, "second")
    table.append(frame(spark, SCHEMA, [("c", 3)]), "second")
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])
    assert_rows_equal(
        spark.read.parquet(table.path).drop("commit"), [("a", 1), ("c", 3)]
    )


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    old_rows = [("same", 1), ("changed", 1), ("emptied", 1), ("gone", 1)]
    new_rows = [("same", 1), ("changed", 2), ("emptied", None), ("new", 1)]
    table.upsert(frame(spark, SCHEMA, old_rows), "first")
    changes_df = table.replace(table.read(), frame(spark, SCHEMA, new_rows), "second")
    assert_rows_equal(
        changes_df, [(*row, False) for row in new_rows[1:]] + [("gone", None, True)]
    )
    assert_rows_equal(table.read(), new_rows)
    assert_rows_equal(table.read(before="second"), old_rows)


def test_snapshot_reduces_files_read_without_changing_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "SNAPSHOT_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    for label in "abccd":
        table.add(frame(spark, SCHEMA, [("all", 1), (label, 1)]), label)
    assert_rows_equal(table.read(), [("all", 4), *((label, 1) for label in "abcd")])
    assert_rows_equal(table.read(before="c"), [("all", 2), ("a", 1), ("b", 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_dir = scratch.create_scratch_dir(spark, "test")
        assert scoped_dir.startswith(scratch.get_checkpoint_dir(spark))
    assert not Path(scoped_dir.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HostsieveError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

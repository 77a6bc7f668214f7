"""Helpers for building small test inputs, inspecting query plans and injecting failures."""

from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hostsieve import schemas
from hostsieve.plans.refresh import Downloads
from hostsieve.sources.commits import AppendTable
from hostsieve.sources.event_log import EventLog

START = datetime(2025, 3, 2, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_entries_df(spark: SparkSession, domains_by_list: dict) -> DataFrame:
    rows = [
        (name, domain)
        for name, domains in domains_by_list.items()
        for domain in domains
    ]
    return frame(spark, "list_name STRING, domain STRING", rows)


def make_lines_df(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, body in bodies.items()
        for line_no, line in enumerate(
            body.removesuffix("\n").split("\n") if body else [], 1
        )
    ]
    return frame(spark, schemas.LINES, rows)


def make_registry_df(spark: SparkSession, names) -> DataFrame:
    rows = [
        (pos, name, None, f"https://feeds.example/{name}")
        for pos, name in enumerate(names)
    ]
    return frame(spark, schemas.REGISTRY, rows)


def make_downloads(spark: SparkSession, responses: dict[str, str | int]) -> Downloads:
    """Build `Downloads` from response bodies (str) and HTTP statuses of failed fetches (int)."""
    bodies = {name: body for name, body in responses.items() if isinstance(body, str)}
    statuses = [
        (name, 200 if name in bodies else value) for name, value in responses.items()
    ]
    return Downloads(
        frame(spark, schemas.FETCHES, statuses), make_lines_df(spark, bodies)
    )


def read_folder_contents(folder: Path) -> dict[str, str]:
    """Read every top-level entry in a folder as text, so that leftover files fail the test."""
    return {path.name: path.read_bytes().decode() for path in folder.iterdir()}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its scan nodes."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    scans = non_adaptive_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def recorded_plans(check: Callable[[str], None] = lambda plan: None):
    """Record and `check` the physical plan of every write in the block, including scratch tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        check(plans[-1])
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_after_writing(table: str):
    """Inject a failure right after a commit to `table` and assert that the block raises it."""

    def inject_failure(append):
        def append_then_fail(self, df, label):
            result = append(self, df, label)
            if self.path.endswith(f"/{table}"):
                raise RuntimeError("stopped by the test")
            return result

        return append_then_fail

    with pytest.MonkeyPatch.context() as patch:
        for table_cls in (AppendTable, EventLog):
            patch.setattr(table_cls, "append", inject_failure(table_cls.append))
        with pytest.raises(Exception, match="stopped by the test"):
            yield

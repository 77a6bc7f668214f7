"""Helpers for mapInArrow tasks whose input rows describe files to process."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def batches_to_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of the Arrow batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def rows_to_batches(rows: list[tuple], schema: str) -> Batches:
    """Convert rows of non-null strings, bytes and integers to Arrow batches with a flat schema."""
    if rows:
        column_names = [column.split()[0] for column in schema.split(",")]
        yield pa.record_batch(
            [pa.array(values) for values in zip(*rows)], names=column_names
        )


def for_each(rows: DataFrame, action: Callable[[dict], None]) -> None:
    """Call `action` on every row on the executors. A retried task repeats the calls."""

    def process_partition(batches: Batches) -> Batches:
        for row in batches_to_rows(batches):
            action(row)
        yield from ()

    rows.mapInArrow(process_partition, rows.schema).write.format("noop").mode(
        "append"
    ).save()

"""Arrow batch utilities shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostsieve.sources.tasks import Batches

# Spark sizes batches by row count. These settings are tuned for rows containing entire documents.
LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_MAX_BATCH_ROWS = 1024
# Fixed per-row overhead, so that rows with empty text still count toward the batch size.
_ROW_BYTES = 32


def rebatch_by_rows(batches: Batches) -> Batches:
    """Split batches into slices small enough to convert to Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Rebatch rows to about `target_bytes` of `column` per batch. The column must be non-null."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its `len(values) + 1` offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `values` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous slices to their start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    output_schema: str,
) -> DataFrame:
    """Replace `input_cols` with the `output_schema` columns by applying `func` to each row."""
    output_fields = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(output_fields)

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_rows(batches):
            results = map(func, *(batch[name].to_pylist() for name in input_cols))
            output_batch = batch.drop_columns(list(input_cols))
            for field, values in zip(arrow_schema, zip(*results)):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    return df.mapInArrow(
        process_partition, StructType([*df.drop(*input_cols).schema, *output_fields])
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer `key` so that no group is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)

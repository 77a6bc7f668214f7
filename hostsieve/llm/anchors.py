"""Assign each suffix to a bucket determined only by its leading bytes.

The anchor (minimizer) of a suffix is the minimum hash of the short substrings within its first
`length` bytes. Suffixes that share those bytes have the same anchor, as do most adjacent suffixes,
so a run of suffixes can be stored as a single row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hostsieve.llm.batches import find_run_starts
from hostsieve.sources.tasks import Batches

CHUNK_KEY = ["doc_key", "text_key", "origin"]

_RUNS_SCHEMA = (
    "doc_key long, text_key long, origin int, anchor long, offset int, n_suffixes int,"
    " periodic boolean, seen_twice boolean, witness boolean"
)
_BLOCK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(chunks: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return one row per run of suffixes with the same `anchor` in each chunk's `data`.

    Suffixes shorter than `length` bytes are ignored. A run is `periodic` if it contains its anchor
    more than once. Runs are pre-aggregated within each batch: `seen_twice` flags anchors repeated
    in the batch, and `witness` flags one representative run per anchor for cross-batch comparison.
    """

    def find_partition_runs(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch["data"]).to_numpy()
            block_offsets = [
                *find_run_starts(np.cumsum(sizes) // _BLOCK_BYTES),
                len(sizes),
            ]
            blocks = [
                _find_block_runs(
                    batch["data"][start:end].to_pylist(), start, length, anchor_bytes
                )
                for start, end in zip(block_offsets, block_offsets[1:])
            ]
            row_idx, anchor, offset, n_suffixes, periodic = map(
                np.concatenate, zip(*blocks)
            )
            _, first_idx, group_idx, counts = np.unique(
                anchor, return_index=True, return_inverse=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_idx) for name in CHUNK_KEY},
                    "anchor": anchor,
                    "offset": offset.astype(np.int32),
                    "n_suffixes": n_suffixes.astype(np.int32),
                    "periodic": periodic,
                    "seen_twice": counts[group_idx] > 1,
                    "witness": first_idx[group_idx] == np.arange(len(anchor)),
                }
            )

    return chunks.mapInArrow(find_partition_runs, _RUNS_SCHEMA)


def _find_block_runs(
    chunks: list[bytes], first_row: int, length: int, anchor_bytes: int
) -> tuple:
    """Hash chunks as one buffer and return each run's row, anchor, offset, size and periodicity."""
    sizes = np.array([len(chunk) for chunk in chunks])
    chunk_starts = np.cumsum(sizes) - sizes
    suffix_limits = chunk_starts + sizes - length + 1
    hashes = _rolling_hashes(b"".join(chunks), anchor_bytes)
    min_positions = _sliding_argmin(hashes, length - anchor_bytes + 1)

    boundaries = np.sort(
        np.concatenate([find_run_starts(min_positions), chunk_starts, suffix_limits])
    )
    start = boundaries[:-1]
    count = np.diff(boundaries)
    chunk_idx = np.searchsorted(chunk_starts, start, side="right") - 1
    is_valid = (count > 0) & (start < suffix_limits[chunk_idx])
    start = start[is_valid]
    count = count[is_valid]
    chunk_idx = chunk_idx[is_valid]
    anchor = hashes[min_positions[start]].view(np.int64)

    # With full-length anchors each suffix stays a separate run, so all runs in a bucket are equal.
    run_starts = (
        find_run_starts(chunk_idx, anchor)
        if anchor_bytes < length
        else np.arange(len(anchor))
    )
    return (
        chunk_idx[run_starts] + first_row,
        anchor[run_starts],
        (start - chunk_starts[chunk_idx])[run_starts],
        np.add.reduceat(count, run_starts),
        np.diff(run_starts, append=len(anchor)) > 1,
    )


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `width` bytes."""
    n_hashes = len(data) - width + 1
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()
    if width < 8:
        words &= np.uint64(256**width - 1)
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes ^= words[offset : offset + n_hashes]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIER


def _sliding_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, comparing high bits only."""
    position_mask = np.uint64(2**24 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & position_mask).view(np.int64)

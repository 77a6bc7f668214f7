"""Cluster near-duplicate documents by SimHash, using a pivot distance table to prune the search.

Each distinct fingerprint is mapped to its Hamming distances to 64 pivots. By the triangle
inequality, two fingerprints within `r` bits differ by at most `r` in each of these coordinates, so
pairs with a larger difference are pruned and only the remaining candidates are verified.

The table also provides the blocking keys. Pivot 0 has no bits set, and each of the next 32 sets a
disjoint pair of bits. Relative to pivot 0, a differing bit changes only one of those 32
coordinates. If they are split into `b` bands, a matching pair therefore agrees in at least `b - r`
bands and shares the cell keyed by those bands. There are no false negatives.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.batches import derive_columns, rebatch_by_key
from hostsieve.llm.documents import DOCUMENT_KEY, select_with_key, text_or_empty
from hostsieve.scale.components import connected_components, union_edges
from hostsieve.scale.joins import lookup_join, measured_join
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism
from hostsieve.sources.tasks import Batches

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 512

_SEED = 42
_N_BIT_PAIRS = 32
_PIVOTS = np.array(
    [
        0,
        *(0b11 << 2 * pair for pair in range(_N_BIT_PAIRS)),
        *(xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(31)),
    ],
    np.uint64,
)
# Each two-bit pivot gives 1.5 bits of information about a random fingerprint.
_CELL_BITS = 1.5 * _N_BIT_PAIRS
_TARGET_CELL_ROWS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `fingerprint` and the `component_id` of its near-duplicate cluster.

    Clusters are connected components. `component_id` is the smallest `doc_id` in the component, and
    `is_first` flags that document. The result also includes `doc_id` and the `DOCUMENT_KEY` columns.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. A null id is
    chosen only if the component has no other id. Duplicate rows get identical results, and ties
    between texts with the same id are broken by hash. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    fingerprinted = materialize(fingerprints(docs, shingle_words))
    distinct_df = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    roots = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    clustered = distinct_df.join(roots.toDF("fingerprint", "root"), "fingerprint")
    leaders = clustered.groupBy("root").agg(F.min("first").alias("leader"))
    with_leader = lookup_join(clustered, leaders, "root").select(
        "fingerprint", "leader"
    )
    assignments = distinct_df.join(with_leader, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup_join(fingerprinted, assignments, "fingerprint").select(
        *fingerprinted.columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.struct(*DOCUMENT_KEY, "doc_id") == F.col("leader")).alias("is_first"),
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each row's 64-bit `fingerprint`: the bits set in over half of its shingle hashes."""

    def compute_simhash(data: bytes) -> tuple:
        words = data.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return (np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item(),)

    texts = select_with_key(docs, text_or_empty().cast("binary").alias("data"))
    return derive_columns(texts, ["data"], compute_simhash, "fingerprint long")


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance` bits.

    `distinct_df` must be unique on `fingerprint`. Cells with more than `tile_rows` rows are split
    into parts, and each pair of parts forms a tile. Tasks emit a spanning forest rather than every
    matching pair.
    """
    if not 0 <= max_distance < _N_BIT_PAIRS:
        raise ValueError(f"max_distance must be from 0 to {_N_BIT_PAIRS - 1}")
    cell_members = _assign_cells(
        distinct_df, _choose_band_count(distinct_df.count(), max_distance), max_distance
    )
    oversized_cells = materialize(
        cell_members.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    other_part = F.col("other")
    tile = F.xxhash64("cell", F.least(part, other_part), F.greatest(part, other_part))
    tiles = (
        measured_join(cell_members, oversized_cells, "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .filter((part != other_part) | (n_parts == 1))
        .select(tile.alias("tile"), "fingerprint")
        .repartition(get_parallelism(distinct_df.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )

    def process_partition(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "tile"):
            yield _find_pairs_in_tiles(
                table["tile"].to_numpy(), table["fingerprint"].to_numpy(), max_distance
            )

    return tiles.mapInArrow(process_partition, "fingerprint long, linked_to long")


def compute_pivot_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the Hamming distances to all pivots, with one row per fingerprint.

    A row is eight times the size of its fingerprint, so tasks recompute it instead of shuffling it.
    """
    return np.bitwise_count(hashes.view(np.uint64)[:, None] ^ _PIVOTS).view(np.int8)


def _choose_band_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest band count that keeps cells small. More bands give more, smaller cells."""
    for n_bands in range(max_distance + 1, _N_BIT_PAIRS):
        if n_fingerprints <= _TARGET_CELL_ROWS * 2 ** (
            _CELL_BITS * (1 - max_distance / n_bands)
        ):
            return n_bands
    return _N_BIT_PAIRS


def _assign_cells(distinct_df: DataFrame, n_bands: int, max_distance: int) -> DataFrame:
    """Assign each fingerprint one `cell` per combination of bands a matching pair could agree on."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            distances = compute_pivot_distances(batch["fingerprint"].to_numpy())
            relative = (
                distances[:, 1 : _N_BIT_PAIRS + 1] - distances[:, :1] + 3
            ).T.astype(np.uint64)
            for combo_idx, bands in enumerate(
                combinations(range(n_bands), n_bands - max_distance)
            ):
                cell = np.full(batch.num_rows, combo_idx + 1, np.uint64)
                for coordinate in relative[
                    np.isin(np.arange(_N_BIT_PAIRS) % n_bands, bands)
                ]:
                    cell = cell * _HASH_MULTIPLIER + coordinate
                yield batch.append_column("cell", pa.array(cell.view(np.int64)))

    return distinct_df.mapInArrow(process_partition, "fingerprint long, cell long")


def _find_pairs_in_tiles(
    tile_ids: np.ndarray, hashes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Sort each tile by distance to the last pivot, then compare rows at increasing gaps."""
    distances = compute_pivot_distances(hashes)
    order = np.lexsort((distances[:, -1], tile_ids))
    tile_ids = tile_ids[order]
    hashes = hashes[order]
    distances = distances[order]
    roots = np.arange(len(hashes))
    active = np.arange(len(hashes))
    for gap in range(1, len(hashes)):
        active = active[active + gap < len(hashes)]
        in_range = distances[active + gap, -1] - distances[active, -1] <= max_distance
        active = active[in_range & (tile_ids[active + gap] == tile_ids[active])]
        if not len(active):
            break
        left = active[roots[active] != roots[active + gap]]
        left = left[
            np.abs(distances[left] - distances[left + gap]).max(axis=1) <= max_distance
        ]
        differing_bits = (hashes[left] ^ hashes[left + gap]).view(np.uint64)
        left = left[np.bitwise_count(differing_bits) <= max_distance]
        roots = union_edges(roots, left, left + gap)
    non_root = roots != np.arange(len(hashes))
    return pa.record_batch(
        {"fingerprint": hashes[non_root], "linked_to": hashes[roots[non_root]]}
    )

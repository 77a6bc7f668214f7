"""Remove long substrings that occurred earlier in the corpus, using a sharded suffix array.

Only suffixes with the same anchor can share a long prefix, so the suffix array is partitioned into
buckets that are sorted independently. Spark drops buckets with a single run of suffixes,
deduplicates identical runs, and distributes the rest across shards. Each shard is sorted with the
difference-cover algorithm, and adjacent suffixes are compared byte by byte. Hashes are used only
for partitioning: a collision makes a bucket larger but does not affect the result.

The same algorithm can also build one global suffix array, with every step running in Spark. That
gives the same result but shuffles rows for every byte at every level of the recursion.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.anchors import CHUNK_KEY, find_anchor_runs
from hostsieve.llm.batches import derive_columns, find_run_starts, rebatch_by_key
from hostsieve.llm.difference_cover import find_repeat_starts
from hostsieve.llm.documents import (
    DOCUMENT_KEY,
    bind_once,
    select_with_key,
    text_or_empty,
)
from hostsieve.llm.suffix_ranks import find_repeated_positions, compute_suffix_ranks
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism
from hostsieve.sources.tasks import Batches

MIN_BYTES = 100
BUCKET_BYTES = 1 << 18

_SUFFIXES_PER_CHUNK = 1 << 14
_SHARD_BYTES = 1 << 17
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "n_suffixes"]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    as_one_array: bool = False,
) -> DataFrame:
    """Remove from each text all bytes covered by a `min_bytes` substring that also starts earlier.

    Earlier means in a smaller `doc_id`, or at a smaller offset in the same text. The result has one
    row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte spans (end exclusive), and
    the `kept` bytes, which may end in the middle of a UTF-8 character.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = select_with_key(docs, text_or_empty().cast("binary").alias("data"))
    chunks = _split_into_chunks(texts, min_bytes)
    if as_one_array:
        repeated_runs = _find_repeated_suffixes(chunks, min_bytes)
    else:
        repeated_runs = _find_repeated_runs(chunks, min_bytes, bucket_bytes)
    spans_by_doc = (
        repeated_runs.select(
            *DOCUMENT_KEY,
            F.array("start", F.col("start") + F.col("n_suffixes") + min_bytes - 1),
        )
        .toDF(*DOCUMENT_KEY, "span")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )
    return derive_columns(
        texts.join(spans_by_doc, DOCUMENT_KEY, "left").select(
            "doc_id", "data", "spans"
        ),
        ["data", "spans"],
        _remove_spans,
        "n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
    )


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size.

    Every substring of `length` bytes is fully contained in exactly one chunk.
    """
    last_start = F.length("data") - length
    origins = F.explode(F.sequence(F.lit(0), last_start, F.lit(_SUFFIXES_PER_CHUNK)))
    chunk = F.substring("data", F.col("origin") + 1, _SUFFIXES_PER_CHUNK + length - 1)
    return (
        texts.filter(last_start >= 0)
        .select(*DOCUMENT_KEY, "data", origins.alias("origin"))
        .select(*CHUNK_KEY, chunk.alias("data"))
    )


def _find_repeated_suffixes(chunks: DataFrame, length: int) -> DataFrame:
    """Find the same repeats as `_find_repeated_runs` using one suffix array over all chunks.

    Each repeated suffix is returned as a run of length one.
    """
    size, offset = F.length("data"), F.col("offset")
    positioned = with_preceding_aggregates(
        materialize(chunks.distinct()), [], CHUNK_KEY, total={"base": size}
    )
    positioned = materialize(
        positioned.repartition(get_parallelism(chunks.sparkSession), *CHUNK_KEY)
    )
    n_bytes = positioned.agg(F.sum(size)).first()[0] or 0
    byte_rows = positioned.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), size - 1))
    )
    pos = (F.col("base") + offset).alias("pos")
    byte = F.conv(F.hex(F.substring("data", offset + 1, 1)), 16, 10).cast("long")
    ranks = compute_suffix_ranks(
        byte_rows.select(pos, (byte + 1).alias("symbol")), n_bytes
    ).toDF("pos", "rank")
    suffixes = byte_rows.filter(offset + length <= size).select(
        *DOCUMENT_KEY,
        (F.col("origin") + offset).alias("start"),
        pos,
        F.substring("data", offset + 1, length).alias("prefix"),
    )
    repeats = find_repeated_positions(materialize(suffixes.join(ranks, "pos")))
    return repeats.withColumn("n_suffixes", F.lit(1)).select(*_RUN_COLUMNS)


def _find_repeated_runs(chunks: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return the runs of suffixes whose first `length` bytes also occur at an earlier position.

    Buckets larger than `bucket_bytes` are repartitioned using longer anchors. In the final pass the
    anchor spans the whole substring, which leaves one distinct run per bucket.
    """
    results = []
    for anchor_bytes in (max(length * 8 // 25, 1), max(length * 18 // 25, 1), length):
        runs = materialize(_runs_with_shared_anchor(chunks, length, anchor_bytes))
        distinct_runs = materialize(_deduplicate_runs(runs))
        results.append(
            runs.select(*_RUN_COLUMNS).join(
                distinct_runs, [*DOCUMENT_KEY, "start"], "left_anti"
            )
        )

        buckets = materialize(
            distinct_runs.groupBy("anchor")
            .agg(
                ((F.count("*") > 1) | F.bool_or("periodic")).alias("contested"),
                (F.sum(F.col("n_suffixes") + length - 1) > bucket_bytes).alias(
                    "crowded"
                ),
            )
            .filter("contested")
        )
        needs_split = F.col("crowded") & F.lit(anchor_bytes < length)
        runs_to_sort = lookup_join(
            distinct_runs, buckets.filter(~needs_split), "anchor", "left_semi"
        )
        results.append(materialize(_find_repeats_in_buckets(runs_to_sort, length)))
        if buckets.filter(needs_split).isEmpty():
            break
        chunks = lookup_join(
            distinct_runs, buckets.filter(needs_split), "anchor", "left_semi"
        )
        chunks = materialize(
            chunks.select(*DOCUMENT_KEY, F.col("start").alias("origin"), "data")
        )
    return reduce(DataFrame.unionByName, results)


def _runs_with_shared_anchor(
    chunks: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the runs whose anchor occurs more than once, with their `data`.

    Only an anchor's `witness` runs need to share a partition. Its other runs are salted by document.
    """
    anchor_window = Window.partitionBy(
        "anchor", F.when(~F.col("witness"), F.col("doc_key"))
    )
    candidates = materialize(
        find_anchor_runs(chunks, length, anchor_bytes)
        .withColumn("n_met", F.count("*").over(anchor_window))
        .filter(F.col("seen_twice") | F.col("periodic") | (F.col("n_met") > 1))
        .groupBy(*CHUNK_KEY)
        .agg(
            F.collect_set(F.struct("anchor", "offset", "n_suffixes", "periodic")).alias(
                "runs"
            )
        )
    )
    runs_with_data = bind_once(
        F.col("data"),
        lambda data: F.transform(
            "runs",
            lambda run: F.struct(
                run.anchor.alias("anchor"),
                (F.col("origin") + run.offset).alias("start"),
                run.n_suffixes.alias("n_suffixes"),
                run.periodic.alias("periodic"),
                F.substring(data, run.offset + 1, run.n_suffixes + length - 1).alias(
                    "data"
                ),
            ),
        ),
    )
    return chunks.join(candidates, CHUNK_KEY).select(
        *DOCUMENT_KEY, F.inline(runs_with_data)
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the earliest of each set of identical runs. The rest are repeats and need no sorting."""
    return (
        runs.groupBy("anchor", "data")
        .agg(F.min(F.struct(*_RUN_COLUMNS, "periodic")).alias("earliest"))
        .select("anchor", "data", "earliest.*")
    )


def _find_repeats_in_buckets(runs: DataFrame, length: int) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "anchor"):
            bucket_starts = find_run_starts(table["anchor"].to_numpy())
            cum_bytes = np.cumsum(pc.binary_length(table["data"]).to_numpy())
            bounds = [
                *bucket_starts[
                    find_run_starts(cum_bytes[bucket_starts] // _SHARD_BYTES)
                ],
                table.num_rows,
            ]
            for start, end in zip(bounds, bounds[1:]):
                yield _find_repeats_in_shard(table[start:end], length)

    partitioned = runs.repartition(get_parallelism(runs.sparkSession), "anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        process_partition, "doc_key long, text_key long, start int, n_suffixes int"
    )


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.RecordBatch:
    """Find repeats in a shard, concatenating its runs in corpus order so lower offsets are earlier."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    text = np.frombuffer(b"".join(shard["data"].to_pylist()), np.uint8)
    n_suffixes = shard["n_suffixes"].to_numpy()
    sizes = n_suffixes + length - 1
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[row_idx]

    repeat_starts = find_repeat_starts(text, offset < n_suffixes[row_idx], length)
    run_starts = find_run_starts(repeat_starts - np.arange(len(repeat_starts)))
    first_pos = repeat_starts[run_starts]
    return pa.record_batch(
        {
            **{
                name: shard[name].to_numpy()[row_idx[first_pos]]
                for name in DOCUMENT_KEY
            },
            "start": (
                shard["start"].to_numpy()[row_idx[first_pos]] + offset[first_pos]
            ).astype(np.int32),
            "n_suffixes": np.diff(run_starts, append=len(repeat_starts)).astype(
                np.int32
            ),
        }
    )


def _remove_spans(data: bytes, spans: list[list[int]] | None) -> tuple:
    removed: list[tuple[int, int]] = []
    for start, end in sorted(spans or []):
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((start, end))
    bounds = [0, *(bound for span in removed for bound in span), len(data)]
    kept_bytes = b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return len(data), removed, kept_bytes

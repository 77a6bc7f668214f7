"""Write token ids to shards in training order.

Documents are tokenized, concatenated into one stream and split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a global slot, and each slot range becomes one shard with
a fixed stride. A trainer reads the shards sequentially and can resume at any slot with one seek.
"""

import json
import zlib
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.errors import HostsieveError
from hostsieve.llm.batches import find_run_starts, rebatch_by_rows, rebatch_by_key
from hostsieve.llm.documents import DOCUMENT_KEY, select_with_key, text_or_empty
from hostsieve.llm.feistel import permute
from hostsieve.llm.tokens import Vocabulary
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism
from hostsieve.sources.paths import Folder, generate_unique_name
from hostsieve.sources.tasks import Batches, batches_to_rows

LAYOUT_FILE = "layout.json"

_CHUNK_SCHEMA = (
    "shard int, slot long, sequence long, position int, doc_id long, tokens binary"
)
_INDEX_SCHEMA = (
    "slot long, sequence long, file string, byte_offset long, n_tokens int,"
    " doc_ids array<long>, crc32 long"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate a slot, stored alongside the shards."""

    key: str
    dtype: str
    end_of_text: int
    n_tokens: int
    sequence_length: int
    shard_sequences: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes


def shard_file_name(shard: int) -> str:
    """Return the file name for a shard number."""
    return f"shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    copy_number: Column | None = None,
    waves: int = 3,
) -> DataFrame:
    """Write all documents to `output_dir` as shards and return an index with one row per sequence.

    Each index row has the `slot`, the `sequence` number in the stream, `file`, `byte_offset`,
    `n_tokens` excluding padding, the `doc_ids` it contains and the `crc32` of its bytes. The files
    depend only on the input rows and arguments, not on partitioning. `LAYOUT_FILE` is written last
    as the completion marker; a completed directory is never written to. Slots are shuffled in
    `waves` passes, so only a fraction of the tokens needs shuffle space at a time.

    Every document is written without truncation and ends with `end_of_text`. Null or empty text
    produces only that token, and a null id is listed as null. Duplicate rows are all written, and
    are adjacent unless `copy_number` distinguishes them. Ties in the stream order are broken by
    `DOCUMENT_KEY`. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    target = Folder.at(spark, output_dir)
    if target.sizes_of([LAYOUT_FILE]):
        raise HostsieveError(f"{output_dir} already holds finished shards")
    n_partitions = get_parallelism(spark)
    stream = materialize(
        _tokenize(docs, vocabulary, key, copy_number, n_partitions), "zstd"
    )
    partition_sizes = np.zeros(n_partitions, np.int64)
    for partition_id, n_tokens in stream.groupBy("part").agg(F.max("end")).collect():
        partition_sizes[partition_id] = n_tokens
    layout = ShardLayout(
        key,
        vocabulary.dtype,
        vocabulary.end_of_text,
        int(partition_sizes.sum()),
        sequence_length,
        shard_sequences,
    )

    index_df = spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
    shards_per_wave = max(-(-layout.n_shards // waves), 1)
    with target.staging() as staging:
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.n_shards)
            )
            chunks_df = _split_at_sequence_boundaries(
                stream, np.cumsum(partition_sizes) - partition_sizes, layout, shards
            )
            sharded_df = chunks_df.repartitionById(
                len(shards), F.col("shard") - first_shard
            )
            index_df = index_df.union(
                materialize(_write(sharded_df, layout, staging, target))
            )
        _write_via_staging(
            json.dumps(asdict(layout), indent=2).encode(), LAYOUT_FILE, staging, target
        )
    return index_df


def read_layout(spark: SparkSession, shard_dir: str) -> ShardLayout:
    """Read the layout of a completed shard directory."""
    with Folder.at(spark, shard_dir).open(LAYOUT_FILE) as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(
    spark: SparkSession, shard_dir: str, first_slot: int = 0
) -> DataFrame:
    """Read each sequence's `slot` and `token_ids` from `first_slot` on, skipping earlier bytes."""
    layout = read_layout(spark, shard_dir)
    source = Folder.at(spark, shard_dir)

    def read_partition(batches: Batches) -> Batches:
        for row in batches_to_rows(batches):
            shard_start = row["id"] * layout.shard_sequences
            slots = np.arange(
                max(shard_start, first_slot),
                min(shard_start + layout.shard_sequences, layout.n_sequences),
            )
            if len(slots):
                with source.open(shard_file_name(row["id"])) as file:
                    file.seek((slots[0] - shard_start) * layout.stride)
                    token_ids = np.frombuffer(file.read(), layout.dtype).astype(
                        np.int32
                    )
                offsets = np.arange(len(slots) + 1) * layout.sequence_length
                sequences = pa.ListArray.from_arrays(offsets, token_ids)
                yield pa.record_batch({"slot": slots, "token_ids": sequences})

    shards_df = spark.range(first_slot // layout.shard_sequences, layout.n_shards)
    return shards_df.mapInArrow(read_partition, "slot long, token_ids array<int>")


def _tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str,
    copy_number: Column | None,
    n_partitions: int,
) -> DataFrame:
    """Return each document's `tokens`, its partition (`part`) and its `end` offset within it.

    The stream is ordered by a keyed hash and partitioned into equal-width ranges of that hash.
    """
    copy_number = F.lit(0) if copy_number is None else copy_number
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(key), *DOCUMENT_KEY, "copy"), 24)
    sorted_df = (
        select_with_key(docs, text_or_empty().alias("text"), copy_number.alias("copy"))
        .withColumn("place", sort_hash)
        .withColumn("part", F.shiftright(F.col("place") * n_partitions, 40).cast("int"))
        .repartitionById(n_partitions, F.col("part"))
        .sortWithinPartitions("place", *DOCUMENT_KEY)
        .select("part", F.col("doc_id").cast("long"), "text")
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encode = vocabulary.encoder()
        token_bytes = np.dtype(vocabulary.dtype).itemsize
        token_offset = 0
        for batch in rebatch_by_rows(batches):
            tokens = pa.array(map(encode, batch["text"].to_pylist()), pa.binary())
            end_offsets = token_offset + np.cumsum(
                pc.binary_length(tokens).to_numpy() // token_bytes
            )
            token_offset = end_offsets[-1]
            passthrough_columns = {name: batch[name] for name in ("part", "doc_id")}
            yield pa.record_batch(
                {**passthrough_columns, "end": end_offsets, "tokens": tokens}
            )

    return sorted_df.mapInArrow(
        tokenize_partition, "part int, doc_id long, end long, tokens binary"
    )


def _split_at_sequence_boundaries(
    stream: DataFrame, partition_offsets: np.ndarray, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and keep the chunks that belong to `shards`."""
    sequence_length = layout.sequence_length
    token_bytes = layout.token_bytes

    def split_partition(batches: Batches) -> Batches:
        for batch in batches:
            tokens = batch["tokens"].cast(pa.binary())
            doc_lengths = pc.binary_length(tokens).to_numpy() // token_bytes
            doc_ends = (
                partition_offsets[batch["part"].to_numpy()] + batch["end"].to_numpy()
            )
            doc_starts = doc_ends - doc_lengths
            n_chunks = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            row_idx = np.repeat(np.arange(batch.num_rows), n_chunks)
            chunk_idx = (
                np.arange(len(row_idx)) - (np.cumsum(n_chunks) - n_chunks)[row_idx]
            )
            sequence = doc_starts[row_idx] // sequence_length + chunk_idx
            chunk_starts = np.maximum(doc_starts[row_idx], sequence * sequence_length)
            slot = permute(sequence, layout.n_sequences, layout.key)
            shard = slot // layout.shard_sequences

            # Chunks are contiguous in the batch's data buffer, so only the offsets need rebuilding.
            _, offsets_buffer, data_buffer = tokens.buffers()
            doc_offsets = np.frombuffer(offsets_buffer, np.int32)[tokens.offset :][
                : len(tokens) + 1
            ]
            chunk_offsets = np.append(
                doc_offsets[row_idx]
                + (chunk_starts - doc_starts[row_idx]) * token_bytes,
                doc_offsets[-1],
            )
            buffers = [None, pa.py_buffer(chunk_offsets.astype(np.int32)), data_buffer]
            chunks = {
                "shard": shard.astype(np.int32),
                "slot": slot,
                "sequence": sequence,
                "position": (chunk_starts % sequence_length).astype(np.int32),
                "doc_id": batch["doc_id"].take(row_idx),
                "tokens": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
            }
            yield pa.record_batch(chunks).filter(
                (shards.start <= shard) & (shard < shards.stop)
            )

    return stream.mapInArrow(split_partition, _CHUNK_SCHEMA)


def _write(
    sharded_df: DataFrame, layout: ShardLayout, staging: Folder, target: Folder
) -> DataFrame:
    """Write each partition as one shard. Task retries are idempotent: they write the same bytes."""

    def write_partition(batches: Batches) -> Batches:
        for chunks in rebatch_by_key(batches, "shard"):
            chunks = chunks.sort_by([("slot", "ascending"), ("position", "ascending")])
            slots = chunks["slot"].to_numpy()
            slot_starts = find_run_starts(slots)
            token_ids = np.full(
                (len(slot_starts), layout.sequence_length),
                layout.end_of_text,
                layout.dtype,
            )
            n_tokens = np.zeros(len(slot_starts), np.int32)
            for row, tokens in zip(slots % layout.shard_sequences, chunks["tokens"]):
                chunk = np.frombuffer(tokens.as_buffer(), layout.dtype)
                token_ids[row, n_tokens[row] : n_tokens[row] + len(chunk)] = chunk
                n_tokens[row] += len(chunk)
            file_name = shard_file_name(chunks["shard"][0].as_py())
            _write_via_staging(token_ids.tobytes(), file_name, staging, target)
            doc_ids = chunks["doc_id"].combine_chunks()
            yield pa.record_batch(
                {
                    "slot": slots[slot_starts],
                    "sequence": chunks["sequence"].to_numpy()[slot_starts],
                    "file": [file_name] * len(slot_starts),
                    "byte_offset": np.arange(len(slot_starts)) * layout.stride,
                    "n_tokens": n_tokens,
                    "doc_ids": pa.ListArray.from_arrays(
                        np.append(slot_starts, len(slots)), doc_ids
                    ),
                    "crc32": [zlib.crc32(sequence) for sequence in token_ids],
                }
            )

    return sharded_df.mapInArrow(write_partition, _INDEX_SCHEMA)


def _write_via_staging(
    content: bytes, file_name: str, staging: Folder, target: Folder
) -> None:
    temp_name = generate_unique_name()
    with staging.create(temp_name) as file:
        file.write(content)
    target.take(staging.path(temp_name), file_name)

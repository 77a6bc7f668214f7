"""Find each text's nearest examples by exact TF-IDF cosine similarity over all of its words.

Executors vectorize the examples and build block-max indexes, written to shared storage as shards
of bounded size. Each task searches the shards sequentially and carries a text's k-th best score
from one to the next, so texts are never shuffled and no words are collected to the driver. The
norm of a query vector needs the weights of all its words: frequent words come from a bounded
lookup table in each task, and rare words are resolved with a join.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.llm.batches import sizes_to_offsets, rebatch_by_bytes
from hostsieve.llm.block_max import BLOCK_SIZE, DIGITS, BlockMaxIndex
from hostsieve.llm.side_tables import SideTable, write_side_table
from hostsieve.llm.word_bags import Bags
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize
from hostsieve.sources.tasks import Batches

BATCH_BYTES = 4 << 20

_NEIGHBOUR_DTYPE = np.dtype(
    [("doc_id", "i8"), ("text_key", "i8"), ("label", "f8"), ("cosine", "f8")]
)
_BANDS_PER_DOUBLING = 4
_EXAMPLE_COLUMNS = ["doc_id", "text_key", "label"]
_SHARD_SCHEMA = (
    "doc_id array<long>, text_key array<long>, label array<double>, terms array<long>,"
    " first_cells array<long>, cell_blocks array<long>, cell_maxima array<double>,"
    " cell_starts array<long>, vectors array<long>, weights array<double>"
)
_SEARCH_RESULT_SCHEMA = (
    "neighbours array<struct<doc_id: long, text_key: long, label: double, cosine: double>>,"
    " frequent_squares double, rare array<struct<word: long, n: long>>"
)


@dataclass(frozen=True)
class IndexLimits:
    """Limits on per-task memory use. They do not affect the results."""

    # A shard ends with the example that brings it to this many postings (at most 56 bytes each).
    shard_postings: int = 1 << 20
    block_size: int = BLOCK_SIZE
    # Maximum number of words in the frequent-word lookup table (16 bytes each).
    frequent_words: int = 1 << 22


def find_nearest_examples(
    texts: DataFrame,
    examples: DataFrame,
    weights: DataFrame,
    k: int,
    limits: IndexLimits = IndexLimits(),
) -> DataFrame:
    """Replace each row's `text` with its `k` nearest `neighbours`, most similar first.

    `examples` has `doc_id`, a unique `text_key`, `label` and `text`; each neighbour has the first
    three plus its `cosine`. `weights` has the hash of every `word` in either input, its positive
    `weight` and its document frequency, `n_texts`. A word that occurs n times in a text has the
    value (1 + ln n) * weight. Examples that share no word with the text are excluded. Ties are
    broken by ascending `doc_id`, then ascending `text_key`.
    """
    shards = _write_shards(examples, weights, limits)
    frequent_words = _write_frequent_words(weights, limits.frequent_words)
    results = _search(texts, shards, frequent_words, k)
    results = materialize(
        results.withColumn("row_no", F.monotonically_increasing_id()), "zstd"
    )
    rare_squares = materialize(
        lookup_join(results.select("row_no", F.inline("rare")), weights, "word")
        .groupBy("row_no")
        .agg(F.sum(_tf_idf() ** 2).alias("rare_squares"))
    )
    norm = F.sqrt(F.col("frequent_squares") + F.coalesce("rare_squares", F.lit(0.0)))

    def normalize(neighbour: Column) -> Column:
        return neighbour.withField(
            "cosine", F.rint(neighbour.cosine / norm * 10**DIGITS) / 10**DIGITS
        )

    return results.join(rare_squares, "row_no", "left").select(
        *texts.drop("text").columns,
        F.transform("neighbours", normalize).alias("neighbours")
    )


def _tf_idf() -> Column:
    return (1 + F.log("n")) * F.col("weight")


def _write_shards(
    examples: DataFrame, weights: DataFrame, limits: IndexLimits
) -> SideTable:
    """Write one part per shard, clustering examples by top TF-IDF word to tighten block maxima."""
    entry = F.struct(_tf_idf().alias("value"), "word", "weight")
    vectors = materialize(
        lookup_join(_count_words(examples), weights, "word")
        .groupBy(*_EXAMPLE_COLUMNS)
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries"))
        .withColumn("heaviest", F.col("entries")[0]["word"])
    )
    sort_keys = ["label", "heaviest", "text_key"]
    with_offsets = with_preceding_aggregates(
        vectors, [], sort_keys, total={"n_before": F.size("entries")}
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n_before")
        entries = rows["entries"].combine_chunks()
        vector_ids = pc.list_parent_indices(entries).to_numpy()
        values, words, word_weights = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        norms = np.sqrt(np.bincount(vector_ids, values**2))
        # Include the query-side word weight in each posting, so queries only need word counts.
        postings = values / norms[vector_ids] * word_weights
        index = BlockMaxIndex.build(vector_ids, words, postings, limits.block_size)
        columns = {
            name: rows[name].to_numpy() for name in _EXAMPLE_COLUMNS
        } | index._asdict()
        return pa.table({name: pa.array([values]) for name, values in columns.items()})

    sharded = with_offsets.withColumn(
        "shard", F.floor(F.col("n_before") / limits.shard_postings)
    )
    return write_side_table(
        sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA), part_rows=1
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Return one row per example and `word`, with its count `n`."""

    def count_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            bags = Bags.of(batch["text"])
            columns = {name: batch[name].take(bags.texts) for name in _EXAMPLE_COLUMNS}
            yield pa.record_batch(
                columns | {"word": bags.hashes[bags.places], "n": bags.counts}
            )

    return examples.mapInArrow(
        count_partition, "doc_id long, text_key long, label double, word long, n long"
    )


def _write_frequent_words(weights: DataFrame, max_words: int) -> SideTable:
    """Write up to `max_words` of the most frequent words, keeping only whole frequency bands."""
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("n_texts"))
    band_counts = np.array(
        sorted(weights.groupBy(band).count().collect(), reverse=True)
    ).reshape(-1, 2)
    cutoff_band = band_counts[np.cumsum(band_counts[:, 1]) > max_words, 0].max(
        initial=-1
    )
    frequent_words = weights.filter(band > int(cutoff_band)).select("word", "weight")
    return write_side_table(frequent_words.orderBy("word"))


def _search(
    texts: DataFrame, shards: SideTable, frequent_words: SideTable, k: int
) -> DataFrame:
    """Replace `text` with the columns of `_SEARCH_RESULT_SCHEMA`.

    The `cosine` values are not yet divided by the norm of the query vector.
    """

    def search_partition(batches: Batches) -> Batches:
        frequent_hashes, frequent_weights = (
            column.to_numpy() for column in frequent_words.read().columns
        )
        shard_names = shards.parts()
        read_shard = lru_cache(1)(shards.read_part)
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            bags = Bags.of(batch["text"])
            top_k = [np.empty(0, _NEIGHBOUR_DTYPE)] * batch.num_rows
            for shard in filter(len, map(read_shard, shard_names)):
                top_k = _search_shard(shard, bags, top_k, k)
            flattened, offsets = np.concatenate(top_k), sizes_to_offsets(
                list(map(len, top_k))
            )
            is_frequent, indices = _lookup_sorted(bags.hashes, frequent_hashes)
            frequent = bags.only(is_frequent)
            rare = bags.only(~is_frequent)
            tf_idf = (1 + np.log(frequent.counts)) * frequent_weights[
                indices[frequent.places]
            ]
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                dict(
                    zip(passthrough.schema.names, passthrough.columns),
                    neighbours=_to_list_array(
                        offsets,
                        {name: flattened[name] for name in _NEIGHBOUR_DTYPE.names},
                    ),
                    frequent_squares=frequent.totals(tf_idf**2),
                    rare=_to_list_array(
                        rare.edges, {"word": bags.hashes[rare.places], "n": rare.counts}
                    ),
                )
            )

    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_SEARCH_RESULT_SCHEMA)]
    )
    return texts.mapInArrow(search_partition, schema)


def _search_shard(
    shard: pa.Table, bags: Bags, previous_top_k: list[np.ndarray], k: int
) -> list:
    """Search one shard and merge its matches into each text's running top k."""
    arrays = {name: shard[name][0].values.to_numpy() for name in shard.column_names}
    index = BlockMaxIndex(*(arrays[name] for name in BlockMaxIndex._fields))
    examples = np.zeros(len(arrays["doc_id"]), _NEIGHBOUR_DTYPE)
    for name in _EXAMPLE_COLUMNS:
        examples[name] = arrays[name]
    is_indexed, term_ids = _lookup_sorted(bags.hashes, index.terms)
    indexed_bags = bags.only(is_indexed)
    term_ids = term_ids[indexed_bags.places]
    log_tf = 1 + np.log(indexed_bags.counts)
    top_k = []
    for best, start, end in zip(
        previous_top_k, indexed_bags.edges, indexed_bags.edges[1:]
    ):
        min_score = best["cosine"][-1] if len(best) == k else 0.0
        vector_ids, scores = index.search(
            term_ids[start:end], log_tf[start:end], k, min_score
        )
        matches = examples[vector_ids]
        matches["cosine"] = scores
        best = np.concatenate([best, matches])
        top_k.append(
            best[np.lexsort((best["text_key"], best["doc_id"], -best["cosine"]))[:k]]
        )
    return top_k


def _lookup_sorted(
    words: np.ndarray, sorted_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the ascending `sorted_words`, returning a membership mask and the indices."""
    indices = np.searchsorted(sorted_words, words)
    is_found = indices < len(sorted_words)
    is_found[is_found] = sorted_words[indices[is_found]] == words[is_found]
    return is_found, indices


def _to_list_array(offsets: np.ndarray, fields: dict[str, np.ndarray]) -> pa.Array:
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

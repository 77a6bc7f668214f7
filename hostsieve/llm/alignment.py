"""Align two tokenizations of a corpus to transfer labels, logits or embeddings between them.

Tokens of A and B are linked when their byte ranges overlap, and are split into groups at shared
token boundaries. Corpus-wide link counts for each pair of token ids identify the A token that best
matches each B token.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.llm.batches import (
    LARGE_ROW_CONF,
    split_at_offsets,
    sizes_to_offsets,
    to_bytes_and_offsets,
    rebatch_by_bytes,
)
from hostsieve.llm.documents import text_or_empty
from hostsieve.llm.lockstep import Links, merge_boundaries
from hostsieve.llm.piece_model import PieceModel
from hostsieve.llm.tokens import Vocabulary
from hostsieve.scale.joins import lookup_join, measured_join
from hostsieve.scale.scratch import materialize
from hostsieve.session import with_defaults
from hostsieve.sources.tasks import Batches

_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, groups string, a_links array<int>, b_links array<int>"
_BATCH_BYTES = 1 << 20
# Separators after an id in `groups`: same side, other side, next group, and end of document.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(docs: DataFrame, a: Vocabulary, b: PieceModel) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and align the tokens.

    Returns each row's `doc_id`, the token and group counts `n_a`, `n_b` and `n_groups`, the
    `groups` serialized as `a1,a2|b1;a3|b2,b3`, and the linked token ids in text order in the arrays
    `a_links` and `b_links`. No special tokens are added, and their strings are treated as text.

    Null or empty texts produce no tokens, as do texts that fail to round-trip through either
    tokenizer, such as those containing U+2581. Long texts are not truncated. Duplicate rows and
    rows with a null id are aligned independently. Other columns are ignored, empty input gives
    empty output, and no shuffle is required.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))

    def align_partition(batches: Batches) -> Batches:
        sides = _Side.of(a, prefix=" "), _Side.of(b, prefix="" if b.adds_space else " ")
        id_strings = _build_id_strings(max(len(side.spellings) for side in sides))
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            aligned = _align_batch(batch["text"].to_pylist(), sides, id_strings)
            yield pa.record_batch({"doc_id": batch["doc_id"], **aligned})

    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_ALIGNMENT_SCHEMA)]
    )
    return texts.mapInArrow(align_partition, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return the link `count` and an `is_best` flag for each linked `a_id` and `b_id` pair.

    `is_best` marks the pairs with the highest count for their B id, including ties.
    """
    counts = materialize(_explode_links(aligned).groupBy("pair").count()).select(
        F.shiftright("pair", 32).cast("int").alias("a_id"),
        F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b_id"),
        "count",
    )
    max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    is_best = (F.col("count") == F.col("highest")).alias("is_best")
    return lookup_join(counts, max_counts, "b_id").select(
        "a_id", "b_id", "count", is_best
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's links with statistics on their frequency across the input corpus.

    `n_links` is the number of links, `n_best` the number that belong to a best pair, and
    `count_sum` the sum of their pair counts. The number of pairs is bounded by the product of the
    vocabulary sizes, regardless of corpus size. If the pair table's measured size is small, it is
    broadcast and only one row per document is shuffled.
    """
    with with_defaults(aligned.sparkSession, LARGE_ROW_CONF):
        docs = materialize(
            aligned.withColumn("row_no", F.monotonically_increasing_id()), "zstd"
        )
        pairs = materialize(count_pairs(docs).select(_pair_key(), "count", "is_best"))
        scores = materialize(
            measured_join(_explode_links(docs, "row_no"), pairs, "pair")
            .groupBy("row_no")
            .agg(F.count("*"), F.count_if("is_best"), F.sum("count"))
            .toDF("row_no", "n_links", "n_best", "count_sum")
        )
    scored = docs.drop("a_links", "b_links").join(scores, "row_no", "left")
    return scored.drop("row_no").fillna(0, scores.columns[1:])


@dataclass(frozen=True)
class _Side:
    """A tokenizer and the prefix it needs for the encoded text to start with a space."""

    split: Callable[[str], np.ndarray]
    spellings: pa.Array
    sizes: np.ndarray
    prefix: str

    @classmethod
    def of(cls, tokenizer: Vocabulary | PieceModel, prefix: str) -> "_Side":
        token_bytes = pa.array(tokenizer.spellings(), pa.large_binary())
        return cls(
            tokenizer.splitter(),
            token_bytes,
            pc.binary_length(token_bytes).to_numpy(),
            prefix,
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """Return concatenated ids, token counts, and which texts are non-empty and round-trip."""
        encoded = [
            self.split(self.prefix + text.decode(errors="replace")) for text in texts
        ]
        ids = np.concatenate(encoded).astype(np.int32)
        n_ids = np.array([len(seq) for seq in encoded])
        decoded, token_offsets = to_bytes_and_offsets(self.spellings.take(ids))
        decoded = split_at_offsets(
            decoded, token_offsets[sizes_to_offsets(n_ids)]
        ).to_pylist()
        return (
            ids,
            n_ids,
            [actual == b" " + text != b" " for actual, text in zip(decoded, texts)],
        )


def _align_batch(
    texts: list[bytes], sides: tuple[_Side, _Side], id_strings: pa.Array
) -> dict:
    """Compute the `_ALIGNMENT_SCHEMA` columns for a batch of texts."""
    (a_ids, n_a, a_valid), (b_ids, n_b, b_valid) = (
        side.encode(texts) for side in sides
    )
    is_valid = np.logical_and(a_valid, b_valid)
    a_ids, b_ids = a_ids[np.repeat(is_valid, n_a)], b_ids[np.repeat(is_valid, n_b)]
    a_offsets = sizes_to_offsets(n_a * is_valid)
    b_offsets = sizes_to_offsets(n_b * is_valid)
    a_ends, b_ends = (
        np.cumsum(side.sizes[ids]) for side, ids in zip(sides, (a_ids, b_ids))
    )
    links = merge_boundaries(a_ends, b_ends, a_offsets)
    link_offsets = np.searchsorted(links.a, a_offsets).astype(np.int32)
    return {
        "n_a": np.diff(a_offsets),
        "n_b": np.diff(b_offsets),
        "n_groups": np.diff(sizes_to_offsets(links.cuts)[link_offsets]),
        "groups": _serialize_groups(
            a_ids, b_ids, links, a_offsets + b_offsets, id_strings
        ),
        "a_links": pa.ListArray.from_arrays(link_offsets, a_ids[links.a]),
        "b_links": pa.ListArray.from_arrays(link_offsets, b_ids[links.b]),
    }


def _build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup table with the string for every combination of decimal id and separator."""
    id_strings = [
        f"{id_}{separator}" for id_ in range(n_ids) for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_string())


def _serialize_groups(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    links: Links,
    offsets: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Interleave the A and B ids by group and return one string per range in `offsets`."""
    sizes = np.column_stack(
        [np.diff(side[links.cuts], prepend=-1) for side in (links.a, links.b)]
    )
    is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
    ids = np.empty(len(is_b), np.int32)
    sep_codes = np.zeros(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = a_ids, b_ids
    ends = np.cumsum(sizes) - 1
    sep_codes[ends[::2]], sep_codes[ends[1::2]] = _SEPARATORS.index(
        "|"
    ), _SEPARATORS.index(";")
    sep_codes[offsets[offsets > 0] - 1] = _SEPARATORS.index("")
    data, token_offsets = to_bytes_and_offsets(
        id_strings.take(ids * len(_SEPARATORS) + sep_codes)
    )
    return split_at_offsets(data, token_offsets[offsets]).view(pa.string())


def _explode_links(aligned: DataFrame, *columns: str) -> DataFrame:
    """Return one row per link, with both token ids packed into a single `pair` key."""
    exploded = aligned.select(
        *columns, "b_links", F.posexplode("a_links").alias("place", "a_id")
    )
    return exploded.withColumn("b_id", F.get("b_links", "place")).select(
        *columns, _pair_key()
    )


def _pair_key() -> Column:
    return (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair")

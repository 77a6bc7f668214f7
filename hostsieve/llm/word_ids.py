"""Encode texts as corpus-wide word ids without requiring any task to hold the whole vocabulary.

Each block of a few megabytes of text is dictionary-encoded locally. Spark aggregates the word
counts and assigns ids to frequent words in descending order of frequency. Words at the head of the
distribution occur in nearly every block, so tasks resolve them with a bounded-size lookup table.
Only tail words, which occur in few blocks, are resolved with a join.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostsieve.llm.batches import (
    LARGE_ROW_CONF,
    split_at_offsets,
    sizes_to_offsets,
    to_bytes_and_offsets,
    rebatch_by_bytes,
)
from hostsieve.llm.side_tables import SideTable, write_side_table
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize, save, create_scratch_dir, scratch_scope
from hostsieve.session import get_parallelism, with_defaults
from hostsieve.sources.tasks import Batches

BLOCK_BYTES = 8 << 20
HEAD_BYTES = 32 << 20
# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
# Marks a phrase boundary: emitted at the end of each segment and in place of rare words.
SEPARATOR_ID = 0

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {'.' * len(SEGMENT_DELIMITERS)}".encode(),
)
_ENTRY_BYTES = 16
_CODE_DTYPE = "<i4"
# Each row is either a block's dictionary entry or one of its encoded texts.
_ENCODED_SCHEMA = "block long, code int, lang string, word string, codes binary"


@dataclass(frozen=True)
class EncodedTexts:
    """An encoded corpus and its vocabulary.

    `texts` has the packed `ids` of each text, terminated by `SEPARATOR_ID`. `words` has `lang`,
    `word`, its count `n` and its `word_id` from 1 to `n_ids`. `totals` has the total word count `n`
    for each `lang`, including rare words.
    """

    texts: DataFrame
    words: DataFrame
    totals: DataFrame
    n_ids: int

    @property
    def id_type(self) -> str:
        """The NumPy dtype of the packed ids."""
        return _id_dtype(self.n_ids)


class _EncodedBlock(NamedTuple):
    """A dictionary-encoded block of texts.

    `dictionary` has `lang` and `word`, `codes` are 1-based indices into it, and `edges` are the
    offsets of the texts in `codes`.
    """

    dictionary: pa.RecordBatch
    codes: np.ndarray
    edges: np.ndarray

    def head_ids(self, head_table: pa.Table) -> np.ndarray:
        """Map each code to its word id, or to `SEPARATOR_ID` if the word is not in `head_table`."""
        keys = pc.binary_join_element_wise(
            self.dictionary["word"], self.dictionary["lang"], " "
        )
        indices = pc.index_in(head_table["key"], keys).fill_null(-1).to_numpy()
        ids = np.full(len(keys) + 1, SEPARATOR_ID, _CODE_DTYPE)
        ids[indices[indices >= 0] + 1] = head_table["word_id"].to_numpy()[indices >= 0]
        return ids


def encode_words(
    texts: DataFrame,
    min_count: int,
    block_bytes: int = BLOCK_BYTES,
    head_bytes: int = HEAD_BYTES,
) -> EncodedTexts:
    """Encode texts, assigning ids to words that occur at least `min_count` times in their language.

    `texts` must have non-null `lang` and `text` columns. Words are split on spaces, tabs and
    `SEGMENT_DELIMITERS`, and ASCII letters are lowercased. Words are keyed by language, so the same
    spelling in two languages counts as two words.
    """
    spark = texts.sparkSession
    scratch_dir = create_scratch_dir(spark, "word-ids")
    with scratch_scope(spark), with_defaults(spark, LARGE_ROW_CONF):
        counts = materialize(_count_words(texts, block_bytes))
        totals = save(
            counts.groupBy("lang").agg(F.sum("n").alias("n")), f"{scratch_dir}/totals"
        )
        words = save(
            _assign_word_ids(counts.where(F.col("n") >= min_count)),
            f"{scratch_dir}/words",
        )
        in_head = F.col("n_bytes") <= head_bytes
        n_ids, n_head = words.agg(F.count("*"), F.count_if(in_head)).first()
        lookup_key = F.concat_ws(" ", "word", "lang").alias("key")
        head = write_side_table(
            words.where(in_head).select(lookup_key, "word_id").hint("rebalance")
        )
        if n_head == n_ids:
            encoded_df = _encode_with_head_ids(
                texts, head, _id_dtype(n_ids), block_bytes
            )
        else:
            mixed_df = materialize(
                _encode_with_mixed_codes(texts, head, n_head, block_bytes), "zstd"
            )
            encoded_df = _resolve_tail_ids(
                mixed_df, words.where(~in_head), n_head, _id_dtype(n_ids)
            )
        encoded_df = save(encoded_df, f"{scratch_dir}/texts", "zstd")
    return EncodedTexts(encoded_df, words.drop("n_bytes"), totals, n_ids)


def _id_dtype(n_ids: int) -> str:
    return np.min_scalar_type(n_ids).newbyteorder("<").str


def _count_words(texts: DataFrame, block_bytes: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for block in map(
            _dictionary_encode, rebatch_by_bytes(batches, "text", block_bytes)
        ):
            yield block.dictionary.append_column(
                "n", pa.array(np.bincount(block.codes)[1:])
            )

    block_counts = texts.mapInArrow(count_partition, "lang string, word string, n long")
    return block_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Add `word_id` and `n_bytes`, the cumulative lookup table size including that word."""
    entry_size = F.octet_length("word") + F.octet_length("lang") + _ENTRY_BYTES
    increments = {"word_id": F.lit(1), "n_bytes": entry_size}
    with_rarity = words.withColumn("rarity", -F.col("n"))
    prefix_sums = with_preceding_aggregates(
        with_rarity, [], ["rarity", "lang", "word"], total=increments
    )
    return prefix_sums.withColumns(
        {name: F.col(name) + increments[name] for name in increments}
    ).drop("rarity")


def _encode_with_head_ids(
    texts: DataFrame, head: SideTable, id_dtype: str, block_bytes: int
) -> DataFrame:
    """Encode texts as packed `ids` when the head table contains every frequent word."""

    def encode_partition(batches: Batches) -> Batches:
        head_table = head.read()
        for block in map(
            _dictionary_encode, rebatch_by_bytes(batches, "text", block_bytes)
        ):
            ids = block.head_ids(head_table).astype(id_dtype)[block.codes]
            yield pa.record_batch({"ids": split_at_offsets(ids, block.edges)})

    return texts.mapInArrow(encode_partition, "ids binary")


def _encode_with_mixed_codes(
    texts: DataFrame, head: SideTable, n_head: int, block_bytes: int
) -> DataFrame:
    """Return `_ENCODED_SCHEMA` rows. Codes up to `n_head` are word ids; others are block-local."""
    schema = to_arrow_schema(StructType.fromDDL(_ENCODED_SCHEMA))

    def encode_partition(batches: Batches) -> Batches:
        head_table = head.read()
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_bytes(batches, "text", block_bytes), first_block_id
        ):
            block = _dictionary_encode(batch)
            code_map = block.head_ids(head_table)
            unmatched = np.flatnonzero(code_map[1:] == SEPARATOR_ID)
            code_map[unmatched + 1] = n_head + 1 + np.arange(len(unmatched))
            dictionary_rows = block.dictionary.take(unmatched).append_column(
                "code", pa.array(code_map[unmatched + 1])
            )
            text_rows = pa.record_batch(
                {"codes": split_at_offsets(code_map[block.codes], block.edges)}
            )
            for rows in (dictionary_rows, text_rows):
                columns_by_name = dict(
                    zip(rows.schema.names, rows.columns),
                    block=np.full(len(rows), block_id),
                )
                columns = [
                    columns_by_name.get(field.name, pa.nulls(len(rows), field.type))
                    for field in schema
                ]
                yield pa.record_batch(columns, schema=schema)

    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _resolve_tail_ids(
    mixed_df: DataFrame, tail_words: DataFrame, n_head: int, id_dtype: str
) -> DataFrame:
    """Replace block-local codes with word ids. Each group is one block, regardless of word skew."""

    def resolve_block(block_texts: pa.Table, block_tail_ids: pa.Table) -> pa.Table:
        packed, offsets = to_bytes_and_offsets(block_texts["codes"].combine_chunks())
        codes = packed.view(_CODE_DTYPE)
        code_to_id = np.arange(codes.max() + 1)
        code_to_id[n_head + 1 :] = SEPARATOR_ID
        code_to_id[block_tail_ids["code"].to_numpy()] = block_tail_ids[
            "word_id"
        ].to_numpy()
        return pa.table(
            {
                "ids": split_at_offsets(
                    code_to_id.astype(id_dtype)[codes], offsets // codes.itemsize
                )
            }
        )

    def group_by_block(df: DataFrame, *columns: str) -> GroupedData:
        keyed_df = df.select(F.col("block").alias("own_block"), *columns)
        return keyed_df.repartition(
            get_parallelism(df.sparkSession), "own_block"
        ).groupBy("own_block")

    tail_ids = lookup_join(mixed_df.dropna(subset="code"), tail_words, ["lang", "word"])
    grouped_texts = group_by_block(mixed_df.dropna(subset="codes"), "codes")
    return grouped_texts.cogroup(
        group_by_block(tail_ids, "code", "word_id")
    ).applyInArrow(resolve_block, "ids binary")


def _dictionary_encode(batch: pa.RecordBatch) -> _EncodedBlock:
    raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
    normalized = (
        text.translate(_NORMALIZATION_TABLE).replace(b".", b" . ") for text in raw_texts
    )
    token_lists = pc.split_pattern(
        pa.array([text + b" ." for text in normalized], pa.large_binary()), " "
    )
    tokens = token_lists.flatten().dictionary_encode()
    langs = batch["lang"].dictionary_encode()
    distinct_tokens = tokens.dictionary
    n_langs = len(langs.dictionary)
    empty_code, delimiter_code = (
        distinct_tokens.index(token).as_py() for token in (b"", b".")
    )

    tokens = tokens.indices.to_numpy()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    tokens, text_indices = (
        tokens[tokens != empty_code],
        text_indices[tokens != empty_code],
    )
    is_word = tokens != delimiter_code
    word_keys = (
        tokens[is_word].astype(np.int64) * n_langs
        + langs.indices.to_numpy()[text_indices[is_word]]
    )
    words = pa.array(word_keys).dictionary_encode()
    codes = np.full(len(tokens), SEPARATOR_ID, _CODE_DTYPE)
    codes[is_word] = words.indices.to_numpy() + 1
    token_indices, lang_indices = np.divmod(words.dictionary.to_numpy(), n_langs)
    dictionary = {
        "lang": langs.dictionary.take(lang_indices),
        "word": distinct_tokens.take(token_indices),
    }
    dictionary = {name: values.cast(pa.string()) for name, values in dictionary.items()}
    return _EncodedBlock(
        pa.record_batch(dictionary), codes, sizes_to_offsets(np.bincount(text_indices))
    )

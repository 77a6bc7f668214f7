"""Shared helpers for keying documents and tokenizing their text.

A document has an integer `doc_id` and a `text`. Operators read only the columns they declare, so
other columns can have any name. Documents are identified by `DOCUMENT_KEY`, a composite key of the
ID and a hash of the text, so rows with duplicate or null IDs never get each other's results.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism

DOCUMENT_KEY = ["doc_key", "text_key"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_ROWS = 1024

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id`, `DOCUMENT_KEY` and the given columns. Keys of null IDs sort last."""
    return docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id"), F.lit(_NULL_ID_SENTINEL)).alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
        *columns,
    )


def filter_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `DOCUMENT_KEY` is in `selected`."""
    return (
        _pack_rows(docs)
        .join(selected.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi")
        .select("row.*")
    )


def replicate_documents(
    docs: DataFrame, selected: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Replicate one row per `DOCUMENT_KEY` by the sum of its `copies` in `selected`.

    The `also_by` columns extend the grouping key and are compared null-safely. Among rows with the
    same key, the one whose non-text columns sort first as JSON is used. Large copy counts are split
    into batches and repartitioned across all tasks to avoid skew.
    """
    key = F.struct(*DOCUMENT_KEY, *also_by).alias("key")
    copies = F.col("copies")
    copy_counts = materialize(
        selected.filter(copies > 0).groupBy(key).agg(F.sum(copies).alias("copies"))
    )
    batches = (
        _pack_rows(docs, *also_by)
        .select(key, "row", F.to_json(F.col("row").dropFields("text")).alias("others"))
        .groupBy("key")
        .agg(F.min_by("row", "others").alias("row"))
        .join(copy_counts, "key")
        .withColumn(
            "made", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(BATCH_ROWS)))
        )
    )
    if not copy_counts.filter(copies > BATCH_ROWS).isEmpty():
        batches = batches.repartition(get_parallelism(docs.sparkSession), "key", "made")
    batch_size = F.least(copies - F.col("made"), F.lit(BATCH_ROWS)).cast("int")
    return batches.select(
        "row", F.explode(F.array_repeat(F.lit(0), batch_size))
    ).select("row.*")


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regex pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark would otherwise re-evaluate an expression used inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda element: func(element))[0]


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    return select_with_key(docs, *columns, F.struct("*").alias("row")).drop("doc_id")

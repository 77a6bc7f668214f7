"""Edit-distance similarity joins that avoid comparing all pairs of strings.

Two strings at Levenshtein distance k become equal once at most k characters are deleted from each
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Joining on these deletion
variants therefore finds every match. The number of distinct strings that can share a variant
depends on its length and the alphabet, not on the size of the table.

Every input DataFrame must have a single column of distinct strings and is read more than once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism

PIECE_LENGTH = 256

_FORM = ["key", "check"]


def find_pairs_within_distance(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return all pairs of strings at most `max_distance` edits apart, with their `distance`."""
    (left_col,), (right_col,) = left.columns, right.columns
    left_variants = _generate_deletion_variants(
        _filter_by_length(left, right, max_distance), max_distance
    )
    right_variants = _generate_deletion_variants(
        _filter_by_length(right, left, max_distance), max_distance
    )
    # Force a sort-merge join: the planner underestimates the exploded variants and would broadcast.
    return (
        left_variants.join(right_variants.hint("merge"), "key")
        .select(left_col, right_col)
        .distinct()
        .withColumn("distance", F.levenshtein(left_col, right_col, max_distance))
        .filter(F.col("distance") >= 0)
    )


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of strings, of any length, that are exactly one edit apart."""
    left, right = _with_id(left), _with_id(right)
    right_variants = _hash_single_deletion_variants(right).toDF(
        "partner_id", "partner_cut", *_FORM
    )
    pairs = (
        _hash_single_deletion_variants(left)
        .join(right_variants.hint("merge"), _FORM)
        .filter("cut = partner_cut OR cut = 0 OR partner_cut = 0")
    )
    return _resolve_pair_texts(pairs, left, right)


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return enough edges to preserve the connected components of the single-edit graph.

    Strings may be of any length. Those that yield the same variant by deleting the same position
    are all one edit apart, so each is linked to just one of the others. A string equal to the
    variant is one edit from all of them.
    """
    vertices = materialize(_with_id(texts))
    window = Window.partitionBy(*_FORM).orderBy("cut", "id")
    partner_id = F.when(
        F.first("cut").over(window) == 0, F.first("id").over(window)
    ).when(F.lag("cut").over(window) == F.col("cut"), F.lag("id").over(window))
    edges = _hash_single_deletion_variants(vertices).withColumn(
        "partner_id", partner_id
    )
    return _resolve_pair_texts(edges, vertices, vertices.toDF("partner", "id"))


def _filter_by_length(
    texts: DataFrame, other_texts: DataFrame, tolerance: int
) -> DataFrame:
    """Drop strings that cannot match on length alone, since long ones generate many variants."""
    length = F.length(other_texts.columns[0])
    valid_lengths = other_texts.select(
        F.explode(F.sequence(length - tolerance, length + tolerance)).alias("length")
    )
    with_length = texts.withColumn("length", F.length(texts.columns[0]))
    return lookup_join(
        with_length, valid_lengths.distinct(), "length", "left_semi"
    ).drop("length")


def _generate_deletion_variants(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Return one row per string and variant with up to `max_deletions`, hashed into `key`."""
    (text_col,) = texts.columns
    variant, delete_pos = F.col("form"), F.col("cut")
    shortened = F.concat(
        F.left(variant, delete_pos - 1), F.substr(variant, delete_pos + 1)
    )
    variants = texts.repartition(
        get_parallelism(texts.sparkSession), text_col
    ).withColumns({"form": F.col(text_col), "cut": F.length(text_col) + 1})
    # Characters are deleted from right to left; position 0 means no further deletions.
    for _ in range(max_deletions):
        positions = F.sequence(F.lit(0), F.greatest(delete_pos - 1, F.lit(0)))
        variants = variants.withColumn("cut", F.explode(positions)).withColumn(
            "form", shortened
        )
    return variants.select(text_col, F.xxhash64("form").alias("key"))


def _hash_single_deletion_variants(texts: DataFrame) -> DataFrame:
    """Return `id`, `cut` and a 128-bit hash of each variant with one deletion, or none (`cut` 0).

    Long strings are split into chunks, and the context around a chunk is hashed once for all its
    deletion positions. Hashing every variant in full would take time quadratic in the length.
    """
    text, start, chunk, delete_pos = map(
        F.col, (texts.columns[0], "start", "piece", "cut")
    )
    chunk_size = F.lit(PIECE_LENGTH)
    prefix = F.left(text, start)
    offsets = F.explode(F.sequence(F.lit(0), F.length(text), chunk_size))
    chunks = texts.withColumn("start", offsets).select(
        "id",
        "start",
        F.substr(text, start + 1, chunk_size + 1).alias("piece"),
        F.xxhash64(prefix, F.substr(text, start + chunk_size + 1)).alias(
            "around_whole"
        ),
        F.xxhash64(prefix, F.substr(text, start + chunk_size + 2)).alias("around_cut"),
    )
    shortened = F.concat(F.left(chunk, delete_pos - 1), F.substr(chunk, delete_pos + 1))
    chunk_variant = F.when(delete_pos == 0, F.left(chunk, chunk_size)).otherwise(
        shortened
    )
    context_hash = F.when(delete_pos == 0, F.col("around_whole")).otherwise(
        F.col("around_cut")
    )
    return (
        chunks.repartition(get_parallelism(texts.sparkSession), "id", "start")
        .withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.least(F.length(chunk), chunk_size)))
        )
        .withColumns({"inside": chunk_variant, "around": context_hash})
        .select(
            "id", "cut", F.xxhash64("inside", "around"), F.xxhash64("around", "inside")
        )
        .toDF("id", "cut", *_FORM)
    )


def _with_id(texts: DataFrame) -> DataFrame:
    return texts.withColumn("id", F.md5(texts.columns[0]))


def _resolve_pair_texts(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Look up both strings of each distinct (`id`, `partner_id`) pair, excluding self-pairs."""
    return (
        pairs.filter(F.col("id") != F.col("partner_id"))
        .select("id", "partner_id")
        .distinct()
        .join(left, "id")
        .join(right.withColumnRenamed("id", "partner_id"), "partner_id")
        .select(left.columns[0], right.columns[0])
    )

"""Deduplicate identical lists to one canonical list so that mirrors are compared only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.scale.joins import fan_out_join, lookup_join, salted_join
from hostsieve.scale.scratch import materialize


def find_duplicate_lists(df: DataFrame) -> DataFrame:
    """Return each `list_name` with its `size` and canonical list (`original`).

    The canonical list is the first by name among lists with identical rows. Input rows must be
    distinct. Lists are compared using an order-independent 128-bit digest.
    """
    content_cols = [col_name for col_name in df.columns if col_name != "list_name"]
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), *content_cols)) for seed in range(2)
    )
    digests_df = df.groupBy("list_name").agg(
        F.count("*").alias("size"), F.array(*digest_parts).alias("digest")
    )
    return assign_canonical_lists(digests_df, ["size", "digest"]).drop("digest")


def assign_canonical_lists(lists_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add `original`, the minimum `list_name` among rows with the same `key_cols` values."""
    canonical_df = lists_df.groupBy(*key_cols).agg(F.min("list_name").alias("original"))
    return materialize(lookup_join(lists_df, canonical_df, key_cols))


def filter_canonical_lists(df: DataFrame, canonical_map_df: DataFrame) -> DataFrame:
    """Keep only the rows of canonical lists and add each list's `size`."""
    canonical_df = canonical_map_df.filter(F.col("list_name") == F.col("original"))
    return salted_join(df, canonical_df.select("list_name", "size"), "list_name")


def get_canonical_self_pairs(canonical_map_df: DataFrame) -> DataFrame:
    """Return a self-pair for each canonical list that has a duplicate.

    The result contains `one`, `other` and the remaining input columns.
    """
    return (
        canonical_map_df.filter(F.col("list_name") != F.col("original"))
        .withColumns({"one": F.col("original"), "other": F.col("original")})
        .drop("list_name", "original")
        .distinct()
    )


def expand_pairs_to_duplicates(
    pairs_df: DataFrame, canonical_map_df: DataFrame
) -> DataFrame:
    """Expand each canonical pair (`one`, `other`) to all pairs of the lists they represent.

    Adds `list_a` and `list_b` in code-point order, and `swapped`, which is true when `list_a` is a
    duplicate of `other`. The fan-out is proportional to the output size.
    """
    members_df = canonical_map_df.select("original", "list_name")
    left_expanded_df = fan_out_join(
        members_df.toDF("one", "one_copy"), materialize(pairs_df), "one", "one_copy"
    )
    expanded_df = fan_out_join(
        left_expanded_df, members_df.toDF("other", "other_copy"), "other", "one_copy"
    )
    left_name = F.col("one_copy")
    right_name = F.col("other_copy")
    return expanded_df.filter(
        (F.col("one") != F.col("other")) | (left_name < right_name)
    ).select(
        F.least(left_name, right_name).alias("list_a"),
        F.greatest(left_name, right_name).alias("list_b"),
        (left_name > right_name).alias("swapped"),
        *(
            col_name
            for col_name in pairs_df.columns
            if col_name not in ("one", "other")
        ),
    )

"""Compute exact overlaps between lists without pairing all lists that contain a frequent domain.

Pairs have the columns `one`, `other`, `one_size`, `other_size` and `n_shared`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.scale.joins import fan_out_join, lookup_join, measured_join, salted_join
from hostsieve.scale.scratch import materialize

FEW_HOLDERS = 32
GUESSES_PER_LIST = 6

_PAIR = ["one", "other", "one_size", "other_size"]


def get_shared_entries(entries: DataFrame) -> DataFrame:
    """Materialize the entries whose domain is in multiple lists, with that count as `n_holders`.

    `entries` must be unique on `list_name` and `domain`, and include the `size` of the list.
    """
    domain_counts = entries.groupBy("domain").agg(F.count("*").alias("n_holders"))
    shared_domains = domain_counts.filter(F.col("n_holders") > 1)
    return materialize(lookup_join(entries, shared_domains, "domain"), "zstd")


def find_overlapping_pairs(
    shared_entries: DataFrame,
    min_overlap: Callable[[Column], Column],
    groups: DataFrame | None = None,
    max_rare_frequency: int = FEW_HOLDERS,
    least_size: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return all pairs of lists that share at least `min_overlap(smaller list size)` domains.

    Uses prefix filtering (Chaudhuri et al., 2006). The smaller list, `one`, is split into a prefix
    and a suffix. The suffix holds its most frequent domains, fewer than the required overlap, so
    any match must also contain a prefix domain. Candidates are generated from the prefix only and
    then verified against the suffix. Domains in at most `max_rare_frequency` lists always belong
    to the prefix: their lists are collected into one row and paired there, so only the entries of
    more frequent domains go through a join.

    If `groups` assigns a `group` to some lists, pairs within the same group are skipped. So are
    pairs whose smaller list is below `least_size(larger list size)`.
    """
    is_frequent = F.col("n_holders") > max_rare_frequency
    frequent = materialize(shared_entries.filter(is_frequent))
    cutoffs = _compute_prefix_cutoffs(frequent, min_overlap)
    with_cutoffs = salted_join(frequent, cutoffs, "list_name", "left")
    in_suffix = F.coalesce(F.col("n_holders") >= F.col("aside_from"), F.lit(False))
    matches = _pair_by_explode(shared_entries.filter(~is_frequent)).union(
        _pair_by_join(with_cutoffs.filter(~in_suffix), frequent, groups)
    )
    if least_size is not None:
        matches = matches.filter(F.col("one_size") >= least_size(F.col("other_size")))

    threshold = min_overlap(F.col("one_size"))
    prefix_counts = matches.groupBy(*_PAIR).agg(F.count("*").alias("n_found"))
    prefix_counts = measured_join(
        prefix_counts, cutoffs.selectExpr("list_name AS one", "n_aside"), "one", "left"
    )
    feasible = prefix_counts.filter(
        F.col("n_found") + F.coalesce("n_aside", F.lit(0)) >= threshold
    )
    candidates = materialize(
        feasible if groups is None else _filter_cross_group_pairs(feasible, groups)
    )
    suffix_counts = _count_shared_domains(
        candidates, with_cutoffs.filter(in_suffix), frequent
    )
    n_shared = F.col("n_found") + F.coalesce("n_shared", F.lit(0))
    return (
        candidates.join(suffix_counts, _PAIR, "left")
        .select(*_PAIR, n_shared.alias("n_shared"))
        .filter(F.col("n_shared") >= threshold)
    )


def find_minhash_pairs(
    frequent_entries: DataFrame, shared_entries: DataFrame
) -> DataFrame:
    """Find a few MinHash candidates per list from `frequent_entries` and count exact overlaps.

    Lists with the same minimum and maximum domain hash share a bucket, and each is paired with the
    first list in it. This connects most of a cluster of near-duplicates in linear time.
    """
    domain_hash = F.xxhash64("guess", "domain")
    buckets = (
        frequent_entries.withColumn(
            "guess", F.explode(F.sequence(F.lit(1), F.lit(GUESSES_PER_LIST)))
        )
        .groupBy(F.col("list_name").alias("one"), "guess")
        .agg(F.xxhash64(F.min(domain_hash), F.max(domain_hash)).alias("bucket"))
    )
    representatives = buckets.groupBy("bucket").agg(F.min("one").alias("other"))
    candidates = lookup_join(buckets, representatives, "bucket").filter(
        F.col("one") != F.col("other")
    )
    pairs = materialize(candidates.select("one", "other").distinct())
    paired_lists = pairs.select(
        F.explode(F.array("one", "other")).alias("list_name")
    ).distinct()
    entries = materialize(
        salted_join(shared_entries, paired_lists, "list_name", "left_semi")
    )
    return _count_shared_domains(pairs, entries, entries)


def _compute_prefix_cutoffs(
    frequent: DataFrame, min_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Return the size (`n_aside`) and minimum frequency (`aside_from`) of each non-empty suffix."""
    # The window is small: k distinct domain frequencies require about k * k / 2 entries in total.
    frequency_window = Window.partitionBy("list_name").orderBy(F.desc("n_holders"))
    return materialize(
        frequent.groupBy("list_name", "size", "n_holders")
        .count()
        .withColumn("n_aside", F.sum("count").over(frequency_window))
        .filter(F.col("n_aside") < min_overlap(F.col("size")))
        .groupBy("list_name")
        .agg(F.min("n_holders").alias("aside_from"), F.max("n_aside").alias("n_aside"))
    )


def _pair_by_explode(rare: DataFrame) -> DataFrame:
    """Return one row per domain and pair of its lists, for domains whose lists fit in one row."""
    lists = F.col("holders")
    following_lists = F.slice(lists, F.col("place") + 2, F.size(lists))
    return (
        rare.groupBy("domain")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "list_name"))).alias("holders")
        )
        .select(lists, F.posexplode(lists).alias("place", "one"))
        .select("one", F.explode(following_lists).alias("other"))
        .select("one.list_name", "other.list_name", "one.size", "other.size")
        .toDF(*_PAIR)
    )


def _pair_by_join(
    left: DataFrame, right: DataFrame, groups: DataFrame | None
) -> DataFrame:
    """Return one row per `left` entry and larger list of another group that contains its domain."""
    if groups is None:
        left, right = (df.withColumn("key", F.col("domain")) for df in (left, right))
    else:
        left, right = _add_cross_group_join_key(left, right, groups)
    matches = fan_out_join(
        _select_join_side(left, "one"), _select_join_side(right, "other"), "key", "one"
    )
    if groups is not None:
        matches = matches.filter(F.col("one_group") != F.col("other_group"))
    return matches.filter(
        F.struct("one_size", "one") < F.struct("other_size", "other")
    ).select(*_PAIR)


def _filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop pairs whose two lists belong to the same group."""
    with_groups = pairs
    for side in ("one", "other"):
        side_groups = groups.select(
            F.col("list_name").alias(side), F.col("group").alias(f"{side}_group")
        )
        with_groups = lookup_join(with_groups, side_groups, side, "left")
    is_cross_group = F.coalesce("one_group", "one") != F.coalesce(
        "other_group", "other"
    )
    return with_groups.filter(is_cross_group).select(*pairs.columns)


def _add_cross_group_join_key(
    left: DataFrame, right: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a join `key` to both sides that prevents matches within each domain's largest group."""

    def add_group(df: DataFrame) -> DataFrame:
        with_groups = lookup_join(df, groups, "list_name", "left")
        return with_groups.withColumn("group", F.coalesce("group", "list_name"))

    largest_groups = materialize(
        add_group(right)
        .groupBy("domain", "group")
        .count()
        .groupBy("domain")
        .agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    )
    left, right = (add_group(df).join(largest_groups, "domain") for df in (left, right))
    in_largest_group = F.col("group") == F.col("largest")
    matching_flags = F.when(in_largest_group, F.lit([False])).otherwise(
        F.lit([False, True])
    )
    join_key = F.struct("domain", "from_inside")
    return (
        left.withColumn("from_inside", in_largest_group).withColumn("key", join_key),
        right.withColumn("from_inside", F.explode(matching_flags)).withColumn(
            "key", join_key
        ),
    )


def _select_join_side(entries: DataFrame, name: str) -> DataFrame:
    optional_cols = (
        column for column in ("size", "group") if column in entries.columns
    )
    prefixed_cols = (
        F.col(column).alias(f"{name}_{column}") for column in optional_cols
    )
    return entries.select("key", F.col("list_name").alias(name), *prefixed_cols)


def _count_shared_domains(
    pairs: DataFrame, left_entries: DataFrame, right_entries: DataFrame
) -> DataFrame:
    """Count, per pair, the domains of `one` in `left_entries` that `other` also contains."""
    left = left_entries.selectExpr("list_name AS one", "size AS one_size", "domain")
    right = right_entries.selectExpr(
        "list_name AS other", "size AS other_size", "domain"
    )
    return (
        fan_out_join(pairs.select("one", "other"), left, "one", spread_by="one")
        .join(right, ["other", "domain"])
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("n_shared"))
    )

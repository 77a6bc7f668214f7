"""List similarity analytics: pairwise overlap, clustering of mirrors, and trust scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.scale.components import connected_components
from hostsieve.scale.copies import (
    get_canonical_self_pairs,
    expand_pairs_to_duplicates,
    find_duplicate_lists,
    filter_canonical_lists,
)
from hostsieve.scale.joins import fits_broadcast, lookup_join, salted_join
from hostsieve.scale.overlap import (
    find_minhash_pairs,
    find_overlapping_pairs,
    get_shared_entries,
)
from hostsieve.scale.scratch import iterate, materialize
from hostsieve.session import get_parallelism

LEAST_TRUST = 0.1
START_TRUST = 0.5
MOST_TRUST = 0.9
# A domain that appears in more lists than this suggests a large cluster of near-duplicates.
HOT_DOMAIN_THRESHOLD = 128


def overlaps(entries: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Return pairs of lists that share at least `min_containment` of the smaller list."""
    canonical_map, shared_entries = _deduplicate_lists(entries)
    size = F.col("size")
    self_pairs = get_canonical_self_pairs(canonical_map).select(
        "one", "other", size, size, size
    )
    pairs = find_overlapping_pairs(
        shared_entries, lambda n: _ceil_with_tolerance(n * min_containment)
    )
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    n_shared = F.col("n_shared")
    one_size = F.col("one_size")
    other_size = F.col("other_size")
    swapped = F.col("swapped")
    return (
        expand_pairs_to_duplicates(pairs.union(self_pairs), canonical_map)
        .select(
            "list_a",
            "list_b",
            F.when(swapped, other_size).otherwise(one_size).alias("n_a"),
            F.when(swapped, one_size).otherwise(other_size).alias("n_b"),
            n_shared,
        )
        .withColumn("jaccard", n_shared / (n_a + n_b - n_shared))
        .withColumn("containment", n_shared / F.least(n_a, n_b))
    )


def cluster_similar_lists(
    entries: DataFrame,
    published: DataFrame,
    min_jaccard: float = 0.5,
    crowd: int = HOT_DOMAIN_THRESHOLD,
) -> DataFrame:
    """Assign each list a `family`: its connected component of similar lists, named after the first.

    A component needs only enough edges to stay connected. Exact duplicates map to their canonical
    list without being paired. Large clusters of near-duplicates are connected by a few verified
    MinHash candidates per list, so the exact search only looks for edges between separate groups.
    """
    canonical_map, shared_entries = _deduplicate_lists(entries)
    n_union = F.col("one_size") + F.col("other_size") - F.col("n_shared")
    # To reach `min_jaccard`, a list must share this fraction of its entries with one at least as large.
    min_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        meets_threshold = F.col("n_shared") >= _ceil_with_tolerance(
            n_union * min_jaccard
        )
        return pairs.filter(meets_threshold).select("one", "other")

    hot_entries = _find_hot_entries(shared_entries, crowd, min_jaccard)
    groups = None
    if not hot_entries.isEmpty():
        minhash_edges = filter_similar_pairs(
            find_minhash_pairs(hot_entries, shared_entries)
        )
        groups = connected_components(minhash_edges).toDF("list_name", "group")
    pairs = find_overlapping_pairs(
        shared_entries,
        lambda n: _ceil_with_tolerance(n * min_overlap_ratio),
        groups,
        least_size=lambda n: _ceil_with_tolerance(n * min_jaccard),
    )
    edges = filter_similar_pairs(pairs)
    roots = connected_components(edges if groups is None else edges.union(groups))
    members = (
        lookup_join(canonical_map, roots.toDF("original", "root"), "original", "left")
        .join(published, "list_name", "right")
        .withColumn("family", F.coalesce("root", "original", "list_name"))
        .select("list_name", "family")
    )
    family_sizes = members.groupBy("family").agg(F.count("*").alias("n_members"))
    return lookup_join(members, family_sizes, "family").select(
        "list_name", "family", "n_members"
    )


def trust(entries: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each list's trust score from how well other trusted lists confirm its entries.

    An entry's support is the probability that at least one other list containing it is correct.
    The product of `1 - trust` (`doubt`) is computed once per domain and each list divides out its
    own factor, so the cost is linear in the entries regardless of how many lists share a domain.
    """
    distinct_entries = entries.distinct()
    domain_counts = distinct_entries.groupBy("domain").agg(
        F.count("*").alias("n_holders")
    )
    shared_entries = lookup_join(
        distinct_entries,
        domain_counts.filter(F.col("n_holders") > 1),
        "domain",
        "left_semi",
    )
    # Add a unique sentinel domain per list. Its product is the list's own `1 - trust`, so each
    # iteration reads the previous ratings only once and several iterations fit in one query plan.
    sentinels = distinct_entries.groupBy("list_name").agg(
        F.count("*").alias("n_entries")
    )
    sentinels = sentinels.withColumn("domain", F.concat(F.lit("#"), "list_name"))
    links = materialize(shared_entries.unionByName(sentinels, allowMissingColumns=True))

    is_sentinel = F.col("n_entries").isNotNull()
    doubt = F.col("doubt")
    others_doubt = F.sum(F.when(is_sentinel, 0.0).otherwise(doubt)) / F.max(
        F.when(is_sentinel, doubt)
    )
    support = (F.count_if(~is_sentinel) - others_doubt) / F.max("n_entries")
    rating = (LEAST_TRUST + (MOST_TRUST - LEAST_TRUST) * support).alias("trust")

    list_sizes = links.filter(is_sentinel).select("list_name", "n_entries")
    with_doubt = (
        _with_doubt_broadcast if fits_broadcast(list_sizes) else _with_doubt_shuffle
    )

    def update_ratings(ratings: DataFrame) -> DataFrame:
        return with_doubt(links, ratings).groupBy("list_name").agg(rating)

    initial_ratings = list_sizes.select("list_name", F.lit(START_TRUST).alias("trust"))
    return list_sizes.join(
        iterate(initial_ratings, update_ratings, iterations), "list_name"
    )


def _with_doubt_broadcast(links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each domain's `doubt` when the per-list ratings are small enough to broadcast.

    That also bounds the size of each domain's window partition. The links are repartitioned once
    for all iterations in a query plan, and only the ratings are exchanged after that.
    """
    partitioned_links = links.repartition(get_parallelism(links.sparkSession), "domain")
    doubt = F.product(1 - F.col("trust")).over(Window.partitionBy("domain"))
    return partitioned_links.join(F.broadcast(ratings), "list_name").withColumn(
        "doubt", doubt
    )


def _with_doubt_shuffle(links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each domain's `doubt` with an aggregation and joins, which scale to any number of lists."""
    doubt = F.product(1 - F.col("trust")).alias("doubt")
    doubt_by_domain = (
        lookup_join(links, ratings, "list_name").groupBy("domain").agg(doubt)
    )
    return lookup_join(links, doubt_by_domain, "domain")


def _find_hot_entries(
    shared_entries: DataFrame, crowd: int, min_hot_ratio: float
) -> DataFrame:
    """Return entries in more than `crowd` lists, for lists where they make up `min_hot_ratio` or more.

    Other lists cannot be near-duplicates through hot entries alone, and the exact search prunes
    all of their hot entries.
    """
    hot_entries = shared_entries.filter(F.col("n_holders") > crowd)
    hot_counts = hot_entries.groupBy("list_name", "size").count()
    hot_lists = materialize(
        hot_counts.filter(F.col("count") >= F.col("size") * min_hot_ratio).select(
            "list_name"
        )
    )
    return salted_join(hot_entries, hot_lists, "list_name", "left_semi")


def _deduplicate_lists(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    distinct_entries = materialize(entries.distinct(), "zstd")
    canonical_map = find_duplicate_lists(distinct_entries)
    return canonical_map, get_shared_entries(
        filter_canonical_lists(distinct_entries, canonical_map)
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up to an integer, with a small tolerance for floating-point error."""
    return F.ceil(value * (1 - 1e-12))

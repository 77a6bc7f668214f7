"""Approximate analytics using fixed-size sketches, for queries too expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.times import hours_between, utc_day
from hostsieve.operators import matching, requests
from hostsieve.scale.copies import (
    get_canonical_self_pairs,
    expand_pairs_to_duplicates,
    assign_canonical_lists,
)
from hostsieve.scale.joins import fan_out_join, lookup_join
from hostsieve.scale.scratch import materialize

# 4,096 HyperLogLog registers: a standard error of 1.6% in at most 4 KB.
HLL_BITS = 12
# With 21 LSH bands of 6 MinHash values, 99.8% of pairs with similarity 0.8 share a bucket.
BANDS, BAND_SIZE = 21, 6


def build_cardinality_sketches(entries: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of each list's distinct entries."""
    return entries.groupBy("list_name").agg(
        F.hll_sketch_agg("domain", HLL_BITS).alias("sketch")
    )


def estimate_rule_counts(selections: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate the rule count of each distinct set in `lists` using only the per-list sketches."""
    distinct_selections = selections.select(
        F.sort_array("lists").alias("lists")
    ).distinct()
    return (
        requests.explode_selections(distinct_selections)
        .join(sketches, "list_name", "left")
        .groupBy(
            F.array_join("lists", ",").alias("selection"),
            F.size("lists").alias("n_lists"),
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_rules"))
    )


def estimate_subscriber_reach(log: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each list's distinct clients over a trailing `days` window, per day with requests."""
    day = F.col("day")
    daily_sketches = (
        requests.explode_selections(
            requests.filter_valid_requests(log.filter(F.col("client_id").isNotNull()))
        )
        .groupBy("list_name", utc_day(F.col("requested_at")).alias("day"))
        .agg(F.hll_sketch_agg("client_id", HLL_BITS).alias("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("list_name", F.date_add(day, F.col("age")).alias("day"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_clients"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def fingerprints(entries: DataFrame) -> DataFrame:
    """Compute each list's MinHash signature as `fingerprint`.

    The fraction of positions at which two signatures match estimates the lists' Jaccard similarity.
    """
    seed = F.col("seed")
    min_hashes = (
        F.min(F.xxhash64(seed, F.lit(position))) for position in range(BAND_SIZE)
    )
    # The low 15 bits of each MinHash value are enough for equality comparisons.
    band_values = F.array(
        *(min_hash.bitwiseAND(0x7FFF).cast("smallint") for min_hash in min_hashes)
    )
    return (
        entries.select("list_name", F.xxhash64("domain").alias("hash"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .withColumn("seed", F.xxhash64("hash", "band"))
        .groupBy("list_name", "band")
        .agg(band_values.alias("values"))
        .groupBy("list_name")
        .agg(F.sort_array(F.collect_list(F.struct("band", "values"))).alias("bands"))
        .select("list_name", F.flatten("bands.values").alias("fingerprint"))
    )


def find_similar_lists(
    signatures: DataFrame, min_similarity: float = 0.68
) -> DataFrame:
    """Return pairs of lists that share an LSH bucket and have at least `min_similarity` overall.

    The default is more than three standard errors from both 0.5 and 0.8. Lists with identical
    signatures are deduplicated before the search, and large buckets are split across many tasks.
    """
    canonical_map = assign_canonical_lists(signatures, ["fingerprint"])
    canonical_lists = canonical_map.filter(F.col("list_name") == F.col("original"))
    canonical_signatures = canonical_lists.select("list_name", "fingerprint")
    buckets = assign_lsh_buckets(canonical_signatures).toDF("bucket", "one")
    matches = F.array_remove(
        F.zip_with("one_print", "other_print", lambda a, b: a == b), False
    )
    pairs = (
        fan_out_join(buckets, buckets.toDF("bucket", "other"), "bucket", "one")
        .filter(F.col("one") < F.col("other"))
        .select("one", "other")
        .distinct()
        .join(canonical_signatures.toDF("one", "one_print"), "one")
        .join(canonical_signatures.toDF("other", "other_print"), "other")
        .select(
            "one",
            "other",
            (F.size(matches) / (BANDS * BAND_SIZE)).alias("est_similarity"),
        )
        .filter(F.col("est_similarity") >= min_similarity)
    )
    canonical_map = canonical_map.drop("fingerprint")
    self_pairs = get_canonical_self_pairs(canonical_map).select(
        "one", "other", F.lit(1.0)
    )
    return expand_pairs_to_duplicates(pairs.union(self_pairs), canonical_map).drop(
        "swapped"
    )


def assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Assign each `list_name` one LSH `bucket` per band of its signature."""
    band = F.slice("fingerprint", F.col("band") * BAND_SIZE + 1, BAND_SIZE)
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    )
    return bands.select(F.xxhash64("band", band).alias("bucket"), "list_name")


def find_heavy_hitter_hosts(
    traffic: DataFrame, entries: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return unblocked hosts with more than `min_share` of a day's unblocked connections.

    The counts are exact: deduplicating redelivered rows already requires a shuffle, and counting
    after that is cheap.
    """
    blocked_hosts = matching.find_blocked_hosts(
        matching.get_contacted_hosts(traffic), matching.normalize_rules(entries)
    )
    daily_counts = (
        matching.connections(traffic.select("conn_id", "seen_at", "remote_host"))
        .filter(F.col("host") != "")
        .groupBy(utc_day(F.col("seen_at")).alias("day"), "host")
        .agg(F.count("*").alias("est_connections"))
    )
    unblocked_counts = materialize(
        lookup_join(daily_counts, blocked_hosts, "host", "left_anti")
    )
    daily_totals = unblocked_counts.groupBy("day").agg(
        F.sum("est_connections").alias("total")
    )
    return (
        lookup_join(unblocked_counts, daily_totals, "day")
        .filter(F.col("est_connections") / F.col("total") > min_share)
        .select("day", "host", "est_connections")
    )


def compute_lifetime_percentiles(
    intervals: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of the lifetime in `hours` of each list's removed domains."""
    hours = hours_between(F.col("valid_from"), F.col("valid_to"))
    quantiles = F.percentile_approx(
        hours, [p / 100 for p in percents], math.ceil(1 / rank_error)
    )
    return (
        intervals.filter(F.col("valid_to").isNotNull())
        .groupBy("list_name")
        .agg(F.lit(list(percents)).alias("percent"), quantiles.alias("hours"))
        .select("list_name", F.inline(F.arrays_zip("percent", "hours")))
    )

"""Approximate queries backed by sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import membership, sketches
from hostsieve.operators import matching, versions
from hostsieve.queries.dataset import Dataset
from hostsieve.scale.scratch import materialize


def approx_ruleset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cardinality sketch per list and use them to estimate each served ruleset's size."""
    dataset = Dataset(spark, data_dir)
    sketches_df = dataset.keep(
        sketches.build_cardinality_sketches(dataset.entries), "sketches"
    )
    return sketches.estimate_rule_counts(dataset.served_selections, sketches_df)


def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fingerprint per list and use them to find near-duplicate lists."""
    dataset = Dataset(spark, data_dir)
    return sketches.find_similar_lists(
        dataset.keep(sketches.fingerprints(dataset.entries), "fingerprints")
    )


def approx_membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of all rules and probe it with the contacted hosts."""
    dataset = Dataset(spark, data_dir)
    rules_df = materialize(matching.normalize_rules(dataset.entries))
    bloom_filter_df = dataset.keep(membership.build_bloom_filter(rules_df), "filter")
    return membership.probe_bloom_filter(
        matching.get_contacted_hosts(dataset.traffic), bloom_filter_df
    )


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters among the hosts that no list blocks."""
    dataset = Dataset(spark, data_dir)
    return sketches.find_heavy_hitter_hosts(dataset.traffic, dataset.entries)


def approx_subscriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each list's rolling seven-day subscriber count."""
    return sketches.estimate_subscriber_reach(Dataset(spark, data_dir).requests)


def approx_entry_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of how long domains stay on each list before removal."""
    accepted_df = Dataset(spark, data_dir).accepted_versions
    return sketches.compute_lifetime_percentiles(
        versions.compute_entry_intervals(accepted_df)
    )

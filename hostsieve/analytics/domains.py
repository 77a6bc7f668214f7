"""Analyse blocked domains by source list, zone hierarchy and spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions import hosts
from hostsieve.functions.text import is_ascii, join_sorted
from hostsieve.operators import matching
from hostsieve.scale.components import connected_components
from hostsieve.scale.edits import find_one_edit_edges, find_one_edit_pairs
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize


def group_sources_by_domain(entries: DataFrame) -> DataFrame:
    """Return each domain with the lists containing it. Row size is bounded by the list count."""
    return (
        entries.distinct()
        .groupBy("domain")
        .agg(
            F.count("*").alias("n_lists"),
            join_sorted(F.collect_list("list_name")).alias("list_names"),
        )
    )


def compact(entries: DataFrame) -> DataFrame:
    """Return the minimal rules that block the same hosts, with how many rules each subsumes."""
    rules = materialize(matching.normalize_rules(entries))
    return (
        matching.join_matching_rules(rules.toDF("name"), "name", rules)
        .groupBy("name")
        .agg(hosts.last_labels(F.col("name"), F.min("depth")).alias("domain"))
        .groupBy("domain")
        .agg((F.count("*") - 1).alias("n_absorbed"))
    )


def aggregate_by_zone(entries: DataFrame, min_domains: int = 10) -> DataFrame:
    """Return the zones with at least `min_domains` normalized entries, and their list counts."""
    zones = materialize(
        matching.explode_zones(matching.normalize_rules(entries), "rule")
        .groupBy("zone", "depth")
        .agg(
            F.count("*").alias("n_domains"),
            F.bool_or(F.col("zone") == F.col("rule")).alias("listed"),
        )
        .filter(F.col("n_domains") >= min_domains)
    )
    list_counts = (
        matching.explode_zones(
            matching.add_normalized_name(entries, "domain", "rule"), "rule"
        )
        .select("zone", "list_name")
        .distinct()
        .join(zones, "zone", "left_semi")
        .groupBy("zone")
        .agg(F.count("*").alias("n_lists"))
    )
    return zones.join(list_counts, "zone").select(
        "zone", "depth", "n_domains", "n_lists", "listed"
    )


def find_spelling_variants(entries: DataFrame) -> DataFrame:
    """Find domains listed in multiple spellings differing by case, trailing dot or Unicode form."""
    normalized = matching.add_normalized_name(entries, "domain", "canonical")
    is_ascii_domain = is_ascii(F.col("domain"))
    spellings = normalized.filter(is_ascii_domain).union(
        normalized.filter(~is_ascii_domain).withColumn(
            "canonical", hosts.composed("canonical")
        )
    )
    variants = materialize(
        spellings.select("canonical", "domain")
        .distinct()
        .groupBy("canonical")
        .agg(
            F.count("*").alias("n_spellings"),
            join_sorted(F.collect_list("domain")).alias("spellings"),
        )
        .filter(F.col("n_spellings") > 1)
    )
    list_counts = (
        spellings.join(variants, "canonical", "left_semi")
        .groupBy("canonical")
        .agg(F.count_distinct("list_name").alias("n_lists"))
    )
    return variants.join(list_counts, "canonical")


def convert_idns_to_ascii(entries: DataFrame) -> DataFrame:
    """Convert internationalised domains to Punycode and flag whether each `fits` DNS limits."""
    return (
        entries.filter(~is_ascii(F.col("domain")))
        .select("domain")
        .distinct()
        .withColumn("ascii_domain", hosts.punycoded(hosts.lower_ascii(F.col("domain"))))
        .withColumn("fits", hosts.is_within_dns_limits(F.col("ascii_domain")))
    )


def find_lookalike_domains(entries: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Find listed sites that are exactly one edit away from an allowlisted site."""
    listed = materialize(
        _with_site(entries)
        .groupBy(F.col("site").alias("listed_site"))
        .agg(F.count_distinct("list_name").alias("n_lists"))
    )
    trusted = (
        _with_site(allowlist).select(F.col("site").alias("trusted_site")).distinct()
    )
    return find_one_edit_pairs(listed.select("listed_site"), trusted).join(
        listed, "listed_site"
    )


def cluster_lookalike_domains(entries: DataFrame, min_length: int = 10) -> DataFrame:
    """Cluster sites connected by chains of single edits, such as a campaign's numbered domains.

    Short sites are excluded because they are often similar by chance.
    """
    sites = (
        _with_site(entries)
        .select("site")
        .filter(F.length("site") >= min_length)
        .distinct()
    )
    clusters = connected_components(find_one_edit_edges(sites)).toDF(
        "site", "cluster_name"
    )
    sizes = clusters.groupBy("cluster_name").agg(F.count("*").alias("n_sites"))
    return lookup_join(clusters, sizes, "cluster_name").select(
        "site", "cluster_name", "n_sites"
    )


def _with_site(df: DataFrame) -> DataFrame:
    normalized = matching.add_normalized_name(df, "domain", "name").filter(
        F.col("name").contains(".")
    )
    return normalized.withColumn("site", hosts.site(F.col("name")))

"""Merge lists into rulesets and add source attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.operators import requests
from hostsieve.operators.registry import get_credited_sources
from hostsieve.scale.joins import (
    fan_out_join,
    fits_broadcast,
    lookup_join,
    salted_join,
    estimate_num_tasks,
)
from hostsieve.scale.scratch import materialize
from hostsieve.scale.sizing import deduplicate_rows
from hostsieve.settings import Publisher

# Every rule denies connections from any process.
RULE_ACTION = "deny"
RULE_PROCESS = "any"

# Prefixes of a ruleset's description and name.
DESCRIPTION_PREFIX = "Merged blocklist containing: "
NAME_PREFIX = "Dynamic Blocklist provided by "


def select_lists(df: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Keep only rows of the named lists. A Python sequence of names is pushed down to the scan."""
    if isinstance(names, DataFrame):
        return salted_join(
            df, names.select("list_name").distinct(), "list_name", "left_semi"
        )
    return df.filter(F.col("list_name").isin(list(names)))


def sort_domains(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by `by`, then by domain in code-point order. A large group spans many partitions."""
    return df.orderBy(*by, "domain")


def merge_lists(
    entries: DataFrame, names: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Return the sorted distinct domains of all lists or the named ones. Input may be unsorted."""
    selected = entries if names is None else select_lists(entries, names)
    return sort_domains(selected.select("domain").distinct())


def merge_selections(entries: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Merge many selections in one pass, returning `key`, `domain` and the `n_lists` containing it.

    `members` has one row per selection `key` and `list_name`, and should be materialized.
    Entries are partitioned by domain, so when `members` can be broadcast, the much larger join
    output is aggregated within each partition and never shuffled. Its row count is computed first,
    so that a larger output increases the number of tasks rather than their size.
    """
    selected = select_lists(entries.select("list_name", "domain"), members)
    distinct_entries = materialize(deduplicate_rows(selected))
    memberships = members.select(key, "list_name")
    list_sizes = lookup_join(
        memberships, distinct_entries.groupBy("list_name").count(), "list_name"
    )
    n_joined = list_sizes.agg(F.sum("count")).first()[0] or 0
    joined = fan_out_join(
        distinct_entries,
        memberships,
        "list_name",
        spread_by="domain",
        n_joined=n_joined,
    )
    if not fits_broadcast(memberships):
        joined = joined.repartition(
            estimate_num_tasks(entries.sparkSession, n_joined), key, "domain"
        )
    return joined.groupBy(key, "domain").agg(F.count("*").alias("n_lists"))


def to_firewall_rules(domains: DataFrame) -> DataFrame:
    """Replace `domain` with the three fields of a firewall rule."""
    return domains.select(
        *(name for name in domains.columns if name != "domain"),
        F.lit(RULE_ACTION).alias("action"),
        F.lit(RULE_PROCESS).alias("process"),
        F.col("domain").alias("remote_domains"),
    )


def build_attribution(selections: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per registered list in `lists`, with its source's `name` and license."""
    credited = lookup_join(
        requests.explode_selections(selections),
        _get_source_credits(registry),
        "list_name",
    )
    return credited.select(*selections.columns, "pos", "list_name", "credit.*").drop(
        "lists"
    )


def add_ruleset_headers(
    selections: DataFrame, registry: DataFrame, publisher: Publisher
) -> DataFrame:
    """Add the five ruleset header fields to distinct rows with a `lists` column.

    Sources are credited in the requested order. An unregistered list is merged but not credited.
    """
    credit = F.when(F.col("credit").isNotNull(), F.struct("pos", "credit"))
    return (
        lookup_join(
            requests.explode_selections(selections),
            _get_source_credits(registry),
            "list_name",
            "left",
        )
        .groupBy(*selections.columns)
        .agg(F.sort_array(F.collect_list(credit)).alias("credits"))
        .select(
            *selections.columns,
            F.concat(F.lit(DESCRIPTION_PREFIX), F.array_join("lists", ", ")).alias(
                "description"
            ),
            F.lit(NAME_PREFIX + publisher.author).alias("name"),
            F.col("credits.credit").alias("upstream_blocklists"),
            F.lit(publisher.copyright).alias("copyright"),
            F.lit(publisher.source).alias("source"),
        )
    )


def _get_source_credits(registry: DataFrame) -> DataFrame:
    display_name = F.coalesce(F.nullif("full_name", F.lit("")), "list_name").alias(
        "name"
    )
    return get_credited_sources(registry, "full_name", "license", "license_url").select(
        "list_name", F.struct(display_name, "license", "license_url").alias("credit")
    )

"""Measure how much each list, licence and preset contributes to domain coverage.

`members` is always a materialized DataFrame of `preset_id`, `pos` and `list_name`.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.operators import matching, merge
from hostsieve.operators.registry import UNKNOWN, get_credited_sources
from hostsieve.scale.joins import fan_out_join, lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.settings import MAX_LISTS

SHORTLIST = 16


def compute_list_contribution(entries: DataFrame, published: DataFrame) -> DataFrame:
    """Count the entries of each list that appear in no other list."""
    return (
        published.join(
            _count_exclusive_domains(entries, "list_name"), "list_name", "left"
        )
        .fillna(0)
        .toDF("list_name", "n_entries", "n_unique")
        .withColumn("unique_share", F.try_divide("n_unique", "n_entries"))
    )


def compute_license_exposure(
    entries: DataFrame, published: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the domains under each licence, and those available under no other licence."""
    credited = published.join(
        get_credited_sources(registry, "license"), "list_name", "left"
    )
    licenses = materialize(credited.fillna({"license": UNKNOWN}))
    domain_counts = _count_exclusive_domains(
        entries.join(licenses, "list_name"), "license"
    )
    list_counts = licenses.groupBy("license").agg(F.count("*").alias("n_lists"))
    return list_counts.join(domain_counts, "license", "left").fillna(0)


def compute_marginal_gain(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the new rules that each preset member adds to those of the preceding members."""
    member_entries = merge.select_lists(entries, members).distinct()
    sizes = member_entries.groupBy("list_name").agg(F.count("*").alias("n_entries"))
    gains = (
        fan_out_join(member_entries, members, "list_name", spread_by="domain")
        .groupBy("preset_id", "domain")
        .agg(F.min("pos").alias("pos"))
        .groupBy("preset_id", "pos")
        .agg(F.count("*").alias("n_new"))
    )
    return (
        lookup_join(members, sizes, "list_name", "left")
        .join(gains, ["preset_id", "pos"], "left")
        .select("preset_id", "pos", "list_name", "n_entries", "n_new")
        .fillna(0)
        .withColumn(
            "n_total",
            F.sum("n_new").over(Window.partitionBy("preset_id").orderBy("pos")),
        )
    )


def preset_gaps(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the rules kept, lost and gained when switching between each ordered pair of presets.

    Domains are pre-aggregated by the set of presets that block them, keyed by a 128-bit signature,
    so pairs are generated once per set instead of once per domain. A sentinel set of all presets
    with zero domains ensures that disjoint pairs appear. Pair generation is spread over all tasks.
    """
    blocked = materialize(merge.merge_selections(entries, members, "preset_id"))
    signature = F.struct(
        *(F.bit_xor(F.xxhash64("preset_id", F.lit(salt))) for salt in (0, 1))
    )
    domain_groups = (
        blocked.groupBy("domain")
        .agg(signature.alias("signature"))
        .groupBy("signature")
        .agg(F.min("domain").alias("domain"), F.count("*").alias("n_domains"))
    )
    group_presets = materialize(
        lookup_join(blocked, domain_groups, "domain")
        .select("domain", "preset_id", "n_domains")
        .union(members.select(F.lit(""), "preset_id", F.lit(0)).distinct())
    )
    sizes = group_presets.groupBy("preset_id").sum("n_domains")
    source, target = "from_preset_id", "to_preset_id"
    pairs = fan_out_join(
        group_presets.toDF("domain", source, "n_domains"),
        group_presets.drop("n_domains").toDF("domain", target),
        "domain",
        spread_by=source,
    )
    return (
        pairs.filter(F.col(source) != F.col(target))
        .groupBy(source, target)
        .agg(F.sum("n_domains").alias("n_kept"))
        .join(sizes.toDF(source, "n_before"), source)
        .join(sizes.toDF(target, "n_after"), target)
        .selectExpr(source, target, "n_kept", "n_before - n_kept", "n_after - n_kept")
        .toDF(source, target, "n_kept", "n_lost", "n_gained")
    )


def apply_exceptions(
    members: DataFrame, entries: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Return each preset's rules after applying the global allowlist exceptions.

    Entries covered by an exception are dropped. An exception for a subdomain of a remaining entry
    becomes an `allow` rule, since that entry would otherwise still block it.
    """
    exceptions = materialize(
        matching.normalize_rules(allowlist.filter(F.col("client_id").isNull()))
    )
    member_entries = merge.select_lists(entries, members)
    names = matching.add_normalized_name(
        member_entries.select("domain").distinct(), "domain", "name"
    )
    allowlisted = matching.join_matching_rules(names, "name", exceptions).select(
        "domain"
    )
    remaining = materialize(
        lookup_join(member_entries, allowlisted, "domain", "left_anti")
    )
    denied = merge.merge_selections(remaining, members, "preset_id")
    zones = matching.explode_zones(exceptions.toDF("domain"), "domain")
    list_rules = matching.normalize_rules(remaining, "list_name").withColumnRenamed(
        "rule", "zone"
    )
    allowed = merge.merge_selections(
        lookup_join(zones, list_rules, "zone"), members, "preset_id"
    )
    return denied.select("preset_id", F.lit("deny").alias("action"), "domain").union(
        allowed.select("preset_id", F.lit("allow"), "domain")
    )


def greedy_set_cover(
    entries: DataFrame, max_lists: int = MAX_LISTS, shortlist: int = SHORTLIST
) -> DataFrame:
    """Repeatedly select the list that adds the most uncovered domains.

    A list's marginal gain never increases, so one pass over the data can decide several picks:
    lists are selected from the shortlist until one outside it could have a better gain.
    """
    entries = uncovered = materialize(entries.distinct())
    picks = []
    while len(picks) < max_lists and (
        batch := _select_next_greedy_picks(uncovered, shortlist)
    ):
        picks += batch
        covered = merge.select_lists(entries, picks).select("domain")
        uncovered = entries.join(covered, "domain", "left_anti")

    names = F.lit(picks[:max_lists]).cast("array<string>")
    step = F.array_position(names, F.col("list_name")).cast("int")
    # The unpartitioned window is small: one row per pick, plus a last row for uncovered domains.
    step_window = Window.orderBy(F.col("step").asc_nulls_last())
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        entries.groupBy("domain")
        .agg(F.min(F.nullifzero(step)).alias("step"))
        .groupBy("step")
        .agg(
            F.element_at(names, F.col("step")).alias("list_name"),
            F.count("*").alias("n_new"),
        )
        .withColumn("n_covered", F.sum("n_new").over(step_window))
        .withColumn("coverage", F.col("n_covered") / F.sum("n_new").over(full_window))
        .filter(F.col("step").isNotNull())
    )


def _select_next_greedy_picks(uncovered: DataFrame, shortlist: int) -> list[str]:
    """Return the next greedy picks, collecting at most 2 ** shortlist counts to the driver."""
    gains = uncovered.groupBy("list_name").count().orderBy(F.desc("count"), "list_name")
    top_lists = [(-gain, name) for name, gain in gains.take(shortlist + 1)]
    names = [name for _, name in top_lists[:shortlist]]
    if not names:
        return []
    cutoff = top_lists[shortlist] if len(top_lists) > shortlist else (0, "")
    bit = F.pow(2, F.array_position(F.lit(names), F.col("list_name")) - 1).cast(
        "bigint"
    )
    bitmask_counts = (
        merge.select_lists(uncovered, names)
        .groupBy("domain")
        .agg(F.bit_or(bit).alias("holders"))
        .groupBy("holders")
        .count()
    )
    bitmasks, counts = np.array(bitmask_counts.collect()).T
    in_list = {name: (bitmasks >> index) & 1 == 1 for index, name in enumerate(names)}
    picks = []
    while (
        best := min((-counts[in_list[name]].sum(), name) for name in names)
    ) < cutoff:
        picks.append(best[1])
        counts[in_list[best[1]]] = 0
    return picks


def _count_exclusive_domains(entries: DataFrame, group_col: str) -> DataFrame:
    """Count each group's domains (`n_domains`) and those in no other group (`n_exclusive`)."""
    group_domains = entries.select(group_col, "domain").distinct()
    sizes = group_domains.groupBy(group_col).agg(F.count("*").alias("n_domains"))
    exclusive_counts = (
        group_domains.groupBy("domain")
        .agg(F.count("*").alias("n_owners"), F.min(group_col).alias(group_col))
        .filter(F.col("n_owners") == 1)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_exclusive"))
    )
    return sizes.join(exclusive_counts, group_col, "left")

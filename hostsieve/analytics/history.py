"""Analyse how lists change over time.

`accepted` is always the result of `versions.get_accepted_versions`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.times import hours_between
from hostsieve.operators import versions
from hostsieve.operators.versions import RUN_ORDER, VERSION_KEY
from hostsieve.scale.copies import (
    get_canonical_self_pairs,
    expand_pairs_to_duplicates,
    find_duplicate_lists,
    filter_canonical_lists,
)
from hostsieve.scale.joins import fan_out_join
from hostsieve.scale.ordering import with_recent_values
from hostsieve.scale.overlap import find_overlapping_pairs, get_shared_entries
from hostsieve.scale.scratch import materialize


def compute_churn(accepted: DataFrame) -> DataFrame:
    """Count the domains that each version adds and removes relative to the previous version."""
    sizes = map(_array_size_column, ("domains", "added", "removed"))
    return versions.diff_versions(accepted).select(
        *VERSION_KEY, "run_ts", "previous_run_id", *sizes
    )


def detect_size_anomalies(
    accepted: DataFrame,
    lookback: int = 5,
    min_history: int = 3,
    min_size_ratio: float = 0.5,
    max_size_ratio: float = 2.0,
) -> DataFrame:
    """Flag versions much smaller or larger than the rolling median of the preceding versions."""
    size = F.col("n_domains")
    baseline = F.col("baseline")
    sizes = accepted.select(*VERSION_KEY, "run_ts", _array_size_column("domains"))
    flag = F.when(size < baseline * min_size_ratio, "shrunk").when(
        size > baseline * max_size_ratio, "swollen"
    )
    return (
        with_recent_values(
            sizes.distinct(), ["list_name"], RUN_ORDER, "n_domains", lookback
        )
        .filter(F.size("recent") >= min_history)
        .withColumn("baseline", _median(F.col("recent")))
        .select(*VERSION_KEY, size, baseline, flag.alias("flag"))
        .filter(F.col("flag").isNotNull())
    )


def find_first_additions(accepted: DataFrame) -> DataFrame:
    """Return when each list first added each domain, excluding those in its initial version."""
    return (
        versions.diff_versions(accepted)
        .withColumn("domain", F.explode_outer("added"))
        .groupBy("list_name", "domain")
        .agg(
            F.min("run_ts").alias("adopted_at"),
            F.bool_or(F.col("previous_run_id").isNull()).alias("from_start"),
        )
        .filter(F.col("domain").isNotNull() & ~F.col("from_start"))
        .drop("from_start")
    )


def compute_lead_lag(accepted: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute how often each list in a pair adds a shared domain first, and the median lag.

    The lag is measured in hours.
    """
    additions = materialize(find_first_additions(accepted))
    duplicates = find_duplicate_lists(additions)
    shared_entries = get_shared_entries(filter_canonical_lists(additions, duplicates))
    pairs = find_overlapping_pairs(shared_entries, lambda _: F.lit(min_shared))
    lag = F.col("lag")
    lag_stats = (
        fan_out_join(
            additions.toDF("one", "domain", "one_at"),
            materialize(pairs.select("one", "other")),
            "one",
            spread_by="domain",
        )
        .join(additions.toDF("other", "domain", "other_at"), ["other", "domain"])
        .withColumn("lag", hours_between(F.col("one_at"), F.col("other_at")))
        .groupBy("one", "other")
        .agg(
            F.count("*").alias("n_shared"),
            F.count_if(lag > 0).alias("n_one_first"),
            F.count_if(lag < 0).alias("n_other_first"),
            # The exact median is cheap: it stores one count per distinct lag, and there are few
            # distinct run timestamps.
            F.median(lag).alias("lag"),
        )
    )
    zero_lag_pairs = (
        get_canonical_self_pairs(duplicates)
        .filter(F.col("size") >= min_shared)
        .select("one", "other", "size", F.lit(0), F.lit(0), F.lit(0.0))
    )
    one_first = F.col("n_one_first")
    other_first = F.col("n_other_first")
    swapped = F.col("swapped")
    return expand_pairs_to_duplicates(
        lag_stats.union(zero_lag_pairs), duplicates
    ).select(
        "list_a",
        "list_b",
        "n_shared",
        F.when(swapped, other_first).otherwise(one_first).alias("n_a_first"),
        F.when(swapped, one_first).otherwise(other_first).alias("n_b_first"),
        F.when(swapped, 0 - lag).otherwise(lag).alias("median_lag_hours"),
    )


def _array_size_column(name: str) -> Column:
    return F.size(name).cast("bigint").alias(f"n_{name}")


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2

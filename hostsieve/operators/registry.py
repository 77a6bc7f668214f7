"""Look up and validate sources in the registry.

Names should be unique, but duplicates can occur. In that case a refresh downloads the last entry
with the name, while a ruleset credits the first.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.text import is_valid_name

UNKNOWN = "Unknown"


def get_current_sources(registry: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the last entry per `list_name`, which a refresh uses."""
    return _deduplicate_by_name(registry, F.max_by, columns)


def get_credited_sources(registry: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first entry per `list_name`, which a ruleset credits."""
    return _deduplicate_by_name(registry, F.min_by, columns)


def validate_names(registry: DataFrame) -> DataFrame:
    """Add `name_ok`: whether the name is valid, so the source may be downloaded and saved."""
    return registry.withColumn("name_ok", is_valid_name(F.col("list_name")))


def get_source_metadata(registry: DataFrame) -> DataFrame:
    """Return each list's `url`, `license` and `license_url`; license fields default to `UNKNOWN`."""
    sources = get_current_sources(registry, "url", "license", "license_url")
    return sources.fillna(UNKNOWN, ["license", "license_url"])


def build_provenance(registry: DataFrame, run_at: datetime) -> DataFrame:
    """Build provenance metadata for lists published at `run_at`, with placeholders for nulls."""
    return (
        get_source_metadata(registry)
        .fillna("null", "url")
        .withColumn("processed_at", F.lit(run_at))
    )


def _deduplicate_by_name(
    registry: DataFrame, agg_func: Callable, columns: tuple[str, ...]
) -> DataFrame:
    named_entries = registry.filter(F.col("list_name").isNotNull())
    return named_entries.groupBy("list_name").agg(
        *(agg_func(name, "pos").alias(name) for name in columns)
    )

"""Audit the registry and the commit history of configuration files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.text import is_blank, is_valid_name
from hostsieve.operators import config, requests
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize

_REQUIRED_FIELDS = ("full_name", "description", "license", "license_url")


def lint_registry(registry: DataFrame) -> DataFrame:
    """Return one row per entry and `problem`: invalid or duplicate name or URL, or blank field."""
    with_counts = registry
    for name in ("list_name", "url"):
        counts = registry.groupBy(name).agg(F.count("*").alias(f"n_{name}"))
        with_counts = lookup_join(
            with_counts, counts.filter(F.col(f"n_{name}") > 1), name, "left"
        )
    url = F.col("url")
    checks = {
        "illegal_name": ~is_valid_name(F.col("list_name")),
        "repeated_name": F.col("n_list_name").isNotNull(),
        "bad_url": url.isNull() | ~url.rlike(r"\Ahttps?://"),
        "repeated_url": F.col("n_url").isNotNull() & (url != ""),
        **{f"no_{name}": is_blank(F.col(name)) for name in _REQUIRED_FIELDS},
    }
    problems = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return with_counts.select("pos", F.explode(problems).alias("problem"), "list_name")


def registry_changes(files: DataFrame) -> DataFrame:
    """Return sources `added`, `removed` or `changed` between a site's readable registry commits."""
    registries = files.filter(F.col("kind") == "registry")
    commits = materialize(_join_registry_as_of(registries))
    sources = materialize(
        config.parse_registry_entries(_select_file_contents(registries, commits))
        .filter(F.col("list_name").isNotNull())
        .groupBy("file_id", "list_name")
        .agg(F.max_by(F.struct("url", "license"), "pos").alias("new"))
    )
    previous_sources = commits.join(
        sources.toDF("registry_file_id", "list_name", "old"), "registry_file_id"
    ).select("file_id", "list_name", "old")
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        sources.join(previous_sources, ["file_id", "list_name"], "full")
        .filter(~old.eqNullSafe(new))
        .join(commits, "file_id")
        .select(
            "file_id",
            "list_name",
            "site",
            change.alias("change"),
            old["url"].alias("old_url"),
            new["url"].alias("new_url"),
            old["license"].alias("old_license"),
            new["license"].alias("new_license"),
        )
    )


def audit_preset_members(files: DataFrame) -> DataFrame:
    """Flag whether each preset member was in the site's registry when the preset was committed."""
    commits = materialize(
        _join_registry_as_of(files.filter("kind IN ('registry', 'presets')"))
    )
    contents = {
        kind: _select_file_contents(files.filter(F.col("kind") == kind), commits)
        for kind in ("registry", "presets")
    }
    registered = (
        config.parse_registry_entries(contents["registry"])
        .select(
            F.col("file_id").alias("registry_file_id"),
            "list_name",
            F.lit(True).alias("known"),
        )
        .distinct()
    )
    members = requests.explode_selections(
        config.parse_preset_entries(contents["presets"])
    ).join(commits, "file_id")
    return lookup_join(
        members, registered, ["registry_file_id", "list_name"], "left"
    ).select(
        "file_id",
        F.col("preset_id").alias("preset_pos"),
        F.col("pos").alias("member_pos"),
        "preset",
        "list_name",
        "registry_file_id",
        F.col("known").isNotNull().alias("registered"),
    )


def _join_registry_as_of(files: DataFrame) -> DataFrame:
    """As-of join each readable file to the `registry_file_id` of its site's preceding registry.

    On equal timestamps, a registry sorts before a preset file.
    """
    is_registry = F.col("kind") == "registry"
    commits = config.filter_readable_files(files).select(
        "file_id", "site", "committed_at", (~is_registry).alias("is_other")
    )
    return with_preceding_aggregates(
        materialize(commits),
        ["site"],
        ["committed_at", "is_other", "file_id"],
        last={"registry_file_id": F.when(~F.col("is_other"), F.col("file_id"))},
    ).select("file_id", "site", "registry_file_id")


def _select_file_contents(files: DataFrame, commits: DataFrame) -> DataFrame:
    return files.join(commits, "file_id", "left_semi").select("file_id", "content")

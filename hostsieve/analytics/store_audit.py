"""Data quality checks on the published lists, and dry-run diffs of a refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.functions.hosts import detect_name_problem
from hostsieve.functions.text import evaluate_once, trim_line
from hostsieve.operators import feeds, merge, published
from hostsieve.operators.registry import build_provenance
from hostsieve.scale.joins import fan_out_join, salted_join
from hostsieve.scale.scratch import materialize

BLOCK_LINES = 8192

_LINE_COUNTS = ("n_lines", "n_untrimmed", "n_entry_lines")


def audit_files(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Count each file's untrimmed, duplicate and out-of-order lines.

    Sort order is checked within blocks of line numbers and then across block boundaries, so a
    large file is split across many tasks.
    """
    text, entry = F.col("text"), F.col("entry")
    parsed_lines = (
        lines.distinct()
        .withColumn("text", evaluate_once(trim_line(F.col("line"))))
        .withColumn("entry", F.when(published.is_entry(text), text))
        .withColumn("block", F.floor(F.col("line_no") / block_lines))
        .select(
            "list_name",
            "block",
            "line_no",
            "entry",
            (text != F.col("line")).alias("padded"),
        )
    )
    block_window = Window.partitionBy("list_name", "block").orderBy(
        entry.isNull(), "line_no"
    )
    entry_line_no = F.when(entry.isNotNull(), F.col("line_no"))
    block_stats = (
        parsed_lines.withColumn("steps_back", entry < F.lag(entry).over(block_window))
        .groupBy("list_name", "block")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("padded").alias("n_untrimmed"),
            F.count(entry).alias("n_entry_lines"),
            F.count_if("steps_back").alias("n_steps_back"),
            F.min_by(entry, entry_line_no).alias("first_entry"),
            F.max_by(entry, entry_line_no).alias("last_entry"),
        )
    )
    file_window = Window.partitionBy("list_name").orderBy(
        F.col("first_entry").isNull(), "block"
    )
    file_stats = (
        block_stats.withColumn(
            "bad_seam", F.col("first_entry") < F.lag("last_entry").over(file_window)
        )
        .groupBy("list_name")
        .agg(
            *(F.sum(name).alias(name) for name in _LINE_COUNTS),
            (F.sum("n_steps_back") + F.count_if("bad_seam")).alias("n_out_of_order"),
        )
    )
    entry_counts = (
        published.entries(lines)
        .groupBy("list_name")
        .agg(F.count("*").alias("n_entries"))
    )
    n_repeats = (F.col("n_entry_lines") - F.coalesce("n_entries", F.lit(0))).alias(
        "n_repeats"
    )
    return (
        file_stats.join(entry_counts, "list_name", "left")
        .select("list_name", *_LINE_COUNTS, n_repeats, "n_out_of_order")
        .withColumn(
            "clean", F.greatest("n_untrimmed", "n_repeats", "n_out_of_order") == 0
        )
    )


def lint_entries(entries: DataFrame) -> DataFrame:
    """Return entries that pass lenient line validation but are invalid domains, with their `problem`."""
    checked_entries = entries.withColumn(
        "problem", evaluate_once(detect_name_problem(F.col("domain")))
    )
    return checked_entries.filter(F.col("problem").isNotNull()).distinct()


def detect_registry_drift(
    registry: DataFrame, manifest: DataFrame, now: datetime
) -> DataFrame:
    """Compare the registry with the manifest and return each list's `state` and file age."""
    provenance = F.struct("url", "license", "license_url")
    expected = F.col("wanted")
    actual = F.col("stated")
    state = (
        F.when(actual.isNull(), "unpublished")
        .when(expected.isNull(), "unregistered")
        .when(actual["url"].isNull() | actual["license"].isNull(), "unreadable")
        .when(actual != expected, "drifted")
        .otherwise("current")
    )
    age_seconds = F.unix_seconds(F.lit(now)) - F.unix_seconds("processed_at")
    sources = build_provenance(registry, now).select(
        "list_name", provenance.alias("wanted")
    )
    files = manifest.select("list_name", provenance.alias("stated"), "processed_at")
    return sources.join(files, "list_name", "full").select(
        "list_name", state.alias("state"), age_seconds.alias("age_seconds")
    )


def compute_refresh_diff(
    entries: DataFrame, lines: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the domains that a refresh would have `added` to or `removed` from each list."""
    replaced_entries = feeds.filter_by_verdict(entries, verdicts).withColumn(
        "after", F.lit(False)
    )
    return _one_sided(
        _flag_before_and_after(replaced_entries, lines, verdicts), "list_name"
    )


def compute_preset_diff(
    members: DataFrame, entries: DataFrame, lines: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the rules that a refresh would have `added` to or `removed` from each preset's ruleset."""
    accepted = materialize(
        merge.select_lists(verdicts.filter(F.col("verdict") == "ok"), members)
    )
    retention_flags = (
        members.select("list_name")
        .distinct()
        .join(accepted, "list_name", "left")
        .select("list_name", F.col("verdict").isNull().alias("after"))
    )
    flagged_entries = _flag_before_and_after(
        salted_join(entries, retention_flags, "list_name"), lines, accepted
    )
    preset_lists = members.select("preset_id", "list_name")
    return _one_sided(
        fan_out_join(flagged_entries.distinct(), preset_lists, "list_name", "domain"),
        "preset_id",
    )


def _flag_before_and_after(
    entries: DataFrame, lines: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Union existing and downloaded entries, flagging their presence `before` and `after` the run.

    `entries` must already have an `after` column.
    """
    old_entries = entries.select(
        "list_name", "domain", F.lit(True).alias("before"), "after"
    )
    new_entries = feeds.accepted_lines(lines, verdicts)
    return old_entries.union(
        new_entries.select("list_name", "domain", F.lit(False), F.lit(True))
    )


def _one_sided(flagged_entries: DataFrame, key: str) -> DataFrame:
    return (
        flagged_entries.groupBy(key, "domain")
        .agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
        .filter(F.col("before") != F.col("after"))
        .select(
            key,
            "domain",
            F.when(F.col("after"), "added").otherwise("removed").alias("change"),
        )
    )

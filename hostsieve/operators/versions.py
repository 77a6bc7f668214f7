"""Derive list history from archived downloads, which hold one complete feed per row.

A list's history is its accepted versions, ordered by `run_ts` and then `run_id`. Bodies are large,
so they are reduced to verdicts or domains before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.functions import feeds
from hostsieve.functions.text import evaluate_once, remove_carriage_returns
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates

VERSION_KEY = ["list_name", "run_id"]
RUN_ORDER = ["run_ts", "run_id"]

_EVENT_COLUMNS = ["list_name", *RUN_ORDER, "domain"]


def split_lines(downloads: DataFrame) -> DataFrame:
    """Explode `body` into `line_no` and `line`. All CRs are removed; a trailing LF is optional."""
    text = F.col("text")
    trimmed = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return (
        downloads.withColumn(
            "text", evaluate_once(remove_carriage_returns(F.col("body")))
        )
        .filter(text != "")
        .select("*", F.posexplode(F.split(trimmed, "\n")).alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no").cast("bigint") + 1)
        .drop("body", "text")
    )


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Strip CRs from `body` and add each download's `verdict` and, if accepted, its `domains`."""
    verdict = feeds.validate_body(
        F.col("list_name"), F.col("http_status"), F.col("body")
    )
    domains = F.when(F.col("verdict") == "ok", feeds.extract_domains(F.col("body")))
    return (
        downloads.withColumn(
            "body", evaluate_once(remove_carriage_returns(F.col("body")))
        )
        .withColumn("verdict", evaluate_once(verdict))
        .withColumn("domains", domains)
    )


def get_accepted_versions(downloads: DataFrame) -> DataFrame:
    """Return `list_name`, `run_id`, `run_ts` and `domains` of accepted downloads, with duplicates."""
    return (
        validate_downloads(downloads)
        .filter(F.col("verdict") == "ok")
        .select(*VERSION_KEY, "run_ts", "domains")
    )


def explode_domains(versions: DataFrame) -> DataFrame:
    """Explode `domains` into one row per accepted version and `domain`."""
    return versions.withColumn("domain", F.explode_outer("domains")).drop("domains")


def newest(runs: DataFrame) -> DataFrame:
    """Return the `run_ts` and `run_id` of the latest run for each list."""
    latest_run = F.max(F.struct(*RUN_ORDER)).alias("last")
    return runs.groupBy("list_name").agg(latest_run).select("list_name", "last.*")


def filter_after_watermark(runs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep runs after their list's single row in `watermarks`, or all runs if it has none."""
    watermark = F.col("mark")
    list_watermarks = watermarks.select("list_name", F.struct(*RUN_ORDER).alias("mark"))
    joined = lookup_join(runs, list_watermarks, "list_name", "left")
    return joined.filter(watermark.isNull() | (F.struct(*RUN_ORDER) > watermark)).drop(
        "mark"
    )


def drop_out_of_order_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs and drop those received after a later run of the same list."""
    run = F.struct(*RUN_ORDER)
    latest = F.col("latest")
    with_latest = with_preceding_aggregates(
        runs, ["list_name"], ["received_at", *RUN_ORDER], highest={"latest": run}
    )
    return with_latest.filter(latest.isNull() | (run > latest)).drop("latest")


def get_version_entries(versions: DataFrame, version_keys: DataFrame) -> DataFrame:
    """Return `list_name` and `domain` for the versions in `version_keys`, keeping duplicates."""
    selected = versions.join(
        version_keys.select(*VERSION_KEY), VERSION_KEY, "left_semi"
    )
    return explode_domains(selected).select("list_name", "domain")


def diff_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and add `previous_run_id` and the `added` and `removed` domains.

    Versions are compared as arrays, so only the few changed domains ever need to be exploded.
    """
    lag_columns = {"previous_run_id": F.col("run_id"), "before": F.col("domains")}
    previous_domains = F.coalesce("before", F.array())
    return (
        with_preceding_aggregates(
            versions.dropDuplicates(VERSION_KEY),
            ["list_name"],
            RUN_ORDER,
            last=lag_columns,
        )
        .withColumn("added", F.array_except("domains", previous_domains))
        .withColumn("removed", F.array_except(previous_domains, "domains"))
        .drop("before")
    )


def compute_entry_intervals(
    versions: DataFrame, open_intervals: DataFrame | None = None
) -> DataFrame:
    """Compute the validity intervals of each domain in each list.

    `open_intervals` belong to the same lists and predate these versions. They are included in the
    result, and closed if the domain has been removed.
    """
    diffs = diff_versions(versions)
    changed_domains = F.posexplode_outer(F.concat("added", "removed")).alias(
        "place", "domain"
    )
    events = (
        diffs.withColumn("n_added", F.size("added"))
        .select("list_name", *RUN_ORDER, "n_added", changed_domains)
        .filter(F.col("domain").isNotNull())
        .select(*_EVENT_COLUMNS, (F.col("place") < F.col("n_added")).alias("enters"))
    )
    if open_intervals is not None:
        events = _reconcile_open_intervals(
            open_intervals, events, diffs.filter(F.col("previous_run_id").isNull())
        )
    entry_window = Window.partitionBy("list_name", "domain").orderBy(*RUN_ORDER)
    return (
        events.withColumn("leaves", F.lead(F.struct(*RUN_ORDER)).over(entry_window))
        .filter("enters")
        .select(
            "list_name",
            "domain",
            F.col("run_id").alias("from_run_id"),
            F.col("run_ts").alias("valid_from"),
            F.col("leaves.run_ts").alias("valid_to"),
            F.col("leaves.run_id").alias("to_run_id"),
        )
    )


def _reconcile_open_intervals(
    open_intervals: DataFrame, events: DataFrame, first_versions: DataFrame
) -> DataFrame:
    """Adjust events that assume initially empty lists to account for existing domains.

    Each existing domain gets a removal event at its list's first version. If that version also adds
    the domain, the two events cancel out.
    """
    removals = lookup_join(open_intervals, first_versions, "list_name").select(
        *_EVENT_COLUMNS, F.lit(False)
    )
    prior_additions = open_intervals.select(
        "list_name", "valid_from", "from_run_id", "domain", F.lit(True)
    )
    return (
        events.union(removals)
        .groupBy(*_EVENT_COLUMNS)
        .agg(F.when(F.count("*") == 1, F.bool_or("enters")).alias("enters"))
        .dropna(subset="enters")
        .union(prior_additions)
    )

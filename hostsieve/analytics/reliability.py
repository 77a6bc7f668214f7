"""Measure source reliability and the impact of failures on subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.text import clean_names
from hostsieve.functions.urls import url_host
from hostsieve.operators import alerts, redirects, versions
from hostsieve.operators.registry import get_current_sources
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize


def get_finished_runs(run_log: DataFrame) -> DataFrame:
    """Return the distinct runs that have a verdict."""
    return run_log.filter(F.col("verdict").isNotNull()).distinct()


def feed_reliability(run_log: DataFrame) -> DataFrame:
    """Compute each list's success rate, last success, and longest and current failure streaks."""
    succeeded = F.col("verdict") == "ok"
    streaks = (
        alerts.add_failure_streak(get_finished_runs(run_log))
        .groupBy("list_name", "stretch")
        .agg(
            F.count_if(~succeeded).alias("n_failures"),
            F.max(F.when(succeeded, F.col("run_ts"))).alias("ok_at"),
        )
    )
    n_ok = F.count("ok_at")
    n_runs = F.sum("n_failures") + n_ok
    n_unresolved = F.when(F.col("ok_at").isNull(), F.col("n_failures")).otherwise(0)
    return streaks.groupBy("list_name").agg(
        n_runs.alias("n_runs"),
        n_ok.alias("n_ok"),
        (n_ok / n_runs).alias("ok_rate"),
        F.max("ok_at").alias("last_ok_at"),
        F.max("n_failures").alias("longest_failure_streak"),
        F.max(n_unresolved).alias("current_failure_streak"),
    )


def detect_host_outages(
    run_log: DataFrame,
    registry: DataFrame,
    min_lists: int = 3,
    min_failure_rate: float = 0.8,
) -> DataFrame:
    """Find runs in which most downloads from the same upstream `host` failed."""
    hosts = (
        get_current_sources(registry, "url")
        .select("list_name", url_host(F.col("url")).alias("host"))
        .filter(F.col("host") != "")
    )
    n_lists = F.col("n_lists")
    n_failed = F.col("n_failed")
    return (
        lookup_join(get_finished_runs(run_log), hosts, "list_name")
        .groupBy("host", "run_id")
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("verdict") == "fetch_error").alias("n_failed"),
        )
        .filter((n_lists >= min_lists) & (n_failed / n_lists >= min_failure_rate))
    )


def compute_failure_impact(
    verdicts: DataFrame,
    published: DataFrame,
    subscriptions: DataFrame,
    presets: DataFrame,
) -> DataFrame:
    """Return each failed feed with its `effect` and counts of dependent subscribers and presets."""

    def count_references(selections: DataFrame, count_col: str) -> DataFrame:
        names = selections.select(
            F.explode(clean_names(F.col("lists"))).alias("list_name")
        )
        return names.groupBy("list_name").agg(F.count("*").alias(count_col))

    return (
        verdicts.filter(~F.col("verdict").isin("ok", "invalid_name"))
        .select("list_name", "verdict")
        .join(published.withColumn("effect", F.lit("stale")), "list_name", "left")
        .join(count_references(subscriptions, "n_subscribers"), "list_name", "left")
        .join(count_references(presets, "n_presets"), "list_name", "left")
        .fillna({"effect": "unavailable", "n_subscribers": 0, "n_presets": 0})
    )


def classify_redirected_sources(downloads: DataFrame) -> DataFrame:
    """Add `advice` on the registered URL of each source whose download was redirected.

    The first matching case applies: `dead` if the redirect chain does not end in a valid feed,
    `shared` if other URLs redirect to the same target, `insecure` if it downgrades from HTTPS,
    `keep` if a redirect is only temporary, and otherwise `update` to the `final_url` before the
    old URL stops working.
    """
    validated = versions.validate_downloads(
        downloads.filter(~F.col("n_redirects").eqNullSafe(0))
    )
    redirected = materialize(
        validated.select("list_name", "url", *redirects.REDIRECT_COLUMNS, "verdict")
    )
    url_counts = redirected.groupBy("final_url").agg(
        F.count_distinct("url").alias("n_addresses")
    )
    was_secure, is_secure = (
        F.lower(url).startswith("https://") for url in ("url", "final_url")
    )
    advice = (
        F.when(F.col("verdict") != "ok", "dead")
        .when(F.col("n_addresses") > 1, "shared")
        .when(was_secure & ~is_secure, "insecure")
        .when(F.col("is_permanent"), "update")
        .otherwise("keep")
    )
    classified = lookup_join(redirected, url_counts, "final_url", "left").withColumn(
        "advice", advice
    )
    return classified.select(*redirected.columns, "n_addresses", "advice")

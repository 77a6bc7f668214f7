"""Data quality reports on downloaded feeds, for feed maintainers and the operator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.functions.feeds import convert_rule_to_domains, detect_syntax_style
from hostsieve.functions.text import evaluate_once
from hostsieve.operators import feeds
from hostsieve.scale.sizing import repartition_by_keys


def find_duplicate_domains(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find domains duplicated within an accepted feed, with their first and last line numbers."""
    return (
        repartition_by_keys(
            feeds.accepted_lines(lines, verdicts),
            ["list_name", "domain"],
            lines.count(),
        )
        .groupBy("list_name", "domain")
        .agg(
            F.count_distinct("line_no").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("n_lines") > 1)
    )


def profile_feed_syntax(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the `share` of each rejected feed's content lines in each unsupported `style`.

    A small share indicates typos; a share near 1 indicates that the feed has changed format.
    """
    style = F.when(F.col("kind") == "invalid", detect_syntax_style(F.col("remainder")))
    n_content_lines = F.sum("n_lines").over(Window.partitionBy("list_name"))
    return (
        _get_rejected_content_lines(lines, verdicts)
        .groupBy("list_name", style.alias("style"))
        .agg(
            F.count_distinct("line_no").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
        )
        .withColumn("share", F.col("n_lines") / n_content_lines)
        .filter(F.col("style").isNotNull())
    )


def recover_rejected_domains(
    lines: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the domains recovered from feeds with invalid syntax, and the unparseable lines.

    A domain is `converted` if it comes only from hosts, adblock or wildcard rules.
    """
    is_invalid = F.col("kind") == "invalid"
    parsed = F.when(is_invalid, convert_rule_to_domains(F.col("remainder"))).otherwise(
        F.array("domain")
    )
    content = _get_rejected_content_lines(lines, verdicts).withColumn(
        "domains", evaluate_once(parsed)
    )
    domains = (
        content.select("list_name", F.explode("domains").alias("domain"), "kind")
        .groupBy("list_name", "domain")
        .agg(F.bool_and(is_invalid).alias("converted"))
    )
    unparseable = content.filter(F.col("domains").isNull()).select(
        "list_name", "line_no", "line"
    )
    return domains, unparseable.distinct()


def _get_rejected_content_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    classified = feeds.classify_lines(
        feeds.filter_by_verdict(lines, verdicts, "invalid_syntax")
    )
    return classified.filter(F.col("kind").isin("domain", "invalid"))

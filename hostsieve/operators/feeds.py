"""Validate and clean the downloads of one run, given as `list_name`, `line_no`, `line` rows.

A feed is accepted or rejected as a whole: one invalid line means it is not a plain domain list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions import feeds
from hostsieve.functions.text import defang, evaluate_once, remove_carriage_returns
from hostsieve.scale.joins import salted_join
from hostsieve.scale.ordering import get_first_lines
from hostsieve.scale.sizing import deduplicate_rows
from hostsieve.settings import SAMPLE_LINES


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `remainder`, its `kind` and, for a domain line, its `domain`."""
    line = F.col("line")
    remainder = F.col("remainder")
    return (
        lines.withColumn("remainder", evaluate_once(feeds.remainder(line)))
        .withColumn("kind", evaluate_once(feeds.classify_line(line, remainder)))
        .withColumn("domain", F.when(F.col("kind") == "domain", remainder))
    )


def extract_domain_lines(lines: DataFrame) -> DataFrame:
    """Return `list_name`, `line_no` and `domain` for lines that contain a domain."""
    classified = classify_lines(lines).filter(F.col("kind") == "domain")
    return classified.select("list_name", "line_no", "domain")


def get_distinct_domains(lines: DataFrame) -> DataFrame:
    """Deduplicate each list's domains without normalizing case, trailing dots or subdomains."""
    return deduplicate_rows(extract_domain_lines(lines).drop("line_no"), lines.count())


def verdicts(registry: DataFrame, fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `pos`, `list_name` and `verdict` for each source, without shuffling the lines.

    The registry is the left side of the joins, so a source with no download or no lines still gets
    a verdict. Entries are deduplicated by name, keeping the last; unnamed entries are all kept.
    """
    return _compute_verdicts(registry, fetches, classify_lines(lines)).select(
        "pos", "list_name", "verdict"
    )


def compute_verdicts_with_counts(
    registry: DataFrame, fetches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Like `verdicts`, plus `n_lines`, `n_invalid` and `n_domain_lines` over deduplicated rows."""
    line_kinds = classify_lines(lines).select("list_name", "line_no", "kind")
    return _compute_verdicts(
        registry, fetches, deduplicate_rows(line_kinds, lines.count())
    )


def filter_by_verdict(
    df: DataFrame, verdicts: DataFrame, verdict: str = "ok"
) -> DataFrame:
    """Keep only rows of lists with the given verdict. `verdicts` should be materialized."""
    matching_lists = verdicts.filter(F.col("verdict") == verdict).select("list_name")
    return salted_join(df, matching_lists, "list_name", "left_semi")


def accepted_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Like `extract_domain_lines`, but only for accepted feeds, which need no revalidation."""
    domain = evaluate_once(feeds.remainder(F.col("line"))).alias("domain")
    return (
        filter_by_verdict(lines, verdicts)
        .select("list_name", "line_no", domain)
        .filter(F.col("domain") != "")
    )


def get_accepted_entries(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the `list_name` and `domain` rows to publish from accepted feeds, with duplicates."""
    return accepted_lines(lines, verdicts).drop("line_no")


def replace_accepted_lists(
    previous: DataFrame, updates: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Replace all rows of accepted lists with `updates`; other lists keep their previous rows."""
    accepted = verdicts.filter(F.col("verdict") == "ok").select("list_name")
    return previous.join(accepted, "list_name", "left_anti").unionByName(updates)


def sample_invalid_lines(
    lines: DataFrame, verdicts: DataFrame, limit: int = SAMPLE_LINES
) -> DataFrame:
    """Return the first `limit` invalid lines, defanged, of each feed rejected for its syntax."""
    invalid = classify_lines(
        filter_by_verdict(lines, verdicts, "invalid_syntax")
    ).filter("kind = 'invalid'")
    first_lines = get_first_lines(
        invalid.select("list_name", "line_no", "line"), limit, lines.count()
    )
    sample = defang(remove_carriage_returns(F.col("line")))
    return first_lines.select("list_name", "rank", "line_no", sample.alias("sample"))


def _compute_verdicts(
    registry: DataFrame, fetches: DataFrame, classified: DataFrame
) -> DataFrame:
    list_name = F.col("list_name")
    sources = registry.groupBy(list_name, F.when(list_name.isNull(), F.col("pos"))).agg(
        F.max("pos").alias("pos")
    )
    counts = classified.groupBy("list_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("kind") == "invalid").alias("n_invalid"),
        F.count_if(F.col("kind") == "domain").alias("n_domain_lines"),
    )
    count_cols = ["n_lines", "n_invalid", "n_domain_lines"]
    verdict = feeds.verdict(
        list_name,
        F.col("http_status"),
        is_empty=F.col("n_lines") == 0,
        any_invalid=F.col("n_invalid") > 0,
        any_domain=F.col("n_domain_lines") > 0,
    )
    return (
        sources.join(fetches.select("list_name", "http_status"), "list_name", "left")
        .join(counts, "list_name", "left")
        .fillna(0, count_cols)
        .select("pos", "list_name", verdict.alias("verdict"), *count_cols)
    )

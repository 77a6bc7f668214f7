"""Parse and format published list files, given as `list_name`, `line_no`, `line` rows.

A file has four header lines followed by its entries. Files may have been edited by hand, so parsing
does not assume that they are well-formed or sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.text import extract_group, evaluate_once, trim, trim_line
from hostsieve.functions.times import format_timestamp, parse_timestamp
from hostsieve.operators.registry import UNKNOWN
from hostsieve.scale.ordering import get_first_lines

# Prefixes of the four header lines, in order.
NAME_PREFIX = "# Blocklist: "
SOURCE_PREFIX = "# Source: "
LICENSE_PREFIX = "# License: "
PROCESSED_PREFIX = "# Processed: "


def is_entry(text: Column) -> Column:
    """Return whether a trimmed line is neither blank nor a comment."""
    return (text != "") & ~text.startswith("#")


def list_names(lines: DataFrame) -> DataFrame:
    """Return the distinct published list names, including those of header-only files."""
    return lines.select("list_name").distinct()


def extract_entry_lines(lines: DataFrame) -> DataFrame:
    """Return `list_name` and `domain` for every entry line, with duplicates and no shuffle."""
    trimmed = lines.select(
        "list_name", evaluate_once(trim_line(F.col("line"))).alias("domain")
    )
    # The explicit not-null filter keeps two uses of this plan identical, so they reuse one shuffle.
    return trimmed.filter(F.col("list_name").isNotNull() & is_entry(F.col("domain")))


def domains(lines: DataFrame) -> DataFrame:
    """Return the `domain` of every entry line, for callers that do not need the list name."""
    trimmed = lines.select(evaluate_once(trim_line(F.col("line"))).alias("domain"))
    return trimmed.filter(is_entry(F.col("domain")))


def entries(lines: DataFrame) -> DataFrame:
    """Return each list's distinct entries, without validating them or stripping inline comments."""
    return extract_entry_lines(lines).distinct()


def format_header() -> Column:
    """Format a list file's header from the columns of its manifest row."""
    return F.format_string(
        f"{NAME_PREFIX}%s\n{SOURCE_PREFIX}%s\n{LICENSE_PREFIX}%s (%s)\n{PROCESSED_PREFIX}%s\n",
        "list_name",
        "url",
        F.coalesce("license", F.lit(UNKNOWN)),
        F.coalesce("license_url", F.lit(UNKNOWN)),
        F.coalesce(format_timestamp(F.col("processed_at")), F.lit(UNKNOWN)),
    )


def manifest(lines: DataFrame) -> DataFrame:
    """Parse each file's header. A malformed line yields null for its own columns only."""
    headers = (
        get_first_lines(lines, 4)
        .groupBy("list_name")
        .agg(
            *(
                F.max(F.when(F.col("rank") == rank, trim(F.col("line")))).alias(name)
                for rank, name in enumerate(("name", "source", "terms", "processed"), 1)
            )
        )
    )

    def extract_after_prefix(col_name: str, prefix: str) -> Column:
        return extract_group(F.col(col_name), rf"(?s)\A{prefix}(.*)")

    license_pattern = rf"(?s)\A{LICENSE_PREFIX}(.*) \((.*)\)\z"
    return headers.select(
        "list_name",
        extract_after_prefix("name", NAME_PREFIX).alias("header_name"),
        extract_after_prefix("source", SOURCE_PREFIX).alias("url"),
        extract_group(F.col("terms"), license_pattern, 1).alias("license"),
        extract_group(F.col("terms"), license_pattern, 2).alias("license_url"),
        parse_timestamp(extract_after_prefix("processed", PROCESSED_PREFIX)).alias(
            "processed_at"
        ),
    )

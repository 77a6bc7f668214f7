"""Input tables, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve import schemas
from hostsieve.session import configure


def _table(name: str, schema: str, description: str) -> property:
    def read_table(tables: "Tables") -> DataFrame:
        return tables.spark.read.schema(schema).parquet(tables.path(name))

    return property(read_table, doc=description)


class Tables:
    """Exposes the input tables in a directory as DataFrames with their declared schemas."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = configure(spark)
        self.folder = base_path

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{self.folder}/{name}.parquet"

    registry = _table(
        "registry", schemas.REGISTRY, "Registered sources, in registry order."
    )
    presets = _table("presets", schemas.PRESETS, "Recommended selections of lists.")
    config_files = _table(
        "config_files", schemas.CONFIG_FILES, "Committed configuration files."
    )
    fetches = _table(
        "fetches", schemas.FETCHES, "Status of each download of the current run."
    )
    raw_lines = _table(
        "raw_lines", schemas.LINES, "Lines downloaded in the current run."
    )
    published_lines = _table(
        "published_lines", schemas.LINES, "List files before that run."
    )
    feed_versions = _table(
        "feed_versions", schemas.FEED_VERSIONS, "Archived whole downloads."
    )
    run_log = _table("run_log", schemas.RUN_LOG, "Verdicts of earlier runs.")
    alert_issues = _table("alert_issues", schemas.ALERT_ISSUES, "The issue tracker.")
    requests = _table("requests", schemas.REQUESTS, "Access log of the merge endpoint.")
    traffic = _table(
        "traffic", schemas.TRAFFIC, "Connections attempted by subscribers."
    )
    allowlist = _table(
        "allowlist", schemas.ALLOWLIST, "Exceptions for wrongly blocked domains."
    )
    http_responses = _table(
        "http_responses", schemas.HTTP_RESPONSES, "Recorded upstream answers."
    )
    reviewed_versions = _table(
        "reviewed_versions", schemas.REVIEWED_VERSIONS, "Checked downloads."
    )
    tamper_reports = _table(
        "tamper_reports", schemas.TAMPER_REPORTS, "Domains found planted."
    )

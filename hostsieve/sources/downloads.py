"""Download feeds to a directory on the executors, and read the downloaded files.

A successful download is stored as `NAME.txt` and the body of any other response as `NAME.error`.
Response bodies are streamed to files, so a feed never has to fit in memory or in a row. List names
that exceed the file name length limit are hashed.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.errors import StorageFailed
from hostsieve.functions.text import is_valid_name, remove_carriage_returns
from hostsieve.operators.redirects import NO_URL, resolve_final_responses
from hostsieve.operators.registry import get_current_sources
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize, scratch_scope
from hostsieve.session import get_parallelism
from hostsieve.settings import DOWNLOAD_TIMEOUT_SECONDS
from hostsieve.sources import text_reader
from hostsieve.sources.commits import AppendTable
from hostsieve.sources.http import http_get
from hostsieve.sources.paths import MAX_NAME_BYTES, Folder, generate_unique_name
from hostsieve.sources.tasks import Batches

FEED_SUFFIX = ".txt"
ERROR_SUFFIX = ".error"
FETCHES_SCHEMA = (
    "list_name STRING, url STRING, http_status INT, n_bytes BIGINT, error STRING"
)
REPLAYED_FETCHES_SCHEMA = f"{FETCHES_SCHEMA}, final_url STRING, n_redirects INT, is_permanent BOOLEAN, body STRING"

_DOWNLOADS_PER_TASK = 4
_RESULT_SCHEMA = pa.schema(
    {
        "list_name": pa.string(),
        "url": pa.string(),
        "http_status": pa.int32(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)

# Takes a URL, an output file for the body and a timeout in seconds; returns the final HTTP status.
Transport = Callable[[str, BinaryIO, float], int]


class _BodyWriter:
    """File wrapper that raises `StorageFailed` to distinguish write errors from network errors."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def write(self, chunk: bytes) -> None:
        try:
            self._file.write(chunk)
        except OSError as exc:
            raise StorageFailed(str(exc)) from exc


def download_feeds(
    registry_df: DataFrame,
    path: str,
    transport: Transport = http_get,
    timeout_seconds: float = DOWNLOAD_TIMEOUT_SECONDS,
) -> DataFrame:
    """Download each source with a valid name once, without retries, and return the stored results.

    If no complete response is received, `http_status` is null and `error` gives the reason. Each
    directory holds one run: if its results are already committed, they are returned without
    downloading again.
    """
    spark = registry_df.sparkSession
    folder = Folder.at(spark, path)
    sources_df = _get_valid_sources(registry_df)
    with folder.staging() as staging:

        def download_source(source: dict) -> dict:
            if not source["url"]:
                return {**source, "error": NO_URL}
            temp_name = generate_unique_name()
            with staging.create(temp_name) as file:
                try:
                    status = transport(
                        source["url"], _BodyWriter(file), timeout_seconds
                    )
                except (OSError, HTTPException, ValueError) as exc:
                    return {**source, "error": f"{type(exc).__name__}: {exc}"}
                n_bytes = file.tell()
            suffix = FEED_SUFFIX if status == 200 else ERROR_SUFFIX
            folder.take(staging.path(temp_name), source["stem"] + suffix)
            return {**source, "http_status": status, "n_bytes": n_bytes}

        def download_partition(batches: Batches) -> Batches:
            with ThreadPoolExecutor(_DOWNLOADS_PER_TASK) as pool:
                for batch in batches:
                    results = list(pool.map(download_source, batch.to_pylist()))
                    yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

        partitioned_df = sources_df.withColumn("stem", _file_stem()).repartition(
            get_parallelism(spark), "list_name"
        )
        fetches_table = AppendTable(spark, f"{path}/fetches", FETCHES_SCHEMA)
        return fetches_table.append(
            partitioned_df.mapInArrow(download_partition, FETCHES_SCHEMA), "downloads"
        )


def replay_feeds(
    registry_df: DataFrame,
    responses_df: DataFrame,
    path: str,
    timeout_seconds: float = DOWNLOAD_TIMEOUT_SECONDS,
) -> DataFrame:
    """Simulate `download_feeds` using recorded responses instead of the network.

    The bodies are already in a DataFrame, so the stored results include the raw `body` column
    alongside the status.
    """
    fetches_table = AppendTable(
        registry_df.sparkSession, f"{path}/replayed", REPLAYED_FETCHES_SCHEMA
    )
    if not fetches_table.commits():
        with scratch_scope(fetches_table.spark):
            resolved_df = resolve_final_responses(
                _get_valid_sources(registry_df), responses_df, timeout_seconds
            )
            fetches_table.append(
                resolved_df.withColumn("n_bytes", F.octet_length("body")), "downloads"
            )
    return fetches_table.read()


def read_feed_lines(
    spark: SparkSession, path: str, fetches_df: DataFrame | None = None
) -> DataFrame:
    """Read `list_name`, `line_no` and `line` from every feed in a directory, preserving CRs.

    A file containing only CRs is treated as empty and yields no rows. `fetches_df` maps hashed file
    names back to their list names. The lines are materialized so that validation and publishing see
    the same data even if a file changes.
    """
    lines_df = materialize(text_reader.read_lines(spark, path, FEED_SUFFIX))
    line = F.col("line")
    is_blank_first_line = (F.col("line_no") == 1) & (
        remove_carriage_returns(line) == ""
    )
    leading_blanks_df = lines_df.filter(is_blank_first_line).withColumn(
        "n_bytes", F.length(line)
    )
    leading_blanks_df = leading_blanks_df.join(
        text_reader.list_files(spark, path, FEED_SUFFIX),
        ["file_name", "n_bytes"],
        "left_anti",
    )
    lines_df = lines_df.filter(~is_blank_first_line).unionByName(
        materialize(leading_blanks_df.drop("n_bytes"))
    )
    lines_df = lines_df.select(_list_name(), "line_no", "line")
    if fetches_df is None:
        return lines_df
    name_lookup_df = fetches_df.select(_file_stem(), "list_name").toDF(
        "list_name", "long_name"
    )
    joined_df = lookup_join(
        lines_df, name_lookup_df.filter("list_name <> long_name"), "list_name", "left"
    )
    return joined_df.select(
        F.coalesce("long_name", "list_name").alias("list_name"), "line_no", "line"
    )


def infer_fetches_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a fetch record with status 200 for each externally supplied feed file in `path`."""
    files_df = text_reader.list_files(spark, path, FEED_SUFFIX)
    return files_df.select(_list_name(), F.lit(200).alias("http_status"))


def reconcile_feed_files(registry_df: DataFrame, path: str) -> DataFrame:
    """Reconcile feed files with the registry, marking each list as present, empty or absent."""
    files_df = text_reader.get_file_stats(registry_df.sparkSession, path, FEED_SUFFIX)
    registered_df = registry_df.select(
        "list_name", F.lit(True).alias("registered")
    ).distinct()
    size = F.col("n_bytes")
    state = (
        F.when(size.isNull(), "absent").when(size == 0, "empty").otherwise("present")
    )
    return (
        registered_df.join(
            files_df.select(_list_name(), "n_bytes", "n_line_feeds"),
            "list_name",
            "full",
        )
        .filter(is_valid_name(F.col("list_name")))
        .select(
            "list_name",
            F.col("registered").isNotNull().alias("registered"),
            state.alias("state"),
            "n_bytes",
            F.col("n_line_feeds").alias("n_lines"),
        )
    )


def _get_valid_sources(registry_df: DataFrame) -> DataFrame:
    return get_current_sources(registry_df, "url").filter(
        is_valid_name(F.col("list_name"))
    )


def _file_stem() -> Column:
    is_within_limit = F.length("list_name") + len(ERROR_SUFFIX) <= MAX_NAME_BYTES
    hashed_name = F.concat(F.lit("long."), F.sha2("list_name", 256))
    return F.when(is_within_limit, F.col("list_name")).otherwise(hashed_name)


def _list_name() -> Column:
    return F.left(F.col("file_name"), F.length("file_name") - len(FEED_SUFFIX)).alias(
        "list_name"
    )

"""Read and write published list files, one `NAME_preprocessed_sorted.txt` per list."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.errors import ListsNotFoundError
from hostsieve.operators import merge, published
from hostsieve.scale.sizing import deduplicate_rows
from hostsieve.session import get_parallelism
from hostsieve.sources import text_reader, text_writer
from hostsieve.sources.paths import MAX_NAME_BYTES, Folder
from hostsieve.sources.tasks import Batches, rows_to_batches, batches_to_rows

# Appended to the list name to form its file name.
SUFFIX = "_preprocessed_sorted.txt"
NAME_TOO_LONG = "name_too_long"


def file_name(list_name: Column) -> Column:
    """Build a list's file name, URL-encoded to prevent path traversal.

    Valid list names are unaffected by the encoding.
    """
    escaped_name = F.replace(F.url_encode(list_name), F.lit("+"), F.lit("%20"))
    return F.concat(escaped_name, F.lit(SUFFIX)).alias("file_name")


def fits_file_name(list_name: Column) -> Column:
    """Check whether a list's file name is within the length limit."""
    return F.octet_length(file_name(list_name)) <= MAX_NAME_BYTES


def list_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the `list_name` of every list file in a directory, including empty files."""
    return text_reader.list_files(spark, path, SUFFIX).select(_list_name())


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `list_name`, `line_no` and the raw `line` from every list file in a directory."""
    return text_reader.read_lines(spark, path, SUFFIX).select(
        _list_name(), "line_no", "line"
    )


def compute_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return `list_name` and `file_sha256` per list file, so mirrors can verify their copies."""
    folder = Folder.at(spark, path)
    schema = "file_name STRING, file_sha256 STRING"

    def hash_file(name: str) -> tuple[str, str]:
        with folder.open(name) as file:
            return name, hashlib.file_digest(file, "sha256").hexdigest()

    def hash_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            [hash_file(row["file_name"]) for row in batches_to_rows(batches)], schema
        )

    files_df = text_reader.list_files(spark, path, SUFFIX).repartition(
        get_parallelism(spark)
    )
    return files_df.mapInArrow(hash_partition, schema).select(
        _list_name(), "file_sha256"
    )


def read_selected_domains(
    spark: SparkSession, path: str, names: list[str]
) -> DataFrame:
    """Read the `domain` of every entry in the selected lists. `names` must be valid list names.

    Only the selected files are accessed. Raises `ListsNotFoundError` before reading if any of them
    is missing.
    """
    candidate_files = [
        name + SUFFIX for name in names if len(name + SUFFIX) <= MAX_NAME_BYTES
    ]
    existing_files = Folder.at(spark, path).sizes_of(candidate_files)
    if missing_names := [name for name in names if name + SUFFIX not in existing_files]:
        raise ListsNotFoundError(missing_names)
    return published.domains(
        text_reader.scan_lines(spark, path, SUFFIX, list(existing_files))
    )


def write_list_files(
    manifest_df: DataFrame, entries_df: DataFrame, path: str, n_lines: int | None = None
) -> DataFrame:
    """Write one file per manifest row: a provenance header, then sorted, deduplicated entries.

    Lists whose file name is too long are skipped and returned with a `problem` column; the rest are
    still written. Pass `n_lines`, the number of source lines, to avoid counting `entries_df`.
    """
    file_name_col = file_name(F.col("list_name"))
    is_within_limit = fits_file_name(F.col("list_name"))
    n_rows = entries_df.count() if n_lines is None else n_lines
    text_writer.write_files(
        path,
        manifest_df.filter(is_within_limit).select(
            file_name_col, published.format_header().alias("head")
        ),
        deduplicate_rows(entries_df.select("list_name", "domain"), n_rows).select(
            file_name_col, "domain"
        ),
        ["domain"],
        F.col("domain"),
        n_rows,
    )
    return manifest_df.filter(~is_within_limit).select(
        "list_name", F.lit(NAME_TOO_LONG).alias("problem")
    )


def write_master_list(entries_df: DataFrame, path: str) -> None:
    """Write distinct domains, one per line, globally sorted across part files in name order."""
    merge.merge_lists(entries_df).write.text(path, lineSep="\n")


def read_master_list(spark: SparkSession, path: str) -> DataFrame:
    """Read `pos` and `domain` from a directory written by `write_master_list`."""
    lines_df = text_reader.scan_plain_lines(spark, path, ".txt")
    numbered_df = text_reader.number_lines(lines_df, across_files=True)
    return numbered_df.select("line_no", "line").toDF("pos", "domain")


def _list_name() -> Column:
    file_name_col = F.col("file_name")
    stem = F.left(file_name_col, F.length(file_name_col) - len(SUFFIX))
    return F.coalesce(
        F.when(file_name_col.contains("%"), F.try_url_decode(stem)), stem
    ).alias("list_name")

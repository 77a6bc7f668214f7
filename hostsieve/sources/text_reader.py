"""Read the lines of a directory's files byte for byte, using Spark's text source.

The text source skips files with names like `_house.txt` and strips a leading byte-order mark (BOM).
The few affected files are therefore first copied to scratch storage, under a safe name and with an
extra BOM prepended for Spark to strip.

A large file is split into blocks across many tasks, so numbering its lines requires a scratch
table. When line numbers are needed, a small file is instead read as a single value and numbered as
it is split. Tasks open small files directly by name, because Spark's file sources would index all
of them on the driver and then launch a task for every few dozen.
"""

import codecs
import hashlib
import re
import shutil
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize, create_scratch_dir
from hostsieve.sources.paths import Folder, resolve_hadoop_path, generate_unique_name
from hostsieve.sources.tasks import Batches, rows_to_batches, batches_to_rows

MAX_WHOLE_FILE_BYTES = 8 << 20

_FILES_SCHEMA = "file_name STRING, n_bytes BIGINT"
_NUMBERED_LINE_COLUMNS = ("file_name", "line_no", "line")
_COPIES_SCHEMA = "copy STRING, file_name STRING"
_CONTENTS_SCHEMA = "file_name STRING, content BINARY"
_TASK_BYTES = 16 << 20
_BATCH_BYTES = 1 << 20
# File names that Spark interprets as a hidden file, a glob pattern or a URI.
_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[\\*?\[\]{}:]")


def list_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return `file_name` and `n_bytes` for files ending in `suffix`, listed on an executor."""
    folder = Folder.at(spark, path)
    return spark.range(1, numPartitions=1).mapInArrow(
        lambda _: rows_to_batches(list(folder.sizes(suffix).items()), _FILES_SCHEMA),
        _FILES_SCHEMA,
    )


def scan_lines(
    spark: SparkSession, path: str, suffix: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read `file_name` and `line` in one pass from files ending in `suffix`, or just from `names`.

    LF is the only line terminator, and invalid UTF-8 bytes become replacement characters. Sorting
    by `place` restores the line order within a file.
    """
    return _decode_lines(_scan_raw_lines(spark, path, suffix, names))


def read_lines(
    spark: SparkSession, path: str, suffix: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read lines like `scan_lines`, with a `line_no`. Files up to `whole_bytes` are read whole."""
    files = materialize(list_files(spark, path, suffix))
    n_bytes = F.col("n_bytes")
    trailing_lf_length = (F.substring("content", -1, 1) == F.lit(b"\n")).cast("int")
    text = F.col("content").substr(F.lit(1), F.length("content") - trailing_lf_length)
    small_file_lines = (
        _read_file_contents(
            files.filter(n_bytes.between(1, whole_bytes)), Folder.at(spark, path)
        )
        .select(
            "file_name",
            F.posexplode(F.split(F.make_valid_utf8(text.cast("string")), "\n")),
        )
        .select("file_name", F.col("pos").cast("bigint") + 1, "col")
        .toDF(*_NUMBERED_LINE_COLUMNS)
    )
    large_file_names = [
        file.file_name for file in files.filter(n_bytes > whole_bytes).collect()
    ]
    if not large_file_names:
        return small_file_lines
    return small_file_lines.unionByName(
        number_lines(scan_lines(spark, path, suffix, large_file_names))
    )


def scan_plain_lines(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read lines like `scan_lines`, assuming that no file has an unsafe name or a BOM."""
    return _decode_lines(_scan(spark, path, [path], suffix))


def number_lines(lines: DataFrame, across_files: bool = False) -> DataFrame:
    """Convert the `place` of scanned lines to a 1-based `line_no` without shuffling the lines.

    The window runs over one row per block. With `across_files`, numbering continues from one file
    to the next in name order.
    """
    lines = materialize(lines.select("file_name", "place.*", "line"))
    block_window = Window.partitionBy([] if across_files else "file_name")
    running_total = F.sum("n_lines").over(
        block_window.orderBy(F.length("file_name"), "file_name", "block")
    )
    block_offsets = materialize(
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select(
            "file_name", "block", (running_total - F.col("last_row")).alias("shift")
        )
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return lookup_join(lines, block_offsets, ["file_name", "block"]).select(
        "file_name", line_no, "line"
    )


def get_file_stats(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return `file_name`, `n_bytes` and `n_line_feeds` per file ending in `suffix`, even if empty."""
    line_byte_counts = (
        _scan_raw_lines(spark, path, suffix)
        .groupBy("file_name")
        .agg(F.sum(F.octet_length("line")).alias("in_lines"))
    )
    n_line_feeds = F.col("n_bytes") - F.coalesce("in_lines", F.lit(0))
    files = list_files(spark, path, suffix).join(line_byte_counts, "file_name", "left")
    return files.select("file_name", "n_bytes", n_line_feeds.alias("n_line_feeds"))


def _read_file_contents(files: DataFrame, folder: Folder) -> DataFrame:
    """Return each file's `file_name` and `content`, scaling the task count with the total size."""

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for row in batches_to_rows(batches):
            with folder.open(row["file_name"]) as file:
                buffer.append((row["file_name"], file.read()))
            buffered_bytes += row["n_bytes"]
            if buffered_bytes >= _BATCH_BYTES:
                yield from rows_to_batches(buffer, _CONTENTS_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield from rows_to_batches(buffer, _CONTENTS_SCHEMA)

    total_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // _TASK_BYTES),
    )
    return files.repartition(n_tasks, "file_name").mapInArrow(
        read_partition, _CONTENTS_SCHEMA
    )


def _scan_raw_lines(
    spark: SparkSession, path: str, suffix: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return `file_name`, `place` and each raw `line`, without UTF-8 validation."""
    folder = Folder.at(spark, path)
    if names is None:
        candidates = list_files(spark, path, suffix)
        lines = _scan(spark, path, [path], suffix)
    else:
        names_to_copy = [name for name in names if _needs_safe_copy(folder, name)]
        lines = _scan(
            spark,
            path,
            [f"{path}/{n}" for n in names if n not in names_to_copy],
            suffix,
        )
        if not names_to_copy:
            return lines
        candidates = spark.createDataFrame(zip(names_to_copy), "file_name STRING")
    return _replace_misread_files(lines, candidates, path)


def _replace_misread_files(
    lines: DataFrame, candidates: DataFrame, path: str
) -> DataFrame:
    """Replace the lines of candidate files that Spark would misread with those of safe copies."""
    spark = lines.sparkSession
    scratch_dir = create_scratch_dir(spark, "copies")
    folders = Folder.at(spark, path), Folder.at(spark, scratch_dir)
    copy_mapping = materialize(_copy_misread_files(candidates, *folders))
    copied_lines = _scan(spark, scratch_dir, [scratch_dir], ".copy").withColumnRenamed(
        "file_name", "copy"
    )
    return lookup_join(lines, copy_mapping, "file_name", "left_anti").unionByName(
        lookup_join(copied_lines, copy_mapping, "copy").drop("copy")
    )


def _scan(
    spark: SparkSession, base_dir: str, paths: list[str], suffix: str
) -> DataFrame:
    block = F.col("_metadata.file_block_start").alias("block")
    position = F.struct(block, F.monotonically_increasing_id().alias("row")).alias(
        "place"
    )
    lines = _scan_files(spark, base_dir, paths, suffix)
    return lines.select(_file_name(), position, F.col("value").alias("line"))


def _scan_files(
    spark: SparkSession, base_dir: str, paths: list[str], suffix: str
) -> DataFrame:
    # Recursive lookup disables partition discovery. Files in subdirectories are pruned below.
    options = {
        "lineSep": "\n",
        "pathGlobFilter": f"*{suffix}",
        "recursiveFileLookup": True,
    }
    root = resolve_hadoop_path(spark, base_dir)[1].toUri().getRawPath().rstrip("/")
    top_level_path = F.concat(F.lit(f"{root}/"), "_metadata.file_name")
    files = spark.read.load(paths, "text", **options)
    return files.filter(F.col("_metadata.file_path").endswith(top_level_path))


def _decode_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", F.make_valid_utf8("line"))


def _file_name() -> Column:
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def _needs_safe_copy(folder: Folder, name: str) -> bool:
    with folder.open(name) as file:
        return (
            bool(_UNSAFE_NAME_PATTERN.search(name)) or file.read(3) == codecs.BOM_UTF8
        )


def _copy_misread_files(files: DataFrame, folder: Folder, scratch: Folder) -> DataFrame:
    def copy_file(name: str) -> tuple[str, str]:
        temp_name = generate_unique_name()
        copy_name = f"{hashlib.sha256(name.encode()).hexdigest()}.copy"
        with folder.open(name) as source, scratch.create(temp_name) as target:
            target.write(codecs.BOM_UTF8)
            shutil.copyfileobj(source, target)
        scratch.take(scratch.path(temp_name), copy_name)
        return copy_name, name

    def copy_partition(batches: Batches) -> Batches:
        names = (row["file_name"] for row in batches_to_rows(batches))
        return rows_to_batches(
            [copy_file(name) for name in names if _needs_safe_copy(folder, name)],
            _COPIES_SCHEMA,
        )

    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(n_cores).mapInArrow(copy_partition, _COPIES_SCHEMA)

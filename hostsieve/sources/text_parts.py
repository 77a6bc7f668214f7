"""Read and write text documents of any size as ordered Spark part files.

A document's header, body lines and footer are range-sorted together, so concatenating its part
files in name order yields the document. Each task handles only its own part. Concatenation into a
single file is a separate step, for consumers that cannot read part files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.scale.sizing import sort_rows
from hostsieve.session import create_empty_df, create_single_row_df, get_parallelism
from hostsieve.sources.paths import Folder, list_child_names, split_path
from hostsieve.sources.tasks import for_each

HEAD, BODY, TAIL = range(3)

_SUFFIX = ".txt"


def add_header_and_footer(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """Tag `rows` as section `BODY` and add each document's `head` and `tail` as `frame` rows."""
    section_structs = (
        F.struct(F.lit(section).alias("section"), F.col(name).alias("frame"))
        for section, name in ((HEAD, "head"), (TAIL, "tail"))
    )
    header_footer_df = documents.select("*", F.inline(F.array(*section_structs))).drop(
        "head", "tail"
    )
    return header_footer_df.unionByName(
        rows.withColumn("section", F.lit(BODY)), allowMissingColumns=True
    )


def write_parts(
    path: str,
    documents: DataFrame,
    rows: DataFrame,
    sort_col: str,
    line_expr: Column,
    n_rows: int | None = None,
) -> None:
    """Write each document's `head`, its rows as `line_expr` sorted by `sort_col`, and its `tail`.

    Each value is terminated by LF. If the inputs have a `file_name` column, the output is
    partitioned into `file_name=NAME` directories; otherwise it is a single document. `path` must
    not exist, and is complete once Spark writes `_SUCCESS`. The number of part files scales with
    the row count, which is computed unless `n_rows` provides an estimate.
    """
    partition_cols = [name for name in documents.columns if name == "file_name"]
    text = (
        F.when(F.col("section") == BODY, line_expr)
        .otherwise(F.col("frame"))
        .alias("text")
    )
    sorted_df = sort_rows(
        add_header_and_footer(documents, rows),
        [*partition_cols, "section", sort_col],
        n_rows,
    ).select(*partition_cols, text)
    sorted_df.write.partitionBy(*partition_cols).text(path, "none", lineSep="\n")


def scan_parts(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name`, `line` and the sort key `place` for the named documents in `path`."""
    block = F.struct(_part_number().alias("part"), "_metadata.file_block_start").alias(
        "block"
    )
    position = F.struct(block, F.monotonically_increasing_id().alias("row")).alias(
        "place"
    )
    lines = spark.read.schema("line STRING, file_name STRING").text(path, lineSep="\n")
    lines = lines.select("file_name", position, "line")
    # Without any partition directory, Spark would treat `file_name` as a data column.
    return (
        lines
        if list_child_names(spark, path, "file_name=")
        else create_empty_df(spark, lines.schema)
    )


def concat_documents(spark: SparkSession, parts_path: str, output_dir: str) -> None:
    """Concatenate each named document into one file in `output_dir`, dropping the trailing LF."""
    part_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(parts_path)
    )
    partition_dirs = part_files.select(
        F.element_at(F.split("path", "/"), -2).alias("subfolder")
    ).distinct()
    encoded_name = F.replace(
        F.split_part("subfolder", F.lit("="), F.lit(2)), F.lit("+"), F.lit("%2B")
    )
    documents = partition_dirs.withColumn("file_name", F.url_decode(encoded_name))
    _concat_parts(documents.repartition(get_parallelism(spark)), parts_path, output_dir)


def concat_document(spark: SparkSession, parts_path: str, output_file: str) -> None:
    """Concatenate the single document in `parts_path` into one file, dropping the trailing LF."""
    output_dir, file_name = split_path(output_file)
    document_df = create_single_row_df(
        spark, F.lit(file_name).alias("file_name"), F.lit("").alias("subfolder")
    )
    _concat_parts(document_df, parts_path, output_dir)


def _part_number() -> Column:
    return F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")


def _concat_parts(documents: DataFrame, parts_path: str, output_dir: str) -> None:
    source, target = (
        Folder.at(documents.sparkSession, path) for path in (parts_path, output_dir)
    )

    def concat_and_publish(document: dict) -> None:
        parts_folder = Folder(source.filesystem, source.path(document["subfolder"]))
        part_names = sorted(
            parts_folder.sizes(_SUFFIX),
            key=lambda name: (int(name.split("-")[1]), name),
        )
        target.take(
            staging.concatenate(parts_folder, part_names, without_last=1),
            document["file_name"],
        )

    with target.staging() as staging:
        for_each(documents, concat_and_publish)

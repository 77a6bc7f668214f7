"""Write many sorted text files with exact file names.

Spark's built-in writer cannot set file names and creates a directory per file. Instead, the
headers, body lines and footers of all files are range-sorted together, and each task writes the
files in its partition. A file that crosses a partition boundary is written as fragments, at most
two per task, and only those are concatenated afterwards. Files are staged and then moved into
place, so readers never see a partial file, other files in the directory are untouched, and task
retries are idempotent.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.scale.sizing import sort_rows
from hostsieve.sources.paths import Folder, generate_unique_name
from hostsieve.sources.tasks import Batches, rows_to_batches, for_each
from hostsieve.sources.text_parts import BODY, HEAD, TAIL, add_header_and_footer

_PIECES = "file_name STRING, task BIGINT, draft STRING, first_section BIGINT"


def write_files(
    path: str,
    files: DataFrame,
    rows: DataFrame,
    sort_cols: Sequence[str],
    line_expr: Column,
    n_rows: int | None = None,
) -> None:
    """Write one UTF-8 file per `file_name` in `files`, with an optional `head` and `tail`.

    The body is the non-null `line_expr` of each row with that `file_name`, sorted by `sort_cols`
    and terminated by LF. Rows with no match in `files` are ignored. The number of tasks scales
    with the row count, which is computed unless `n_rows` provides an estimate.
    """
    folder = Folder.at(rows.sparkSession, path)
    header_footer_cols = (
        name if name in files.columns else F.lit("").alias(name)
        for name in ("head", "tail")
    )
    text = F.when(F.col("section") == BODY, F.concat(line_expr, F.lit("\n"))).otherwise(
        F.col("frame")
    )
    sorted_df = sort_rows(
        add_header_and_footer(files.select("file_name", *header_footer_cols), rows),
        ["file_name", "section", *sort_cols],
        n_rows,
    ).select("file_name", "section", text.alias("text"))

    def write_partition(batches: Batches) -> Batches:
        fragments = []
        for name, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            temp_name = generate_unique_name()
            sections = set()
            with staging.create(temp_name) as output:
                for _, first_section, last_section, content in chunks:
                    output.write(content)
                    sections |= {first_section, last_section}
            if sections >= {HEAD, TAIL}:
                folder.take(staging.path(temp_name), name)
            elif name is not None:
                fragments.append(
                    (name, TaskContext.get().partitionId(), temp_name, min(sections))
                )
        return rows_to_batches(fragments, _PIECES)

    def concat_and_publish(file: dict) -> None:
        folder.take(staging.concatenate(staging, file["drafts"]), file["file_name"])

    with folder.staging() as staging:
        fragment_names = F.sort_array(F.collect_list(F.struct("task", "draft")))[
            "draft"
        ]
        fragmented_files = (
            sorted_df.mapInArrow(write_partition, _PIECES)
            .groupBy("file_name")
            .agg(
                fragment_names.alias("drafts"),
                F.min("first_section").alias("first_section"),
            )
        )
        for_each(
            fragmented_files.filter(F.col("first_section") == HEAD), concat_and_publish
        )


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, int, int, pa.Buffer]]:
    """Yield (file name, first section, last section, bytes) for each file in each batch."""
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file_name"])
        sections = batch["section"].to_numpy()
        offsets = [0, *file_runs.run_ends.to_pylist()]
        texts = pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.string()))
        chunks = zip(
            file_runs.values.to_pylist(),
            offsets,
            offsets[1:],
            pc.binary_join(texts, ""),
        )
        for name, start, end, text in chunks:
            yield name, int(sections[start]), int(sections[end - 1]), text.as_buffer()

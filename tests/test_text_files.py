"""Text files are read and written exactly, regardless of input splits and output partitioning."""

import random
from collections.abc import Iterator

import pandas as pd
import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import functions as F

from hostsieve.sources import text_writer
from hostsieve.sources.list_files import read_master_list, write_master_list
from hostsieve.sources.paths import Folder, list_child_names
from hostsieve.sources.text_parts import concat_document, write_parts
from hostsieve.sources.text_reader import (
    get_file_stats,
    number_lines,
    read_lines,
    scan_lines,
)
from hostsieve.sources.text_writer import write_files
from tests.compare import assert_rows_equal
from tests.helpers import (
    make_entries_df,
    get_executed_plan,
    read_folder_contents,
    frame,
    settings,
)

FILE_CONTENTS = {
    "_hidden.txt": "\ufeffone\r\ntwo\rstill two\n",
    "_plain.txt": "one\n",
    "_empty.txt": "",
    "marked 50%+é.txt": "\ufeff\ufeffone\n\ufefftwo\n",
    "no final newline%41+.txt": "a\nbb\n中国中国中国\nlast",
    "blank.txt": "\n\n\nx\n\n",
    "even.txt": "".join(f"{n:04}\n" for n in range(1000)),
    "_uneven.txt": "\ufeff" + "".join("中" * (n % 7) ** 3 + "\r\n" for n in range(50)),
    "lone.txt": "\n",
    "empty.txt": "",
}


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_line_numbers_are_independent_of_split_size(
    spark, as_if_large, tmp_path, block_bytes
):
    for name, text in {
        **FILE_CONTENTS,
        "sub=1/blank.txt": "not of this folder",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, line_no, line)
        for name, text in FILE_CONTENTS.items()
        for line_no, line in enumerate(
            text.removesuffix("\n").split("\n") if text else [], 1
        )
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        assert_rows_equal(
            number_lines(scan_lines(spark, str(tmp_path), ".txt")), expected
        )
        for whole_file_bytes in (0, 4, 1 << 20):
            assert_rows_equal(
                read_lines(spark, str(tmp_path), ".txt", whole_file_bytes), expected
            )
        assert_rows_equal(
            get_file_stats(spark, str(tmp_path), ".txt"),
            [
                (name, len(text.encode()), text.count("\n"))
                for name, text in FILE_CONTENTS.items()
            ],
        )


def test_small_files_are_coalesced_into_few_partitions(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    rows = [(f"{n}.txt", 1, f"{n}.example") for n in range(100 * n_cores)]
    for name, _, line in rows:
        (tmp_path / name).write_text(f"{line}\n")
    with settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        lines_df = read_lines(spark, str(tmp_path), ".txt")
        assert_rows_equal(lines_df, rows)
        assert lines_df.rdd.getNumPartitions() <= n_cores


def test_large_file_names_are_not_treated_as_globs(spark, tmp_path):
    names = ["a.txt", "*.txt", "[a].txt", "{a,b}?.txt", "a\\b.txt"]
    for name in names:
        (tmp_path / name).write_text(f"{name}\n")
    assert_rows_equal(
        read_lines(spark, str(tmp_path), ".txt", 0), [(name, 1, name) for name in names]
    )


def test_list_child_names_preserves_special_characters(spark, tmp_path):
    assert (
        list_child_names(spark, str(tmp_path))
        == list_child_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = ["a b", "a%20b", "a,b\nc", "a=1"]
    for name in [*names, "other"]:
        (tmp_path / name).mkdir()
    assert list_child_names(spark, str(tmp_path), "a") == names


def test_regular_files_use_native_text_scan(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\n")
    plan = get_executed_plan(scan_lines(spark, str(tmp_path), ".txt"))
    assert "FileScan text" in plan and "Arrow" not in plan


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, tmp_path):
    # Deliberately invalid UTF-8.
    (tmp_path / "bad.txt").write_bytes(b"caf\xe9.example\nfine.example\n")
    for read in (scan_lines, read_lines):
        lines_df = read(spark, str(tmp_path), ".txt").select("line")
        assert_rows_equal(lines_df, [("caf\ufffd.example",), ("fine.example",)])


def test_output_files_are_sorted_and_complete(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    rows = [("big", "hot")] * 300 + [
        ("big", f"é{rng.randrange(90)}") for _ in range(300)
    ]
    rows += [
        ("big", "a"),
        ("one", ""),
        ("_two", ""),
        ("_two", "b"),
        ("not asked for", "x"),
    ]
    names = ["big", "one", "_two", "none"]
    output_dir = tmp_path / "new folder"
    write_files(
        str(output_dir),
        frame(
            spark,
            "file_name STRING, head STRING, tail STRING",
            [(n, "[", "]") for n in names],
        ),
        frame(spark, "file_name STRING, text STRING", rng.sample(rows, len(rows))),
        ["text"],
        F.col("text"),
    )
    assert read_folder_contents(output_dir) == {"none": "[]"} | {
        name: "["
        + "\n".join(text for file_name, text in sorted(rows) if file_name == name)
        + "\n]"
        for name in names[:3]
    }


def test_files_sharing_or_spanning_partitions_have_correct_contents(
    spark, as_if_large, tmp_path
):
    file_lines = {
        f"{prefix}{n}": [f"{'中' * (i % 3)}{i}\r" for i in range(n**2)]
        for prefix in ("a", "Z", "\uff5e", "😀")
        for n in range(12)
    }
    rows = [(name, text) for name, texts in file_lines.items() for text in texts] + [
        (None, "lost")
    ]
    write_files(
        str(tmp_path),
        frame(spark, "file_name STRING", list(zip(file_lines))),
        frame(spark, "file_name STRING, text STRING", rows),
        ["text"],
        F.col("text"),
    )
    assert read_folder_contents(tmp_path) == {
        name: "".join(f"{text}\n" for text in sorted(texts))
        for name, texts in file_lines.items()
    }


def test_only_files_spanning_tasks_are_concatenated(
    spark, as_if_large, tmp_path, monkeypatch
):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) file_name", "id"
    )
    part_counts = {}
    original_for_each = text_writer.for_each

    def spy_for_each(files_df, action):
        part_counts.update(
            (file.file_name, len(file.drafts)) for file in files_df.collect()
        )
        original_for_each(files_df, action)

    monkeypatch.setattr(text_writer, "for_each", spy_for_each)
    files_df = df.select("file_name").distinct()
    write_files(str(tmp_path), files_df, df, ["id"], F.col("id").cast("string"))
    contents = read_folder_contents(tmp_path)
    assert len(contents) == 501 and contents["hot"].split() == list(
        map(str, range(0, 9000, 3))
    )
    assert len(part_counts) < 8 and part_counts["hot"] >= 3


@pytest.mark.parametrize("n_rows", [0, 1, 300])
def test_concatenated_document_contains_all_rows(spark, as_if_large, tmp_path, n_rows):
    document_df = frame(spark, "head STRING, tail STRING", [("[", "]")])
    parts_dir = str(tmp_path / "parts")
    line_col = F.concat(F.col("id").cast("string"), F.lit("—"))
    write_parts(parts_dir, document_df, spark.range(n_rows), "id", line_col)
    concat_document(spark, parts_dir, str(tmp_path / "out" / "all"))
    expected_body = "".join(f"{n}—\n" for n in range(n_rows))
    assert read_folder_contents(tmp_path / "out") == {"all": f"[\n{expected_body}]"}


def test_master_list_is_written_as_sorted_part_files(spark, as_if_large, tmp_path):
    domains = [f"{n:03}.example" for n in range(200)]
    entries_df = make_entries_df(spark, {"a": domains[::-1], "b": domains[::3]})
    write_master_list(entries_df, str(tmp_path / "master"))
    parts = sorted((tmp_path / "master").glob("part-*"))
    assert (
        len(parts) > 1
        and "".join(part.read_text() for part in parts).split() == domains
    )
    assert_rows_equal(
        read_master_list(spark, str(tmp_path / "master")), enumerate(domains, 1)
    )


def test_failed_write_leaves_output_directory_unchanged(spark, tmp_path):
    (tmp_path / "list").write_text("old\n")
    df = frame(
        spark,
        "file_name STRING, text STRING",
        [("list", f"{n:03}") for n in range(200)],
    )
    failing_col = F.when(F.col("text") == "199", F.raise_error("stop")).otherwise(
        F.col("text")
    )
    with pytest.raises(Exception, match="stop"):
        write_files(str(tmp_path), df.limit(1), df, ["text"], failing_col)
    assert read_folder_contents(tmp_path) == {"list": "old\n"}


def test_interrupted_non_atomic_replace_is_recovered(tmp_path):
    class InterruptedMoveFileSystem(fs.LocalFileSystem):
        type_name = "hdfs"

        def move(self, source, target):
            if target == str(tmp_path / "list"):
                self.delete_file(target)
                raise KeyboardInterrupt
            super().move(source, target)

    (tmp_path / "list").write_text("old")
    (tmp_path / "draft").write_text("new")
    with pytest.raises(KeyboardInterrupt):
        Folder(InterruptedMoveFileSystem(), str(tmp_path)).take(
            str(tmp_path / "draft"), "list"
        )
    with Folder(fs.LocalFileSystem(), str(tmp_path)).staging():
        assert (tmp_path / "list").read_text() == "new"


def test_task_retry_after_partial_write_does_not_duplicate_rows(spark, tmp_path):
    @F.pandas_udf("string")
    def flaky_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "failed").touch()
                raise RuntimeError("lost")
            yield batch

    texts = [f"{n:03}" for n in range(400)]
    df = frame(
        spark, "file_name STRING, text STRING", [("list", text) for text in texts]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_files(str(tmp_path / "out"), df.limit(1), df, ["text"], flaky_udf("text"))
    assert (tmp_path / "failed").exists()
    assert read_folder_contents(tmp_path / "out") == {"list": "\n".join(texts) + "\n"}

"""File system helpers for the driver and executors, independent of the storage backend."""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255

_COPY_BUFFER_BYTES = 1 << 20
_STAGING_NAME = ".incoming"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system and qualified path, resolved the same way as in Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    filesystem, qualified_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(qualified_path)


def list_child_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return sorted child names starting with `prefix`, or an empty list if `path` is missing."""
    filesystem, root = resolve_hadoop_path(spark, path)
    if not filesystem.exists(root):
        return []
    # Fetch the paths from the JVM as a single string to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(root)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (split_path(child)[1] for child in joined_paths.split("\0") if child)
    return sorted(name for name in names if name.startswith(prefix))


@dataclass(frozen=True)
class Folder:
    """A directory on shared storage that Python tasks access directly through PyArrow."""

    filesystem: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Create a `Folder` for the directory that Spark resolves `path` to."""
        _, qualified_path = resolve_hadoop_path(spark, path)
        return cls(*fs.FileSystem.from_uri(qualified_path.toUri().toASCIIString()))

    def path(self, name: str) -> str:
        """Return the full path of a file in this directory."""
        return f"{self.root}/{name}"

    def sizes(self, suffix: str, may_be_absent: bool = False) -> dict[str, int]:
        """Return the size in bytes of each file whose name ends with `suffix`."""
        file_infos = self.filesystem.get_file_info(
            fs.FileSelector(self.root, may_be_absent)
        )
        return {
            f.base_name: f.size
            for f in file_infos
            if f.is_file and f.base_name.endswith(suffix)
        }

    def sizes_of(self, names: list[str]) -> dict[str, int]:
        """Return the size in bytes of each named file that exists, without a directory listing."""
        file_infos = self.filesystem.get_file_info([self.path(name) for name in names])
        return {
            name: info.size for name, info in zip(names, file_infos) if info.is_file
        }

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.filesystem.open_input_file(self.path(name))

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        return self.filesystem.open_output_stream(self.path(name), compression=None)

    def concatenate(
        self, source: "Folder", names: Sequence[str], without_last: int = 0
    ) -> str:
        """Concatenate files from `source` into a new file in this directory and return its path.

        `without_last` is the number of trailing bytes to drop from the last file.
        """
        temp_name = generate_unique_name()
        with self.create(temp_name) as output:
            for name in names:
                with source.open(name) as file:
                    n_bytes = file.size() - without_last * (name == names[-1])
                    shutil.copyfileobj(
                        file.get_stream(0, n_bytes), output, _COPY_BUFFER_BYTES
                    )
        return self.path(temp_name)

    def take(self, source_path: str, name: str) -> None:
        """Move a fully written file into this directory, overwriting any file with the same name.

        Overwriting is not atomic on HDFS, so there the new file is first moved to a fixed recovery
        directory. If the job is interrupted, the next `staging` call completes the move.
        """
        if self.filesystem.type_name == "hdfs" and self.sizes_of([name]):
            self.filesystem.create_dir(self.path(_STAGING_NAME))
            self.filesystem.move(source_path, self.path(f"{_STAGING_NAME}/{name}"))
            source_path = self.path(f"{_STAGING_NAME}/{name}")
        self.filesystem.move(source_path, self.path(name))

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging directory for in-progress files, and delete it on exit."""
        recovery_dir = Folder(self.filesystem, self.path(_STAGING_NAME))
        for name in recovery_dir.sizes("", may_be_absent=True):
            self.filesystem.move(recovery_dir.path(name), self.path(name))
        staging_dir = Folder(
            self.filesystem, self.path(f".staging-{generate_unique_name()}")
        )
        self.filesystem.create_dir(staging_dir.root)
        try:
            yield staging_dir
        finally:
            self.filesystem.delete_dir(staging_dir.root)


def generate_unique_name() -> str:
    """Generate a file name that is unique across tasks and task attempts."""
    return uuid.uuid4().hex


def split_path(path: str) -> tuple[str, str]:
    """Split a path into its parent directory and file name."""
    parent, separator, name = path.rpartition("/")
    return parent or separator or ".", name

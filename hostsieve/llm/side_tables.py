"""Side tables that every task reads directly from shared storage, bypassing the driver."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hostsieve.scale.scratch import create_scratch_dir
from hostsieve.sources.paths import Folder


@dataclass(frozen=True)
class SideTable:
    """A scratch Parquet table. The writer must limit how much data a task reads at once."""

    folder: Folder

    def parts(self) -> list[str]:
        """Return the part file names in numeric order, even if their numbers differ in length."""
        return sorted(self.folder.sizes(".parquet"), key=lambda name: (len(name), name))

    def read_part(self, name: str) -> pa.Table:
        """Read a single part file."""
        with self.folder.open(name) as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def read(self) -> pa.Table:
        """Read all rows in the order they were written."""
        return pa.concat_tables(map(self.read_part, self.parts())).combine_chunks()


def write_side_table(df: DataFrame, part_rows: int = 0) -> SideTable:
    """Write `df` as a side table, with at most `part_rows` rows per file (0 means no limit)."""
    path = f"{create_scratch_dir(df.sparkSession, 'side')}/rows"
    df.write.option("maxRecordsPerFile", part_rows).parquet(path)
    return SideTable(Folder.at(df.sparkSession, path))

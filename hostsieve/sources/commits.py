"""Parquet tables with atomic, idempotent commits, so a restarted job never duplicates rows.

Each write is staged and then renamed to a `commit=NUMBER-LABEL` subdirectory. The label identifies
the unit of work, such as a run or micro-batch; writing the same label again is a no-op. Committed
data is never overwritten or deleted. Requires a single writer per table and a file system with
atomic renames.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.errors import HostsieveError
from hostsieve.scale.joins import lookup_join
from hostsieve.session import create_empty_df
from hostsieve.sources.paths import (
    list_child_names,
    resolve_hadoop_path,
    generate_unique_name,
)

_PREFIX = "commit="
_SNAPSHOT = "snapshot-"

SNAPSHOT_EVERY = 32


class AppendTable:
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def commits(self) -> dict[str, str]:
        """Return a mapping of commit label to directory path, oldest first."""
        names = list_child_names(self.spark, self.path, _PREFIX)
        return {name.split("-", 1)[1]: f"{self.path}/{name}" for name in names}

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all commits, or only those in `labels`. Later writes do not affect the result."""
        commits = self.commits()
        return self.scan(
            [commits[label] for label in (commits if labels is None else labels)]
        )

    def scan(self, commit_paths: Sequence[str]) -> DataFrame:
        """Read the given commit directories, as returned by `commits`."""
        if commit_paths:
            return self.spark.read.schema(self.schema).parquet(*commit_paths)
        return create_empty_df(self.spark, self.schema)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append `df` unless `label` is already committed, and return that commit's rows."""
        commits = self.commits()
        commit_path = commits.get(
            label, f"{self.path}/{_PREFIX}{len(commits):08d}-{label}"
        )
        if label not in commits:
            self._write(df, commit_path, commits)
        return self.scan([commit_path])

    def unseen(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        return df.join(self.read().select(*key).distinct(), key, "left_anti")

    def _write(
        self, df: DataFrame, commit_path: str, expected_commits: dict[str, str]
    ) -> None:
        staging_dir = f"{self.path}/.staging-{generate_unique_name()}"
        filesystem, staging_path = resolve_hadoop_path(self.spark, staging_dir)
        try:
            df.to(self.schema).write.parquet(staging_dir)
            if self.commits() != expected_commits:
                raise HostsieveError(f"another job is writing to {self.path}")
            if not filesystem.rename(
                staging_path, resolve_hadoop_path(self.spark, commit_path)[1]
            ):
                raise HostsieveError(f"could not commit {commit_path}")
        finally:
            filesystem.delete(staging_path, True)


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a changelog.

    Write cost is proportional to the number of changed rows. A full snapshot is written
    periodically, and reads start from the latest snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self._changes = AppendTable(
            spark, path, f"{schema}, deleted BOOLEAN, change_no BIGINT"
        )
        self.columns = self._changes.schema.names[:-2]
        self.key = list(key)
        self._values = [name for name in self.columns if name not in self.key]

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first, excluding snapshots."""
        return [
            label
            for label in self._changes.commits()
            if not label.startswith(_SNAPSHOT)
        ]

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state just before the commit labeled `before`.

        `matching` filters the result with a semi join and must contain only key columns.
        """
        commit_paths = self._folders_to_read(before)
        df = self._changes.scan(commit_paths)
        if matching is not None:
            df = lookup_join(df, matching, matching.columns, "left_semi")
        if len(commit_paths) > 1:
            non_key_cols = (*self._values, "deleted")
            latest_exprs = (
                F.max_by(name, "change_no").alias(name) for name in non_key_cols
            )
            df = df.groupBy(*self.key).agg(*latest_exprs)
        return df.filter(~F.col("deleted")).select(*self.columns)

    def history(self) -> DataFrame:
        """Return every row version with the `change_no` that wrote it, excluding tombstones."""
        return self._changes.read().filter(~F.col("deleted")).drop("deleted")

    def written(self, label: str) -> DataFrame:
        """Return the rows upserted under `label`, even if they were later updated or deleted."""
        labels = [label] if label in self.labels() else []
        return (
            self._changes.read(labels).filter(~F.col("deleted")).select(*self.columns)
        )

    def upsert(self, df: DataFrame, label: str) -> DataFrame:
        """Upsert one row per key, deleting keys where the optional `deleted` column is true.

        Returns the changes committed under `label`.
        """
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        committed_df = self._write(df, label)
        if len(self._folders_to_read()) > SNAPSHOT_EVERY:
            self._write(
                self.read().withColumn("deleted", F.lit(False)), _SNAPSHOT + label
            )
        return committed_df

    def replace(self, old: DataFrame, new: DataFrame, label: str) -> DataFrame:
        """Replace the existing rows `old` with `new`, writing only the diff."""
        if not self.labels():
            return self.upsert(new, label)

        def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(*self.key, F.struct(*self._values).alias(struct_name))

        changes_df = (
            pack_values(old, "old")
            .unionByName(pack_values(new, "new"), allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(*self.key, "new.*", F.col("new").isNull().alias("deleted"))
        )
        return self.upsert(changes_df, label)

    def add(self, increments_df: DataFrame, label: str) -> DataFrame:
        """Apply increments, one row per key, to a table whose non-key columns are all counters."""
        totals_df = (
            self.read(matching=increments_df.select(*self.key))
            .unionByName(increments_df)
            .groupBy(*self.key)
            .agg(*(F.sum(name).alias(name) for name in self._values))
        )
        return self.upsert(totals_df, label)

    def _write(self, changes_df: DataFrame, label: str) -> DataFrame:
        change_no = F.lit(len(self._changes.commits())).cast("bigint")
        committed_df = self._changes.append(
            changes_df.withColumn("change_no", change_no), label
        )
        return committed_df.drop("change_no")

    def _folders_to_read(self, before: str | None = None) -> list[str]:
        commit_paths = []
        for label, commit_path in self._changes.commits().items():
            if label == before:
                break
            if label.startswith(_SNAPSHOT):
                commit_paths.clear()
            commit_paths.append(commit_path)
        return commit_paths

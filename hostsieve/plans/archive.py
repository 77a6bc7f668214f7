"""Jobs over archived feed versions: publishing, rollback and history table maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.operators import versions
from hostsieve.scale.scratch import materialize
from hostsieve.sources.commits import KeyedTable
from hostsieve.sources.store import ListStore

INTERVALS_SCHEMA = (
    "list_name STRING, domain STRING, from_run_id BIGINT, valid_from TIMESTAMP, "
    "valid_to TIMESTAMP, to_run_id BIGINT"
)


def publish_latest_versions(
    store: ListStore,
    accepted: DataFrame,
    label: str,
    source_metadata: DataFrame | None = None,
) -> DataFrame:
    """Publish each list's latest accepted version unless the store has it or a newer one.

    Imported lists are treated as older than any version. Source and licence come from
    `source_metadata` if provided, and are otherwise unchanged. Returns the manifest rows written.
    """
    manifest = store.manifest.read(before=label)
    updates = _load_newer_versions(
        store,
        accepted,
        manifest,
        manifest if source_metadata is None else source_metadata,
        label,
    )
    return store.manifest.upsert(updates, label).drop("deleted")


def roll_back(store: ListStore, accepted: DataFrame, as_of: datetime) -> None:
    """Atomically restore every list to its latest accepted version at or before `as_of`.

    A previously stored version, or failing that the imported list, needs only a manifest update.
    Versions missing from the store are backfilled from the archive. Lists that had no version at
    that time are unpublished.
    """
    label = f"rollback-{len(store.manifest.labels())}-to-{as_of.timestamp()}"
    # Imported lists have no run, and null sorts first.
    run_ts = F.when(F.col("run_id").isNotNull(), F.col("processed_at"))
    latest_row = F.max_by(
        F.struct(*store.manifest.columns), F.struct(run_ts, "run_id", "change_no")
    )
    manifest_as_of = materialize(
        store.manifest.history()
        .filter(run_ts.isNull() | (run_ts <= F.lit(as_of)))
        .groupBy("list_name")
        .agg(latest_row.alias("row"))
        .select("row.*")
    )
    accepted_as_of = accepted.filter(F.col("run_ts") <= F.lit(as_of))
    backfilled = _load_newer_versions(
        store, accepted_as_of, manifest_as_of, manifest_as_of, label
    )
    restored = manifest_as_of.join(backfilled, "list_name", "left_anti").unionByName(
        backfilled
    )
    store.manifest.replace(store.manifest.read(), restored, label)


class EntryHistory:
    """An incrementally loaded SCD Type 2 table of each domain's validity intervals in each list."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, INTERVALS_SCHEMA, ["list_name", "domain", "from_run_id"]
        )

    def load(self, accepted: DataFrame) -> None:
        """Merge in the accepted versions that are newer than their list's last recorded change.

        Loading is idempotent: versions up to that change are skipped, and any later ones already
        loaded contained no changes. Only newly opened or closed intervals are written.
        """
        if not self._table.labels():
            self._replace(
                self._table.read(), versions.compute_entry_intervals(accepted)
            )
            return
        last_changes = self._table.read().select(
            "list_name",
            F.coalesce("valid_to", "valid_from").alias("run_ts"),
            F.coalesce("to_run_id", "from_run_id").alias("run_id"),
        )
        new_versions = materialize(
            versions.filter_after_watermark(accepted, versions.newest(last_changes))
        )
        existing = self._table.read(
            matching=new_versions.select("list_name").distinct()
        )
        open_intervals = materialize(existing.filter(F.col("valid_to").isNull()))
        self._replace(
            open_intervals,
            versions.compute_entry_intervals(new_versions, open_intervals),
        )

    def rebuild(self, accepted: DataFrame) -> None:
        """Recompute the given lists' history from all their versions, to handle late arrivals."""
        all_versions = materialize(accepted)
        existing = self._table.read(
            matching=all_versions.select("list_name").distinct()
        )
        self._replace(existing, versions.compute_entry_intervals(all_versions))

    def read(self) -> DataFrame:
        """Return one row per list, domain and interval; `valid_to` is null for open intervals."""
        return self._table.read().drop("to_run_id")

    def _replace(self, old: DataFrame, new: DataFrame) -> None:
        self._table.replace(old, new, f"load-{len(self._table.labels())}")


def _load_newer_versions(
    store: ListStore,
    accepted: DataFrame,
    manifest: DataFrame,
    source_metadata: DataFrame,
    label: str,
) -> DataFrame:
    """Store each list's latest version if it is newer than the list's row in `manifest`.

    Returns the manifest rows that would publish them, with source and licence from
    `source_metadata`.
    """
    watermarks = manifest.dropna(subset="run_id").withColumnRenamed(
        "processed_at", "run_ts"
    )
    version_keys = materialize(
        versions.filter_after_watermark(versions.newest(accepted), watermarks)
    )
    source_metadata = source_metadata.select(
        "list_name", "url", "license", "license_url"
    )
    lists = version_keys.withColumnRenamed("run_ts", "processed_at").join(
        source_metadata, "list_name", "left"
    )
    return store.write_load(
        lists, versions.get_version_entries(accepted, version_keys), label
    )

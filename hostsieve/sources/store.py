"""Table-based storage for list entries, the manifest, alerts, notices and the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.operators import versions
from hostsieve.scale.joins import PUSHED_KEYS, salted_join
from hostsieve.scale.sizing import deduplicate_and_sort
from hostsieve.session import configure
from hostsieve.sources.commits import AppendTable, KeyedTable
from hostsieve.sources.event_log import EventLog

ENTRIES_SCHEMA = "list_name STRING, domain STRING, load STRING"
MANIFEST_SCHEMA = (
    "list_name STRING, url STRING, license STRING, license_url STRING, processed_at TIMESTAMP, "
    "run_id BIGINT, n_entries BIGINT, load STRING"
)
ALERTS_SCHEMA = f"{schemas.ALERT_ISSUES}, opened_run_id BIGINT, closing_note STRING"
NOTICES_SCHEMA = (
    "list_name STRING, kind STRING, run_id BIGINT, run_ts TIMESTAMP, action STRING, title STRING, "
    "notify STRING, url STRING, evidence STRING, note STRING, body STRING"
)
LAST_RUNS_SCHEMA = "list_name STRING, run_ts TIMESTAMP, run_id BIGINT"

# Above this many loads, it is cheaper to query the manifest first and prune unreferenced loads.
_SMALL_LOAD_COUNT = 2


def get_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert issue table. Issues opened by a run have `opened_run_id` but no `issue_id`."""
    return KeyedTable(
        spark, path, ALERTS_SCHEMA, ["title", "issue_id", "opened_run_id"]
    )


class ListStore:
    """A directory of Parquet tables that stores the published lists.

    A list is published once it has a manifest row, which references the `load` containing its
    entries. Entries are written before manifest rows, so all lists in a load are updated atomically
    and data for other lists is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path
        self.manifest = KeyedTable(
            spark, f"{path}/manifest", MANIFEST_SCHEMA, ["list_name"]
        )
        self.alerts = get_alert_table(spark, f"{path}/alerts")
        self.notices = AppendTable(spark, f"{path}/notices", NOTICES_SCHEMA)
        self.run_log = EventLog(
            spark, f"{path}/run_log", schemas.RUN_LOG, "run_ts", "list_name"
        )
        self.last_runs = KeyedTable(
            spark, f"{path}/last_runs", LAST_RUNS_SCHEMA, ["list_name"]
        )
        self._entries = AppendTable(spark, f"{path}/entries", ENTRIES_SCHEMA)

    def publish(
        self,
        lists_df: DataFrame,
        entries_df: DataFrame,
        label: str,
        n_lines: int | None = None,
    ) -> DataFrame:
        """Fully replace the entries of each list in `lists_df` and return the new manifest rows.

        `lists_df` has `list_name` and, optionally, the manifest's provenance columns. `label` is an
        idempotency key for one input: reusing it only completes an interrupted publish. Pass
        `n_lines`, the number of source lines, to avoid counting `entries_df`.
        """
        manifest_df = self.write_load(lists_df, entries_df, label, n_lines)
        return self.manifest.upsert(manifest_df, label).drop("deleted")

    def write_load(
        self,
        lists_df: DataFrame,
        entries_df: DataFrame,
        label: str,
        n_lines: int | None = None,
    ) -> DataFrame:
        """Write entries without publishing them, and return their uncommitted manifest rows."""
        # Cluster by list name so selective reads can skip files and pages using Parquet
        # statistics, while a large list can still span many files.
        clustered_df = deduplicate_and_sort(
            entries_df.select("list_name", "domain"), n_lines
        )
        committed_df = self._entries.append(
            clustered_df.withColumn("load", F.lit(label)), label
        )
        counts_df = committed_df.groupBy("list_name").agg(
            F.count("*").alias("n_entries")
        )
        manifest_df = lists_df.join(counts_df, "list_name", "left").fillna(
            {"n_entries": 0}
        )
        return manifest_df.withColumn("load", F.lit(label))

    def entries(self, manifest_df: DataFrame | None = None) -> DataFrame:
        """Return each `domain` joined to its row in `manifest_df` (default: the current manifest).

        Unreferenced loads are pruned, and for small selections the list name filter is pushed down
        to the scan.
        """
        if manifest_df is None and len(self._entries.commits()) <= _SMALL_LOAD_COUNT:
            return salted_join(
                self._entries.read(), self.manifest.read(), ["list_name", "load"]
            )
        manifest_df = self.manifest.read() if manifest_df is None else manifest_df
        key_rows = manifest_df.select("list_name", "load").take(PUSHED_KEYS + 1)
        if len(key_rows) <= PUSHED_KEYS:
            entries_df = self._entries.read({row.load for row in key_rows})
            entries_df = entries_df.filter(
                F.col("list_name").isin([row.list_name for row in key_rows])
            )
        else:
            entries_df = self._entries.read(
                [load for (load,) in manifest_df[["load"]].distinct().collect()]
            )
        return salted_join(entries_df, manifest_df, ["list_name", "load"])

    def log_runs(self, runs_df: DataFrame, label: str) -> None:
        """Append runs to the run log and advance the per-list watermarks in `last_runs`."""
        latest_runs_df = versions.newest(self.run_log.append(runs_df, label))
        watermarks_df = self.last_runs.read(
            matching=latest_runs_df.select("list_name"), before=label
        )
        self.last_runs.upsert(
            versions.filter_after_watermark(latest_runs_df, watermarks_df), label
        )

    def compact(self, label: str) -> None:
        """Copy the current entries into one new load, so that readers skip all earlier loads."""
        manifest_df = self.manifest.read()
        self.publish(
            manifest_df.drop("n_entries", "load"), self.entries(manifest_df), label
        )

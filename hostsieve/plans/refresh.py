"""Refresh published lists from accepted feeds. All other lists keep their last version."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.operators import alerts, feeds, published, versions
from hostsieve.operators.registry import build_provenance
from hostsieve.scale.scratch import (
    materialize,
    run_with_scratch_cleanup,
    create_scratch_dir,
    scratch_scope,
)
from hostsieve.session import configure
from hostsieve.sources import downloads, list_files
from hostsieve.sources.commits import AppendTable, KeyedTable
from hostsieve.sources.config import read_registry
from hostsieve.sources.http import http_get
from hostsieve.sources.store import ListStore

IMPORT_LABEL = "import"
REJECTED_FEEDS_SCHEMA = "run_id BIGINT, pos BIGINT, list_name STRING, verdict STRING"


@dataclass(frozen=True)
class Downloads:
    """The fetch status and downloaded lines of each feed in a run."""

    fetches: DataFrame
    lines: DataFrame

    @classmethod
    def fetch(
        cls, registry: DataFrame, folder: str, transport: downloads.Transport = http_get
    ) -> "Downloads":
        """Download all registered feeds into a folder, unless they are already downloaded."""
        fetches = downloads.download_feeds(registry, folder, transport)
        return cls(
            fetches, downloads.read_feed_lines(registry.sparkSession, folder, fetches)
        )

    @classmethod
    def replay(
        cls, registry: DataFrame, folder: str, responses: DataFrame
    ) -> "Downloads":
        """Like `fetch`, but use a table of recorded responses instead of the network."""
        replayed = downloads.replay_feeds(registry, responses, folder)
        bodies = replayed.filter(F.col("http_status") == 200).select(
            "list_name", "body"
        )
        return cls(replayed.drop("body"), versions.split_lines(bodies))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Downloads":
        """Load a folder's `NAME.txt` files as downloads. Feeds without a file count as failed."""
        fetches = downloads.infer_fetches_from_folder(spark, folder)
        return cls(fetches, downloads.read_feed_lines(spark, folder))


@dataclass(frozen=True)
class RefreshRun:
    """A single refresh run. Its ID and timestamp are inputs, so reruns are deterministic."""

    registry: DataFrame
    downloads: Downloads
    run_at: datetime
    run_id: int
    notify: str | None = None

    @property
    def label(self) -> str:
        """The commit label for this run's table writes."""
        return f"run-{self.run_id}"

    @cached_property
    def verdicts(self) -> DataFrame:
        """The validation verdict for each source, materialized before anything is published."""
        return materialize(
            feeds.verdicts(self.registry, self.downloads.fetches, self.downloads.lines)
        )

    @cached_property
    def n_lines(self) -> int:
        """The number of downloaded lines, which determines the number of publishing tasks."""
        return self.downloads.lines.count()

    def manifest(self) -> DataFrame:
        """Return the provenance of each accepted list."""
        accepted = feeds.filter_by_verdict(
            build_provenance(self.registry, self.run_at), self.verdicts
        )
        return accepted.withColumn("run_id", F.lit(self.run_id))

    def entries(self) -> DataFrame:
        """Return the entries of the accepted lists, which may contain duplicates."""
        return feeds.get_accepted_entries(self.downloads.lines, self.verdicts)

    def alert_actions(self, issues: DataFrame) -> DataFrame:
        """Return this run's tracker actions for `issues`, including the body of each new alert."""
        samples = feeds.sample_invalid_lines(self.downloads.lines, self.verdicts)
        actions = alerts.decide_actions(self.verdicts, issues)
        return alerts.add_alert_body(
            actions, self.registry, self.downloads.fetches, samples, self.notify
        )


def refresh_folder(
    spark: SparkSession,
    registry_file: str,
    list_folder: str,
    run_at: datetime,
    prefetched: Downloads | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Publish a cleaned file per accepted feed and return the rejected feeds with their `verdict`.

    Feeds are downloaded unless `prefetched` is provided. An invalid registry raises `ConfigError`
    before anything is fetched. If `report_folder` is set, the rejected feeds are also appended to a
    table there.
    """

    def job() -> DataFrame:
        registry = read_registry(spark, registry_file)
        fetched = prefetched or Downloads.fetch(
            registry, create_scratch_dir(spark, "downloads")
        )
        run = RefreshRun(registry, fetched, run_at, int(run_at.timestamp()))
        rejected = _publish_files(run, list_folder).filter(F.col("problem").isNotNull())
        rejected = rejected.select(
            "pos", "list_name", F.col("problem").alias("verdict")
        )
        if report_folder:
            report = AppendTable(spark, report_folder, REJECTED_FEEDS_SCHEMA)
            report.append(rejected.withColumn("run_id", F.lit(run.run_id)), run.label)
        return rejected

    return run_with_scratch_cleanup(configure(spark), job)


def fetch_and_publish(
    registry_file: str,
    list_folder: str,
    issues: KeyedTable,
    run_id: int,
    run_at: datetime,
    download_folder: str,
    transport: downloads.Transport = http_get,
    notify: str | None = None,
    recorded: DataFrame | None = None,
) -> DataFrame:
    """Run the automated pipeline: download, validate, publish list files and reconcile alerts.

    Returns each source's `verdict` and any `problem` that prevented writing its new file. Files are
    written first, so an alert closes only after its list is republished. Downloads are persisted
    under `download_folder`, so a restart with the same `run_id` validates the same bytes and is
    idempotent. If `recorded` responses are provided, they are used instead of the network.
    """
    spark = configure(issues.spark)
    run_folder = f"{download_folder}/run-{run_id}"

    def job() -> DataFrame:
        registry = read_registry(spark, registry_file)
        if recorded is None:
            fetched = Downloads.fetch(registry, run_folder, transport)
        else:
            fetched = Downloads.replay(registry, run_folder, recorded)
        run = RefreshRun(registry, fetched, run_at, run_id, notify)
        report = _publish_files(run, list_folder)
        existing_issues = issues.read(before=run.label)
        is_action_allowed = (F.col("action") != "close") | list_files.fits_file_name(
            F.col("list_name")
        )
        actions = materialize(
            run.alert_actions(existing_issues).filter(is_action_allowed)
        )
        issues.upsert(
            _build_issue_updates(
                _filter_actioned_issues(existing_issues, actions), actions, run
            ),
            run.label,
        )
        return report

    return run_with_scratch_cleanup(spark, job)


def import_lines(store: ListStore, lines: DataFrame) -> None:
    """Initialize a store from the lines of published files. Subsequent imports are no-ops."""
    entries = published.extract_entry_lines(lines)
    store.publish(published.manifest(lines), entries, IMPORT_LABEL, lines.count())


def import_folder(store: ListStore, list_folder: str) -> None:
    """Initialize a store from a folder of published files, deriving list names from file names."""
    with scratch_scope(store.spark):
        lines = list_files.read_list_files(store.spark, list_folder)
        names = list_files.list_names(store.spark, list_folder)
        manifest = names.join(published.manifest(lines), "list_name", "left")
        store.publish(manifest, published.extract_entry_lines(lines), IMPORT_LABEL)


def import_issues(table: KeyedTable, issues: DataFrame) -> None:
    """Initialize an alert table from an issue tracker export."""
    table.upsert(issues, IMPORT_LABEL)


def refresh_store(store: ListStore, run: RefreshRun) -> None:
    """Replace the accepted lists in a store, leaving all other lists unchanged."""
    store.publish(run.manifest(), run.entries(), run.label, run.n_lines)


def run_daily_refresh(store: ListStore, run: RefreshRun) -> DataFrame:
    """Refresh a store, update its alerts and run log, and report the outcome for each source.

    Lists are published first, so an alert closes only after its list is republished. Each step
    reads the store's pre-run snapshot, so a restart is idempotent and returns the same report.
    """

    def job() -> DataFrame:
        refresh_store(store, run)
        issues = store.alerts.read(before=run.label)
        actions = materialize(run.alert_actions(issues))
        store.alerts.upsert(_build_issue_updates(issues, actions, run), run.label)
        run_columns = {"run_id": F.lit(run.run_id), "run_ts": F.lit(run.run_at)}
        store.log_runs(verdicts.withColumns(run_columns), run.label)
        return _build_run_report(store, run, verdicts, actions)

    # The verdicts are cached on the run, so materialize them outside this job's scratch scope.
    verdicts = run.verdicts.filter(F.col("list_name").isNotNull()).select(
        "list_name", "verdict"
    )
    return run_with_scratch_cleanup(store.spark, job)


def _publish_files(run: RefreshRun, list_folder: str) -> DataFrame:
    """Write the accepted lists' files and return the verdicts, with a `problem` if not written."""
    write_failures = list_files.write_list_files(
        run.manifest(), run.entries(), list_folder, run.n_lines
    )
    problem = F.coalesce("problem", F.nullif("verdict", F.lit("ok"))).alias("problem")
    return run.verdicts.join(write_failures, "list_name", "left").select(
        *run.verdicts.columns, problem
    )


def _filter_actioned_issues(issues: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the issues referenced by `actions`.

    In a shared tracker, older issues with the same title belong to other users.
    """
    title_matches = issues.join(
        actions.select("title", F.col("issue_id").alias("newest")), "title"
    )
    return title_matches.filter(F.col("issue_id").eqNullSafe(F.col("newest"))).drop(
        "newest"
    )


def _build_issue_updates(
    issues: DataFrame, actions: DataFrame, run: RefreshRun
) -> DataFrame:
    run_ts = F.lit(run.run_at)
    opened = actions.filter(F.col("action") == "open").select(
        "title",
        "body",
        F.lit("open").alias("state"),
        run_ts.alias("opened_at"),
        F.lit(run.run_id).alias("opened_run_id"),
    )
    close_actions = actions.filter(F.col("action") == "close").select(
        "title", alerts.closing_note()
    )
    closed = (
        issues.filter(F.col("state") == "open")
        .drop("closing_note")
        .join(close_actions, "title")
        .withColumns({"state": F.lit("closed"), "closed_at": run_ts})
    )
    return closed.unionByName(opened, allowMissingColumns=True)


def _build_run_report(
    store: ListStore, run: RefreshRun, verdicts: DataFrame, actions: DataFrame
) -> DataFrame:
    def get_entry_counts(manifest: DataFrame, alias: str) -> DataFrame:
        return manifest.select("list_name", F.col("n_entries").alias(alias))

    alert_columns = [f"{kind}_alert" for kind in alerts.ALERT_KINDS]
    actions_by_list = actions.groupBy("list_name").agg(
        *(
            F.max(F.when(F.col("kind") == kind, F.col("action"))).alias(name)
            for kind, name in zip(alerts.ALERT_KINDS, alert_columns)
        )
    )
    was_published = F.col("n_old").isNotNull()
    outcome = (
        F.when(
            F.col("verdict") == "ok",
            F.when(was_published, "replaced").otherwise("created"),
        )
        .when(was_published, "kept")
        .otherwise("absent")
    )
    return (
        verdicts.join(
            get_entry_counts(store.manifest.read(before=run.label), "n_old"),
            "list_name",
            "left",
        )
        .join(
            get_entry_counts(store.manifest.written(run.label), "n_new"),
            "list_name",
            "left",
        )
        .join(actions_by_list, "list_name", "left")
        .select(
            "list_name",
            "verdict",
            outcome.alias("outcome"),
            F.coalesce("n_new", "n_old", F.lit(0)).alias("n_entries"),
            *alert_columns,
        )
    )

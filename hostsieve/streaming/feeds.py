"""Streaming jobs over feed versions, where each row holds one complete download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.functions.feeds import extract_invalid_lines
from hostsieve.functions.text import defang
from hostsieve.operators import alerts, merge, versions
from hostsieve.operators.registry import get_source_metadata
from hostsieve.operators.versions import VERSION_KEY
from hostsieve.plans.archive import publish_latest_versions
from hostsieve.scale.scratch import materialize
from hostsieve.settings import SAMPLE_LINES
from hostsieve.sources.commits import AppendTable, KeyedTable
from hostsieve.sources.config import read_registry
from hostsieve.sources.store import ListStore
from hostsieve.streaming.runner import FileStreamSource

RULE_COUNTS_SCHEMA = "domain STRING, n_lists BIGINT"
RULE_CHANGES_SCHEMA = "batch_no BIGINT, domain STRING, change STRING"
FIRST_SEEN_SCHEMA = "domain STRING, first_listed_at TIMESTAMP, list_name STRING"


def stream_feeds_to_store(
    source: FileStreamSource,
    store: ListStore,
    registry_file: str | None = None,
    notify: str | None = None,
) -> None:
    """Publish the latest valid version of each list, and update the alerts and the run log.

    Each batch reloads sources and licences from the registry; unregistered lists keep their
    existing metadata. Every version is logged once with its verdict. A version that arrives after
    a later run of its list, in the same batch or another, does not open or close an alert.

    Each alert opening (which mentions `notify`) and closing is appended once to the store's
    `notices`. That table is append-only, so a delivery service can consume it incrementally.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        runs = materialize(batch.drop("domains").distinct())
        list_names = runs.select("list_name").distinct()
        metadata = store.manifest.read(matching=list_names, before=label)
        if registry_file:
            registered = get_source_metadata(read_registry(store.spark, registry_file))
            unregistered = metadata.join(registered, "list_name", "left_anti")
            metadata = materialize(
                registered.union(unregistered.select(*registered.columns))
            )
        publish_latest_versions(
            store, batch.filter(F.col("verdict") == "ok"), label, metadata
        )

        high_watermarks = store.last_runs.read(matching=list_names, before=label)
        new_runs = materialize(versions.filter_after_watermark(runs, high_watermarks))
        issues = store.alerts.read(
            alerts.explode_alert_kinds(new_runs)[["title"]].distinct(), before=label
        )
        new_notices = materialize(
            alerts.notices(
                versions.drop_out_of_order_runs(new_runs), issues, metadata, notify
            )
        )
        store.alerts.upsert(alerts.get_changed_issues(issues, new_notices), label)
        store.notices.append(new_notices, label)

        late_periods = runs.join(new_runs, VERSION_KEY, "left_anti").select(
            store.run_log.period_of("run_ts")
        )
        logged_runs = store.run_log.read_periods(late_periods, without=label)
        store.log_runs(runs.join(logged_runs, VERSION_KEY, "left_anti"), label)

    first_invalid_lines = F.slice(extract_invalid_lines(F.col("body")), 1, SAMPLE_LINES)
    samples = F.when(
        F.col("verdict") == "invalid_syntax", F.transform(first_invalid_lines, defang)
    )
    validated = versions.validate_downloads(
        source.read(store.spark, schemas.FEED_VERSIONS)
    )
    source.process(validated.withColumn("samples", samples).drop("body"), process_batch)


class MergedRules:
    """A ruleset merged from all lists, with a changelog (`changes`) that subscribers can replay."""

    def __init__(self, spark: SparkSession, path: str):
        self.lists = ListStore(spark, f"{path}/lists")
        self.rules = KeyedTable(spark, f"{path}/rules", RULE_COUNTS_SCHEMA, ["domain"])
        self.changes = AppendTable(spark, f"{path}/changes", RULE_CHANGES_SCHEMA)

    def follow(self, source: FileStreamSource) -> None:
        """Maintain the number of lists containing each domain, deleting a rule when it reaches 0."""
        feed_versions = source.read(self.lists.spark, schemas.FEED_VERSIONS)
        source.process(versions.get_accepted_versions(feed_versions), self._apply)

    def _apply(self, accepted_versions: DataFrame, label: str) -> None:
        new_versions = publish_latest_versions(self.lists, accepted_versions, label)
        old_versions = merge.select_lists(
            self.lists.manifest.read(before=label), new_versions
        )
        signed_versions = new_versions.withColumn("step", F.lit(1)).unionByName(
            old_versions.withColumn("step", F.lit(-1))
        )
        deltas = (
            self.lists.entries(signed_versions)
            .groupBy("domain")
            .agg(F.sum("step").alias("step"))
        )
        deltas = materialize(deltas.filter(F.col("step") != 0))
        updates = materialize(
            deltas.join(
                self.rules.read(deltas.select("domain"), before=label), "domain", "left"
            )
            .withColumn("is_new", F.col("n_lists").isNull())
            .withColumn("n_lists", F.coalesce("n_lists", F.lit(0)) + F.col("step"))
            .withColumn("deleted", F.col("n_lists") == 0)
        )
        rule_changes = updates.filter("is_new OR deleted").select(
            F.lit(len(self.changes.commits())).alias("batch_no"),
            "domain",
            F.when(F.col("deleted"), "removed").otherwise("added").alias("change"),
        )
        self.changes.append(rule_changes, label)
        self.rules.upsert(updates, label)


def track_new_domains(
    source: FileStreamSource, entries: DataFrame, output_path: str
) -> DataFrame:
    """Maintain and return the first-seen record of each domain that is not in `entries`."""
    spark = entries.sparkSession
    table = KeyedTable(spark, output_path, FIRST_SEEN_SCHEMA, ["domain"])
    known_domains = materialize(entries.select("domain").distinct())
    first_seen = (
        versions.explode_domains(
            versions.get_accepted_versions(source.read(spark, schemas.FEED_VERSIONS))
        )
        .join(known_domains, "domain", "left_anti")
        .groupBy("domain")
        .agg(
            F.min(
                F.struct(F.col("run_ts").alias("first_listed_at"), "list_name")
            ).alias("first")
        )
        .select("domain", "first.*")
    )
    source.process(first_seen, table.upsert, output_mode="update")
    return table.read()

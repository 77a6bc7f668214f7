"""Streaming jobs over run outcomes: failure alerts and stale list detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.functions.times import hours_between
from hostsieve.operators import alerts
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.scale.spans import merge_spans
from hostsieve.sources.commits import AppendTable, KeyedTable
from hostsieve.sources.event_log import EventLog
from hostsieve.streaming.runner import FileStreamSource

ALERTS_SCHEMA = (
    "list_name STRING, kind STRING, opened_run_id BIGINT, opened_at TIMESTAMP, "
    "closed_at TIMESTAMP, n_failures BIGINT"
)
LATEST_RUNS_SCHEMA = "list_name STRING, latest_run TIMESTAMP"
FRESH_SPANS_SCHEMA = "list_name STRING, started_at TIMESTAMP, ended_at TIMESTAMP"
GAPS_SCHEMA = (
    "list_name STRING, last_ok_at TIMESTAMP, recovered_at TIMESTAMP, gap_hours DOUBLE"
)


def track_alerts(
    spark: SparkSession, source: FileStreamSource, output_path: str
) -> DataFrame:
    """Maintain and return the full alert history.

    A late outcome can split or backdate an alert, so outcomes are retained. Each batch replays
    them only for the lists it contains, starting from each list's earliest new outcome. An alert
    already open at that time is carried forward, so its age does not increase the data read.
    """
    log = EventLog(
        spark, f"{output_path}/outcomes", schemas.RUN_LOG, "run_ts", "list_name"
    )
    latest_runs_table = KeyedTable(
        spark, f"{output_path}/latest", LATEST_RUNS_SCHEMA, ["list_name"]
    )
    alerts_table = KeyedTable(
        spark,
        f"{output_path}/alerts",
        ALERTS_SCHEMA,
        ["list_name", "kind", "opened_run_id"],
    )
    replay_start = F.col("since")

    def process_batch(batch: DataFrame, label: str) -> None:
        log.append(batch, label)
        batch_ranges = batch.groupBy("list_name").agg(
            F.min("run_ts").alias("since"), F.max("run_ts").alias("until")
        )
        list_names = batch_ranges.select("list_name")
        replay_ranges = materialize(
            batch_ranges.join(
                latest_runs_table.read(list_names, before=label), "list_name", "left"
            ).select(
                "list_name",
                "since",
                F.greatest("until", "latest_run").alias("latest_run"),
            )
        )
        latest_runs_table.upsert(replay_ranges, label)
        periods = F.explode(
            F.sequence(log.period_of("since"), log.period_of("latest_run"))
        )
        logged_runs = log.read_keys(
            replay_ranges.withColumn("period", periods), without=label
        )
        logged_runs = lookup_join(logged_runs, replay_ranges, "list_name").filter(
            F.col("run_ts") >= replay_start
        )
        previous_runs = materialize(logged_runs.select(*batch.columns).distinct())
        current_runs = materialize(previous_runs.union(batch).distinct())
        overlaps_replay = F.col("closed_at").isNull() | (
            F.col("closed_at") >= replay_start
        )
        affected_alerts = lookup_join(
            alerts_table.read(list_names, before=label), replay_ranges, "list_name"
        ).filter(overlaps_replay)
        carried_alerts = affected_alerts.filter(F.col("opened_at") < replay_start)
        carried_keys = carried_alerts.select(
            "list_name", "kind", F.lit(0).alias("stretch")
        )
        new_alerts = alerts.compute_alert_intervals(current_runs).join(
            carried_keys, carried_keys.columns, "left_anti"
        )
        updated_alerts = _reconcile_open_alerts(
            carried_alerts, previous_runs, current_runs
        ).unionByName(new_alerts, allowMissingColumns=True)
        alerts_table.replace(affected_alerts, updated_alerts, label)

    source.process(source.read(spark, schemas.RUN_LOG), process_batch)
    return alerts_table.read()


def track_stale_feeds(
    spark: SparkSession,
    source: FileStreamSource,
    output_path: str,
    max_gap: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Maintain and return the intervals longer than `max_gap` in which a list had no successful run.

    The state is each list's freshness spans, which late successes can only extend or merge. Gaps
    lie between consecutive spans, and between the last span and the latest run across all lists.
    """
    spans_table = KeyedTable(
        spark, f"{output_path}/fresh", FRESH_SPANS_SCHEMA, ["list_name", "started_at"]
    )
    latest_run_table = AppendTable(
        spark, f"{output_path}/clock", "latest_run TIMESTAMP"
    )
    gaps_table = KeyedTable(
        spark, f"{output_path}/gaps", GAPS_SCHEMA, ["list_name", "last_ok_at"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        successes = batch.filter(F.col("verdict") == "ok").select(
            "list_name", "run_ts", "run_ts"
        )
        existing_spans = spans_table.read(
            matching=successes.select("list_name").distinct()
        )
        spans_table.replace(
            existing_spans,
            merge_spans(existing_spans.union(successes), "list_name", max_gap),
            label,
        )
        previous_latest_run = latest_run_table.read(
            list(latest_run_table.commits())[-1:]
        )
        run_timestamps = previous_latest_run.union(batch.select("run_ts"))
        latest_run = latest_run_table.append(
            run_timestamps.agg(F.max("latest_run").alias("latest_run")), label
        )
        gaps_table.replace(
            gaps_table.read(),
            _find_refresh_gaps(spans_table.read(), latest_run, max_gap),
            label,
        )

    source.process(source.read(spark, schemas.RUN_LOG).drop("run_id"), process_batch)
    return gaps_table.read()


def _reconcile_open_alerts(
    open_alerts: DataFrame, previous_runs: DataFrame, current_runs: DataFrame
) -> DataFrame:
    """Update the close time and failure count of alerts that were open at the replay start."""

    def summarize_until_first_success(runs: DataFrame, output_col: str) -> DataFrame:
        run_key = F.struct("run_ts", "run_id")
        first_success = F.col("success")
        successes = runs.filter(F.col("verdict") == "ok").groupBy("list_name")
        runs = lookup_join(
            runs, successes.agg(F.min(run_key).alias("success")), "list_name", "left"
        )
        summary = F.struct(
            F.count_if("raises").alias("n"), F.max("success.run_ts").alias("at")
        )
        runs_until_success = alerts.explode_alert_kinds(
            runs.filter(first_success.isNull() | (run_key <= first_success))
        )
        return runs_until_success.groupBy("list_name", "kind").agg(
            summary.alias(output_col)
        )

    failure_delta = F.coalesce("now.n", F.lit(0)) - F.coalesce("before.n", F.lit(0))
    return (
        open_alerts.join(
            summarize_until_first_success(previous_runs, "before"),
            ["list_name", "kind"],
            "left",
        )
        .join(
            summarize_until_first_success(current_runs, "now"),
            ["list_name", "kind"],
            "left",
        )
        .withColumn("closed_at", F.col("now.at"))
        .withColumn("n_failures", F.col("n_failures") + failure_delta)
    )


def _find_refresh_gaps(
    spans: DataFrame, latest_run: DataFrame, max_gap: timedelta
) -> DataFrame:
    # Spans are more than `max_gap` apart, so each list's window partition stays small.
    next_start = F.lead("started_at").over(
        Window.partitionBy("list_name").orderBy("started_at")
    )
    gap_hours = hours_between(
        F.col("last_ok_at"), F.coalesce("recovered_at", latest_run.scalar())
    )
    return (
        spans.select("list_name", "ended_at", next_start)
        .toDF("list_name", "last_ok_at", "recovered_at")
        .withColumn("gap_hours", gap_hours)
        .filter(F.col("gap_hours") > max_gap / timedelta(hours=1))
    )

"""Streaming jobs that match connections against a static set of lists."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.functions.times import subtract_duration, utc_hour
from hostsieve.operators import matching
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.scale.spans import merge_spans, assign_buckets_to_spans, time_bucket
from hostsieve.sources.commits import KeyedTable
from hostsieve.sources.event_log import HOURLY, EventLog
from hostsieve.streaming.runner import FileStreamSource

HOURLY_HITS_SCHEMA = "window_start TIMESTAMP, rule STRING, n_connections BIGINT"
HITS_SCHEMA = "conn_id BIGINT, client_id BIGINT, seen_at TIMESTAMP, rule STRING"
BURSTS_SCHEMA = (
    "client_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, n_connections BIGINT, "
    "n_rules BIGINT"
)


class HitLog:
    """A deduplicated `log` of blocked connections, each with its longest matching rule."""

    def __init__(self, entries: DataFrame, path: str):
        self.log = EventLog(
            entries.sparkSession, path, HITS_SCHEMA, "seen_at", "client_id", HOURLY
        )
        self._rules = materialize(matching.normalize_rules(entries))

    def record(self, traffic: DataFrame, label: str) -> DataFrame:
        """Append and return the blocked connections that have not already been logged.

        Unlike stream-level deduplication, this keeps no state for allowed connections and removes
        duplicates before the shuffle.
        """
        blocked = matching.find_blocked_connections(traffic, self._rules)
        logged_hits = self.log.read_periods(
            traffic.select(self.log.period_of("seen_at")), without=label
        )
        return self.log.append(blocked.join(logged_hits, "conn_id", "left_anti"), label)


def count_blocked_connections(
    source: FileStreamSource, entries: DataFrame, output_path: str
) -> DataFrame:
    """Maintain and return blocked connection counts per rule and UTC hour."""
    spark = entries.sparkSession
    hit_log = HitLog(entries, f"{output_path}/hits")
    table = KeyedTable(
        spark, f"{output_path}/hourly", HOURLY_HITS_SCHEMA, ["window_start", "rule"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        counts = (
            hit_log.record(batch, label)
            .groupBy(utc_hour(F.col("seen_at")).alias("window_start"), "rule")
            .agg(F.count("*").alias("n_connections"))
        )
        table.add(counts, label)

    source.process(source.read(spark, schemas.TRAFFIC).drop("process"), process_batch)
    return table.read()


def track_bursts(
    source: FileStreamSource,
    entries: DataFrame,
    output_path: str,
    max_gap: timedelta = timedelta(seconds=300),
    min_connections: int = 3,
) -> DataFrame:
    """Maintain and return each client's bursts of blocked connections.

    A late connection can merge two bursts, so blocked connections are retained. Each batch
    re-sessionizes them only for the clients it contains and the time ranges it can affect.
    """
    spark = entries.sparkSession
    hit_log = HitLog(entries, f"{output_path}/hits")
    period_of = hit_log.log.period_of
    table = KeyedTable(
        spark, f"{output_path}/bursts", BURSTS_SCHEMA, ["client_id", "started_at"]
    )
    # A session with too few connections to be stored as a burst cannot extend further than this.
    lookback = max_gap * max(min_connections - 1, 1)

    def process_batch(batch: DataFrame, label: str) -> None:
        new_hits = hit_log.record(batch, label)
        batch_ranges = materialize(
            new_hits.groupBy("client_id", period_of("seen_at"))
            .agg(
                subtract_duration(F.min("seen_at"), lookback),
                subtract_duration(F.max("seen_at"), -lookback),
            )
            .toDF("client_id", "period", "since", "until")
            .drop("period")
        )
        existing_bursts = table.read(
            matching=batch_ranges.select("client_id").distinct()
        )
        overlaps_range = (F.col("ended_at") >= F.col("since")) & (
            F.col("started_at") <= F.col("until")
        )
        affected_bursts = materialize(
            lookup_join(existing_bursts, batch_ranges, "client_id")
            .filter(overlaps_range)
            .select(*existing_bursts.columns)
            .distinct()
        )
        periods = F.explode(F.sequence(period_of("since"), period_of("until")))
        replay_ranges = batch_ranges.union(
            affected_bursts.select("client_id", "started_at", "ended_at")
        )
        replay_ranges = materialize(
            merge_spans(
                replay_ranges.toDF("client_id", "started_at", "ended_at"),
                "client_id",
                max_gap,
            )
            .toDF(*batch_ranges.columns)
            .withColumn("period", periods)
        )
        candidate_hits = hit_log.log.read_keys(
            replay_ranges, without=label
        ).unionByName(new_hits)
        candidate_hits = candidate_hits.withColumn("period", period_of("seen_at"))
        hits_in_range = lookup_join(
            candidate_hits, replay_ranges, ["client_id", "period"]
        ).filter(F.col("seen_at").between(F.col("since"), F.col("until")))
        table.replace(
            affected_bursts, bursts(hits_in_range, max_gap, min_connections), label
        )

    traffic = source.read(spark, schemas.TRAFFIC).filter(F.col("client_id").isNotNull())
    source.process(traffic.drop("process"), process_batch)
    return table.read()


def bursts(hits: DataFrame, max_gap: timedelta, min_connections: int) -> DataFrame:
    """Sessionize each client's blocked connections into bursts with gaps of at most `max_gap`."""
    seen_at = F.col("seen_at")
    bucket_stats = materialize(
        hits.groupBy(
            "client_id", time_bucket(seen_at, max_gap).alias("cell"), "rule"
        ).agg(
            F.min(seen_at).alias("started_at"),
            F.max(seen_at).alias("ended_at"),
            F.count("*").alias("n_connections"),
        )
    )
    spans = assign_buckets_to_spans(bucket_stats, "client_id", max_gap).select(
        "client_id", "cell", "span"
    )
    return (
        lookup_join(bucket_stats, spans, ["client_id", "cell"])
        .groupBy("client_id", "span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_connections").alias("n_connections"),
            F.count_distinct("rule").alias("n_rules"),
        )
        .filter(F.col("n_connections") >= min_connections)
        .drop("span")
    )

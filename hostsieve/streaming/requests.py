"""Streaming job over merge requests, for monitoring the endpoint's load and errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.functions.times import utc_hour
from hostsieve.operators import requests
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.sources.commits import KeyedTable
from hostsieve.sources.event_log import HOURLY, EventLog
from hostsieve.streaming.runner import FileStreamSource

OUTCOMES_SCHEMA = (
    "request_id BIGINT, window_start TIMESTAMP, outcome STRING, client_id BIGINT"
)
HOURLY_REQUESTS_SCHEMA = (
    "window_start TIMESTAMP, outcome STRING, n_requests BIGINT, n_clients BIGINT"
)

_WINDOW_KEYS = ["window_start", "outcome"]


def count_requests(
    source: FileStreamSource, published_lists: DataFrame, output_path: str
) -> DataFrame:
    """Maintain and return request and distinct client counts per UTC hour and `outcome`.

    An exact distinct count requires retaining client IDs. They are stored as table rows rather
    than as a set in per-window state, and each batch recomputes the windows it affects.
    """
    spark = published_lists.sparkSession
    list_names = materialize(published_lists)
    log = EventLog(
        spark,
        f"{output_path}/outcomes",
        OUTCOMES_SCHEMA,
        "window_start",
        "request_id",
        HOURLY,
    )
    table = KeyedTable(
        spark, f"{output_path}/hourly", HOURLY_REQUESTS_SCHEMA, _WINDOW_KEYS
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = batch.withColumn("window_start", utc_hour(F.col("requested_at")))
        logged_outcomes = log.read_periods(
            batch.select(log.period_of("window_start")), without=label
        )
        new_outcomes = log.append(
            requests.outcomes(batch.distinct(), list_names)
            .withColumn("outcome", F.coalesce("error", F.lit("ok")))
            .join(logged_outcomes, "request_id", "left_anti"),
            label,
        )
        affected_windows = new_outcomes.select(*_WINDOW_KEYS).distinct()
        counts = (
            lookup_join(
                logged_outcomes.unionByName(new_outcomes),
                affected_windows,
                _WINDOW_KEYS,
                "left_semi",
            )
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.count("*").alias("n_requests"),
                F.count_distinct("client_id").alias("n_clients"),
            )
        )
        table.upsert(counts, label)

    source.process(source.read(spark, schemas.REQUESTS), process_batch)
    return table.read()

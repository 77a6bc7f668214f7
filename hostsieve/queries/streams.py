"""Queries that run a streaming job over a table's files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset
from hostsieve.streaming import feeds, requests, runs, traffic


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of open and closed failure alerts from a stream of run outcomes."""
    dataset = Dataset(spark, data_dir)
    return runs.track_alerts(
        spark, dataset.arrivals("run_log"), dataset.output("alerts")
    )


ALERT_STREAM_SQL = f"""WITH {views.ALERT_STEPS}
SELECT list_name, kind, max(run_id) FILTER (NOT was_open) AS opened_run_id,
       min(run_ts) AS opened_at, max(run_ts) FILTER (NOT raised) AS closed_at,
       count(*) FILTER (raised) AS n_failures
FROM (SELECT *, count(*) FILTER (NOT was_open)
                OVER (PARTITION BY list_name, kind ORDER BY run_ts, run_id) AS alert
      FROM alert_steps WHERE raised OR was_open)
GROUP BY list_name, kind, alert"""


def stale_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lists that go more than three days without a successful refresh."""
    dataset = Dataset(spark, data_dir)
    return runs.track_stale_feeds(
        spark, dataset.arrivals("run_log"), dataset.output("staleness")
    )


STALE_FEED_STREAM_SQL = f"""
SELECT list_name, last_ok_at, recovered_at,
       {views.hours("last_ok_at", "coalesce(recovered_at, latest)")} AS gap_hours
FROM (SELECT list_name, run_ts AS last_ok_at, (SELECT max(run_ts) FROM run_log) AS latest,
             lead(run_ts) OVER (PARTITION BY list_name ORDER BY run_ts) AS recovered_at
      FROM (SELECT DISTINCT list_name, run_ts FROM run_log WHERE verdict = 'ok'))
WHERE gap_hours > 72"""


def new_domain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the first-seen timestamp and list for each unpublished domain."""
    dataset = Dataset(spark, data_dir)
    versions_stream = dataset.arrivals("feed_versions")
    return feeds.track_new_domains(
        versions_stream, dataset.entries, dataset.output("sightings")
    )


NEW_DOMAIN_STREAM_SQL = f"""WITH {views.VERSIONS}, {views.ENTRIES}
SELECT domain, run_ts AS first_listed_at, list_name FROM held ANTI JOIN entries USING (domain)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY run_ts, list_name) = 1"""


def block_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a connection stream against the lists and maintain hourly hit counts per rule."""
    dataset = Dataset(spark, data_dir)
    return traffic.count_blocked_connections(
        dataset.arrivals("traffic"), dataset.entries, dataset.output("hits")
    )


BLOCK_COUNT_STREAM_SQL = f"""WITH {views.HITS}
SELECT {views.utc_hour_sql("seen_at")} AS window_start, rule, count(*) AS n_connections
FROM blocked GROUP BY ALL"""


def blocked_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize blocked connections to detect clients that repeatedly retry blocked hosts."""
    dataset = Dataset(spark, data_dir)
    return traffic.track_bursts(
        dataset.arrivals("traffic"), dataset.entries, dataset.output("bursts")
    )


BLOCKED_BURST_STREAM_SQL = f"""WITH {views.HITS},
paused AS (
    SELECT *, epoch_us(seen_at) - lag(epoch_us(seen_at))
              OVER (PARTITION BY client_id ORDER BY seen_at) > 300e6 AS starts
    FROM blocked WHERE client_id IS NOT NULL)
SELECT client_id, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS n_connections,
       count(DISTINCT rule) AS n_rules
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_id ORDER BY seen_at) AS burst
      FROM paused)
GROUP BY client_id, burst HAVING n_connections >= 3"""


def request_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the merge endpoint's request and error counts in hourly windows."""
    dataset = Dataset(spark, data_dir)
    return requests.count_requests(
        dataset.arrivals("requests"), dataset.published, dataset.output("load")
    )


REQUEST_WINDOW_STREAM_SQL = f"""WITH {views.SERVED}
SELECT {views.utc_hour_sql("requested_at")} AS window_start,
       coalesce(error, if(missing_lists IS NULL, 'ok', 'missing_lists')) AS outcome,
       count(*) AS n_requests, count(DISTINCT client_id) AS n_clients
FROM screened LEFT JOIN not_found USING (request_id) GROUP BY ALL"""

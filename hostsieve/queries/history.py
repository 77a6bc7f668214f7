"""Queries on the archive of feed versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.analytics import exposure, history
from hostsieve.operators import requests, versions
from hostsieve.plans.archive import EntryHistory
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each downloaded feed body into numbered lines."""
    downloads_df = Dataset(spark, data_dir).feed_versions.select(
        "list_name", "run_id", "body"
    )
    return versions.split_lines(downloads_df.distinct())


FEED_LINES_SQL = f"WITH {views.VERSION_LINES} SELECT * FROM version_lines"


def version_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the run log by validating every archived download."""
    n_domains = F.array_size("domains").cast("bigint").alias("n_domains")
    validated_df = versions.validate_downloads(Dataset(spark, data_dir).feed_versions)
    return validated_df.select(
        "list_name", "run_id", "run_ts", "verdict", n_domains
    ).distinct()


VERSION_VERDICTS_SQL = f"""WITH {views.VERSIONS}
SELECT list_name, run_id, run_ts, verdict, CASE WHEN verdict = 'ok' THEN n_domains END AS n_domains
FROM version_verdicts"""


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains added and removed between consecutive accepted versions of each list."""
    return history.compute_churn(Dataset(spark, data_dir).accepted_versions)


VERSION_CHURN_SQL = f"""WITH {views.VERSIONS},
kept AS (
    SELECT b.list_name, b.n, count(*) AS n_kept
    FROM held a JOIN held b ON a.list_name = b.list_name AND a.domain = b.domain AND a.n + 1 = b.n
    GROUP BY ALL)
SELECT list_name, run_id, run_ts, lag(run_id) OVER w AS previous_run_id, n_domains,
       n_domains - coalesce(n_kept, 0) AS n_added,
       lag(n_domains, 1, 0) OVER w - coalesce(n_kept, 0) AS n_removed
FROM versions LEFT JOIN kept USING (list_name, n) WINDOW w AS (PARTITION BY list_name ORDER BY n)"""


def entry_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of list entries, loaded incrementally in two batches."""
    dataset = Dataset(spark, data_dir)
    run_epoch = F.unix_seconds("run_ts")
    midpoint_df = dataset.feed_versions.agg(
        F.timestamp_seconds((F.min(run_epoch) + F.max(run_epoch)) / 2)
    )
    is_first_batch = F.col("run_ts") <= midpoint_df.scalar()
    history_table = EntryHistory(spark, dataset.output("history"))
    history_table.load(dataset.accepted_versions.filter(is_first_batch))
    history_table.load(dataset.accepted_versions.filter(~is_first_batch))
    return history_table.read()


ENTRY_INTERVALS_SQL = f"""WITH {views.VERSIONS},
stays AS (
    SELECT list_name, domain, arg_min(run_id, n) AS from_run_id, min(run_ts) AS valid_from,
           max(n) + 1 AS n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY list_name, domain ORDER BY n) AS stay
          FROM held)
    GROUP BY list_name, domain, stay)
SELECT list_name, domain, from_run_id, valid_from, run_ts AS valid_to
FROM stays LEFT JOIN versions USING (list_name, n)"""


def suspicious_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect size anomalies in valid feed versions, which may indicate truncation or tampering."""
    return history.detect_size_anomalies(Dataset(spark, data_dir).accepted_versions)


SUSPICIOUS_VERSIONS_SQL = f"""WITH {views.VERSIONS}
SELECT list_name, run_id, n_domains, baseline, if(n_domains < baseline, 'shrunk', 'swollen') AS flag
FROM (SELECT *, median(n_domains) OVER (PARTITION BY list_name ORDER BY n
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline
      FROM versions)
WHERE n > 3 AND n_domains NOT BETWEEN baseline / 2 AND baseline * 2"""


def list_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which list in each pair adds new domains first, and the median lag between them."""
    return history.compute_lead_lag(Dataset(spark, data_dir).accepted_versions)


LIST_LEAD_LAG_SQL = f"""WITH {views.VERSIONS},
adopted AS (SELECT list_name, domain, min(run_ts) AS ts FROM held GROUP BY ALL HAVING min(n) > 1)
SELECT a.list_name AS list_a, b.list_name AS list_b, count(*) AS n_shared,
       count(*) FILTER (a.ts < b.ts) AS n_a_first, count(*) FILTER (b.ts < a.ts) AS n_b_first,
       median({views.hours("a.ts", "b.ts")}) AS median_lag_hours
FROM adopted a JOIN adopted b ON a.domain = b.domain AND a.list_name < b.list_name
GROUP BY 1, 2 HAVING n_shared >= 3"""


def tamper_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers served a maliciously injected domain, and when, if ever, it was cleared."""
    dataset = Dataset(spark, data_dir)
    served_df = requests.filter_served_requests(dataset.requests, dataset.published)
    accepted_df = versions.get_accepted_versions(dataset.reviewed_versions)
    return exposure.find_exposed_clients(
        dataset.tamper_reports, accepted_df, dataset.entries, served_df
    )


TAMPER_EXPOSURE_SQL = f"""
WITH feed_versions AS (FROM reviewed_versions), {views.VERSIONS}, {views.SERVED}, {views.ENTRIES},
visits AS (
    SELECT *, lead(requested_at) OVER in_time AS next_at, row_number() OVER in_time AS nth
    FROM served WHERE client_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY client_id ORDER BY requested_at, request_id)),
delivered AS (
    SELECT client_id, requested_at, next_at, nth, list_name,
           (SELECT coalesce(max(n), 0) FROM versions v
            WHERE v.list_name = names.list_name AND run_ts <= requested_at) AS n
    FROM visits JOIN names USING (request_id))
SELECT client_id, list_name, domain, count(*) AS n_requests, min(requested_at) AS first_served_at,
       max(requested_at) AS last_served_at, arg_max_null(next_at, nth) AS cleared_at
FROM delivered
JOIN (SELECT list_name, domain, n FROM held UNION ALL SELECT *, 0 FROM entries) USING (list_name, n)
SEMI JOIN tamper_reports USING (list_name, domain)
GROUP BY ALL"""

"""Queries on failing feeds and their alerts."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import reliability
from hostsieve.operators import alerts
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset
from hostsieve.queries.validation import INVALID_SAMPLES_SQL


def alert_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the current run's verdicts to issue tracker actions: open, suppress or close."""
    dataset = Dataset(spark, data_dir)
    return dataset.current_run().alert_actions(dataset.alert_issues)


ALERT_RECONCILE_SQL = f"""WITH {views.VERDICTS}, {views.SOURCES},
kinds(kind, raised_by, prefix, problem) AS (VALUES
    ('fetch', 'fetch_error', 'Error fetching blocklist: ', ' could not be downloaded.'),
    ('format', 'invalid_syntax', 'Invalid Blocklist Format: ', ' is no plain domain list.')),
evidence AS (
    SELECT list_name, 'fetch' AS kind, 'HTTP status: ' || http_status AS text FROM fetches
    UNION ALL
    SELECT list_name, 'format',
           'First invalid lines:' || string_agg(chr(10) || sample, '' ORDER BY rank)
    FROM ({INVALID_SAMPLES_SQL}) GROUP BY list_name),
newest AS (
    SELECT title, max(issue_id) AS issue_id FROM alert_issues WHERE state = 'open' GROUP BY 1)
SELECT list_name, kind,
       CASE WHEN verdict = 'ok' THEN 'close' WHEN issue_id IS NULL THEN 'open' ELSE 'suppress'
       END AS action, title, issue_id,
       CASE WHEN action = 'open' THEN concat_ws(
           chr(10), 'The feed of ' || list_name || problem, 'URL: ' || url, text,
           'Its last good version, if there is one, stays published.') END AS body
FROM (SELECT *, prefix || list_name AS title
      FROM verdicts JOIN kinds ON verdict IN ('ok', raised_by))
LEFT JOIN newest USING (title) JOIN sources USING (list_name)
LEFT JOIN evidence USING (list_name, kind) WHERE verdict <> 'ok' OR issue_id IS NOT NULL"""


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct all alert actions by replaying the run log."""
    return alerts.history(Dataset(spark, data_dir).run_log)


ALERT_HISTORY_SQL = f"""WITH {views.ALERT_STEPS}
SELECT list_name, kind, run_id, run_ts,
       CASE WHEN NOT raised THEN 'close' WHEN was_open THEN 'suppress' ELSE 'open' END AS action
FROM alert_steps WHERE raised OR was_open"""


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate and failure streaks of each source."""
    return reliability.feed_reliability(Dataset(spark, data_dir).run_log)


FEED_RELIABILITY_SQL = """
WITH runs AS (
    SELECT *, verdict = 'ok' AS ok,
           row_number() OVER (PARTITION BY list_name ORDER BY run_ts, run_id) AS n
    FROM (SELECT DISTINCT * FROM run_log WHERE verdict IS NOT NULL))
SELECT list_name, count(*) AS n_runs, count(*) FILTER (ok) AS n_ok, n_ok / n_runs AS ok_rate,
       max(run_ts) FILTER (ok) AS last_ok_at, max(streak) AS longest_failure_streak,
       arg_max(streak, n) AS current_failure_streak
FROM (SELECT *, n - max(if(ok, n, 0)) OVER (PARTITION BY list_name ORDER BY n) AS streak FROM runs)
GROUP BY list_name"""


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect host outages from runs in which most feeds on the same host failed to download."""
    dataset = Dataset(spark, data_dir)
    return reliability.detect_host_outages(dataset.run_log, dataset.registry)


HOST_OUTAGES_SQL = f"""WITH {views.SOURCES}
SELECT {views.lower_ascii_sql("regexp_extract(url, '://([^/:?#]*)', 1)")} AS host, run_id,
       count(DISTINCT list_name) AS n_lists,
       count(DISTINCT list_name) FILTER (verdict = 'fetch_error') AS n_failed
FROM run_log JOIN sources USING (list_name) WHERE verdict IS NOT NULL AND host <> ''
GROUP BY 1, 2 HAVING n_lists >= 3 AND 5 * n_failed >= 4 * n_lists"""


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribers and presets that depend on each failed feed in the current run."""
    dataset = Dataset(spark, data_dir)
    return reliability.compute_failure_impact(
        dataset.verdicts, dataset.published, dataset.subscriptions, dataset.presets
    )


FAILURE_IMPACT_SQL = f"""
WITH {views.VERDICTS}, {views.REQUESTS}, {views.PUBLISHED}, {views.PRESETS}
SELECT list_name, verdict, if(list_name IN (FROM published), 'stale', 'unavailable') AS effect,
       (SELECT count(*) FROM subscriptions WHERE v.list_name IN lists) AS n_subscribers,
       (SELECT count(*) FROM preset_members m WHERE m.list_name = v.list_name) AS n_presets
FROM verdicts v WHERE verdict NOT IN ('ok', 'invalid_name')"""

"""Queries that match subscriber connections and allowlist entries against the blocklists."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import traffic
from hostsieve.operators import requests
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset


def traffic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match connections against all published lists and return the rule that blocks each one."""
    dataset = Dataset(spark, data_dir)
    return traffic.match_blocked_connections(dataset.traffic, dataset.entries)


TRAFFIC_MATCH_SQL = (
    f"WITH {views.HITS} SELECT conn_id, host, rule, n_lists FROM blocked"
)


def top_blocked_by_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blocked domains per process by connection count."""
    dataset = Dataset(spark, data_dir)
    return traffic.top_rules_by_process(dataset.traffic, dataset.entries)


TOP_BLOCKED_BY_PROCESS_SQL = f"""WITH {views.HITS}
SELECT process,
       (row_number() OVER (PARTITION BY process ORDER BY n_connections DESC, rule))::INT AS rank,
       rule, n_connections, n_clients
FROM (SELECT coalesce(process, '(unknown)') AS process, rule, count(*) AS n_connections,
             count(DISTINCT client_id) AS n_clients FROM blocked GROUP BY 1, 2)
QUALIFY rank <= 10"""


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched rules and blocked connections for each list."""
    dataset = Dataset(spark, data_dir)
    return traffic.rule_usage(dataset.traffic, dataset.entries, dataset.published)


RULE_USAGE_SQL = f"""WITH {views.HITS}, {views.PUBLISHED}
SELECT list_name, (SELECT count(*) FROM entries e WHERE e.list_name = p.list_name) AS n_entries,
       count(DISTINCT domain) AS n_used, count(DISTINCT conn_id) AS n_connections,
       count(DISTINCT conn_id) FILTER (n_lists = 1) AS n_sole
FROM published p LEFT JOIN hits USING (list_name) LEFT JOIN blocked USING (conn_id)
GROUP BY list_name"""


def preset_block_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of daily traffic that each preset would block."""
    dataset = Dataset(spark, data_dir)
    return traffic.preset_block_rates(
        dataset.traffic, dataset.preset_members, dataset.entries
    )


PRESET_BLOCK_RATES_SQL = f"""WITH {views.HITS}, {views.PUBLISHED}, {views.PRESETS},
stopped AS (
    SELECT DISTINCT preset_id, conn_id, true AS hit FROM hits JOIN members USING (list_name))
SELECT preset_id, {views.utc_day_sql("seen_at")} AS day, count(*) AS n_connections,
       count(hit) AS n_blocked, count(DISTINCT client_id) FILTER (hit) AS n_clients,
       n_blocked / n_connections AS block_rate
FROM (SELECT *, unnest((SELECT list(DISTINCT preset_id) FROM members)) AS preset_id
      FROM connections)
LEFT JOIN stopped USING (preset_id, conn_id) GROUP BY 1, 2"""


def subscriber_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each connection using its subscriber's ruleset and allowlist as of event time."""
    dataset = Dataset(spark, data_dir)
    served_df = requests.filter_served_requests(dataset.requests, dataset.published)
    return traffic.classify_connections(
        dataset.traffic, served_df, dataset.entries, dataset.allowlist
    )


SUBSCRIBER_DECISIONS_SQL = f"""WITH {views.HITS}, {views.SERVED},
in_force AS (
    SELECT conn_id, request_id
    FROM connections c LEFT JOIN served s ON s.client_id = c.client_id AND requested_at <= seen_at
    QUALIFY row_number() OVER (PARTITION BY conn_id
                               ORDER BY requested_at DESC, request_id DESC) = 1),
listed AS (
    SELECT conn_id
    FROM in_force JOIN names USING (request_id) JOIN hits USING (conn_id, list_name)),
excepted AS (
    SELECT conn_id FROM connection_zones c JOIN allowlist a ON rule = {views.normalize_domain_sql("domain")}
    WHERE added_at <= seen_at AND (a.client_id IS NULL OR a.client_id = c.client_id))
SELECT *, CASE WHEN request_id IS NULL THEN 'no_ruleset'
               WHEN conn_id NOT IN (FROM listed) THEN 'pass'
               WHEN conn_id IN (FROM excepted) THEN 'excepted'
               ELSE 'deny' END AS decision
FROM in_force"""


def false_positive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries allowlisted by multiple subscribers, with the source URL for reporting."""
    dataset = Dataset(spark, data_dir)
    return traffic.find_disputed_entries(
        dataset.allowlist, dataset.entries, dataset.registry
    )


FALSE_POSITIVE_REPORT_SQL = f"""WITH {views.RULES}, {views.SOURCES}
SELECT list_name, domain, count(DISTINCT client_id) AS n_clients,
       min(added_at) AS first_added_at, url
FROM (SELECT client_id, added_at, {views.domain_suffixes_sql("name")} AS rule
      FROM (SELECT *, {views.normalize_domain_sql("domain")} AS name FROM allowlist WHERE client_id IS NOT NULL))
JOIN rules USING (rule) LEFT JOIN sources USING (list_name) GROUP BY ALL HAVING n_clients >= 2"""


def late_listed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections that were not blocked because their host was only listed afterwards."""
    dataset = Dataset(spark, data_dir)
    return traffic.find_late_listed_connections(
        dataset.traffic, dataset.accepted_versions, dataset.entries
    )


LATE_LISTED_CONNECTIONS_SQL = f"""WITH {views.HITS}, {views.VERSIONS}
SELECT conn_id, client_id, host, seen_at, run_ts AS listed_at, list_name
FROM connection_zones JOIN held ON rule = {views.normalize_domain_sql("domain")}
WHERE conn_id NOT IN (SELECT conn_id FROM blocked)
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY run_ts, list_name) = 1
    AND run_ts > seen_at"""


def suspicion_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from known malicious hosts to others contacted by the same clients."""
    dataset = Dataset(spark, data_dir)
    return traffic.propagate_risk_scores(dataset.traffic, dataset.entries)


SUSPICION_PROPAGATION_SQL = f"""WITH RECURSIVE {views.HITS},
links AS (SELECT DISTINCT client_id, host FROM connections WHERE client_id NOT NULL AND host <> ''),
known AS (SELECT host FROM hits WHERE list_name LIKE '%malware%' OR list_name LIKE '%phishing%'),
scores AS (
    SELECT 0 AS step, host, count(*) AS n_clients, (host IN (FROM known))::DOUBLE AS score
    FROM links GROUP BY host
    UNION ALL
    SELECT step + 1, host, count(*), if(host IN (FROM known), 1, 0.85 * avg(client_score))
    FROM (SELECT step, host, avg(score) OVER (PARTITION BY client_id) AS client_score
          FROM scores JOIN links USING (host) WHERE step < 10)
    GROUP BY step, host)
SELECT host, n_clients, score FROM scores ANTI JOIN known USING (host) WHERE step = 10"""

"""Queries that refresh, export and audit the published lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import store_audit
from hostsieve.operators import merge, presets, published
from hostsieve.plans import archive, refresh
from hostsieve.queries import views
from hostsieve.queries.configuration import LIST_PROVENANCE_SQL
from hostsieve.queries.dataset import ROLLBACK_TO, RUN_AT, Dataset
from hostsieve.scale.ordering import add_row_number
from hostsieve.scale.scratch import materialize
from hostsieve.sources import list_files


def list_export(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write a file for each list accepted by the current run, and read the files back."""
    dataset = Dataset(spark, data_dir)
    run = dataset.current_run(run_at)
    output_dir = dataset.output("lists")
    list_files.write_list_files(run.manifest(), run.entries(), output_dir, run.n_lines)
    return list_files.read_list_files(spark, output_dir)


LIST_EXPORT_SQL = f"""WITH {views.VERDICTS}
SELECT list_name, generate_subscripts(file, 1) AS line_no, unnest(file) AS line
FROM (SELECT list_name, string_split(header, chr(10))[:-2] || list(domain ORDER BY domain) AS file
      FROM fresh JOIN ({LIST_PROVENANCE_SQL}) USING (list_name) GROUP BY list_name, header)"""


def snapshot_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load a store from the published files, apply the current run, and read the store back."""
    dataset = Dataset(spark, data_dir)
    store = dataset.imported_store()
    refresh.refresh_store(store, dataset.current_run(run_at))
    return store.entries().select("list_name", "domain", "processed_at")


SNAPSHOT_REFRESH_SQL = f"""WITH {views.REFRESHED}, {views.MANIFEST}
SELECT list_name, domain,
       if(list_name IN (SELECT list_name FROM fresh), {views.RUN_TIMESTAMP_SQL}, processed_at)
           AS processed_at
FROM refreshed LEFT JOIN manifest USING (list_name)"""


def refresh_with_alerts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the full daily refresh, including alerts and the run log, and report on each source."""
    dataset = Dataset(spark, data_dir)
    store = dataset.imported_store()
    refresh.import_issues(store.alerts, dataset.alert_issues)
    return refresh.run_daily_refresh(store, dataset.current_run(run_at))


def _alert_action_sql(title_prefix: str, trigger_verdict: str) -> str:
    has_open_issue = f"'{title_prefix}' || list_name IN (SELECT title FROM alert_issues WHERE state = 'open')"
    return f"""CASE WHEN verdict = '{trigger_verdict}' THEN if({has_open_issue}, 'suppress', 'open')
                    WHEN verdict = 'ok' AND {has_open_issue} THEN 'close' END"""


REFRESH_WITH_ALERTS_SQL = f"""WITH {views.REFRESHED}, {views.PUBLISHED}
SELECT list_name, verdict,
       CASE WHEN list_name IN (FROM published) THEN if(verdict = 'ok', 'replaced', 'kept')
            ELSE if(verdict = 'ok', 'created', 'absent') END AS outcome,
       (SELECT count(*) FROM refreshed r WHERE r.list_name = v.list_name) AS n_entries,
       {_alert_action_sql("Error fetching blocklist: ", "fetch_error")} AS fetch_alert,
       {_alert_action_sql("Invalid Blocklist Format: ", "invalid_syntax")} AS format_alert
FROM verdicts v WHERE list_name IS NOT NULL"""


def store_rollback(
    spark: SparkSession, data_dir: str, as_of: datetime = ROLLBACK_TO
) -> DataFrame:
    """Update a store from the archive, roll it back to `as_of`, and return its entries."""
    dataset = Dataset(spark, data_dir)
    store = dataset.imported_store()
    accepted_df = materialize(dataset.accepted_versions)
    archive.publish_latest_versions(store, accepted_df, "archive")
    archive.roll_back(store, accepted_df, as_of)
    return store.entries().select("list_name", "domain", "run_id")


STORE_ROLLBACK_SQL = f"""WITH {views.VERSIONS}, {views.ENTRIES},
restored AS (
    SELECT list_name, domain, run_id FROM held
    WHERE run_ts <= TIMESTAMPTZ '{ROLLBACK_TO.isoformat()}'
    QUALIFY n = max(n) OVER (PARTITION BY list_name))
SELECT * FROM restored UNION ALL SELECT *, NULL FROM entries ANTI JOIN restored USING (list_name)"""


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains that the current run would add to or remove from each list."""
    dataset = Dataset(spark, data_dir)
    return store_audit.compute_refresh_diff(
        dataset.entries, dataset.raw_lines, dataset.verdicts
    )


REFRESH_DIFF_SQL = f"""WITH {views.REFRESHED}
SELECT *, 'added' AS change FROM (FROM refreshed EXCEPT FROM entries)
UNION ALL SELECT *, 'removed' FROM (FROM entries EXCEPT FROM refreshed)"""


def preset_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each preset's ruleset before and after the current run."""
    dataset = Dataset(spark, data_dir)
    accepted_lists_df = dataset.verdicts.filter("verdict = 'ok'").select("list_name")
    published_after_df = dataset.published.union(accepted_lists_df).distinct()
    members_df = materialize(
        presets.get_usable_members(dataset.presets, published_after_df)
    )
    return store_audit.compute_preset_diff(
        members_df, dataset.entries, dataset.raw_lines, dataset.verdicts
    )


PRESET_RULE_CHANGES_SQL = f"""WITH {views.REFRESHED}, {views.PUBLISHED_AFTER_RUN}, {views.PRESETS},
old AS (SELECT preset_id, domain FROM members JOIN entries USING (list_name)),
new AS (SELECT preset_id, domain FROM members JOIN refreshed USING (list_name))
SELECT *, 'added' AS change FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)"""


def domain_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each list's distinct entries in domain order, the expected file order."""
    entries_df = Dataset(spark, data_dir).entries.distinct()
    numbered_df = add_row_number(entries_df, ["list_name"], ["domain"]).select(
        "list_name", "pos", "domain"
    )
    return merge.sort_domains(numbered_df, by=["list_name"])


DOMAIN_SORT_SQL = f"""WITH {views.ENTRIES}
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY domain) AS pos, domain
FROM entries"""


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each published list's provenance from its four header lines."""
    return published.manifest(Dataset(spark, data_dir).published_lines)


MANIFEST_SCAN_SQL = f"WITH {views.MANIFEST} SELECT * FROM manifest"


def published_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each published file is sorted, deduplicated and trimmed."""
    return store_audit.audit_files(Dataset(spark, data_dir).published_lines)


PUBLISHED_FILE_AUDIT_SQL = f"""
WITH marked AS (
    SELECT DISTINCT *, {views.trim_sql("line")} AS text,
           CASE WHEN text <> '' AND NOT starts_with(text, '#') THEN text END AS entry
    FROM published_lines)
SELECT list_name, count(*) AS n_lines, count(*) FILTER (text <> line) AS n_untrimmed,
       count(entry) AS n_entry_lines, count(entry) - count(DISTINCT entry) AS n_repeats,
       count(*) FILTER (entry < previous) AS n_out_of_order,
       n_untrimmed + n_repeats + n_out_of_order = 0 AS clean
FROM (SELECT *, lag(entry IGNORE NULLS) OVER (PARTITION BY list_name ORDER BY line_no) AS previous
      FROM marked)
GROUP BY list_name"""


def store_drift(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Detect unpublished sources, orphaned files and stale headers, and report each file's age."""
    dataset = Dataset(spark, data_dir)
    return store_audit.detect_registry_drift(
        dataset.registry, published.manifest(dataset.published_lines), now
    )


STORE_DRIFT_SQL = f"""WITH {views.MANIFEST}
SELECT list_name,
       CASE WHEN m.list_name IS NULL THEN 'unpublished'
            WHEN p.list_name IS NULL THEN 'unregistered'
            WHEN m.url IS NULL OR m.license IS NULL THEN 'unreadable'
            WHEN (m.url, m.license, m.license_url) <> (p.url, p.license, p.license_url)
                THEN 'drifted'
            ELSE 'current' END AS state,
       (epoch({views.RUN_TIMESTAMP_SQL}) - epoch(m.processed_at))::BIGINT AS age_seconds
FROM manifest m FULL JOIN ({LIST_PROVENANCE_SQL}) p USING (list_name)"""


def entry_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published entries that are not valid domain names, such as IP addresses."""
    return store_audit.lint_entries(Dataset(spark, data_dir).entries)


ENTRY_LINT_SQL = rf"""WITH {views.ENTRIES}
SELECT list_name, domain,
       CASE WHEN NOT regexp_full_match(domain, '{views.DOMAIN_TOKEN_PATTERN}') THEN 'bad_character'
            WHEN regexp_full_match(name, '\d{{1,3}}(\.\d{{1,3}}){{3}}') THEN 'ip_address'
            WHEN list_contains(labels, '') THEN 'empty_label'
            WHEN len(labels) = 1 THEN 'single_label'
            WHEN length(name) > 253 OR list_max([length(x) FOR x IN labels]) > 63 THEN 'too_long'
            WHEN list_bool_or([x LIKE '-%' OR x LIKE '%-' FOR x IN labels]) THEN 'hyphen_edge'
       END AS problem
FROM (SELECT *, regexp_replace(domain, '\.$', '') AS name, string_split(name, '.') AS labels
      FROM entries)
WHERE problem IS NOT NULL"""

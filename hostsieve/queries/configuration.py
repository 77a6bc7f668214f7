"""Queries on the registry, the presets and committed configuration files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.analytics import config_audit
from hostsieve.operators import config, presets, published, registry
from hostsieve.queries import views
from hostsieve.queries.dataset import RUN_AT, Dataset

# DuckDB accepts trailing commas and NaN, so check for them separately outside string literals.
_FILES_CTE = r"""
files AS (
    SELECT *, CASE
        WHEN content IS NULL THEN 'missing'
        WHEN content = '' THEN 'empty'
        WHEN NOT json_valid(content) OR regexp_matches(
            regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN 'invalid_json'
        WHEN json_type(content) <> 'ARRAY'
            OR len([1 FOR shape IN json_type(content, '$[*]') IF shape <> 'OBJECT']) > 0
            THEN 'wrong_shape'
        ELSE 'ok' END AS status
    FROM config_files),
elements AS (
    SELECT file_id, kind, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM (SELECT *, json_extract(if(status = 'ok', content, '[]'), '$[*]') AS items FROM files)),
file_sources AS (
    SELECT file_id, pos, item->>'name' AS list_name, item->>'fullName' AS full_name,
           item->>'url' AS url, item->>'description' AS description,
           item->>'license' AS license, item->>'license_url' AS license_url
    FROM elements WHERE kind = 'registry'),
registries AS (SELECT * FROM files WHERE kind = 'registry' AND status = 'ok')"""


def config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each committed config file and return its status and entry count."""
    validated_df = config.validate_files(Dataset(spark, data_dir).config_files)
    return validated_df.select("file_id", "status", "n_entries")


CONFIG_CHECK_SQL = f"""WITH {_FILES_CTE}
SELECT file_id, status, CASE WHEN status = 'ok' THEN count(pos) END AS n_entries
FROM files LEFT JOIN elements USING (file_id) GROUP BY file_id, status"""


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registry files into ordered source rows and quarantine the invalid files."""
    dataset = Dataset(spark, data_dir)
    files_df = config.validate_files(
        dataset.config_files.filter(F.col("kind") == "registry")
    )
    is_valid = F.col("status") == "ok"
    dataset.keep(files_df.filter(~is_valid).drop("n_entries"), "unreadable_files")
    return config.parse_registry_entries(
        files_df.filter(is_valid).select("file_id", "content")
    )


REGISTRY_SCAN_SQL = f"WITH {_FILES_CTE} SELECT * FROM file_sources"


def registry_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries with an invalid or duplicate name or URL, or missing metadata."""
    return config_audit.lint_registry(Dataset(spark, data_dir).registry)


REGISTRY_LINT_SQL = f"""
SELECT * FROM (
    SELECT pos, unnest([
        CASE WHEN NOT {views.is_valid_name_sql("list_name")} THEN 'illegal_name' END,
        CASE WHEN n_names > 1 THEN 'repeated_name' END,
        CASE WHEN url IS NULL OR NOT regexp_matches(url, '^https?://') THEN 'bad_url' END,
        CASE WHEN n_urls > 1 AND url <> '' THEN 'repeated_url' END,
        CASE WHEN coalesce(full_name, '') = '' THEN 'no_full_name' END,
        CASE WHEN coalesce(description, '') = '' THEN 'no_description' END,
        CASE WHEN coalesce(license, '') = '' THEN 'no_license' END,
        CASE WHEN coalesce(license_url, '') = '' THEN 'no_license_url' END]) AS problem, list_name
    FROM (SELECT *, count(list_name) OVER (PARTITION BY list_name) AS n_names,
                 count(url) OVER (PARTITION BY url) AS n_urls FROM registry))
WHERE problem IS NOT NULL"""


def source_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source name is safe to use as a file name."""
    return registry.validate_names(
        Dataset(spark, data_dir).registry.select("pos", "list_name")
    )


SOURCE_NAME_CHECK_SQL = f"""
SELECT pos, list_name, {views.is_valid_name_sql("list_name")} AS name_ok FROM registry"""


def list_provenance(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the provenance metadata and file header each source would be published with."""
    provenance_df = registry.build_provenance(Dataset(spark, data_dir).registry, run_at)
    return provenance_df.withColumn("header", published.format_header())


LIST_PROVENANCE_SQL = f"""WITH {views.SOURCES}
SELECT *, concat_ws(chr(10), '# Blocklist: ' || list_name, '# Source: ' || url,
                    '# License: ' || license || ' (' || license_url || ')',
                    '# Processed: {RUN_AT:%Y-%m-%dT%H:%M:%SZ}', '') AS header
FROM (SELECT list_name, coalesce(url, 'null') AS url, coalesce(license, 'Unknown') AS license,
             coalesce(license_url, 'Unknown') AS license_url, {views.RUN_TIMESTAMP_SQL} AS processed_at
      FROM sources)"""


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources each registry commit added, removed or gave a new URL or license."""
    return config_audit.registry_changes(Dataset(spark, data_dir).config_files)


REGISTRY_CHANGES_SQL = f"""WITH {_FILES_CTE},
counted AS (
    SELECT * FROM file_sources WHERE list_name IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY file_id, list_name)),
earlier AS (
    SELECT r.file_id, list_name, url, license
    FROM (SELECT file_id, lag(file_id) OVER (PARTITION BY site ORDER BY committed_at, file_id) AS id
          FROM registries) r
    JOIN counted c ON c.file_id = r.id)
SELECT file_id, list_name, site,
       CASE WHEN o.list_name IS NULL THEN 'added' WHEN n.list_name IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.url AS old_url, n.url AS new_url, o.license AS old_license, n.license AS new_license
FROM counted n FULL JOIN earlier o USING (file_id, list_name) JOIN registries USING (file_id)
WHERE change <> 'changed' OR o.url IS DISTINCT FROM n.url OR o.license IS DISTINCT FROM n.license"""


def preset_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each committed preset's members against its site's registry as of the commit."""
    return config_audit.audit_preset_members(Dataset(spark, data_dir).config_files)


PRESET_FILE_SCAN_SQL = f"""WITH {_FILES_CTE},
listed AS (
    SELECT file_id, pos AS preset_pos, generate_subscripts(names, 1) AS member_pos,
           item->>'name' AS preset, unnest(names) AS list_name
    FROM (SELECT *, json_extract_string(item, '$.lists[*]') AS names
          FROM elements WHERE kind = 'presets')),
in_force AS (
    SELECT file_id, (SELECT r.file_id FROM registries r
                     WHERE r.site = f.site AND r.committed_at <= f.committed_at
                     ORDER BY r.committed_at DESC, r.file_id DESC LIMIT 1) AS registry_file_id
    FROM files f)
SELECT *, EXISTS (FROM file_sources s
                  WHERE s.file_id = registry_file_id AND s.list_name = l.list_name) AS registered
FROM listed l JOIN in_force USING (file_id)"""


def preset_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each preset into its normalized member lists and flag whether it can be served."""
    dataset = Dataset(spark, data_dir)
    return presets.explode_presets(dataset.presets, dataset.published)


PRESET_EXPAND_SQL = f"""WITH {views.PUBLISHED}, {views.PRESETS}
SELECT preset_id, pos, preset, list_name, published, usable FROM preset_members"""

"""Queries over the current run's feed downloads."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import admission, feed_quality, reliability
from hostsieve.operators import feeds
from hostsieve.queries import views
from hostsieve.queries.configuration import REGISTRY_LINT_SQL
from hostsieve.queries.dataset import Dataset
from hostsieve.scale.sizing import deduplicate_rows
from hostsieve.sources import downloads


def feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded HTTP responses for each source and store its status and body."""
    dataset = Dataset(spark, data_dir)
    downloads_df = downloads.replay_feeds(
        dataset.registry, dataset.http_responses, dataset.output("feeds")
    )
    return downloads_df.select("list_name", "url", "http_status", "n_bytes", "error")


FEED_FETCH_SQL = f"""WITH RECURSIVE {views.DOWNLOADS}
SELECT list_name, url, http_status, strlen(body) AS n_bytes, error FROM downloads"""


def moved_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify redirected sources, flagging those that need a URL update or are dead or unsafe."""
    dataset = Dataset(spark, data_dir)
    downloads_df = downloads.replay_feeds(
        dataset.registry, dataset.http_responses, dataset.output("feeds")
    )
    return reliability.classify_redirected_sources(downloads_df)


MOVED_SOURCES_SQL = f"""WITH RECURSIVE {views.DOWNLOADS},
feed_versions AS (
    SELECT *, 0 AS run_id, {views.RUN_TIMESTAMP_SQL} AS run_ts
    FROM downloads WHERE n_redirects IS DISTINCT FROM 0),
{views.VERSIONS}
SELECT list_name, url, final_url, n_redirects, is_permanent, verdict, n_addresses,
       CASE WHEN verdict <> 'ok' THEN 'dead'
            WHEN n_addresses > 1 THEN 'shared'
            WHEN url ILIKE 'https://%' AND final_url NOT ILIKE 'https://%' THEN 'insecure'
            WHEN is_permanent THEN 'update' ELSE 'keep' END AS advice
FROM feed_versions JOIN version_verdicts USING (list_name)
LEFT JOIN (SELECT final_url, count(DISTINCT url) AS n_addresses FROM feed_versions GROUP BY 1)
USING (final_url)"""


def line_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every downloaded line as blank, comment, domain or invalid."""
    classified_df = feeds.classify_lines(
        deduplicate_rows(Dataset(spark, data_dir).raw_lines)
    )
    return classified_df.select("list_name", "line_no", "kind", "domain")


LINE_CLASSIFY_SQL = (
    f"WITH {views.LINES} SELECT list_name, line_no, kind, domain FROM lines"
)


def domain_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain from each downloaded domain line, stripping whitespace and comments."""
    return feeds.extract_domain_lines(
        deduplicate_rows(Dataset(spark, data_dir).raw_lines)
    )


DOMAIN_EXTRACT_SQL = f"""WITH {views.LINES}
SELECT list_name, line_no, domain FROM lines WHERE kind = 'domain'"""


def list_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct domains in each download, whether or not it was accepted."""
    return feeds.get_distinct_domains(Dataset(spark, data_dir).raw_lines)


LIST_DEDUP_SQL = f"""WITH {views.LINES}
SELECT DISTINCT list_name, domain FROM lines WHERE kind = 'domain'"""


def feed_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each registered source's download to determine whether it can be published."""
    dataset = Dataset(spark, data_dir)
    return feeds.compute_verdicts_with_counts(
        dataset.registry, dataset.fetches, dataset.raw_lines
    )


FEED_VERDICT_SQL = f"""WITH {views.VERDICTS}
SELECT pos, list_name, verdict, n_lines, n_invalid, n_domain_lines FROM verdicts"""


def feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated domain lines of accepted feeds only."""
    dataset = Dataset(spark, data_dir)
    accepted_df = feeds.accepted_lines(dataset.raw_lines, dataset.verdicts)
    return deduplicate_rows(accepted_df, dataset.raw_lines.count())


FEED_GATE_SQL = f"""WITH {views.VERDICTS}
SELECT list_name, line_no, domain FROM accepted_lines WHERE kind = 'domain'"""


def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate domains in accepted feeds, with line numbers, for upstream maintainers."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.find_duplicate_domains(dataset.raw_lines, dataset.verdicts)


FEED_DUPLICATES_SQL = f"""WITH {views.VERDICTS}
SELECT list_name, domain, count(*) AS n_lines, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM accepted_lines WHERE kind = 'domain' GROUP BY ALL HAVING n_lines > 1"""


def invalid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five invalid lines of each rejected feed, defanged for safe display."""
    dataset = Dataset(spark, data_dir)
    return feeds.sample_invalid_lines(dataset.raw_lines, dataset.verdicts)


INVALID_SAMPLES_SQL = f"""WITH {views.VERDICTS}
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY line_no))::INT AS rank,
       line_no, replace(replace(line, chr(13), ''), '.', '[.]') AS sample
FROM rejected_lines WHERE kind = 'invalid' QUALIFY rank <= 5"""


def invalid_syntax_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rejected feed's invalid lines to distinguish typos from a format change."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.profile_feed_syntax(dataset.raw_lines, dataset.verdicts)


INVALID_SYNTAX_PROFILE_SQL = rf"""WITH {views.VERDICTS}
SELECT list_name,
       CASE WHEN regexp_matches(rest, '^(0\.0\.0\.0|127\.0\.0\.1)[ \t]') THEN 'hosts'
            WHEN rest[:2] IN ('||', '@@') OR rest[:1] = '!' THEN 'adblock'
            WHEN rest[:2] = '*.' THEN 'wildcard'
            WHEN rest[:1] = '<' THEN 'markup'
            WHEN contains(rest, '/') THEN 'url'
            ELSE 'other' END AS style,
       count(*) AS n_lines, min(line_no) AS first_line_no,
       count(*) / any_value(n_invalid + n_domain_lines) AS share
FROM rejected_lines JOIN verdicts USING (list_name) WHERE kind = 'invalid' GROUP BY 1, 2"""


def rejected_feed_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rejected feeds into plain domain lists and quarantine unparseable lines."""
    dataset = Dataset(spark, data_dir)
    recovered_df, quarantine_df = feed_quality.recover_rejected_domains(
        dataset.raw_lines, dataset.verdicts
    )
    dataset.keep(quarantine_df, "quarantine")
    return recovered_df


REJECTED_FEED_SALVAGE_SQL = rf"""WITH {views.VERDICTS}
SELECT list_name, found AS domain, bool_and(kind = 'invalid') AS converted
FROM (SELECT list_name, kind, unnest(CASE
          WHEN kind = 'domain' THEN [rest]
          WHEN regexp_full_match(rest, '(0\.0\.0\.0|127\.0\.0\.1)([ \t]+{views.DOMAIN_TOKEN_PATTERN})+')
              THEN regexp_split_to_array(rest, '[ \t]+')[2:]
          WHEN regexp_full_match(rest, '\|\|{views.DOMAIN_TOKEN_PATTERN}\^') THEN [rest[3:-2]]
          WHEN regexp_full_match(rest, '\*\.{views.DOMAIN_TOKEN_PATTERN}') THEN [rest[3:]] END) AS found
      FROM rejected_lines)
GROUP BY 1, 2"""


def source_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate unpublished sources by license, registry entry, download and new domain count."""
    dataset = Dataset(spark, data_dir)
    return admission.evaluate_candidate_sources(
        dataset.registry,
        dataset.verdicts,
        dataset.raw_lines,
        dataset.published,
        dataset.entries,
    )


SOURCE_ADMISSION_SQL = f"""WITH {views.VERDICTS}, {views.ENTRIES}, {views.PUBLISHED},
problems AS (SELECT pos, count(*) AS n FROM ({REGISTRY_LINT_SQL}) GROUP BY pos),
gains AS (
    SELECT list_name, count(*) AS n_domains,
           count(*) FILTER (domain NOT IN (SELECT domain FROM entries)) AS n_new
    FROM fresh GROUP BY list_name),
licenses AS (
    SELECT pos, regexp_split_to_array({views.lower_ascii_sql("license")}, '[ -]') AS words FROM registry)
SELECT pos, list_name, verdict,
       CASE WHEN list_has_any(words, {list(admission.DENIED_LICENSE_KEYWORDS)}) THEN 'refused'
            WHEN words[1] IN {admission.ALLOWED_LICENSES} THEN 'allowed'
            ELSE 'unclear' END AS license_state,
       coalesce(n, 0) AS n_problems,
       CASE WHEN license_state = 'refused' OR n_problems > 0 OR verdict <> 'ok' THEN 'reject'
            WHEN license_state = 'unclear' THEN 'review' ELSE 'admit' END AS decision,
       n_domains, n_new
FROM verdicts ANTI JOIN published USING (list_name) JOIN licenses USING (pos)
LEFT JOIN problems USING (pos) LEFT JOIN gains USING (list_name)"""

"""Queries on blocked domain names."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import domains
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset

# Two distinct sites have edit distance 1 if and only if they share a wildcard pattern.
_WILDCARD_PATTERNS_CTE = rf"""{views.RULES},
sites AS (
    SELECT regexp_extract(name, '[^.]*\.[^.]*$') AS site, trusted,
           count(DISTINCT list_name) AS n_lists
    FROM (SELECT rule AS name, false AS trusted, list_name FROM rules
          UNION ALL SELECT {views.normalize_domain_sql("domain")}, true, NULL FROM allowlist)
    WHERE contains(name, '.') GROUP BY ALL),
holes AS (
    SELECT *, left(site, place) AS front, substr(site, place + 1 + width) AS back
    FROM (SELECT *, unnest([0, 1]) AS width
          FROM (SELECT *, unnest(range(length(site) + 1)) AS place FROM sites)))"""


def domain_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each domain to its lists, to explain why it is blocked."""
    return domains.group_sources_by_domain(Dataset(spark, data_dir).entries)


DOMAIN_SOURCES_SQL = f"""WITH {views.ENTRIES}
SELECT domain, count(*) AS n_lists, string_agg(list_name, ',' ORDER BY list_name) AS list_names
FROM entries GROUP BY domain"""


def ruleset_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the merged ruleset by dropping rules already covered by a listed parent domain."""
    return domains.compact(Dataset(spark, data_dir).entries)


RULESET_COMPACT_SQL = f"""WITH {views.RULES},
covers AS (
    SELECT DISTINCT * FROM (SELECT rule AS name, {views.domain_suffixes_sql("rule")} AS zone FROM rules)
    WHERE zone IN (SELECT rule FROM rules))
SELECT zone AS domain, count(*) - 1 AS n_absorbed FROM covers
WHERE zone NOT IN (SELECT name FROM covers WHERE name <> zone) GROUP BY zone"""


def parent_domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries up the domain hierarchy to find zones with many blocked hosts."""
    return domains.aggregate_by_zone(Dataset(spark, data_dir).entries)


PARENT_DOMAIN_ROLLUP_SQL = f"""WITH {views.RULES}
SELECT zone, len(string_split(zone, '.'))::INT AS depth, count(DISTINCT rule) AS n_domains,
       count(DISTINCT list_name) AS n_lists, bool_or(rule = zone) AS listed
FROM (SELECT *, {views.domain_suffixes_sql("rule")} AS zone FROM rules) GROUP BY zone HAVING n_domains >= 10"""


def domain_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains with multiple spellings that normalize to the same canonical form."""
    return domains.find_spelling_variants(Dataset(spark, data_dir).entries)


DOMAIN_VARIANTS_SQL = f"""WITH {views.RULES}
SELECT nfc_normalize(rule) AS canonical, count(DISTINCT domain) AS n_spellings,
       string_agg(DISTINCT domain, ',' ORDER BY domain) AS spellings,
       count(DISTINCT list_name) AS n_lists
FROM rules GROUP BY canonical HAVING n_spellings > 1"""


def idn_to_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert internationalized domain names to the ASCII (Punycode) form used by resolvers."""
    return domains.convert_idns_to_ascii(Dataset(spark, data_dir).entries)


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocked sites at edit distance 1 from an allowlisted site."""
    dataset = Dataset(spark, data_dir)
    return domains.find_lookalike_domains(dataset.entries, dataset.allowlist)


LOOKALIKE_DOMAINS_SQL = f"""WITH {_WILDCARD_PATTERNS_CTE}
SELECT DISTINCT l.site AS listed_site, t.site AS trusted_site, l.n_lists
FROM holes l JOIN holes t USING (front, back)
WHERE NOT l.trusted AND t.trusted AND l.site <> t.site"""


def lookalike_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster blocked sites by edit distance to detect campaigns of numbered or similar names."""
    return domains.cluster_lookalike_domains(Dataset(spark, data_dir).entries)


LOOKALIKE_CLUSTERS_SQL = f"""WITH RECURSIVE {_WILDCARD_PATTERNS_CTE},
listed AS (SELECT * FROM holes WHERE NOT trusted AND length(site) >= 10),
links AS (
    SELECT DISTINCT a.site AS relative, b.site AS neighbour
    FROM listed a JOIN listed b USING (front, back) WHERE a.site <> b.site),
kin AS (
    SELECT relative AS site, relative FROM links
    UNION SELECT site, neighbour FROM kin JOIN links USING (relative))
SELECT site, min(relative) AS cluster_name, count(*) AS n_sites FROM kin GROUP BY site"""

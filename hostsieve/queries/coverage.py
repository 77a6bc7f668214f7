"""Queries that compare lists, licenses and presets by the domains they block."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.analytics import coverage, similarity
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset

_PRESET_RULES_CTE = f"""{views.RULES}, {views.PUBLISHED}, {views.PRESETS},
preset_rules AS (
    SELECT preset_id, domain, min(pos) AS pos
    FROM members JOIN entries USING (list_name) GROUP BY ALL)"""

_LIST_PAIRS_CTE = f"""{views.ENTRIES},
sized AS (SELECT *, count(*) OVER (PARTITION BY list_name) AS n FROM entries),
pairs AS (
    SELECT a.list_name AS list_a, b.list_name AS list_b, a.n AS n_a, b.n AS n_b,
           count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard,
           n_shared / least(a.n, b.n) AS containment
    FROM sized a JOIN sized b ON a.domain = b.domain AND a.list_name < b.list_name
    GROUP BY 1, 2, 3, 4)"""


def list_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains unique to each list, to help decide which sources are worth keeping."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_list_contribution(dataset.entries, dataset.published)


LIST_CONTRIBUTION_SQL = f"""WITH {views.ENTRIES}, {views.PUBLISHED}
SELECT list_name, count(domain) AS n_entries, count(*) FILTER (n_holders = 1) AS n_unique,
       n_unique / nullif(n_entries, 0) AS unique_share
FROM published
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY domain) AS n_holders FROM entries)
USING (list_name) GROUP BY list_name"""


def license_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage that would be lost by removing all lists under each license."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_license_exposure(
        dataset.entries, dataset.published, dataset.registry
    )


LICENSE_EXPOSURE_SQL = f"""WITH {views.ENTRIES}, {views.PUBLISHED}, {views.CREDITS},
licensed AS (
    SELECT list_name, domain, coalesce(license, 'Unknown') AS license
    FROM published LEFT JOIN credits USING (list_name) LEFT JOIN entries USING (list_name))
SELECT license, count(DISTINCT list_name) AS n_lists, count(DISTINCT domain) AS n_domains,
       count(DISTINCT domain) FILTER (n_licenses = 1) AS n_exclusive
FROM (SELECT *, count(DISTINCT license) OVER (PARTITION BY domain) AS n_licenses FROM licensed)
GROUP BY license"""


def list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lists that largely duplicate or contain each other."""
    return similarity.overlaps(Dataset(spark, data_dir).entries)


LIST_OVERLAP_SQL = (
    f"WITH {_LIST_PAIRS_CTE} SELECT * FROM pairs WHERE containment >= 0.5"
)


def list_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lists by Jaccard similarity to identify mirrors and forks."""
    dataset = Dataset(spark, data_dir)
    return similarity.cluster_similar_lists(dataset.entries, dataset.published)


LIST_FAMILIES_SQL = f"""WITH RECURSIVE {_LIST_PAIRS_CTE}, {views.PUBLISHED},
links AS (
    SELECT unnest([list_a, list_b]) AS relative, unnest([list_b, list_a]) AS neighbour
    FROM pairs WHERE jaccard >= 0.5),
kin AS (
    SELECT list_name, list_name AS relative FROM published
    UNION SELECT list_name, neighbour FROM kin JOIN links USING (relative))
SELECT list_name, min(relative) AS family, count(*) AS n_members FROM kin GROUP BY list_name"""


def list_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lists by greedy set cover of their domains, up to the per-request list limit."""
    return coverage.greedy_set_cover(Dataset(spark, data_dir).entries)


LIST_COVER_SQL = f"""WITH RECURSIVE {views.ENTRIES},
picks AS (
    SELECT []::VARCHAR[] AS names, 0::BIGINT AS n_new
    UNION ALL (
        WITH covered AS (SELECT domain FROM entries SEMI JOIN picks ON list_name IN names)
        SELECT list_append(names, list_name), count(*)
        FROM entries ANTI JOIN covered USING (domain) JOIN picks ON len(names) < 20
        GROUP BY names, list_name ORDER BY count(*) DESC, list_name LIMIT 1))
SELECT len(names)::INT AS step, names[-1] AS list_name, n_new,
       (sum(n_new) OVER (ORDER BY len(names)))::BIGINT AS n_covered,
       n_covered / (SELECT count(DISTINCT domain) FROM entries) AS coverage
FROM picks WHERE step > 0"""


def list_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively score each list's trust by how well other trusted lists confirm its entries."""
    return similarity.trust(Dataset(spark, data_dir).entries)


LIST_TRUST_SQL = f"""WITH RECURSIVE {views.ENTRIES},
ratings AS (
    SELECT 0 AS step, list_name, count(*) AS n_entries, 0.5::DOUBLE AS trust
    FROM entries GROUP BY list_name
    UNION ALL
    SELECT step + 1, list_name, count(*), 0.1 + 0.8 * avg(1 - coalesce(doubt, 1))
    FROM (SELECT step, list_name, product(1 - trust) OVER others AS doubt
          FROM ratings JOIN entries USING (list_name) WHERE step < 10
          WINDOW others AS (PARTITION BY domain ROWS BETWEEN UNBOUNDED PRECEDING
                            AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    GROUP BY step, list_name)
SELECT list_name, n_entries, trust FROM ratings WHERE step = 10"""


def preset_marginal_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new rules that each member list adds to its preset."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_marginal_gain(dataset.preset_members, dataset.entries)


PRESET_MARGINAL_GAIN_SQL = f"""WITH {_PRESET_RULES_CTE}
SELECT *,
       (SELECT count(*) FROM entries e WHERE e.list_name = m.list_name) AS n_entries,
       (SELECT count(*) FROM preset_rules r
        WHERE r.preset_id = m.preset_id AND r.pos = m.pos) AS n_new,
       (SELECT count(*) FROM preset_rules r
        WHERE r.preset_id = m.preset_id AND r.pos <= m.pos) AS n_total
FROM members m"""


def preset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains kept, lost and gained by switching from one preset to another."""
    dataset = Dataset(spark, data_dir)
    return coverage.preset_gaps(dataset.preset_members, dataset.entries)


PRESET_GAPS_SQL = f"""WITH {_PRESET_RULES_CTE},
sets AS (
    SELECT preset_id, list_distinct(list(domain)) AS domains
    FROM members LEFT JOIN entries USING (list_name) GROUP BY preset_id)
SELECT a.preset_id AS from_preset_id, b.preset_id AS to_preset_id,
       len(list_intersect(a.domains, b.domains)) AS n_kept,
       len(a.domains) - n_kept AS n_lost, len(b.domains) - n_kept AS n_gained
FROM sets a JOIN sets b ON a.preset_id <> b.preset_id"""


def ruleset_with_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the operator's allowlist to every preset's ruleset."""
    dataset = Dataset(spark, data_dir)
    return coverage.apply_exceptions(
        dataset.preset_members, dataset.entries, dataset.allowlist
    )


RULESET_WITH_EXCEPTIONS_SQL = f"""WITH {_PRESET_RULES_CTE},
exceptions AS (
    SELECT {views.normalize_domain_sql("domain")} AS name FROM allowlist WHERE client_id IS NULL AND name <> ''),
denied AS (
    SELECT * FROM preset_rules WHERE domain NOT IN (
        SELECT domain FROM (SELECT domain, {views.domain_suffixes_sql("rule")} AS name FROM rules)
        JOIN exceptions USING (name)))
SELECT preset_id, 'deny' AS action, domain FROM denied
UNION
SELECT preset_id, 'allow', name
FROM (SELECT name, {views.domain_suffixes_sql("name")} AS zone FROM exceptions)
JOIN denied ON zone = {views.normalize_domain_sql("domain")}"""

"""Queries over the merge request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.analytics import demand
from hostsieve.operators import merge, requests
from hostsieve.plans.serving import serve_request_log
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset
from hostsieve.settings import Publisher

_REQUEST_COLUMNS = ["request_id", "method", "url"]


def request_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's URL into an ordered set of list names."""
    requests_df = (
        Dataset(spark, data_dir).requests.select("request_id", "url").distinct()
    )
    return requests.explode_selections(requests.normalize(requests_df)).select(
        "request_id", "pos", "list_name"
    )


REQUEST_NORMALIZE_SQL = (
    f"WITH {views.REQUESTS} SELECT request_id, pos, list_name FROM names"
)


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check requests for unsupported methods, no list names, too many names and path traversal."""
    validated_df = requests.validate_requests(
        Dataset(spark, data_dir).requests.select(*_REQUEST_COLUMNS).distinct()
    )
    n_lists = F.size("lists").cast("bigint").alias("n_lists")
    return validated_df.select("request_id", "status", "error", "detail", n_lists)


REQUEST_VALIDATE_SQL = f"""WITH {views.REQUESTS}
SELECT request_id, status, error, detail, n_lists FROM screened"""


def missing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests that fail on unpublished lists, with all missing names in order."""
    dataset = Dataset(spark, data_dir)
    not_found_df = requests.outcomes(dataset.requests, dataset.published).filter(
        F.col("status") == 404
    )
    return not_found_df.select(
        "request_id", F.col("detail").alias("missing_lists")
    ).distinct()


MISSING_LISTS_SQL = f"WITH {views.SERVED} SELECT * FROM not_found"


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests, write rules, headers and responses, and summarize each request."""
    dataset = Dataset(spark, data_dir)
    log_path = dataset.path("requests")
    store = dataset.imported_store()
    return serve_request_log(
        log_path, store, dataset.registry, dataset.output("answers")
    ).summary()


SERVE_REQUESTS_SQL = f"""WITH {views.SERVED}, {views.ENTRIES},
sizes AS (
    SELECT lists, count(DISTINCT domain) AS n_rules
    FROM (SELECT DISTINCT lists, unnest(lists) AS list_name FROM served)
    LEFT JOIN entries USING (list_name) GROUP BY lists)
SELECT request_id, status, error, detail, NULL::BIGINT AS n_rules FROM screened WHERE status <> 200
UNION ALL SELECT request_id, 404, 'missing_lists', missing_lists, NULL FROM not_found
UNION ALL SELECT request_id, 200, NULL, NULL, n_rules FROM served JOIN sizes USING (lists)"""


def license_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream licenses that apply to each served request."""
    dataset = Dataset(spark, data_dir)
    served_df = requests.filter_served_requests(
        dataset.requests.select(*_REQUEST_COLUMNS).distinct(), dataset.published
    )
    return merge.build_attribution(served_df, dataset.registry)


LICENSE_ATTRIBUTION_SQL = f"""WITH {views.SERVED}, {views.CREDITS}
SELECT request_id, pos, credits.*
FROM served JOIN names USING (request_id) JOIN credits USING (list_name)"""


def ruleset_header(
    spark: SparkSession, data_dir: str, publisher: Publisher = Publisher()
) -> DataFrame:
    """Build the ruleset header for each served selection."""
    dataset = Dataset(spark, data_dir)
    return merge.add_ruleset_headers(
        dataset.served_selections, dataset.registry, publisher
    ).select(
        F.array_join("lists", ",").alias("selection"),
        "description",
        "name",
        F.to_json("upstream_blocklists", {"ignoreNullFields": "true"}).alias(
            "upstream_blocklists"
        ),
        "copyright",
        "source",
    )


RULESET_HEADER_SQL = f"""WITH {views.SERVED}, {views.CREDITS}
SELECT DISTINCT array_to_string(lists, ',') AS selection,
       'Merged blocklist containing: ' || array_to_string(lists, ', ') AS description,
       'Dynamic Blocklist provided by {Publisher.author}' AS name,
       concat('[', string_agg(
           '{{' || concat_ws(',', '"name":' || to_json(c.name), '"license":' || to_json(license),
                             '"license_url":' || to_json(license_url)) || '}}',
           ',' ORDER BY pos) FILTER (c.name IS NOT NULL), ']') AS upstream_blocklists,
       '{Publisher.copyright}' AS copyright, '{Publisher.source}' AS source
FROM served JOIN names USING (request_id) LEFT JOIN credits c USING (list_name)
GROUP BY request_id, lists"""


def list_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts per list, including unrequested and nonexistent lists."""
    dataset = Dataset(spark, data_dir)
    return demand.compute_list_demand(dataset.requests, dataset.published)


LIST_DEMAND_SQL = f"""WITH {views.REQUESTS}, {views.PUBLISHED}
SELECT list_name, list_name IN (FROM published) AS published, count(request_id) AS n_requests,
       count(*) FILTER (n_lists = 1) AS n_alone, count(DISTINCT client_id) AS n_clients,
       max(requested_at) AS last_requested_at
FROM (FROM passed JOIN names USING (request_id) FULL JOIN published USING (list_name))
GROUP BY list_name"""


def missing_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest, for each requested list that does not exist, the name that was probably meant."""
    dataset = Dataset(spark, data_dir)
    return demand.suggest_names(dataset.requests, dataset.published)


MISSING_NAME_SUGGESTIONS_SQL = f"""WITH demand AS ({LIST_DEMAND_SQL})
SELECT m.list_name, m.n_requests, p.list_name AS suggestion,
       levenshtein(m.list_name, p.list_name)::INT AS distance
FROM (FROM demand WHERE NOT published) m
LEFT JOIN (FROM demand WHERE published) p ON levenshtein(m.list_name, p.list_name) <= 2
QUALIFY row_number() OVER (PARTITION BY m.list_name ORDER BY distance, suggestion) = 1"""


def subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when subscribers add or remove lists."""
    return demand.detect_subscription_changes(Dataset(spark, data_dir).requests)


SUBSCRIPTION_CHANGES_SQL = f"""WITH {views.REQUESTS}
SELECT request_id, client_id, requested_at,
       array_to_string(list_sort([x FOR x IN lists IF x NOT IN earlier]), ',') AS added,
       array_to_string(list_sort([x FOR x IN earlier IF x NOT IN lists]), ',') AS removed
FROM (SELECT *, lag(lists) OVER (PARTITION BY client_id
                                 ORDER BY requested_at, request_id) AS earlier
      FROM passed WHERE client_id IS NOT NULL)
WHERE list_sort(lists) <> list_sort(earlier)"""


def frequent_list_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of subscribed lists as candidates for presets."""
    return demand.mine_frequent_itemsets(Dataset(spark, data_dir).subscriptions)


FREQUENT_LIST_SETS_SQL = f"""WITH RECURSIVE {views.REQUESTS},
taken AS (SELECT client_id, unnest(lists) AS list_name FROM subscriptions),
subsets AS (
    SELECT client_id, [list_name] AS chosen FROM taken
    UNION ALL
    SELECT client_id, list_append(chosen, list_name) FROM subsets JOIN taken USING (client_id)
    WHERE list_name > chosen[-1] AND len(chosen) < 4)
SELECT array_to_string(chosen, ',') AS list_names, len(chosen)::INT AS n_lists,
       count(*) AS n_clients, count(*) / (SELECT count(*) FROM subscriptions) AS support
FROM subsets WHERE len(chosen) > 1 GROUP BY chosen HAVING n_clients >= 3"""

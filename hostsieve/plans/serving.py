"""Process a log of merge requests in one job, merging each distinct set of lists only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.functions.text import join_sorted
from hostsieve.operators import merge, requests
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize, scratch_scope
from hostsieve.settings import Publisher
from hostsieve.sources.commits import AppendTable
from hostsieve.sources.paths import generate_unique_name
from hostsieve.sources.store import ListStore

RULES_SCHEMA = "ruleset_id STRING, domain STRING"
SIZES_SCHEMA = "ruleset_id STRING, n_rules BIGINT"
HEADERS_SCHEMA = (
    "header_id STRING, ruleset_id STRING, n_rules BIGINT, description STRING, name STRING, "
    "upstream_blocklists ARRAY<STRUCT<name: STRING, license: STRING, license_url: STRING>>, "
    "copyright STRING, source STRING"
)
RESPONSES_SCHEMA = (
    "request_id BIGINT, status INT, error STRING, detail STRING, header_id STRING"
)


class ServingTables:
    """The output tables. A response references a header, and a header references its rules.

    Rules depend on the set of lists and a header also on their order, so many requests share both.
    The response to a rejected request has a rejection reason and no header.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rules = AppendTable(spark, f"{path}/rules", RULES_SCHEMA)
        self.sizes = AppendTable(spark, f"{path}/sizes", SIZES_SCHEMA)
        self.headers = AppendTable(spark, f"{path}/headers", HEADERS_SCHEMA)
        self.responses = AppendTable(spark, f"{path}/responses", RESPONSES_SCHEMA)

    def count_new_rules(self) -> None:
        """Append rule counts for uncounted rulesets to `sizes`, so they are never rescanned."""
        for label in sorted(self.rules.commits().keys() - self.sizes.commits().keys()):
            counts = self.rules.read([label]).groupBy("ruleset_id").count()
            self.sizes.append(counts.toDF("ruleset_id", "n_rules"), label)

    def summary(self) -> DataFrame:
        """Return each request's `status`, `error`, `detail` and `n_rules`."""
        sizes = self.headers.read().select("header_id", "n_rules")
        return self.responses.read().join(sizes, "header_id", "left").drop("header_id")


def serve_request_log(
    request_log_path: str,
    store: ListStore,
    registry: DataFrame,
    output_folder: str,
    publisher: Publisher = Publisher(),
) -> ServingTables:
    """Process the requests in a Parquet log that have no response in `output_folder` yet.

    Only new rows are appended to each table and responses are written last, so reruns are
    idempotent and no response references missing rules.
    """
    tables = ServingTables(store.spark, output_folder)
    tables.count_new_rules()
    request_log = store.spark.read.schema(schemas.REQUESTS).parquet(request_log_path)
    pending = tables.responses.unseen(
        request_log.select("request_id", "method", "url"), ["request_id"]
    )
    with scratch_scope(store.spark):
        _process_pending_requests(pending, store, registry, publisher, tables)
    return tables


def _process_pending_requests(
    pending: DataFrame,
    store: ListStore,
    registry: DataFrame,
    publisher: Publisher,
    tables: ServingTables,
) -> None:
    manifest = store.manifest.read()
    label = generate_unique_name()
    validated = materialize(
        requests.validate_requests(pending.distinct()).drop("method", "url")
    )
    valid_selections = (
        validated.filter(F.col("status") == 200).select("lists").distinct()
    )
    selections_with_ids = materialize(_add_selection_ids(valid_selections, manifest))
    new_selections = tables.headers.unseen(
        selections_with_ids.filter(F.size("missing") == 0), ["header_id"]
    )
    members = requests.explode_selections(
        tables.sizes.unseen(new_selections, ["ruleset_id"])
    )
    members = materialize(members.select("ruleset_id", "list_name").distinct())
    entries = store.entries(merge.select_lists(manifest, members))
    rules = merge.merge_selections(entries, members, "ruleset_id")
    tables.rules.append(rules.sortWithinPartitions("ruleset_id"), label)
    tables.count_new_rules()

    headers = merge.add_ruleset_headers(new_selections, registry, publisher)
    headers_with_sizes = lookup_join(
        headers, tables.sizes.read(), "ruleset_id", "left"
    ).fillna(0)
    tables.headers.append(headers_with_sizes, label)
    header_id = F.when(F.col("status") == 200, F.col("header_id"))
    responses = requests.mark_not_found(validated, selections_with_ids).withColumn(
        "header_id", header_id
    )
    tables.responses.append(responses, label)


def _add_selection_ids(selections: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the `missing` names, and hash IDs that change only when one of `lists` is replaced."""
    with_missing = requests.add_missing_lists(selections, manifest, carried=["load"])
    versions = F.zip_with(
        "lists", "load", lambda name, load: F.concat_ws("@", name, load)
    )
    return with_missing.select(
        "lists",
        "missing",
        F.md5(F.array_join(versions, ",")).alias("header_id"),
        F.md5(join_sorted(versions)).alias("ruleset_id"),
    )

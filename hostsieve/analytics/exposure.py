"""Trace maliciously injected domains to the subscribers who were served them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.operators import merge, requests, versions
from hostsieve.operators.versions import RUN_ORDER
from hostsieve.scale.joins import fan_out_join, lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize

_ENTRY_KEY = ["list_name", "domain"]


def find_exposed_clients(
    reports: DataFrame, accepted: DataFrame, entries: DataFrame, served: DataFrame
) -> DataFrame:
    """Return one row per known client and reported (`list_name`, `domain`) it was served.

    Each of a request's `lists` resolves to the latest `accepted` version whose run had started by
    the request time, falling back to the published `entries`. Each row has `n_requests`,
    `first_served_at`, `last_served_at` and `cleared_at`, the time the client next received a
    ruleset for any lists. A null `cleared_at` means the client still has the rule. Domains are
    matched exactly, and duplicate rows count once.

    Requests are pre-aggregated by client and version before the join with that version's reported
    domains, so a client's request volume does not affect the cost of the join.
    """
    reported = materialize(reports.select(*_ENTRY_KEY).dropna().distinct())
    history = materialize(merge.select_lists(accepted, reported))
    all_entries = versions.explode_domains(history).unionByName(
        entries[_ENTRY_KEY], allowMissingColumns=True
    )
    tainted = lookup_join(all_entries, reported, _ENTRY_KEY, "left_semi").select(
        _version_key(), "domain"
    )
    tainted = materialize(tainted.distinct())

    list_requests = merge.select_lists(
        requests.explode_selections(_with_next_request_time(served)), reported
    )
    deliveries = (
        _join_run_id_as_of(list_requests.drop("lists", "pos"), history)
        .groupBy("client_id", _version_key())
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_at"),
            F.max(F.struct("requested_at", "request_id", "next_at")).alias("last"),
        )
    )
    last_request = F.max("last")
    return (
        fan_out_join(materialize(deliveries), tainted, "version", "client_id")
        .groupBy("client_id", "version.list_name", "domain")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.min("first_at").alias("first_served_at"),
            last_request["requested_at"].alias("last_served_at"),
            last_request["next_at"].alias("cleared_at"),
        )
    )


def _version_key() -> Column:
    """Return the struct join key for a list version. Published entries have a null `run_id`."""
    return F.struct("list_name", "run_id").alias("version")


def _with_next_request_time(served: DataFrame) -> DataFrame:
    """Deduplicate the requests of known clients and add the time of each client's next request."""
    reverse_sort_keys = {
        "time_left": F.bitwise_not(F.unix_micros("requested_at")),
        "ids_left": F.bitwise_not("request_id"),
    }
    client_requests = materialize(
        served.dropna(subset="client_id").distinct().withColumns(reverse_sort_keys)
    )
    lead_cols = {"next_at": F.col("requested_at")}
    return with_preceding_aggregates(
        client_requests, ["client_id"], list(reverse_sort_keys), last=lead_cols
    ).drop(*reverse_sort_keys)


def _join_run_id_as_of(list_requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add each list's `run_id` as of the request time, by sorting requests and runs together."""
    runs = history.select("list_name", *RUN_ORDER).toDF(
        "list_name", "requested_at", "run"
    )
    events = materialize(
        list_requests.unionByName(runs.distinct(), allowMissingColumns=True)
    )
    # Runs have a null `request_id`, so they sort before requests with the same timestamp.
    order_by = ["requested_at", "request_id", "run"]
    with_run_id = with_preceding_aggregates(
        events, ["list_name"], order_by, last={"run_id": F.col("run")}
    )
    return with_run_id.dropna(subset="request_id")

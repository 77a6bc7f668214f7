"""Analytics on how the blocklists affect subscribers' connections.

Matching is done per distinct host, and the result is joined back to the connections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.functions.hosts import normalize_name
from hostsieve.functions.times import utc_day
from hostsieve.operators import matching, merge, versions
from hostsieve.operators.registry import get_current_sources
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import iterate, materialize

UNKNOWN_PROCESS = "(unknown)"


def match_blocked_connections(traffic: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each blocked connection with its `host`, longest `rule` and the `n_lists` blocking it."""
    hosts = matching.get_contacted_hosts(traffic)
    blocked_hosts = matching.count_blocking_lists(
        hosts, matching.find_active_rules(hosts, entries)
    )
    connections = matching.connections(traffic.select("conn_id", "remote_host"))
    return lookup_join(connections, blocked_hosts, "host").select(
        "conn_id", "host", "rule", "n_lists"
    )


def top_rules_by_process(
    traffic: DataFrame, entries: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` rules for each process, ranked by blocked connections."""
    rank_window = Window.partitionBy("process").orderBy(F.desc("n_connections"), "rule")
    return (
        matching.find_blocked_connections(
            traffic.drop("seen_at"), matching.normalize_rules(entries)
        )
        .fillna({"process": UNKNOWN_PROCESS})
        .groupBy("process", "rule")
        .agg(
            F.count("*").alias("n_connections"),
            F.count_distinct("client_id").alias("n_clients"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= count)
        .select("process", "rank", "rule", "n_connections", "n_clients")
    )


def rule_usage(
    traffic: DataFrame, entries: DataFrame, published: DataFrame
) -> DataFrame:
    """Count each list's matched entries, blocked connections, and connections only it blocks."""
    host_counts = materialize(
        matching.connections(traffic.select("conn_id", "remote_host"))
        .filter(F.col("host") != "")
        .groupBy("host")
        .agg(F.count("*").alias("n_connections"))
    )
    active_rules = materialize(matching.find_active_rules(host_counts, entries))
    exclusive_blocks = F.when(F.col("n_lists") == 1, F.col("n_connections"))
    rule_hits = (
        matching.explode_zones(
            matching.count_blocking_lists(host_counts, active_rules), "host"
        )
        .groupBy(F.col("zone").alias("rule"))
        .agg(
            F.sum("n_connections").alias("n_connections"),
            F.sum(exclusive_blocks).alias("n_sole"),
        )
    )
    blocked_counts = (
        lookup_join(active_rules.filter("outermost"), rule_hits, "rule")
        .groupBy("list_name")
        .agg(
            F.sum("n_connections").alias("n_connections"),
            F.sum("n_sole").alias("n_sole"),
        )
    )
    entry_counts = (
        entries.distinct()
        .withColumn("rule", normalize_name(F.col("domain")))
        .join(active_rules, ["list_name", "rule"], "left")
        .groupBy("list_name")
        .agg(F.count("*").alias("n_entries"), F.count("outermost").alias("n_used"))
    )
    return (
        published.join(entry_counts, "list_name", "left")
        .join(blocked_counts, "list_name", "left")
        .fillna(0)
    )


def preset_block_rates(
    traffic: DataFrame, members: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute the fraction of each day's connections that each preset would block."""
    connection_counts = materialize(
        matching.connections(traffic.drop("process"))
        .groupBy(utc_day(F.col("seen_at")).alias("day"), "host", "client_id")
        .count()
    )
    rules = matching.normalize_rules(
        merge.merge_selections(entries, members, "preset_id"), "preset_id"
    )
    blocked_hosts = matching.join_matching_rules(
        connection_counts.select("host").distinct(), "host", rules
    )
    blocked_counts = (
        lookup_join(
            connection_counts,
            blocked_hosts.select("host", "preset_id").distinct(),
            "host",
        )
        .groupBy("preset_id", "day")
        .agg(
            F.sum("count").alias("n_blocked"),
            F.count_distinct("client_id").alias("n_clients"),
        )
    )
    # There is only one row per day, so all daily totals can be attached to each preset as an array.
    daily_totals = connection_counts.groupBy("day").agg(
        F.sum("count").alias("n_connections")
    )
    return (
        members.select("preset_id")
        .distinct()
        .withColumn(
            "days",
            daily_totals.agg(F.collect_list(F.struct("day", "n_connections"))).scalar(),
        )
        .select("preset_id", F.inline("days"))
        .join(blocked_counts, ["preset_id", "day"], "left")
        .select("preset_id", "day", "n_connections", "n_blocked", "n_clients")
        .fillna(0)
        .withColumn("block_rate", F.col("n_blocked") / F.col("n_connections"))
    )


def classify_connections(
    traffic: DataFrame, served: DataFrame, entries: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Classify each connection using its client's ruleset and allowlist as of the connection time.

    The `decision` is `no_ruleset`, `pass`, `excepted` or `deny`.
    """
    served = materialize(served.filter(F.col("client_id").isNotNull()).distinct())
    connections = materialize(
        _join_ruleset_as_of(matching.connections(traffic.drop("process")), served)
    )
    covered_pairs = materialize(
        _filter_covered_pairs(connections.select("lists", "host").distinct(), entries)
    )
    enriched = connections.join(covered_pairs, ["lists", "host"], "left")
    exceptions = matching.add_normalized_name(allowlist, "domain", "rule")
    global_exceptions = _get_first_exception_time(
        covered_pairs, exceptions.filter(F.col("client_id").isNull()), "for_all"
    )
    client_exceptions = _get_first_exception_time(
        enriched.filter("listed"), exceptions, "for_client", "client_id"
    )
    enriched = lookup_join(enriched, global_exceptions, "host", "left")
    enriched = lookup_join(enriched, client_exceptions, ["client_id", "host"], "left")
    decision = (
        F.when(F.col("request_id").isNull(), "no_ruleset")
        .when(F.col("listed").isNull(), "pass")
        .when(F.least("for_all", "for_client") <= F.col("seen_at"), "excepted")
        .otherwise("deny")
    )
    return enriched.select("conn_id", "request_id", decision.alias("decision"))


def find_disputed_entries(
    allowlist: DataFrame, entries: DataFrame, registry: DataFrame, min_clients: int = 2
) -> DataFrame:
    """Return entries allowlisted by at least `min_clients` clients, with the `url` to report them to."""
    client_exceptions = matching.add_normalized_name(
        allowlist.filter(F.col("client_id").isNotNull()), "domain", "name"
    )
    disputed_zones = (
        matching.explode_zones(client_exceptions, "name")
        .groupBy("zone")
        .agg(
            F.count_distinct("client_id").alias("n_clients"),
            F.min("added_at").alias("first_added_at"),
        )
        .filter(F.col("n_clients") >= min_clients)
    )
    disputed_entries = lookup_join(
        matching.add_normalized_name(entries, "domain", "zone"), disputed_zones, "zone"
    )
    return lookup_join(
        disputed_entries.drop("zone").distinct(),
        get_current_sources(registry, "url"),
        "list_name",
        "left",
    ).select("list_name", "domain", "n_clients", "first_added_at", "url")


def find_late_listed_connections(
    traffic: DataFrame, accepted: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return connections that were not blocked because their host was first listed later."""
    # Published entries have a null `listed_at`. Nulls sort first, so they precede any later listing.
    listings = (
        versions.explode_domains(accepted)
        .groupBy("domain", "list_name")
        .agg(F.min("run_ts").alias("listed_at"))
        .unionByName(entries.select("domain").distinct(), allowMissingColumns=True)
    )
    rules = (
        matching.add_normalized_name(listings, "domain", "rule")
        .groupBy("rule")
        .agg(F.min(F.struct("listed_at", "list_name")).alias("first"))
    )
    first_listings = (
        matching.join_matching_rules(
            matching.get_contacted_hosts(traffic), "host", rules
        )
        .groupBy("host")
        .agg(F.min("first").alias("first"))
        .select("host", "first.*")
    )
    return (
        lookup_join(
            traffic.withColumn("host", normalize_name(F.col("remote_host"))),
            first_listings,
            "host",
        )
        .filter(F.col("listed_at") > F.col("seen_at"))
        .select("conn_id", "client_id", "host", "seen_at", "listed_at", "list_name")
        .distinct()
    )


def propagate_risk_scores(
    traffic: DataFrame,
    entries: DataFrame,
    harmful: str = "malware|phishing",
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score hosts by propagating risk from known harmful hosts through the client-host graph.

    Seed hosts are those covered by a list whose name matches `harmful`; their score is fixed at 1.
    Clients get the mean score of their hosts, and other hosts the damped mean of their clients.
    """
    seed_rules = matching.normalize_rules(
        entries.filter(F.col("list_name").rlike(harmful))
    )
    seed_hosts = matching.find_blocked_hosts(
        matching.get_contacted_hosts(traffic), seed_rules
    )
    contacts = matching.connections(traffic.select("client_id", "remote_host")).filter(
        F.col("client_id").isNotNull() & (F.col("host") != "")
    )
    labeled_contacts = lookup_join(contacts, seed_hosts, "host", "left")
    client_stats = labeled_contacts.groupBy("client_id").agg(
        F.count("*").alias("n_hosts"), F.count("rule").alias("n_known")
    )
    # Seed scores are constant, so drop the seed hosts from the graph and keep a count per client.
    edges = materialize(
        lookup_join(
            labeled_contacts.filter(F.col("rule").isNull()).drop("rule"),
            client_stats,
            "client_id",
        )
    )
    n_clients = F.count("*").alias("n_clients")

    def update_scores(scores: DataFrame) -> DataFrame:
        client_scores = (
            lookup_join(edges, scores, "host")
            .groupBy("client_id")
            .agg(
                ((F.max("n_known") + F.sum("score")) / F.max("n_hosts")).alias("score")
            )
        )
        return (
            lookup_join(edges, client_scores, "client_id")
            .groupBy("host")
            .agg(n_clients, (F.avg("score") * damping).alias("score"))
        )

    initial_scores = edges.groupBy("host").agg(n_clients, F.lit(0.0).alias("score"))
    return iterate(initial_scores, update_scores, iterations)


def _join_ruleset_as_of(connections: DataFrame, served: DataFrame) -> DataFrame:
    """As-of join: add the `request_id` and `lists` last served to the connection's client."""
    requests = served.select(
        "client_id",
        F.col("requested_at").alias("seen_at"),
        F.col("request_id").alias("served_id"),
    )
    has_client_id = F.col("client_id").isNotNull()
    # On timestamp ties, requests precede connections because their null `conn_id` sorts first.
    timeline = with_preceding_aggregates(
        connections.filter(has_client_id).unionByName(
            requests, allowMissingColumns=True
        ),
        ["client_id"],
        ["seen_at", "conn_id", "served_id"],
        last={"request_id": F.col("served_id")},
    )
    return (
        timeline.filter(F.col("conn_id").isNotNull())
        .drop("served_id")
        .join(served.select("request_id", "lists"), "request_id", "left")
        .unionByName(connections.filter(~has_client_id), allowMissingColumns=True)
    )


def _filter_covered_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the (`lists`, `host`) pairs where at least one of the lists covers the host.

    A ruleset has few lists and a host matches few rules, so each pair needs only a few lookups.
    """
    hosts = pairs.select("host").distinct()
    matched_rules = matching.find_matched_rules(hosts, entries)
    host_rules = matching.join_matching_rules(
        hosts, "host", matched_rules.select("rule").distinct()
    )
    candidates = lookup_join(pairs, host_rules, "host").withColumn(
        "list_name", F.explode("lists")
    )
    covered = candidates.join(matched_rules, ["list_name", "rule"], "left_semi")
    return covered.select("lists", "host", F.lit(True).alias("listed")).distinct()


def _get_first_exception_time(
    hosts: DataFrame, exceptions: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Return the time of the earliest matching exception as `output_col`, per `host` and `group_cols`."""
    rules = exceptions.groupBy(*group_cols, "rule").agg(
        F.min("added_at").alias(output_col)
    )
    return (
        matching.join_matching_rules(
            hosts.select(*group_cols, "host").distinct(), "host", rules, group_cols
        )
        .groupBy(*group_cols, "host")
        .agg(F.min(output_col).alias(output_col))
    )

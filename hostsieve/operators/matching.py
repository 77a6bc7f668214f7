"""Match host names against rules. A rule matches its own domain and all subdomains.

Suffix matching is implemented as an equi-join: each name is exploded into the few zones that
contain it, and those are joined to the rules. Names are deduplicated first, so even a hot key with
a third of the traffic is matched only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.hosts import normalize_name, label_count, last_labels
from hostsieve.functions.text import evaluate_once
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize


def add_normalized_name(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Normalize `input_col` into `output_col`, dropping rows where the result is null or empty."""
    return df.withColumn(
        output_col, evaluate_once(normalize_name(F.col(input_col)))
    ).filter(F.col(output_col) != "")


def explode_zones(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each normalized name into itself and its parent domains, as `zone` and `depth`."""
    depths = F.explode(F.sequence(F.lit(1), label_count(F.col(name_col))))
    return df.withColumn("depth", depths).withColumn(
        "zone", last_labels(F.col(name_col), F.col("depth"))
    )


def connections(traffic: DataFrame) -> DataFrame:
    """Return the distinct connections, replacing `remote_host` with the normalized `host`."""
    return (
        traffic.withColumn("host", normalize_name(F.col("remote_host")))
        .drop("remote_host")
        .distinct()
    )


def get_contacted_hosts(traffic: DataFrame) -> DataFrame:
    """Return the distinct, non-empty, normalized `host` values in the traffic."""
    return add_normalized_name(traffic, "remote_host", "host").select("host").distinct()


def normalize_rules(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Return the normalized domains as `rule`, deduplicated within `group_cols`."""
    return (
        add_normalized_name(entries, "domain", "rule")
        .select(*group_cols, "rule")
        .distinct()
    )


def join_matching_rules(
    df: DataFrame, name_col: str, rules: DataFrame, within: tuple[str, ...] = ()
) -> DataFrame:
    """Join normalized names to every matching `rule`, using `within` as additional join keys."""
    zones = explode_zones(df, name_col).withColumnRenamed("zone", "rule")
    return lookup_join(zones, rules, [*within, "rule"])


def find_blocked_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each blocked `host` with its longest matching `rule`."""
    return (
        join_matching_rules(hosts, "host", rules)
        .groupBy("host")
        .agg(last_labels(F.col("host"), F.max("depth")).alias("rule"))
    )


def find_blocked_connections(traffic: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct blocked connections with their `host` and longest matching `rule`."""
    return lookup_join(
        connections(traffic),
        find_blocked_hosts(get_contacted_hosts(traffic), rules),
        "host",
    )


def find_matched_rules(hosts: DataFrame, entries: DataFrame) -> DataFrame:
    """Materialize each `list_name` and `rule` that matches any host. Most rules never match."""
    host_zones = (
        explode_zones(hosts, "host").select(F.col("zone").alias("rule")).distinct()
    )
    normalized_rules = add_normalized_name(entries, "domain", "rule").select(
        "list_name", "rule"
    )
    return materialize(
        lookup_join(normalized_rules, host_zones, "rule", "left_semi").distinct()
    )


def find_active_rules(hosts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rules from `find_matched_rules`, flagging those `outermost` in their list.

    Exactly one of a list's rules matching a host is outermost. Counting outermost rules therefore
    counts lists, and avoids joining a host to each of the many lists that share a popular rule.
    """
    matched_rules = find_matched_rules(hosts, entries)
    return (
        join_matching_rules(
            matched_rules.withColumnRenamed("rule", "own"),
            "own",
            matched_rules,
            within=("list_name",),
        )
        .groupBy("list_name", F.col("own").alias("rule"))
        .agg((F.count("*") == 1).alias("outermost"))
    )


def count_blocking_lists(hosts: DataFrame, active_rules: DataFrame) -> DataFrame:
    """Return each blocked `host` with its longest matching `rule` and the `n_lists` blocking it."""
    rules = active_rules.groupBy("rule").agg(F.count_if("outermost").alias("n_lists"))
    return (
        join_matching_rules(hosts, "host", rules)
        .groupBy(*hosts.columns)
        .agg(
            last_labels(F.col("host"), F.max("depth")).alias("rule"),
            F.sum("n_lists").alias("n_lists"),
        )
    )

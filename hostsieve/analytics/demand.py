"""Analyse subscriber demand from the request log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.operators import requests
from hostsieve.scale.edits import find_pairs_within_distance
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism


def compute_list_demand(request_log: DataFrame, published: DataFrame) -> DataFrame:
    """Count the requests and distinct clients for each published or requested list."""
    demand = (
        requests.explode_selections(
            requests.filter_valid_requests(request_log.distinct())
        )
        .groupBy("list_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.size("lists") == 1).alias("n_alone"),
            F.count_distinct("client_id").alias("n_clients"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    return (
        published.select("list_name", F.lit(True).alias("published"))
        .join(demand, "list_name", "full")
        .fillna({"published": False, "n_requests": 0, "n_alone": 0, "n_clients": 0})
    )


def suggest_names(
    request_log: DataFrame, published: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unpublished requested name to the nearest published name by edit distance.

    The suggestion is null if no published name is within `max_distance`.
    """
    names = materialize(
        compute_list_demand(request_log, published).select(
            "list_name", "published", "n_requests"
        )
    )
    unpublished = names.filter(~F.col("published")).drop("published")
    candidates = names.filter("published").select(
        F.col("list_name").alias("suggestion")
    )
    nearest = (
        find_pairs_within_distance(
            unpublished.select("list_name"), candidates, max_distance
        )
        .groupBy("list_name")
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    return unpublished.join(nearest, "list_name", "left").select(
        "list_name", "n_requests", "nearest.suggestion", "nearest.distance"
    )


def detect_subscription_changes(request_log: DataFrame) -> DataFrame:
    """Return the valid requests in which a client `added` or `removed` lists."""
    current = F.col("lists")
    previous = F.col("before")
    selections = requests.filter_valid_requests(
        request_log.filter(F.col("client_id").isNotNull()).distinct()
    ).withColumn("lists", F.sort_array(current))
    return (
        with_preceding_aggregates(
            selections,
            ["client_id"],
            ["requested_at", "request_id"],
            last={"before": current},
        )
        .filter(current != previous)
        .select(
            "request_id",
            "client_id",
            "requested_at",
            F.array_join(F.array_except(current, previous), ",").alias("added"),
            F.array_join(F.array_except(previous, current), ",").alias("removed"),
        )
    )


def mine_frequent_itemsets(
    subscriptions: DataFrame, min_size: int = 2, max_size: int = 4, min_clients: int = 3
) -> DataFrame:
    """Return the sets of lists in at least `min_clients` subscriptions, with their `support`.

    Identical subscriptions are aggregated into weighted baskets. As in Apriori, itemsets grow one
    item at a time and only frequent ones are extended. Spark's FP-growth is not used because it
    cannot limit itemset size: one popular selection of 20 lists would produce a million itemsets.
    """
    grouped = subscriptions.groupBy(F.sort_array("lists").alias("lists"))
    baskets = materialize(grouped.agg(F.count("*").alias("weight")))
    candidates = baskets.repartition(
        get_parallelism(baskets.sparkSession), "lists"
    ).select(
        F.lit(None).cast("string").alias("list_names"),
        F.col("lists").alias("rest"),
        "weight",
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = candidates.select(
            "*", F.posexplode("rest").alias("place", "name")
        ).select(
            F.concat_ws(",", "list_names", "name").alias("list_names"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
        frequent = (
            candidates.groupBy("list_names")
            .agg(F.lit(size).alias("n_lists"), F.sum("weight").alias("n_clients"))
            .filter(F.col("n_clients") >= min_clients)
        )
        if size < max_size:
            frequent = materialize(frequent)
            candidates = candidates.join(frequent, "list_names", "left_semi")
        levels.append(frequent)
    n_subscribers = baskets.agg(F.sum("weight")).scalar()
    return (
        reduce(DataFrame.union, levels)
        .filter(F.col("n_lists") >= min_size)
        .withColumn("support", F.col("n_clients") / n_subscribers)
    )

"""Recommend lists and segment subscribers based on list co-occurrence in subscriptions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.models.common import ModelResult, is_held_out
from hostsieve.operators import requests
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.settings import MAX_LISTS

SEED = 7


def filter_to_published_lists(
    subscriptions: DataFrame, published: DataFrame
) -> DataFrame:
    """Keep only each subscription's published `lists`, in order, and drop empty subscriptions."""
    missing_df = requests.add_missing_lists(
        subscriptions.select("lists").distinct(), published
    )
    return (
        lookup_join(subscriptions, missing_df, "lists")
        .select("client_id", F.array_except("lists", "missing").alias("lists"))
        .filter(F.size("lists") > 0)
    )


def recommend_lists(
    subscriptions: DataFrame, published: DataFrame, top_n: int = 5
) -> ModelResult:
    """Recommend `top_n` additional lists to each client, best first.

    A candidate's score is the highest confidence of any association rule A -> candidate over the
    client's lists A. Popularity breaks ties and is the fallback when no rule applies. With this
    score, a client's best candidates are always among each A's top `top_n + MAX_LISTS` rules, so
    pruning the rest does not change the result. To measure the hit rate, the last list of one in
    five clients is held out.
    """
    lists, visible = F.col("lists"), F.col("visible")
    has_holdout = (F.size(lists) > 1) & is_held_out(F.col("client_id"))
    clients = materialize(
        filter_to_published_lists(subscriptions, published).select(
            "client_id",
            F.when(has_holdout, F.element_at(lists, -1)).alias("hidden_list"),
            F.sort_array(
                F.slice(lists, 1, F.size(lists) - has_holdout.cast("int"))
            ).alias("visible"),
        )
    )
    basket_items = (
        clients.groupBy(visible).count().withColumn("taken", F.explode(visible))
    )
    subscriber_counts = basket_items.groupBy(F.col("taken").alias("list_name")).agg(
        F.sum("count").alias("n_clients")
    )
    popularity = materialize(
        published.join(subscriber_counts, "list_name", "left").fillna(0)
    )

    max_candidates = top_n + MAX_LISTS
    rule_order = [F.desc("confidence"), F.desc("n_clients"), "list_name"]
    rules = (
        basket_items.withColumn(
            "list_name", F.explode(F.array_remove(visible, F.col("taken")))
        )
        .groupBy("taken", "list_name")
        .agg(F.sum("count").alias("n_both"))
        .join(popularity.toDF("taken", "n_taken"), "taken")
        .join(popularity, "list_name")
        .withColumn("confidence", F.col("n_both") / (F.col("n_taken") + 1))
    )
    rules = _top_n_per_key(rules, "taken", rule_order, max_candidates).drop("rank")
    rule_candidates = (
        lookup_join(basket_items, rules, "taken")
        .filter(~F.array_contains(visible, F.col("list_name")))
        .groupBy(visible)
        .agg(
            _collect_sorted_names(-F.col("confidence"), -F.col("n_clients")).alias(
                "by_rule"
            )
        )
    )
    popular_lists = popularity.orderBy(F.desc("n_clients"), "list_name").limit(
        max_candidates
    )
    candidates = F.concat(F.coalesce("by_rule", F.array()), "popular")
    recommendations = materialize(
        lookup_join(clients, rule_candidates, "visible", "left")
        .withColumn(
            "popular",
            popular_lists.agg(_collect_sorted_names(-F.col("n_clients"))).scalar(),
        )
        .select(
            "client_id",
            "hidden_list",
            F.slice(F.array_except(candidates, visible), 1, top_n).alias("recommended"),
            F.slice(F.array_except("popular", visible), 1, top_n).alias("baseline"),
        )
    )
    predictions = recommendations.select(
        "client_id",
        F.posexplode("recommended").alias("rank", "list_name"),
        "hidden_list",
    ).withColumn("rank", F.col("rank") + 1)

    def hit_rate(prediction_col: str) -> Column:
        return F.avg(F.array_contains(prediction_col, F.col("hidden_list")).cast("int"))

    report = recommendations.agg(
        F.count("hidden_list").alias("n_held_out"),
        hit_rate("recommended").alias("hit_rate"),
        hit_rate("baseline").alias("popularity_hit_rate"),
    )
    return ModelResult(predictions, report)


def segment_subscribers(
    subscriptions: DataFrame, published: DataFrame, n_segments: int = 8
) -> ModelResult:
    """Cluster clients by their published lists with k-means.

    The report has each segment's size and the `share` of its clients that subscribe to each list.
    """
    clients = materialize(filter_to_published_lists(subscriptions, published))
    if clients.isEmpty():
        segmented_df = materialize(clients.withColumn("segment", F.lit(1)))
    else:
        # Leave the vocabulary uncapped so that every subscribed list gets its own dimension.
        vectorizer = CountVectorizer(
            inputCol="lists", outputCol="features", binary=True, vocabSize=2**31 - 1
        )
        features_df = vectorizer.fit(clients).transform(clients)
        # The block solver fails when there are fewer distinct vectors than segments.
        model = KMeans(k=n_segments, seed=SEED, maxIter=10, solver="row").fit(
            features_df
        )
        segment = (F.col("prediction") + 1).alias("segment")
        segmented_df = materialize(
            model.transform(features_df).select("client_id", "lists", segment)
        )
    segment_sizes = segmented_df.groupBy("segment").agg(F.count("*").alias("n_clients"))
    segment_lists = segmented_df.select(
        "segment", F.explode("lists").alias("list_name")
    )
    profiles = lookup_join(
        segment_lists.groupBy("segment", "list_name").count(), segment_sizes, "segment"
    ).select(
        "segment",
        "n_clients",
        "list_name",
        (F.col("count") / F.col("n_clients")).alias("share"),
    )
    n_lists = F.size("lists").cast("bigint").alias("n_lists")
    return ModelResult(segmented_df.select("client_id", n_lists, "segment"), profiles)


def _top_n_per_key(df: DataFrame, key: str, order_by: list, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _collect_sorted_names(*order_by: Column) -> Column:
    """Collect a bounded group's `list_name` values into an array sorted by `order_by`."""
    return F.sort_array(F.collect_list(F.struct(*order_by, "list_name")))["list_name"]

"""Classify and score domain names using lexical features."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.hosts import normalize_name, label_count, site
from hostsieve.models.common import ModelResult, hash_features, is_held_out
from hostsieve.operators import matching
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism

CATEGORIES = ["ads", "tracking", "malware", "phishing"]

NGRAM_LENGTH = 4

_START_MARK, _END_MARK = "start", "end"


def tokenize_name(name: Column) -> Column:
    """Tokenize a name into character 4-grams, words and a label count, mapping its digits to 0."""
    normalized = F.concat(
        F.lit("."), F.regexp_replace(normalize_name(name), "[0-9]", "0"), F.lit(".")
    )
    ngrams = F.regexp_extract_all(
        normalized, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."), 1
    )
    words = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|0+|-"), 0)
    return F.concat(ngrams, words, F.array(_feature_token("labels", label_count(name))))


def categorize_domains(entries: DataFrame) -> ModelResult:
    """Classify domains by name alone, using single-category lists as training labels.

    Returns predictions for unlabelled and held-out domains. The holdout split is by site, so
    subdomains of training examples cannot leak into it and inflate the reported accuracy.
    """
    categories = F.lit(CATEGORIES)
    list_categories = F.array_intersect(F.split("list_name", "-"), categories)
    category_index = F.when(
        F.size(list_categories) == 1,
        F.array_position(categories, F.get(list_categories, 0)) - 1,
    )
    target = F.col("target")
    domains = materialize(
        entries.withColumn("topic", category_index)
        .groupBy("domain")
        .agg(F.when(F.min("topic") == F.max("topic"), F.min("topic")).alias("target"))
        .withColumn(
            "in_training", target.isNotNull() & ~is_held_out(site(F.col("domain")))
        )
    )
    scored_df = _fit_predict_naive_bayes(
        domains, tokenize_name(F.col("domain")), ~F.col("in_training")
    )
    class_probabilities = F.arrays_zip(
        F.map_values("chances"), F.map_keys("chances").alias("class")
    )
    predictions = materialize(
        scored_df.select(
            "domain",
            F.get(categories, target.cast("int")).alias("label"),
            F.get(categories, F.array_max(class_probabilities)["class"]).alias(
                "predicted"
            ),
        )
    )
    counts_by_label = (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.expr("label = predicted")).alias("right"),
        )
    )
    report = counts_by_label.agg(
        F.sum("n").alias("n_held_out"),
        (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_label_share"),
    )
    return ModelResult(predictions, report)


def compute_host_traffic_stats(traffic: DataFrame) -> DataFrame:
    """Return `n_connections`, `n_clients` and approximate `n_programs` for each contacted host."""
    return (
        matching.connections(traffic.drop("seen_at"))
        .filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_connections"),
            F.count_distinct("client_id").alias("n_clients"),
            F.approx_count_distinct("process").alias("n_programs"),
        )
    )


def score_hosts(traffic: DataFrame, entries: DataFrame) -> ModelResult:
    """Score each contacted host by how much its name and its traffic resemble blocked hosts.

    The blocklists supply only the labels. A high-scoring unblocked host may be missing from them.
    """
    blocked_hosts = matching.find_blocked_hosts(
        matching.get_contacted_hosts(traffic), matching.normalize_rules(entries)
    )
    hosts = materialize(
        compute_host_traffic_stats(traffic)
        .join(blocked_hosts, "host", "left")
        .withColumn("target", F.col("rule").isNotNull().cast("int"))
        .withColumn("in_training", ~is_held_out(site(F.col("host"))))
    )
    traffic_metrics = {
        "connections": F.col("n_connections"),
        "clients": F.col("n_clients"),
        "programs": F.col("n_programs"),
        "retries": F.col("n_connections") / F.greatest("n_clients", F.lit(1)),
    }
    traffic_tokens = F.array(
        *(
            _feature_token(name, F.floor(2 * F.log2(1 + value)))
            for name, value in traffic_metrics.items()
        )
    )
    predictions = materialize(
        _fit_predict_naive_bayes(
            hosts, F.concat(tokenize_name(F.col("host")), traffic_tokens), F.lit(True)
        ).select(
            "host",
            F.col("target").cast("boolean").alias("blocked"),
            (~F.col("in_training")).alias("held_out"),
            F.coalesce(F.col("chances")[1], F.lit(0.0)).alias("score"),
        )
    )
    holdout_df = predictions.filter("held_out").withColumn(
        "label", F.col("blocked").cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        holdout_df
    )
    return ModelResult(
        predictions,
        holdout_df.agg(
            F.count("*").alias("n_held_out"), F.lit(roc_auc).alias("roc_area")
        ),
    )


def score_stem_surprisal(entries: DataFrame) -> DataFrame:
    """Score each `stem` (the second-to-last label) by the surprisal of its character bigrams.

    Fits a bigram model with add-one smoothing on all distinct stems. `surprise` is the mean
    surprisal of a stem's bigrams in bits. Algorithmically generated names score highest.
    """
    stem = F.substring_index(site(F.col("name")), ".", 1).alias("stem")
    stems = materialize(
        matching.add_normalized_name(entries, "domain", "name")
        .filter(F.col("name").contains("."))
        .select(stem)
        .filter(F.col("stem") != "")
        .distinct()
        # Use a surrogate key: repeating the stem on every bigram would be quadratic in its length.
        .withColumn("stem_id", F.monotonically_increasing_id())
    )
    characters = F.split("stem", "")
    bigrams = stems.select(
        "stem_id",
        F.array_prepend(characters, _START_MARK).alias("first"),
        F.array_append(characters, _END_MARK).alias("second"),
    ).select("stem_id", F.inline(F.arrays_zip("first", "second")))
    bigram_counts = materialize(bigrams.groupBy("first", "second").count())
    context_counts = bigram_counts.groupBy("first").agg(F.sum("count").alias("total"))
    n_symbols = bigram_counts.agg(F.count_distinct("second")).scalar()
    surprisals = bigram_counts.join(context_counts, "first").withColumn(
        "bits", -F.log2((F.col("count") + 1) / (F.col("total") + n_symbols))
    )
    return (
        bigrams.join(materialize(surprisals), ["first", "second"])
        .groupBy("stem_id")
        .agg(F.avg("bits").alias("surprise"))
        .join(stems, "stem_id")
        .select("stem", "surprise")
    )


def _feature_token(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), value.cast("string"))


def _fit_predict_naive_bayes(
    examples: DataFrame, tokens: Column, predict_filter: Column
) -> DataFrame:
    """Fit on the `in_training` rows and predict `target` for the rows matching `predict_filter`.

    Adds `chances`, a map from class to probability. Naive Bayes trains in a single pass, and on
    these features it is as accurate as logistic regression after many iterations.
    """
    targets = examples.filter("in_training").select("target").distinct()
    classes = sorted(row.target for row in targets.collect())
    if len(classes) < 2:
        constant_prediction = F.create_map(F.lit(min(classes, default=0)), F.lit(1.0))
        return examples.filter(predict_filter).withColumn(
            "chances", constant_prediction
        )
    repartitioned_df = examples.repartition(
        get_parallelism(examples.sparkSession), examples.columns[0]
    )
    features_df = hash_features(repartitioned_df.withColumn("tokens", tokens), "tokens")
    model = NaiveBayes(labelCol="target").fit(features_df.filter("in_training"))
    probabilities = F.map_from_arrays(
        F.lit(classes), vector_to_array(F.col("probability"))
    )
    return model.transform(features_df.filter(predict_filter)).withColumn(
        "chances", probabilities
    )

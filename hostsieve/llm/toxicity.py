"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

Each text is a TF-IDF vector of all its words, and its neighbours are found by exact search on
block-max indexes of the examples. A few insults would barely change a plain cosine similarity, so
the labels are also used to learn an emphasis: a multiplier of at least one on each word's IDF,
which grows with the word's lift in toxic texts. Neighbours' votes are weighted by similarity, and
Platt scaling converts the vote to a probability. The scaling is fitted on the leave-one-out votes
of the labelled texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.batches import LARGE_ROW_CONF, rebatch_by_bytes
from hostsieve.llm.documents import DOCUMENT_KEY, select_with_key, text_or_empty
from hostsieve.llm.neighbours import BATCH_BYTES, IndexLimits, find_nearest_examples
from hostsieve.llm.word_bags import Bags
from hostsieve.scale.scratch import materialize, run_with_scratch_cleanup
from hostsieve.session import get_parallelism, with_defaults
from hostsieve.sources.tasks import Batches

VOTE_DIGITS = 3

_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class KnnConfig:
    """Settings for the kNN vote and limits on its training data."""

    k: int = 15
    # Maximum number of distinct labelled texts, sampled by hash, for emphasis and calibration.
    max_labelled: int = 50_000
    # Maximum number of those indexed as examples, half toxic and half clean. Drives search time.
    max_examples: int = 2_000
    # Likelihood-ratio statistic that a word must exceed to get any emphasis (p is about 1/600).
    min_significance: float = 10.0
    # A word's IDF is multiplied by 1 + emphasis * (its log lift) ** 2. Set to 0 for plain IDF.
    emphasis: float = 1.0
    sizes: IndexLimits = IndexLimits()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `DOCUMENT_KEY`, `score` from 0 to 1, `vote` and `evidence`.

    `labels` has `doc_id` and `toxic` (0 or 1) for the training documents. The evidence lists the
    nearest examples with their `doc_id`, `toxic` and `cosine`, nearest first. Given the labelled
    texts and the corpus's word counts, a score depends only on the text.

    Labels with a null in either column are ignored, and identical texts are merged into one example
    with their mean label and smallest id. Evidence is empty only for texts that share no word with
    any example, such as null and empty texts. Without labels, every score is 0. Ties between
    examples are broken by the smaller `doc_id`. Duplicate rows and rows with a null id are scored
    individually. Texts are never truncated, other columns are ignored, and empty input gives empty
    output.
    """
    spark, k = docs.sparkSession, config.k
    texts = select_with_key(docs, F.make_valid_utf8(text_or_empty()).alias("text"))
    labelled = materialize(_aggregate_labels(texts, labels, config.max_labelled))
    toxic_df, clean_df = (
        labelled.filter(class_filter)
        .orderBy("text_key")
        .limit(config.max_examples // 2)
        for class_filter in (_is_toxic(), ~_is_toxic())
    )
    examples = _join_text(toxic_df.union(clean_df), texts)
    with with_defaults(spark, LARGE_ROW_CONF):
        weights = run_with_scratch_cleanup(
            spark, lambda: _compute_word_weights(texts, labelled, config)
        )
        neighbours_df = find_nearest_examples(
            texts, examples, weights, k + 1, config.sizes
        )

    def to_evidence(neighbour: Column) -> Column:
        fields = {
            "doc_id": neighbour.doc_id,
            "toxic": neighbour.label,
            "cosine": neighbour.cosine,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    nearest = F.slice("neighbours", 1, k)
    leave_one_out = F.slice(
        F.filter("neighbours", lambda x: x.text_key != F.col("text_key")), 1, k
    )
    votes = materialize(
        neighbours_df.select(
            "doc_id",
            *DOCUMENT_KEY,
            _weighted_vote(nearest).alias("vote"),
            _weighted_vote(leave_one_out).alias("vote_of_others"),
            F.transform(nearest, to_evidence).alias("evidence"),
        )
    )
    score = _fit_platt_scaling(
        votes.join(F.broadcast(labelled), ["doc_id", "text_key"])
    )
    return votes.select(
        "doc_id", *DOCUMENT_KEY, score.alias("score"), "vote", "evidence"
    )


def _is_toxic() -> Column:
    return F.col("label") >= 0.5


def _aggregate_labels(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    return (
        texts.select("doc_id", "text_key")
        .join(valid_labels, "doc_id")
        .groupBy("text_key")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.avg("toxic").alias("label")
        )
        .orderBy("text_key")
        .limit(max_rows)
    )


def _join_text(labelled: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        texts.join(F.broadcast(labelled), ["doc_id", "text_key"])
        .select(*labelled.columns, "text")
        .repartition(get_parallelism(texts.sparkSession), "text_key")
        .distinct()
    )


def _compute_word_weights(
    texts: DataFrame, labelled: DataFrame, config: KnnConfig
) -> DataFrame:
    """Return each `word` in the corpus with `n_texts` and its `weight` (smoothed IDF times emphasis).

    A word's log lift is shrunk by the fraction of its G statistic that could be due to chance.
    """
    n_toxic, n_clean = labelled.agg(
        F.count_if(_is_toxic()), F.count_if(~_is_toxic())
    ).first()
    class_filters = {"n_toxic": _is_toxic(), "n_clean": ~_is_toxic()}
    counts = (
        _count_document_frequencies(texts, {"n_texts": F.lit(True)})
        .join(
            materialize(
                _count_document_frequencies(_join_text(labelled, texts), class_filters)
            ),
            "word",
            "left",
        )
        .fillna(0)
    )

    def log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
        def n_log_n(n: Column) -> Column:
            return n * F.log(F.greatest(n, F.lit(1)))

        return (
            n_log_n(toxic_count)
            + n_log_n(clean_count)
            - n_log_n(toxic_count + clean_count)
        )

    def smoothed_rate(count: Column, total: int) -> Column:
        return count / max(total, 1) + 1 / max(n_toxic + n_clean, 1)

    toxic_count = F.col("n_toxic")
    clean_count = F.col("n_clean")
    g_statistic = 2 * (
        log_likelihood(toxic_count, clean_count)
        + log_likelihood(n_toxic - toxic_count, n_clean - clean_count)
        - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    log_lift = F.log(
        smoothed_rate(toxic_count, n_toxic) / smoothed_rate(clean_count, n_clean)
    )
    is_significant = (log_lift > 0) & (g_statistic > config.min_significance)
    shrunk_log_lift = F.when(
        is_significant, log_lift * (1 - config.min_significance / g_statistic)
    )
    idf = 1 + F.log((1 + texts.count()) / (1 + F.col("n_texts")))
    weight = idf * (1 + config.emphasis * shrunk_log_lift.otherwise(0.0) ** 2)
    return counts.select("word", "n_texts", weight.alias("weight"))


def _count_document_frequencies(
    texts: DataFrame, groups: dict[str, Column]
) -> DataFrame:
    """Count the texts in each group that contain each `word`."""
    names = list(groups)

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            bags, counts = Bags.of(batch["text"]), {}
            for name in names:
                in_group = batch[name].to_numpy(zero_copy_only=False)[bags.texts]
                counts[name] = np.bincount(
                    bags.places[in_group], minlength=len(bags.words)
                )
            yield pa.record_batch({"word": bags.hashes, **counts})

    flagged = texts.select("text", *(flag.alias(name) for name, flag in groups.items()))
    partial_counts = flagged.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in ("word", *names))
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in names)
    )


def _weighted_vote(neighbours: Column) -> Column:
    """Return the toxic fraction of the neighbours' total weight.

    Weight decreases with cosine distance. One extra clean vote with the minimum neighbour weight
    makes the result 0 when there are no neighbours.
    """

    def weight(neighbour: Column) -> Column:
        return 1.1 / (1.1 - neighbour.cosine)

    toxic_weight = F.aggregate(
        neighbours, F.lit(0.0), lambda acc, x: acc + weight(x) * x.label
    )
    return toxic_weight / F.aggregate(
        neighbours, F.lit(1.0), lambda acc, x: acc + weight(x)
    )


def _fit_platt_scaling(labelled_votes: DataFrame) -> Column:
    """Fit Platt scaling to a vote histogram with smoothed targets and return the score column."""
    bins = (
        labelled_votes.select(
            "text_key", "label", F.round("vote_of_others", VOTE_DIGITS)
        )
        .toDF("text_key", "label", "bin")
        .dropDuplicates(["text_key"])
        .groupBy("bin")
        .agg(F.count("*"), F.round(F.sum("label"), 6))
    )
    histogram = np.array(sorted(bins.collect()), float)
    if not len(histogram):
        return F.lit(0.0)
    votes, n_total, n_toxic = histogram.T
    n_clean = n_total - n_toxic
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_clean / (
        n_clean.sum() + 2
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (
            n_total * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - n_total * probs))
        coefficients += step / max(np.abs(step).max(), 1)
    slope, intercept = coefficients.tolist()
    return 1 / (1 + F.exp(-(slope * F.col("vote") + intercept)))

"""Mix sources to target weights by Pareto order sampling, using only Spark built-ins.

A source upsampled 2.4 times contributes two guaranteed copies of every document, plus a sample for
the remaining 0.4. To draw the sample, each document is ranked by random odds divided by the odds of
its inclusion probability, and the lowest ranks are selected (Rosén, "On sampling with probability
proportional to size", 1997). Sample sizes and targets are both measured in words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_with_key,
    text_or_empty,
)
from hostsieve.scale.joins import measured_join
from hostsieve.scale.ordering import add_row_number, with_preceding_aggregates
from hostsieve.scale.scratch import materialize

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each row to include in the mix.

    The positive `weights` are assigned round-robin to the `source` values in code-point order. The
    sources share a total of `budget` times the corpus word count. Each `target` is capped at
    `max_copies` times its `source_size`, and the excess is redistributed to the other sources by
    weight. A source deviates from its target by at most half a document. Returns one row per input
    row, which also has `doc_id`, `DOCUMENT_KEY`, `source`, the `size` in words and the
    `probability` of one extra copy beyond the guaranteed ones.

    A null source is treated as a separate source and sorts last. A null or empty text has size 0
    and gets only the guaranteed copies; long texts are not truncated. Duplicate rows are each
    counted, as are rows with null IDs. Ties are broken by `DOCUMENT_KEY`, so the result depends on
    `seed` but not on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    stratum = F.struct(
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
    )
    doc_sizes = materialize(
        select_with_key(
            docs, "source", stratum.alias("stratum"), word_count.alias("size")
        )
    )
    histogram = materialize(
        doc_sizes.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = histogram.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    quotas = materialize(
        _compute_sampling_quotas(
            _compute_source_targets(source_sizes, weights, budget, max_copies),
            histogram,
        )
    )

    ranked = (
        measured_join(doc_sizes, quotas, "stratum")
        .withColumn(
            "probability", F.least(F.lit(1.0), F.col("size") * F.col("chance_per_word"))
        )
        .withColumn("rank", _pareto_rank(F.col("probability"), seed))
    )
    running_totals = with_preceding_aggregates(
        ranked, ["stratum"], ["rank", *DOCUMENT_KEY], total={"before": F.col("size")}
    )
    within_quota = F.col("before") + F.col("size") / 2 <= F.col("sample_words")
    is_sampled = (F.col("probability") > 0) & within_quota
    return running_totals.select(
        "doc_id",
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "probability",
        (F.col("whole_copies") + is_sampled.cast("int")).alias("copies"),
    )


def _compute_source_targets(
    source_sizes: DataFrame, weights: Sequence[float], budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling: equal words per unit of weight, up to each cap.

    Sources saturate in ascending order of cap per weight. Each source yields a candidate level by
    assuming that all preceding sources are saturated, and the true level is the highest candidate.
    """
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    weighted_sources = materialize(
        add_row_number(source_sizes, [], ["stratum"])
        .withColumn("weight", weight_array[(F.col("pos") - 1) % len(weights)])
        .withColumn("cap", F.col("source_size") * max_copies)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    total_words, total_weight = weighted_sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    saturated_totals = {"full_words": F.col("cap"), "full_weight": F.col("weight")}
    remaining_words = budget * (total_words or 0) - F.col("full_words")
    remaining_weight = (total_weight or 0) - F.col("full_weight")
    running_totals = with_preceding_aggregates(
        weighted_sources, [], ["full_at", "pos"], total=saturated_totals
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * words_per_weight)
    return weighted_sources.select("stratum", "source_size", target.alias("target"))


def _compute_sampling_quotas(targets: DataFrame, histogram: DataFrame) -> DataFrame:
    """Split each target into `whole_copies` and `sample_words`, and scale the probabilities.

    A document's inclusion probability is its size times `chance_per_word`, capped at 1, with the
    factor chosen so that the expected sample size is `sample_words`. The longest documents are thus
    always selected and add no variance to the total. As with the targets, the factor is the maximum
    over all candidate size cutoffs. Each window partition has one row per distinct size, which is
    fewer than sqrt(2 * source_size) rows.
    """
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.withColumn("whole_copies", whole_copies.cast("int")).withColumn(
        "sample_words", F.col("target") - F.col("whole_copies") * F.col("source_size")
    )
    size_window = Window.partitionBy("stratum").orderBy("size")
    words_above_cutoff = F.col("source_size") - F.sum("words").over(size_window)
    sum_squared_sizes = F.sum(F.col("words").cast("double") * F.col("size")).over(
        size_window
    )
    return (
        histogram.join(quotas, "stratum")
        .withColumn(
            "factor",
            F.try_divide(F.col("sample_words") - words_above_cutoff, sum_squared_sizes),
        )
        .groupBy(*quotas.columns)
        .agg(F.coalesce(F.max("factor"), F.lit(0.0)).alias("chance_per_word"))
    )


def _pareto_rank(probability: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2**52
    rank = F.try_divide(uniform / (1 - uniform) * (1 - probability), probability)
    return F.coalesce(rank, F.lit(float("inf")))

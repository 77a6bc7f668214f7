"""Distributed suffix array construction for texts of any length, running every DC3 step in Spark.

The text is a DataFrame with one row per symbol. Sampled triples get lexicographic names from a
range-partitioned sort, and the recursion on those names runs as another job. The DC3 merge uses
two different comparisons, which no single sort key can express. Spark therefore sorts twice, each
time counting how many suffixes of one residue class precede those of another, and a suffix's rank
is the sum of its counts.

See Kulla and Sanders, "Scalable Parallel Suffix Array Construction" (2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import add_row_number, with_preceding_aggregates
from hostsieve.scale.scratch import materialize, run_with_scratch_cleanup


def compute_suffix_ranks(text: DataFrame, n: int) -> DataFrame:
    """Replace the positive `symbol` at each `pos` from 0 to n - 1 with the rank of its suffix."""
    return run_with_scratch_cleanup(
        text.sparkSession, lambda: _compute_dc3_ranks(text, n)
    )


def find_repeated_positions(suffixes: DataFrame) -> DataFrame:
    """Return the rows whose `prefix` also starts at a smaller `pos`, by comparing adjacent ranks."""
    with_previous = with_preceding_aggregates(
        suffixes, [], ["rank"], last={"previous": F.col("prefix")}
    )
    is_new_prefix = ~F.col("prefix").eqNullSafe(F.col("previous"))
    with_heads = with_previous.withColumn(
        "head", F.when(is_new_prefix, F.col("rank"))
    ).drop("prefix", "previous")
    grouped = materialize(
        with_preceding_aggregates(
            materialize(with_heads), [], ["rank"], last={"last_head": F.col("head")}
        )
        .withColumn("head", F.coalesce("head", "last_head"))
        .drop("last_head")
    )
    earliest = grouped.groupBy("head").agg(F.min("pos").alias("earliest"))
    repeats = lookup_join(grouped, earliest, "head").filter(
        F.col("pos") > F.col("earliest")
    )
    return repeats.drop("head", "earliest")


def _compute_dc3_ranks(text: DataFrame, n: int) -> DataFrame:
    """Rank suffixes with DC3, sampling positions 1 mod 3 (the last one padded), then 2 mod 3."""
    n_mod1 = (n + 2) // 3
    n_mod2 = n // 3
    cell = F.col("cell")
    cells = materialize(_group_by_cell(text, "s"))
    mod1_triples = cells.select(cell.alias("pos"), "s1", "s2", "s3").toDF(
        "pos", "a", "b", "c"
    )
    sample = mod1_triples.union(
        cells.filter(cell < n_mod2).select(n_mod1 + cell, "s2", "s3", "s4")
    )
    triples = materialize(sample.drop("pos").distinct())
    ranked_triples = add_row_number(triples, [], triples.columns, "symbol")
    ranks = lookup_join(sample, ranked_triples, triples.columns).select("pos", "symbol")
    if triples.count() < n_mod1 + n_mod2:
        ranks = compute_suffix_ranks(ranks, n_mod1 + n_mod2)
    pos = F.col("pos")
    text_pos = F.when(pos < n_mod1, 3 * pos + 1).otherwise(3 * (pos - n_mod1) + 2)
    # A padding-only sampled suffix ranks first but is not in the text, so shift the ranks down.
    sample_ranks = ranks.withColumns(
        {"pos": text_pos, "symbol": F.col("symbol") - int(n % 3 == 1)}
    )
    return _merge(materialize(cells.join(_group_by_cell(sample_ranks, "r"), "cell")), n)


def _group_by_cell(symbols: DataFrame, prefix: str) -> DataFrame:
    """Pivot to one row per `cell`, with its three symbols and the next two (0 where missing)."""
    cell_id = F.floor(F.col("pos") / 3)
    offset = F.col("pos") - 3 * F.col("cell")
    pivot_cols = (
        F.max(F.when(offset == i, F.col("symbol")).otherwise(0)) for i in range(5)
    )
    return (
        symbols.withColumn("cell", F.explode(F.array(cell_id, cell_id - 1)))
        .filter((F.col("cell") >= 0) & (offset < 5))
        .groupBy("cell")
        .agg(*(value.alias(f"{prefix}{i}") for i, value in enumerate(pivot_cols)))
    )


def _merge(cells: DataFrame, n: int) -> DataFrame:
    """Compute final ranks by sorting the suffixes at 0 mod 3 with each half of the sample.

    Comparisons reach sampled suffixes after one symbol for the first half, and two for the second.
    """

    def build_entry(
        half: int, residue: int, sort_keys: str, base_rank: Column
    ) -> Column:
        a, b, c = (
            F.col(key) if key != "-" else F.lit(0).cast("long")
            for key in sort_keys.split()
        )
        fields = {
            "half": F.lit(half),
            "pos": 3 * F.col("cell") + residue,
            "a": a,
            "b": b,
            "c": c,
        }
        return F.struct(
            *(
                value.alias(name)
                for name, value in dict(fields, known=base_rank).items()
            )
        )

    entries = F.array(
        build_entry(1, 0, "s0 r1 -", F.lit(1)),
        build_entry(1, 1, "s1 r2 -", F.col("r1")),
        build_entry(2, 0, "s0 s1 r2", F.lit(0)),
        build_entry(2, 2, "s2 s3 r4", F.col("r2")),
    )
    is_sampled = F.col("pos") % 3 > 0
    counts = {
        "n_sampled": is_sampled.cast("long"),
        "n_rest": (~is_sampled).cast("long"),
    }
    suffixes = cells.select(F.inline(entries)).filter(F.col("pos") < n)
    n_smaller = (
        F.when(is_sampled, F.col("n_rest"))
        .when(F.col("half") == 1, F.col("n_sampled") + F.col("n_rest"))
        .otherwise(F.col("n_sampled"))
    )
    return (
        with_preceding_aggregates(suffixes, ["half"], ["a", "b", "c"], total=counts)
        .groupBy("pos")
        .agg(F.sum(F.col("known") + n_smaller).alias("symbol"))
    )

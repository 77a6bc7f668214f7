"""Ordered window calculations that scale to groups of any size.

A plain window sends a whole group to one task. Here rows are range-partitioned by the group keys
and sort columns, which splits a large group into consecutive slices. Each slice is processed
independently, and only one summary row per slice is needed to combine it with the preceding ones.

In all functions the `order_by` columns must be unique within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hostsieve.scale import joins
from hostsieve.scale.scratch import materialize
from hostsieve.scale.sizing import repartition_by_keys

BLOCK_ROWS = 4096


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str = "pos"
) -> DataFrame:
    """Add a 1-based row number within each group. Without keys the whole table is one group."""
    sliced = _slice(df, keys, order_by)
    preceding_slices = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    n_preceding = F.coalesce(F.sum("n_rows").over(preceding_slices), F.lit(0))
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("n_rows"), F.min("_row").alias("first_row"))
        .select(*keys, "_slice", (n_preceding + 1 - F.col("first_row")).alias("_shift"))
    )
    row_number = (F.col("_row") + F.col("_shift")).alias(output_col)
    return sliced.join(offsets, [*keys, "_slice"]).select(*df.columns, row_number)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each entry of `last` adds the latest non-null value of its expression, or null.
    Each entry of `total` adds the sum of its expression, or 0.
    Each entry of `highest` adds the maximum of its expression, or null.
    """
    last, total, highest = last or {}, total or {}, highest or {}
    agg_cols = {**last, **total, **highest}
    sliced = _slice(df.withColumns(agg_cols), keys, order_by)

    def sum_or_max(name: str) -> Column:
        return F.sum(name) if name in total else F.max(name)

    def running_agg(name: str, window: WindowSpec) -> Column:
        agg_expr = F.last(name, ignorenulls=True) if name in last else sum_or_max(name)
        return agg_expr.over(_preceding_rows_frame(window))

    def slice_agg(name: str) -> Column:
        non_null_row_id = F.when(F.col(name).isNotNull(), F.col("_row"))
        return (
            F.max_by(name, non_null_row_id) if name in last else sum_or_max(name)
        ).alias(name)

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
    summaries = sliced.groupBy(*keys, "_slice").agg(*map(slice_agg, agg_cols))
    # Only a group that continues from an earlier slice needs a carry-over: at most one per slice.
    carryovers = summaries.select(
        *keys,
        "_slice",
        F.struct(
            *(running_agg(name, group_window).alias(name) for name in agg_cols)
        ).alias("_carry"),
        F.lag("_slice").over(group_window).alias("_continues"),
    ).filter(F.col("_continues").isNotNull())

    carry, zero = F.col("_carry"), F.lit(0)
    return sliced.join(carryovers, [*keys, "_slice"], "left").select(
        *df.columns,
        *(
            F.coalesce(running_agg(name, slice_window), carry[name]).alias(name)
            for name in last
        ),
        *(
            (
                F.coalesce(running_agg(name, slice_window), zero)
                + F.coalesce(carry[name], zero)
            ).alias(name)
            for name in total
        ),
        *(
            F.greatest(running_agg(name, slice_window), carry[name]).alias(name)
            for name in highest
        ),
    )


def with_recent_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    n: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `recent`, the non-null `value_col` values of up to `n` preceding rows, oldest first.

    The window runs over fixed-size blocks of a group; each block's tail is copied into the next.
    """
    block_size = max(block_rows, n)
    current_block = F.floor(F.col("_place") / block_size)
    blocks = F.sequence(current_block, F.floor((F.col("_place") + n) / block_size))
    window = Window.partitionBy(*keys, "_block").orderBy("_place").rowsBetween(-n, -1)
    return (
        add_row_number(df, keys, order_by, "_place")
        .withColumn("_block", F.explode(blocks))
        .withColumn("recent", F.collect_list(value_col).over(window))
        .filter(F.col("_block") == current_block)
        .drop("_place", "_block")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` distinct rows of each group with their `rank`; duplicates are allowed.

    Each input partition is first reduced to its local top N to minimize the shuffle, and rows are
    deduplicated before the final ranking.
    """
    local_window = Window.partitionBy(*keys, "_partition").orderBy(*order_by)
    return (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("rank", F.dense_rank().over(local_window))
        .filter(F.col("rank") <= n)
        .select(*df.columns)
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(F.col("rank") <= n)
    )


def get_first_lines(lines: DataFrame, n: int, n_rows: int | None = None) -> DataFrame:
    """Return the first `n` lines per `list_name` by `line_no`, without sorting a whole file split.

    Lists are repartitioned in ranges of consecutive lines, so few tasks contribute candidate rows.
    """
    line_bucket = F.floor(F.col("line_no") / joins.SLICE_ROWS)
    repartitioned = repartition_by_keys(lines, ["list_name", line_bucket], n_rows)
    return top_n_per_group(repartitioned, ["list_name"], ["line_no"], n)


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

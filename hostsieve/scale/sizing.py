"""Partition memory-intensive operations by row count, so that task size stays bounded.

Spark sizes tasks by compressed bytes and caps a shuffle at the session's partition count. Lists
compress so well that one task can get millions of rows, so these helpers use the row count instead.

In all functions `n_rows` is the row count, or an upper bound that is cheaper to compute. It sets
the number of tasks and does not affect the result. If omitted, the rows are counted, which costs
an extra pass. Inputs that fit in one task keep Spark's default partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hostsieve.scale import joins


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int | None = None
) -> DataFrame:
    """Hash-partition by high-cardinality keys ahead of an aggregation or window."""
    n_partitions = _get_num_partitions(df, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def deduplicate_rows(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Remove duplicate rows. All duplicates of a row go to one task but use no extra memory.

    A plain `distinct` would first collect all distinct rows of a file split in one hash table.
    """
    return repartition_by_keys(df, df.columns, n_rows).distinct()


def sort_rows(
    df: DataFrame, order_by: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Sort globally by `order_by`, producing consecutive range partitions."""
    return _repartition_by_range(df, order_by, n_rows).orderBy(*order_by)


def deduplicate_and_sort(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Remove duplicate rows and sort by all columns, using one shuffle for both steps."""
    return _repartition_by_range(df, df.columns, n_rows).distinct().orderBy(*df.columns)


def _repartition_by_range(
    df: DataFrame, order_by: Sequence[str], n_rows: int | None
) -> DataFrame:
    # A later `orderBy` on the same columns reuses this partitioning and does not shuffle again.
    n_partitions = _get_num_partitions(df, n_rows)
    return df.repartitionByRange(n_partitions, *order_by) if n_partitions else df


def _get_num_partitions(df: DataFrame, n_rows: int | None) -> int | None:
    n_rows = df.count() if n_rows is None else n_rows
    return (
        joins.estimate_num_tasks(df.sparkSession, n_rows)
        if n_rows > joins.TASK_ROWS
        else None
    )

"""Equi-joins for skewed join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.session import get_parallelism

BROADCAST_SETTING = "spark.hostsieve.broadcastBytes"
BROADCAST_BYTES = 32 << 20
TILE_ROWS = 1024
# Target rows per task when the row count is known, and target rows per key within a task.
TASK_ROWS = 500_000
SLICE_ROWS = 50_000
# Maximum number of keys to collect for predicate pushdown; larger sets fall back to a join.
PUSHED_KEYS = 1000

_ROW_OVERHEAD_BYTES = 32
_MOST_PARTITIONS = 1 << 24


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed fact table to a lookup table that has few rows per key.

    Spark broadcasts `lookup` if it is small, and otherwise splits each hot key of `facts` across
    tasks. This skew join optimization applies only if both sides come directly from a shuffle,
    which is not true of a side just aggregated by the join key. Coalescing to an unreachably high
    partition count moves no data, but discards that partitioning so the side gets its own shuffle.
    """
    return facts.join(lookup.coalesce(_MOST_PARTITIONS), on, how)


def filter_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose value in `column` appears in `values_df`.

    A small set of values is pushed down as a filter, so Spark can skip partitions, files and pages.
    """
    values = values_df.select(column).distinct()
    if len(collected := values.take(PUSHED_KEYS + 1)) <= PUSHED_KEYS:
        return df.filter(F.col(column).isin([value for (value,) in collected]))
    return lookup_join(df, values, column, "left_semi").select(*df.columns)


def measured_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast `lookup` if its measured size allows, and otherwise fall back to `lookup_join`.

    Broadcasting avoids shuffling `facts`. `lookup` is read twice, so it should be cheap to compute
    or materialized.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)
    return lookup_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or left semi join, salting hot keys unless `lookup` can be broadcast.

    Spark splits a hot key only once it reaches hundreds of compressed megabytes. Below that, one
    task holds all its rows, including in a later aggregation whose grouping keys contain that key.
    Here hot keys are split into salt buckets, their `lookup` rows are replicated to each bucket,
    and the task count scales with the row count of `facts`. Both sides should be cheap to compute
    or materialized.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)

    keys = [on] if isinstance(on, str) else on
    if how == "left_semi":
        # Spark would push a semi join below the repartition and shuffle the facts twice.
        lookup = lookup.select(*keys).distinct()
        how = "inner"
    n_tasks = estimate_num_tasks(facts.sparkSession, facts.count())
    hot_keys = (
        facts.groupBy(*keys)
        .agg(F.ceil(F.count("*") / SLICE_ROWS).alias("_n_slices"))
        .filter(F.col("_n_slices") > 1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .select(*df.columns, salt.alias("_slice"))
            .repartition(n_tasks, *keys, "_slice")
        )

    n_salts = F.coalesce("_n_slices", F.lit(1))
    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*facts.columns), n_salts))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(
        salted_lookup.hint("shuffle_hash"), [*keys, "_slice"], how
    ).drop("_slice")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: str,
    tile_rows: int = TILE_ROWS,
    n_joined: int = 0,
) -> DataFrame:
    """Run a many-to-many inner join whose output is much larger than its input.

    Spark balances tasks by input size, which is a poor cost estimate here. If `right` is small
    enough, it is broadcast and `left` is repartitioned by its `spread_by` column. Otherwise each
    key is salted into a grid of tiles with about `tile_rows` rows per side. Both sides are read
    twice, so they should be cheap to compute or materialized. If the output row count is known,
    pass it as `n_joined` to scale the number of tasks.
    """
    n_tasks = estimate_num_tasks(left.sparkSession, n_joined)
    if fits_broadcast(right):
        return left.repartition(n_tasks, spread_by).join(F.broadcast(right), on)

    tagged_keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    grid_sizes = (
        tagged_keys.groupBy(on)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_n_x"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_n_y"),
        )
        .filter(F.col("_n_x") * F.col("_n_y") > 1)
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"_n{axis}", F.lit(1)) for axis in (salt_axis, replica_axis)
        )
        return (
            lookup_join(df, grid_sizes, on, "left")
            .select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), n_salts).alias(salt_axis),
                F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_axis),
            )
            .repartition(n_tasks, on, "_x", "_y")
        )

    joined = assign_tiles(left, "_x", "_y").join(
        assign_tiles(right, "_y", "_x").hint("merge"), [on, "_x", "_y"]
    )
    return joined.drop("_x", "_y")


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and gives each task about `TASK_ROWS` rows or fewer."""
    return max(get_parallelism(spark), -(-n_rows // TASK_ROWS))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within `spark.hostsieve.broadcastBytes`."""
    limit = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    n_bytes = df.agg(F.sum(F.octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0]
    return (n_bytes or 0) <= limit

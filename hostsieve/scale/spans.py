"""Sessionize events into spans, starting a new span when inactivity exceeds a given gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.functions.times import to_micros


def time_bucket(timestamp: Column, gap: timedelta) -> Column:
    """Return the index of a timestamp's `gap`-wide bucket. Events in one bucket share a span."""
    return F.floor(F.unix_micros(timestamp) / max(to_micros(gap), 1))


def assign_buckets_to_spans(
    intervals: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Return, per `key` and time bucket (`cell`), the `span` of the intervals that start in it.

    Intervals have `started_at` and `ended_at`, which are equal for point events; the result has
    both per bucket. Intervals are pre-aggregated by bucket, so the number of window rows per key
    is bounded by the length of the time range, regardless of key skew.
    """
    buckets = intervals.groupBy(
        key, time_bucket(F.col("started_at"), gap).alias("cell")
    ).agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    window = Window.partitionBy(key).orderBy("cell")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(prev_max_end)
    return (
        buckets.withColumn("after_pause", idle_micros > to_micros(gap))
        .withColumn("span", F.count_if("after_pause").over(window))
        .drop("after_pause")
    )


def merge_spans(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge intervals at most `gap` apart, returning `key`, `started_at` and `ended_at`."""
    return (
        assign_buckets_to_spans(intervals, key, gap)
        .groupBy(key, "span")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        .drop("span")
    )

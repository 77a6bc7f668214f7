"""A time-partitioned Parquet event table that lets each batch read only the partitions it needs."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.scale.joins import filter_by_values
from hostsieve.scale.scratch import materialize
from hostsieve.session import create_empty_df
from hostsieve.sources.paths import exists

HOURLY = timedelta(hours=1)
DAILY = timedelta(days=1)


@dataclass(frozen=True)
class EventLog:
    """An event table partitioned as `period=NUMBER/label=LABEL`, with files sorted by `key`.

    Periods are numbered from the Unix epoch (UTC). The label identifies the run or micro-batch that
    wrote a partition, so a replay overwrites only its own partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str
    key: str
    period: timedelta = DAILY

    def period_of(self, timestamp: Column | str) -> Column:
        """Return the `period` partition value for a timestamp."""
        return F.floor(F.unix_seconds(timestamp) / self.period.total_seconds()).alias(
            "period"
        )

    def append(self, events_df: DataFrame, label: str) -> DataFrame:
        """Write events under `label` and return them."""
        events_df = events_df.to(StructType.fromDDL(self.schema))
        output_df = events_df.select(
            "*", self.period_of(self.time_column), F.lit(label).alias("label")
        )
        output_df = materialize(output_df)
        (
            output_df.hint("rebalance", "period")
            .sortWithinPartitions("period", "label", self.key)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["period", "label"])
        )
        return output_df.drop("period", "label")

    def read(self) -> DataFrame:
        """Read all events."""
        return self._scan().drop("period", "label")

    def read_periods(self, periods_df: DataFrame, without: str) -> DataFrame:
        """Read the events for each `period` in `periods_df`, excluding the label `without`."""
        events_df = self._scan().filter(F.col("label") != without)
        return filter_by_values(events_df, periods_df, "period").drop("period", "label")

    def read_keys(self, keys_df: DataFrame, without: str) -> DataFrame:
        """Read events for the (key, `period`) pairs in `keys_df`, excluding the label `without`.

        The result may include events for other pairs. Most keys need only the latest period, so it
        is read in full, while earlier periods are also filtered by key. `keys_df` should be
        materialized.
        """
        events_df = self._scan().filter(F.col("label") != without)
        is_latest = F.col("period") == F.lit(keys_df.agg(F.max("period")).first()[0])
        lookback_keys_df = keys_df.filter(~is_latest)
        lookback_df = filter_by_values(
            filter_by_values(events_df, lookback_keys_df, "period"),
            lookback_keys_df,
            self.key,
        )
        return (
            events_df.filter(is_latest).unionByName(lookback_df).drop("period", "label")
        )

    def _scan(self) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, period BIGINT, label STRING")
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

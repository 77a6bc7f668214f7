"""Spark session helpers and the default configuration that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULTS = {
    # Split join partitions over twice the median size, even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Lists compress very well, so scale up file size estimates before deciding to broadcast.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Streams never drop late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Smaller sizes keep all cores busy on small inputs in local mode. Clusters use Spark's defaults.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default configuration to a session without overriding existing settings."""
    defaults = dict(DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `defaults` for the duration of the block without overriding existing settings."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_session() -> SparkSession:
    """Get or create a Spark session and apply the default configuration."""
    builder = SparkSession.builder.appName("hostsieve").config(
        "spark.ui.enabled", "false"
    )
    return configure(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is expensive relative to its input size."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single row of constant columns, which Spark evaluates without starting a job."""
    return spark.sql("VALUES (0)").select(*columns)

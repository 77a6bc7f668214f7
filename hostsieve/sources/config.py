"""Read the registry and the presets from their JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.errors import EmptyConfigError, MalformedConfigError, ConfigNotFoundError
from hostsieve.operators import config
from hostsieve.sources.paths import resolve_hadoop_path


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read registry sources in file order. Raises `ConfigError` for a missing or invalid file."""
    return config.parse_registry_entries(_read_validated_config(spark, path))


def read_presets(spark: SparkSession, path: str) -> DataFrame:
    """Read presets, numbered in file order. Raises `ConfigError` for a missing or invalid file."""
    return config.parse_preset_entries(_read_validated_config(spark, path))


def _read_validated_config(spark: SparkSession, path: str) -> DataFrame:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.isFile(hadoop_path):
        raise ConfigNotFoundError(f"{path} does not exist")
    if filesystem.getFileStatus(hadoop_path).getLen() == 0:
        raise EmptyConfigError(f"{path} is empty")
    config_df = spark.read.text(path, wholetext=True).toDF("content")
    status_row = config_df.select(config.status(F.col("content"))).first()
    if status_row is None:
        raise ConfigNotFoundError(
            f"{path} is hidden from Spark by the first character of its name"
        )
    if status_row[0] == "invalid_json":
        raise MalformedConfigError(f"{path} is not valid JSON")
    if status_row[0] != "ok":
        raise MalformedConfigError(f"{path} is not an array of objects")
    return config_df

"""Validate and parse registry and preset files, given as one row per file with its `content`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions import jsontext
from hostsieve.functions.text import evaluate_once

# JSON field of a registry entry -> output column name.
REGISTRY_FIELDS = {
    "name": "list_name",
    "fullName": "full_name",
    "url": "url",
    "description": "description",
    "license": "license",
    "license_url": "license_url",
}
_PRESET_SCHEMA = "name STRING, description STRING, lists ARRAY<STRING>"


def status(content: Column) -> Column:
    """Classify file content as `missing`, `empty`, `invalid_json`, `wrong_shape` or `ok`."""
    return (
        F.when(content.isNull(), "missing")
        .when(content == "", "empty")
        .when(~jsontext.is_json(content), "invalid_json")
        .when(~jsontext.is_array_of_objects(content), "wrong_shape")
        .otherwise("ok")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's `status` and, for valid files, `n_entries`."""
    n_entries = F.when(
        F.col("status") == "ok", F.json_array_length("content").cast("bigint")
    )
    return files.withColumn(
        "status", evaluate_once(status(F.col("content")))
    ).withColumn("n_entries", n_entries)


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Keep only files that contain a strictly valid JSON array of objects."""
    return validate_files(files).filter(F.col("status") == "ok").select(*files.columns)


def parse_registry_entries(files: DataFrame) -> DataFrame:
    """Parse valid registry files into one row per source with its `pos`. Applies no defaults."""
    fields = ", ".join(f"{name}: STRING" for name in REGISTRY_FIELDS)
    entries = _explode_elements(
        files, jsontext.parse_strict(F.col("content"), f"ARRAY<STRUCT<{fields}>>")
    )
    columns = {
        column: F.col("element")[name] for name, column in REGISTRY_FIELDS.items()
    }
    return entries.withColumns(columns).drop("element")


def parse_preset_entries(files: DataFrame) -> DataFrame:
    """Parse valid preset files into one row per preset; `preset_id` is its position in the file."""
    # Parse each preset separately, so that a field of the wrong type does not affect the others.
    entries = _explode_elements(
        files, jsontext.parse_strict(F.col("content"), "ARRAY<STRING>")
    )
    return (
        entries.withColumn(
            "element", jsontext.parse_strict(F.col("element"), _PRESET_SCHEMA)
        )
        .select("*", "element.*")
        .drop("element")
        .withColumnsRenamed({"pos": "preset_id", "name": "preset"})
    )


def _explode_elements(files: DataFrame, array: Column) -> DataFrame:
    return (
        files.select("*", F.posexplode(array).alias("pos", "element"))
        .withColumn("pos", F.col("pos").cast("bigint") + 1)
        .drop("content")
    )

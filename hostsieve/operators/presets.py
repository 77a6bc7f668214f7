"""Presets: named list selections, validated and served under the same rules as requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.text import clean_names, evaluate_once
from hostsieve.operators import requests


def check(presets: DataFrame, published: DataFrame) -> DataFrame:
    """Validate each preset, returning its cleaned `lists`, the `missing` ones and any `error`."""
    cleaned = presets.withColumn("lists", evaluate_once(clean_names(F.col("lists"))))
    with_outcome = cleaned.withColumn(
        "outcome", requests.first_validation_error(F.lit("GET"), F.col("lists"))
    )
    missing = requests.add_missing_lists(cleaned.select("lists").distinct(), published)
    validated = requests.mark_not_found(with_outcome.select("*", "outcome.*"), missing)
    return validated.select(
        "preset_id", "preset", "lists", "missing", "error", "detail"
    )


def explode_presets(presets: DataFrame, published: DataFrame) -> DataFrame:
    """Return one row per preset and list, flagging `published` lists and `usable` presets."""
    return requests.explode_selections(check(presets, published)).select(
        "preset_id",
        "pos",
        "preset",
        "list_name",
        (~F.array_contains("missing", F.col("list_name"))).alias("published"),
        F.col("error").isNull().alias("usable"),
    )


def get_usable_members(presets: DataFrame, published: DataFrame) -> DataFrame:
    """Return `preset_id`, `pos` and `list_name` for the presets that can be served."""
    return (
        explode_presets(presets, published)
        .filter("usable")
        .select("preset_id", "pos", "list_name")
    )

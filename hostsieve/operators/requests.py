"""Parse and validate merge requests: rows with a `method` and a `url` ending in `?lists=a,b`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.text import (
    VALID_NAME_PATTERN,
    clean_names,
    is_valid_name,
    evaluate_once,
)
from hostsieve.functions.urls import get_query_parameter
from hostsieve.scale.joins import lookup_join
from hostsieve.settings import MAX_LISTS


def parse_selection(text: Column) -> Column:
    """Parse a comma-separated selection into an array of distinct names, preserving order."""
    return clean_names(F.split(text, ","))


def first_validation_error(
    method: Column, lists: Column, max_lists: int = MAX_LISTS
) -> Column:
    """Return a struct of `status`, `error` and `detail` for a request's first failed check."""

    def build_result(
        status: int, error: str | None, detail: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(status).alias("status"),
            F.lit(error).cast("string").alias("error"),
            F.lit(detail).cast("string").alias("detail"),
        )

    all_names_valid = F.concat_ws("", lists).rlike(VALID_NAME_PATTERN)
    first_invalid_name = F.get(F.filter(lists, lambda name: ~is_valid_name(name)), 0)
    return (
        F.when(~method.eqNullSafe("GET"), build_result(405, "method_not_allowed"))
        .when(F.size(lists) == 0, build_result(400, "no_lists"))
        .when(
            F.size(lists) > max_lists,
            build_result(400, "too_many_lists", F.size(lists)),
        )
        .when(~all_names_valid, build_result(400, "invalid_name", first_invalid_name))
        .otherwise(build_result(200, None))
    )


def normalize(requests: DataFrame) -> DataFrame:
    """Add a `lists` column with the names requested in the URL, without validating them."""
    names = parse_selection(get_query_parameter(F.col("url"), "lists"))
    return requests.withColumn("lists", evaluate_once(names))


def validate_requests(requests: DataFrame, max_lists: int = MAX_LISTS) -> DataFrame:
    """Add `lists`, plus `status`, `error` and `detail` from the checks that need no list data."""
    checks = F.inline(
        F.array(first_validation_error(F.col("method"), F.col("lists"), max_lists))
    )
    return normalize(requests).select("*", checks)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation, replacing `method` and `url` with `lists`."""
    valid = validate_requests(requests).filter(F.col("status") == 200)
    return valid.drop("method", "url", "status", "error", "detail")


def get_valid_selections(requests: DataFrame) -> DataFrame:
    """Return the distinct `lists` of valid requests. Most URLs repeat, so deduplicate first."""
    return filter_valid_requests(requests.select("method", "url").distinct()).distinct()


def explode_selections(selections: DataFrame) -> DataFrame:
    """Explode `lists` into one row per `list_name`, with its 1-based `pos`."""
    exploded = selections.select("*", F.posexplode("lists").alias("pos", "list_name"))
    return exploded.withColumn("pos", F.col("pos").cast("bigint") + 1)


def add_missing_lists(
    selections: DataFrame, published: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Add `missing` to each distinct selection `lists`: its unpublished names in request order.

    Each `carried` column of `published` is collected into an array in the same order as `lists`.
    """
    lookup = published.select("list_name", F.lit(True).alias("published"), *carried)
    missing_name = F.when(F.col("published").isNull(), F.col("list_name")).alias(
        "absent"
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("pos", missing_name, *carried))
    )
    return (
        lookup_join(explode_selections(selections), lookup, "list_name", "left")
        .groupBy("lists")
        .agg(
            F.array_compact(sorted_members["absent"]).alias("missing"),
            *(sorted_members[name].alias(name) for name in carried),
        )
    )


def served_selections(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Return the distinct `lists` of valid requests that reference only published lists."""
    selections = add_missing_lists(get_valid_selections(requests), published)
    return selections.filter(F.size("missing") == 0).select("lists")


def mark_not_found(validated: DataFrame, missing: DataFrame) -> DataFrame:
    """Join the result of `add_missing_lists` and mark valid requests with missing lists as 404."""
    not_found = (F.col("status") == 200) & (F.size("missing") > 0)
    failure = {
        "status": 404,
        "error": "missing_lists",
        "detail": F.array_join("missing", ","),
    }
    return lookup_join(validated, missing, "lists", "left").withColumns(
        {
            name: F.when(not_found, value).otherwise(F.col(name))
            for name, value in failure.items()
        }
    )


def outcomes(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Apply `validate_requests`, then fail a request with 404 if any of its lists is unpublished."""
    missing = add_missing_lists(get_valid_selections(requests), published).filter(
        F.size("missing") > 0
    )
    return mark_not_found(validate_requests(requests), missing).drop("missing")


def filter_served_requests(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Return the requests that receive a ruleset, replacing `method` and `url` with `lists`."""
    served = outcomes(requests, published).filter(F.col("status") == 200)
    return served.drop("method", "url", "status", "error", "detail")


def subscriptions(requests: DataFrame) -> DataFrame:
    """Return the `lists` of the latest valid request for each non-null `client_id`."""
    return (
        filter_valid_requests(requests.filter(F.col("client_id").isNotNull()))
        .groupBy("client_id")
        .agg(F.max_by("lists", F.struct("requested_at", "request_id")).alias("lists"))
    )

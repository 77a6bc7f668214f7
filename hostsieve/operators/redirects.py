"""Resolve downloads from a table of recorded HTTP responses, such as a crawl or a proxy log.

Redirect chains are resolved by pointer doubling: each self-join doubles the number of hops covered,
so six joins exceed the limit of 50, even for redirect loops. Only URLs and timings go through these
joins; response bodies are joined once, at the end. Many chains may end at the same parking page,
so every join is written to let Spark split skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.urls import resolve_url
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.settings import (
    DOWNLOAD_TIMEOUT_SECONDS,
    MAX_REDIRECTS,
    PERMANENT_REDIRECT_STATUSES,
    REDIRECT_STATUSES,
)

NO_URL = "the source has no URL"
TOO_MANY_REDIRECTS = f"more than {MAX_REDIRECTS} redirects"
UNREACHABLE = "unreachable"
TRANSFER_INTERRUPTED = "broken off"
TIMED_OUT = "timed out"
REDIRECT_COLUMNS = ["final_url", "n_redirects", "is_permanent"]


def resolve_final_responses(
    sources: DataFrame,
    responses: DataFrame,
    timeout_seconds: float = DOWNLOAD_TIMEOUT_SECONDS,
) -> DataFrame:
    """Follow redirects from each row's `url` and add the final `http_status` and `body`.

    `responses` has one row per `url`, and URLs are matched exactly. `final_url` and `n_redirects`
    describe where a source has moved, and `is_permanent` whether every redirect was permanent. A
    download fails, with an `error` instead of a status and body, if a URL is null or was not
    recorded, a response has no status, there are too many redirects, or the total response time
    along the chain exceeds `timeout_seconds`.
    """
    resolved_sources = lookup_join(
        sources, _resolve_redirect_chains(responses), "url", "left"
    ).withColumns(
        {
            "final_url": F.coalesce("target", "url"),
            "n_redirects": F.coalesce("n_hops", F.lit(0)),
        }
    )
    final_responses = responses.select(
        F.col("url").alias("final_url"),
        "http_status",
        "body",
        _duration_ms().alias("final_ms"),
    )
    error = (
        F.when(F.col("url").isNull(), NO_URL)
        .when(F.col("n_redirects") > MAX_REDIRECTS, TOO_MANY_REDIRECTS)
        .when(F.col("final_ms").isNull(), UNREACHABLE)
        .when(F.col("http_status").isNull(), TRANSFER_INTERRUPTED)
        .when(
            F.coalesce("ms", F.lit(0)) + F.col("final_ms") > 1000 * timeout_seconds,
            TIMED_OUT,
        )
    )
    within_redirect_limit = F.col("n_redirects") <= MAX_REDIRECTS
    succeeded = error.isNull()
    return lookup_join(resolved_sources, final_responses, "final_url", "left").select(
        *sources.columns,
        F.when(succeeded, F.col("http_status")).alias("http_status"),
        F.when(succeeded, F.coalesce("body", F.lit(""))).alias("body"),
        error.alias("error"),
        *(
            F.when(within_redirect_limit, F.col(name)).alias(name)
            for name in REDIRECT_COLUMNS
        ),
    )


def _resolve_redirect_chains(responses: DataFrame) -> DataFrame:
    """Return each redirecting `url` with its final `target` and the total `n_hops` and `ms`.

    If a chain does not terminate within `MAX_REDIRECTS`, its `n_hops` exceeds that limit.
    """
    is_redirect = F.col("http_status").isin(*REDIRECT_STATUSES) & (
        F.col("location") != ""
    )
    pending = materialize(
        responses.filter(is_redirect).select(
            "url",
            resolve_url(F.col("url"), F.col("location")).alias("target"),
            F.lit(1).alias("n_hops"),
            _duration_ms().alias("ms"),
            F.col("http_status")
            .isin(*PERMANENT_REDIRECT_STATUSES)
            .alias("is_permanent"),
        )
    )
    resolved = pending.limit(0)
    for _ in range(MAX_REDIRECTS.bit_length()):
        if pending.isEmpty():
            break
        next_hops = resolved.union(pending).toDF(
            "target", "further", "more_hops", "more_ms", "lasts"
        )
        extended = materialize(
            lookup_join(pending, next_hops, "target", "left").select(
                "url",
                F.coalesce("further", "target").alias("target"),
                (F.col("n_hops") + F.coalesce("more_hops", F.lit(0))).alias("n_hops"),
                (F.col("ms") + F.coalesce("more_ms", F.lit(0))).alias("ms"),
                (F.col("is_permanent") & F.coalesce("lasts", F.lit(True))).alias(
                    "is_permanent"
                ),
                F.col("further").isNotNull().alias("moved"),
            )
        )
        resolved = resolved.union(extended.filter(~F.col("moved")).drop("moved"))
        pending = extended.filter("moved").drop("moved")
    return resolved.union(pending)


def _duration_ms() -> Column:
    """Return the total response time as a decimal.

    A stalled response may be recorded with the maximum long value, so a long sum could overflow.
    """
    return F.col("header_ms").cast("decimal(38, 0)") + F.col("body_ms")

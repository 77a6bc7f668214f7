"""Evaluate candidate sources before they are first published."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.analytics.config_audit import lint_registry
from hostsieve.operators import feeds
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize

# Denied keywords match any token of a licence name; allowed licences match only its first token.
DENIED_LICENSE_KEYWORDS = ("nc", "proprietary")
ALLOWED_LICENSES = ("mit", "unlicense", "wtfpl", "gpl")


def evaluate_candidate_sources(
    registry: DataFrame,
    verdicts: DataFrame,
    lines: DataFrame,
    published: DataFrame,
    entries: DataFrame,
    denied_keywords: Sequence[str] = DENIED_LICENSE_KEYWORDS,
    allowed_licenses: Sequence[str] = ALLOWED_LICENSES,
) -> DataFrame:
    """Decide whether to `admit`, `review` or `reject` each source that is not yet published.

    The licence, registry entry and trial download are all checked, so a contributor sees every
    problem at once. `n_new` counts the domains that are not in any published list.
    """
    candidates = materialize(verdicts.join(published, "list_name", "left_anti"))
    listed_domains = entries.select("domain", F.lit(True).alias("listed")).distinct()
    coverage = (
        lookup_join(
            feeds.get_accepted_entries(lines, candidates).distinct(),
            listed_domains,
            "domain",
            "left",
        )
        .groupBy("list_name")
        .agg(
            F.count("*").alias("n_domains"),
            F.count_if(F.isnull("listed")).alias("n_new"),
        )
    )
    problem_counts = (
        lint_registry(registry).groupBy("pos").agg(F.count("*").alias("n_problems"))
    )
    tokens = F.split(
        F.translate("license", string.ascii_uppercase, string.ascii_lowercase), "[ -]"
    )
    license_state = (
        F.when(
            F.exists(tokens, lambda token: token.isin(list(denied_keywords))), "refused"
        )
        .when(tokens[0].isin(list(allowed_licenses)), "allowed")
        .otherwise("unclear")
    )
    state = F.col("license_state")
    is_rejected = (
        (state == "refused") | (F.col("n_problems") > 0) | (F.col("verdict") != "ok")
    )
    decision = (
        F.when(is_rejected, "reject")
        .when(state == "unclear", "review")
        .otherwise("admit")
    )
    return (
        candidates.join(
            registry.select("pos", license_state.alias("license_state")), "pos"
        )
        .join(problem_counts, "pos", "left")
        .fillna({"n_problems": 0})
        .withColumn("decision", decision)
        .join(coverage, "list_name", "left")
        .select(
            *verdicts.columns, state, "n_problems", "decision", "n_domains", "n_new"
        )
    )

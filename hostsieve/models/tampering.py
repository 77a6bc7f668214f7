"""Train a classifier to detect malicious feed additions and hold back versions that contain them.

An attacker who tampers with a feed aims to block sites that people use. An addition's reach is the
number of clients that contact or have allowlisted the domain or a subdomain. Reach alone is not
enough: popular trackers also have high reach, but are already in published lists or appeared in
other feeds first, and bulk imports include a few in-use domains among hundreds. A logistic
regression combines these features with the version's deviation from its feed's history, using
reports from manually reviewed lists as labels.

Half of all lists are held out. Their labels are used only for evaluation.
"""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.hosts import normalize_name, label_count
from hostsieve.operators import matching, versions
from hostsieve.operators.versions import RUN_ORDER, VERSION_KEY
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates
from hostsieve.scale.scratch import materialize
from hostsieve.session import create_single_row_df

# Smoothing pseudo-count: a feed with fewer earlier additions has its baseline mostly set by a
# prior of zero reach.
PRIOR_ADDITIONS = 20
# Feature name -> (typical benign value, typical malicious value). These form two seed training
# examples, so that a model can be fitted before any tampering has been reported.
FEATURES = {
    "reach_if_unlisted": (0.0, 4.0),
    "reach_if_listed_once": (0.0, 0.0),
    "log_lists": (0.0, 0.0),
    "log_earlier_feeds": (0.0, 0.0),
    "is_whole_site": (1.0, 1.0),
    "log_added": (1.5, 1.5),
    "reach_of_others": (0.0, 0.0),
    "departure": (0.0, 0.0),
}

_ENTRY_KEY = ["list_name", "domain"]


class ScreeningResult(NamedTuple):
    """Per-version predictions, suspect domains of held-back versions, and holdout metrics."""

    predictions: DataFrame
    suspects: DataFrame
    report: DataFrame


def combine_version_archives(reviewed: DataFrame, unreviewed: DataFrame) -> DataFrame:
    """Union the accepted versions of both archives and add an `is_reviewed` flag.

    The reviewed archive takes precedence when a version key appears in both.
    """
    unreviewed_versions = versions.get_accepted_versions(unreviewed).join(
        reviewed.select(*VERSION_KEY), VERSION_KEY, "left_anti"
    )
    reviewed_versions = versions.get_accepted_versions(reviewed).withColumn(
        "is_reviewed", F.lit(True)
    )
    return reviewed_versions.unionByName(
        unreviewed_versions.withColumn("is_reviewed", F.lit(False))
    )


def screen_versions(
    all_versions: DataFrame,
    reports: DataFrame,
    entries: DataFrame,
    traffic: DataFrame,
    allowlist: DataFrame,
    threshold: float = 0.5,
) -> ScreeningResult:
    """Score each distinct version from `combine_version_archives` by its most suspicious domain.

    A domain is scored once, when it is first added to a list whose published `entries` lack it, and
    is a suspect if its score is at least `threshold`. The list therefore stays `held_back` as long
    as it contains that domain. `suspect_domain` is the highest-scoring suspect, with ties going to
    the name that sorts last. `tampered` indicates whether a reviewed version contains a domain in
    `reports` for its list, and is null for unreviewed versions.
    """
    diffs = materialize(versions.diff_versions(all_versions).drop("removed"))
    labels = reports.select(*_ENTRY_KEY, F.lit(True).alias("reported")).distinct()
    additions = materialize(
        _add_features(_find_added_domains(diffs, entries), entries, traffic, allowlist)
    )
    training_data = additions.filter(F.col("is_reviewed") & ~_is_held_out()).join(
        labels.filter(~_is_held_out()), _ENTRY_KEY, "left"
    )
    scores = additions.select(
        *_ENTRY_KEY, _fit_tampering_model(training_data).alias("score")
    )
    labeled_scores = scores.join(labels, _ENTRY_KEY, "full")
    version_domains = materialize(
        lookup_join(
            versions.explode_domains(diffs[[*VERSION_KEY, "domains"]]),
            labeled_scores,
            _ENTRY_KEY,
        )
    )

    is_suspect = F.col("score") >= threshold
    version_scores = version_domains.groupBy(*VERSION_KEY).agg(
        F.max("score").alias("score"),
        F.max(F.when(is_suspect, F.struct("score", "domain")))["domain"].alias(
            "suspect_domain"
        ),
        F.max("reported").alias("reported"),
    )
    predictions = diffs.join(materialize(version_scores), VERSION_KEY, "left").select(
        *VERSION_KEY,
        F.when(F.col("is_reviewed"), F.col("reported").isNotNull()).alias("tampered"),
        _is_held_out().alias("held_out"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.col("suspect_domain").isNotNull().alias("held_back"),
        "suspect_domain",
    )
    suspects = version_domains.filter(is_suspect).select(
        *VERSION_KEY, "domain", "score"
    )
    return ScreeningResult(predictions, suspects, _evaluate_predictions(predictions))


def _is_held_out() -> Column:
    return F.crc32(F.col("list_name").cast("binary")) % 2 == 0


def _find_added_domains(diffs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each `domain` that is new to its list, with the first version that contains it."""
    return (
        diffs.withColumn("domain", F.explode("added"))
        .groupBy(*_ENTRY_KEY)
        .agg(F.min(F.struct(*RUN_ORDER, "is_reviewed")).alias("first"))
        .join(entries, _ENTRY_KEY, "left_anti")
        .select(*_ENTRY_KEY, "first.*", normalize_name(F.col("domain")).alias("host"))
    )


def _add_features(
    additions: DataFrame, entries: DataFrame, traffic: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Add the `FEATURES` columns. Versions later than an addition's own are never used."""
    order_cols = [*RUN_ORDER, *_ENTRY_KEY]
    additions = with_preceding_aggregates(
        materialize(additions), ["host"], order_cols, total={"n_feeds": F.lit(1)}
    )
    additions = materialize(additions)
    hosts = additions.select("host").distinct()
    host_stats = matching.count_blocking_lists(
        hosts, matching.find_active_rules(hosts, entries)
    ).join(_compute_host_reach(traffic, allowlist).join(hosts, "host"), "host", "full")
    log_reach = F.log1p("reach")
    n_lists = F.col("n_lists")
    unlisted_reach = F.col("reach_if_unlisted")
    additions = materialize(
        lookup_join(additions, host_stats, "host", "left")
        .fillna(0)
        .withColumn("reach_if_unlisted", F.when(n_lists == 0, log_reach).otherwise(0.0))
    )
    version_stats = additions.groupBy("list_name", *RUN_ORDER).agg(
        F.count("*").alias("n_added"), F.sum(unlisted_reach).alias("all_reach")
    )
    running_totals = {"past_added": F.col("n_added"), "past_reach": F.col("all_reach")}
    version_stats = with_preceding_aggregates(
        version_stats, ["list_name"], RUN_ORDER, total=running_totals
    ).drop("run_ts")
    baseline_reach = F.col("past_reach") / (F.col("past_added") + PRIOR_ADDITIONS)
    feature_cols = {
        "reach_if_listed_once": F.when(n_lists == 1, log_reach).otherwise(0.0),
        "log_lists": F.log1p(n_lists),
        "log_earlier_feeds": F.log1p("n_feeds"),
        "is_whole_site": (label_count(F.col("host")) <= 2).cast("double"),
        "log_added": F.log("n_added"),
        "reach_of_others": F.log1p(F.col("all_reach") - unlisted_reach),
        "departure": F.col("all_reach") / F.col("n_added") - baseline_reach,
    }
    with_features = lookup_join(additions, version_stats, VERSION_KEY).withColumns(
        feature_cols
    )
    return with_features.select(
        *_ENTRY_KEY, "is_reviewed", *(F.round(name, 3).alias(name) for name in FEATURES)
    )


def _compute_host_reach(traffic: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Count the distinct clients that contacted or allowlisted each `host` or its subdomains.

    All unknown clients count as one.
    """
    allowed = allowlist.select("client_id", "domain")
    client_hosts = traffic.select("client_id", "remote_host").union(allowed)
    normalized = matching.add_normalized_name(
        client_hosts, "remote_host", "host"
    ).select("client_id", "host")
    return (
        matching.explode_zones(normalized.distinct(), "host")
        .select(F.col("zone").alias("host"), "client_id")
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("reach"))
    )


def _fit_tampering_model(training_data: DataFrame) -> Column:
    """Fit on the `reported` label and return a column with each addition's tampering probability."""
    label = F.col("reported").isNotNull().cast("double").alias("label")
    weighted_rows = training_data.groupBy(*FEATURES, label).count()
    for seed_label, seed_values in enumerate(zip(*FEATURES.values())):
        weighted_rows = weighted_rows.union(
            create_single_row_df(
                weighted_rows.sparkSession, *map(F.lit, (*seed_values, seed_label, 1))
            )
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(weightCol="count", regParam=0.001)
    model = regression.fit(assembler.transform(materialize(weighted_rows)))
    terms = (
        F.col(feature) * round(float(coef), 4)
        for feature, coef in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    n_held_back = F.count_if("held_back")
    n_tampered = F.count_if("tampered")
    n_true_positives = F.count_if(F.col("held_back") & F.col("tampered"))
    return predictions.filter(F.col("held_out") & F.col("tampered").isNotNull()).agg(
        F.count("*").alias("n_versions"),
        n_tampered.alias("n_tampered"),
        F.try_divide(n_true_positives, n_held_back).alias("precision"),
        F.try_divide(n_true_positives, n_tampered).alias("recall"),
        F.try_divide(2 * n_true_positives, n_held_back + n_tampered).alias("f1"),
    )

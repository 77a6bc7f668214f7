"""Queries that train a model and return its predictions. Holdout metrics are saved and logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hostsieve.models import failures, names, subscribers, tampering
from hostsieve.models.common import ModelResult
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset

log = logging.getLogger(__name__)


def domain_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the domains in mixed lists as ads, tracking, malware or phishing."""
    dataset = Dataset(spark, data_dir)
    return _report_and_get_predictions(
        dataset, names.categorize_domains(dataset.entries)
    )


def unlisted_host_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contacted hosts by their similarity to blocked hosts."""
    dataset = Dataset(spark, data_dir)
    return _report_and_get_predictions(
        dataset, names.score_hosts(dataset.traffic, dataset.entries)
    )


def feed_failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed's failure probability for every run in the last week from its history."""
    dataset = Dataset(spark, data_dir)
    return _report_and_get_predictions(
        dataset, failures.forecast_failures(dataset.run_log)
    )


def list_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional lists to each subscriber using collaborative filtering."""
    dataset = Dataset(spark, data_dir)
    return _report_and_get_predictions(
        dataset, subscribers.recommend_lists(dataset.subscriptions, dataset.published)
    )


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers by their subscriptions, as a basis for new presets."""
    dataset = Dataset(spark, data_dir)
    assignments_df, profiles_df = subscribers.segment_subscribers(
        dataset.subscriptions, dataset.published
    )
    dataset.keep(profiles_df, "segment_profiles")
    return assignments_df


def feed_tampering_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine valid feed versions whose additions suggest tampering, such as popular sites."""
    dataset = Dataset(spark, data_dir)
    versions_df = tampering.combine_version_archives(
        dataset.reviewed_versions, dataset.feed_versions
    )
    predictions_df, quarantined_df, metrics_df = tampering.screen_versions(
        versions_df,
        dataset.tamper_reports,
        dataset.entries,
        dataset.traffic,
        dataset.allowlist,
    )
    dataset.keep(quarantined_df, "held_back")
    return _report_and_get_predictions(dataset, ModelResult(predictions_df, metrics_df))


def generated_name_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score domain stems by bigram surprisal to detect algorithmically generated (DGA) domains."""
    return names.score_stem_surprisal(Dataset(spark, data_dir).entries)


GENERATED_NAME_SCORES_SQL = f"""WITH {views.RULES},
stems AS (SELECT DISTINCT string_split(rule, '.')[-2] AS stem FROM rules WHERE stem <> ''),
pairs AS (
    SELECT stem, if(i = 0, 'start', stem[i]) AS a, if(i = length(stem), 'end', stem[i + 1]) AS b
    FROM (SELECT stem, unnest(range(length(stem) + 1)) AS i FROM stems))
SELECT stem, avg(-log2(p)) AS surprise
FROM (SELECT stem, (count(*) OVER (PARTITION BY a, b) + 1)
                   / (count(*) OVER (PARTITION BY a) + (SELECT count(DISTINCT b) FROM pairs)) AS p
      FROM pairs)
GROUP BY stem"""


def _report_and_get_predictions(dataset: Dataset, result: ModelResult) -> DataFrame:
    metrics = dataset.keep(result.report, "report").first()
    log.info("on held-out data: %s", metrics.asDict())
    return result.predictions

"""Forecast how likely each feed is to fail its next run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.analytics.reliability import get_finished_runs
from hostsieve.functions.times import subtract_duration
from hostsieve.models.common import ModelResult
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_recent_values
from hostsieve.scale.scratch import materialize

SHORT_MEMORY, LONG_MEMORY = 3, 12
# Smoothing strength: a rate estimated from fewer runs than this is dominated by the prior.
PRIOR_RUNS = 20

_FEATURE_COLUMNS = ["last_verdict", "n_failed_lately", "n_failed_longer"]


def forecast_failures(
    run_log: DataFrame, horizon: timedelta = timedelta(days=7)
) -> ModelResult:
    """Predict a failure `probability` for each run in the last `horizon`, training on earlier runs.

    A run's features are its list's last verdict and failure counts over a short and a long lookback
    window, all strictly before the run. The forecast is the failure rate for that feature
    combination, smoothed towards the rate for the same last verdict, which is in turn smoothed
    towards the overall rate.
    """
    runs = materialize(_add_history_features(get_finished_runs(run_log)))
    cutoff = runs.agg(subtract_duration(F.max("run_ts"), horizon)).scalar()
    runs = runs.withColumn("in_training", F.col("run_ts") <= cutoff)

    feature_counts = materialize(
        runs.filter("in_training")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("n_runs"), F.count_if("failed").alias("n_failed"))
    )
    verdict_counts = feature_counts.groupBy("last_verdict").agg(
        F.sum("n_runs").alias("n_runs_after"), F.sum("n_failed").alias("n_failed_after")
    )
    overall_rate = feature_counts.agg(
        F.coalesce(F.sum("n_failed") / F.sum("n_runs"), F.lit(0.5))
    ).scalar()
    verdict_rate = _smoothed_failure_rate(
        "n_failed_after", "n_runs_after", F.col("constant")
    )
    holdout_df = runs.filter(~F.col("in_training")).join(
        feature_counts, _FEATURE_COLUMNS, "left"
    )
    forecasts = materialize(
        lookup_join(holdout_df, verdict_counts, "last_verdict", "left")
        .withColumn("constant", overall_rate)
        .withColumn(
            "probability", _smoothed_failure_rate("n_failed", "n_runs", verdict_rate)
        )
        .select("list_name", "run_id", "failed", "probability", "constant")
    )

    def mean_squared_error(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) - F.col("failed").cast("int")) ** 2)

    report = forecasts.agg(
        F.count("*").alias("n_held_out"),
        mean_squared_error("probability").alias("squared_error"),
        mean_squared_error("constant").alias("constant_squared_error"),
    )
    return ModelResult(forecasts.drop("constant"), report)


def _add_history_features(runs: DataFrame) -> DataFrame:
    failed = F.col("verdict") != "ok"
    # Aggregate history per timestamp to prevent leakage between simultaneous runs.
    verdicts_by_ts = runs.groupBy("list_name", "run_ts").agg(
        F.coalesce(F.max(F.when(failed, F.col("verdict"))), F.lit("ok")).alias(
            "verdict"
        )
    )
    newest_first = F.reverse("recent")

    def count_failures(lookback: int) -> Column:
        return F.size(F.array_remove(F.slice(newest_first, 1, lookback), "ok"))

    features_df = with_recent_values(
        verdicts_by_ts, ["list_name"], ["run_ts"], "verdict", LONG_MEMORY
    ).select(
        "list_name",
        "run_ts",
        F.coalesce(F.get(newest_first, 0), F.lit("")).alias("last_verdict"),
        count_failures(SHORT_MEMORY).alias("n_failed_lately"),
        F.floor(F.log2(1 + count_failures(LONG_MEMORY))).alias("n_failed_longer"),
    )
    return lookup_join(
        runs.withColumn("failed", failed), features_df, ["list_name", "run_ts"]
    )


def _smoothed_failure_rate(n_failed_col: str, n_runs_col: str, prior: Column) -> Column:
    n_failed, n_runs = (
        F.coalesce(name, F.lit(0)) for name in (n_failed_col, n_runs_col)
    )
    return (n_failed + PRIOR_RUNS * prior) / (n_runs + PRIOR_RUNS)

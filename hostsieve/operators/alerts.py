"""Failure alerts: one per list and kind of failure, open until the list is next accepted.

Only failed downloads and invalid syntax raise an alert. Other rejections neither open nor close one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.operators.registry import get_current_sources
from hostsieve.operators.versions import RUN_ORDER
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.ordering import with_preceding_aggregates

# Alert kind -> (triggering verdict, title prefix).
ALERT_KINDS = {
    "fetch": ("fetch_error", "Error fetching blocklist: "),
    "format": ("invalid_syntax", "Invalid Blocklist Format: "),
}
# Alert kind -> comment posted when the list is accepted again and the alert closes.
CLOSING_COMMENTS = {
    "fetch": "Blocklist fetch succeeded, closing issue.",
    "format": "Blocklist format was corrected and successfully parsed, closing issue.",
}


def closing_note() -> Column:
    """Return the closing comment for the row's alert `kind`."""
    comments = (
        F.when(F.col("kind") == kind, comment)
        for kind, comment in CLOSING_COMMENTS.items()
    )
    return F.coalesce(*comments).alias("closing_note")


def explode_alert_kinds(outcomes: DataFrame) -> DataFrame:
    """Return one row per outcome and alert `kind` it `raises` or clears, with the alert `title`.

    An `ok` verdict clears every kind.
    """
    verdict = F.col("verdict")
    kind_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            (verdict == trigger_verdict).alias("raises"),
            F.concat(F.lit(title_prefix), "list_name").alias("title"),
        )
        for kind, (trigger_verdict, title_prefix) in ALERT_KINDS.items()
    )
    exploded = outcomes.select("*", F.inline(F.array(*kind_structs)))
    return exploded.filter(F.col("raises") | (verdict == "ok"))


def action(raises: Column, is_open: Column) -> Column:
    """Return `open`, `suppress`, `close` or null, given whether the alert is already open."""
    return (
        F.when(raises & is_open, "suppress").when(raises, "open").when(is_open, "close")
    )


def evidence() -> Column:
    """Return the failure details: `http_status` for fetch alerts, else newline-joined `samples`."""
    status = F.col("http_status").cast("string")
    return F.when(F.col("kind") == "fetch", status).otherwise(
        F.array_join("samples", "\n")
    )


def body(notify: str | None = None) -> Column:
    """Build the message body of a new alert, optionally mentioning someone to `notify`.

    Reads `list_name`, `kind`, `url`, `http_status` and `samples`; lines with a null are omitted.
    """
    is_fetch = F.col("kind") == "fetch"
    problem = F.when(is_fetch, " could not be downloaded.").otherwise(
        " is no plain domain list."
    )
    return F.concat_ws(
        "\n",
        F.concat(F.lit("The feed of "), "list_name", problem),
        F.concat(F.lit("URL: "), "url"),
        F.concat(
            F.when(is_fetch, "HTTP status: ").otherwise("First invalid lines:\n"),
            evidence(),
        ),
        F.lit("Its last good version, if there is one, stays published."),
        F.concat(F.lit("For the attention of "), F.lit(notify).cast("string")),
    )


def decide_actions(verdicts: DataFrame, issues: DataFrame) -> DataFrame:
    """Return one run's tracker `action` per list and `kind`, with the latest open `issue_id`."""
    open_issues = (
        issues.filter(F.col("state") == "open")
        .groupBy("title")
        .agg(F.max("issue_id").alias("issue_id"), F.count("*").alias("n_open"))
    )
    return (
        explode_alert_kinds(verdicts.select("list_name", "verdict"))
        .join(open_issues, "title", "left")
        .withColumn("action", action(F.col("raises"), F.col("n_open").isNotNull()))
        .filter(F.col("action").isNotNull())
        .select("list_name", "kind", "action", "title", "issue_id")
    )


def add_alert_body(
    actions: DataFrame,
    registry: DataFrame,
    fetches: DataFrame,
    samples: DataFrame,
    notify: str | None = None,
) -> DataFrame:
    """Add the alert `body` for `open` actions; it is null for all others."""
    samples_by_list = samples.groupBy("list_name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "sample")))["sample"].alias(
            "samples"
        )
    )
    return (
        actions.join(get_current_sources(registry, "url"), "list_name", "left")
        .join(fetches.select("list_name", "http_status"), "list_name", "left")
        .join(samples_by_list, "list_name", "left")
        .select(
            *actions.columns,
            F.when(F.col("action") == "open", body(notify)).alias("body"),
        )
    )


def history(run_log: DataFrame) -> DataFrame:
    """Replay the run log and return every alert action, starting with no open alerts."""
    return (
        _get_alert_transitions(_filter_alert_runs(run_log))
        .withColumn(
            "action", action(F.col("raises"), F.col("was_open").eqNullSafe(True))
        )
        .filter(F.col("action").isNotNull())
        .select("list_name", "kind", "run_id", "run_ts", "action")
    )


def notices(
    runs: DataFrame, issues: DataFrame, sources: DataFrame, notify: str | None = None
) -> DataFrame:
    """Return one row per alert opening or closing, given distinct runs and the tracker's `issues`.

    `runs` must have `verdict`, `http_status` and `samples`; `sources` provides each list's `url`.
    Open notices carry `notify`, `url`, `evidence` and the full message as `body`; close notices
    carry a `note`. Both notices of an alert share the same failure streak ID, `stretch`, which is 0
    when closing an alert that was already open before these runs.
    """
    open_titles = (
        issues.filter(F.col("state") == "open").select("title", "state").distinct()
    )
    was_open = F.coalesce("was_open", F.col("state").isNotNull())
    changes = (
        lookup_join(_get_alert_transitions(runs), open_titles, "title", "left")
        .withColumn("action", action(F.col("raises"), was_open))
        .filter(F.col("action").isin("open", "close"))
    )
    opening_cols = {
        "notify": F.lit(notify).cast("string"),
        "url": F.col("url"),
        "evidence": evidence(),
        "body": body(notify),
    }
    return lookup_join(
        changes, sources.select("list_name", "url"), "list_name", "left"
    ).select(
        *("list_name", "kind", "run_id", "run_ts", "action", "title", "stretch"),
        *(
            F.when(F.col("raises"), value).alias(name)
            for name, value in opening_cols.items()
        ),
        F.when(~F.col("raises"), closing_note()).alias("note"),
    )


def get_changed_issues(issues: DataFrame, notices: DataFrame) -> DataFrame:
    """Return existing `issues` closed by the notices, plus new ones, which may be closed already."""
    closings = notices.filter(F.col("action") == "close").select(
        "title",
        "stretch",
        F.col("run_ts").alias("closed_at"),
        F.col("note").alias("closing_note"),
    )
    openings = notices.filter(F.col("action") == "open").selectExpr(
        "title", "stretch", "body", "run_ts AS opened_at", "run_id AS opened_run_id"
    )
    open_issues = issues.filter(F.col("state") == "open").drop(
        "closed_at", "closing_note"
    )
    closed_issues = lookup_join(
        open_issues, closings.filter(F.col("stretch") == 0), "title"
    )
    return (
        openings.join(closings, ["title", "stretch"], "left")
        .unionByName(closed_issues, allowMissingColumns=True)
        .withColumn(
            "state", F.when(F.col("closed_at").isNull(), "open").otherwise("closed")
        )
    )


def add_failure_streak(runs: DataFrame) -> DataFrame:
    """Add a failure streak ID, `stretch`, to distinct runs.

    A streak spans a list's consecutive failures up to and including its next `ok` run.
    """
    succeeded = (F.col("verdict") == "ok").cast("bigint")
    return with_preceding_aggregates(
        runs, ["list_name"], RUN_ORDER, total={"stretch": succeeded}
    )


def compute_alert_intervals(run_log: DataFrame) -> DataFrame:
    """Return one row per opened alert, with its `stretch`, open and close times and `n_failures`."""
    raises = F.col("raises")
    return (
        explode_alert_kinds(add_failure_streak(_filter_alert_runs(run_log)))
        .groupBy("list_name", "kind", "title", "stretch")
        .agg(
            F.min(F.when(raises, F.struct(*RUN_ORDER))).alias("opening"),
            F.min(F.when(~raises, F.col("run_ts"))).alias("closed_at"),
            F.count_if(raises).alias("n_failures"),
        )
        .filter(F.col("n_failures") > 0)
        .selectExpr(
            "*", "opening.run_id AS opened_run_id", "opening.run_ts AS opened_at"
        )
        .drop("opening")
    )


def _get_alert_transitions(runs: DataFrame) -> DataFrame:
    """Apply `explode_alert_kinds`, adding `stretch` and the alert's previous state, `was_open`.

    `was_open` is null if no earlier run determines the state.
    """
    verdict = F.col("verdict")
    is_open_after_run = {
        kind: F.when(verdict == trigger_verdict, True).when(verdict == "ok", False)
        for kind, (trigger_verdict, _) in ALERT_KINDS.items()
    }
    successes = {"stretch": (verdict == "ok").cast("bigint")}
    with_prior_state = with_preceding_aggregates(
        runs, ["list_name"], RUN_ORDER, last=is_open_after_run, total=successes
    )
    was_open = F.coalesce(
        *(F.when(F.col("kind") == kind, F.col(kind)) for kind in ALERT_KINDS)
    )
    return explode_alert_kinds(with_prior_state).withColumn("was_open", was_open)


def _filter_alert_runs(run_log: DataFrame) -> DataFrame:
    relevant_verdicts = [
        "ok",
        *(trigger_verdict for trigger_verdict, _ in ALERT_KINDS.values()),
    ]
    runs = run_log.select("list_name", *RUN_ORDER, "verdict")
    return runs.filter(F.col("verdict").isin(relevant_verdicts)).distinct()

"""Queries that merge lists into rulesets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.functions.text import join_sorted
from hostsieve.operators import feeds, merge, presets, requests
from hostsieve.plans.rulesets import validate_selection, refresh_and_publish_presets
from hostsieve.queries import views
from hostsieve.queries.dataset import Dataset
from hostsieve.scale.joins import measured_join
from hostsieve.scale.scratch import materialize
from hostsieve.settings import Publisher
from hostsieve.sources import list_files, rulesets


def refreshed_rules(
    spark: SparkSession, data_dir: str, selection: str | None = None
) -> DataFrame:
    """Return the sorted deny rules for all lists, or a selection, after the current run.

    Nothing is published. A list whose download is rejected falls back to its last good version.
    """
    dataset = Dataset(spark, data_dir)
    accepted_df = feeds.get_accepted_entries(dataset.raw_lines, dataset.verdicts)
    entries_df = feeds.replace_accepted_lists(
        dataset.entries, accepted_df, dataset.verdicts
    )
    list_names_df = None if selection is None else validate_selection(spark, selection)
    return merge.to_firewall_rules(merge.merge_lists(entries_df, list_names_df))


REFRESHED_RULES_SQL = f"""WITH {views.REFRESHED}
SELECT DISTINCT 'deny' AS action, 'any' AS process, domain AS remote_domains FROM refreshed"""


def list_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entries of every list referenced by a valid request."""
    dataset = Dataset(spark, data_dir)
    requested_df = requests.explode_selections(
        requests.get_valid_selections(dataset.requests)
    )
    list_names_df = materialize(requested_df.select("list_name").distinct())
    return merge.select_lists(dataset.entries, list_names_df).distinct()


LIST_SELECT_SQL = f"""WITH {views.REQUESTS}, {views.ENTRIES}
SELECT * FROM entries WHERE list_name IN (SELECT unnest(lists) FROM passed)"""


def merge_lists(
    spark: SparkSession, data_dir: str, selection: str | None = None
) -> DataFrame:
    """Merge all registered lists into sorted, deduplicated domains, excluding orphaned files.

    With a `selection` such as `a,b`, only those lists are read and merged.
    """
    dataset = Dataset(spark, data_dir)
    list_names_df = (
        dataset.registry if selection is None else validate_selection(spark, selection)
    )
    return merge.merge_lists(dataset.entries, list_names_df)


MERGE_LISTS_SQL = f"""WITH {views.ENTRIES}
SELECT DISTINCT domain FROM entries SEMI JOIN registry USING (list_name) ORDER BY domain"""


def rule_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct published domain to a firewall rule."""
    return merge.to_firewall_rules(
        Dataset(spark, data_dir).entries.select("domain").distinct()
    )


RULE_PROJECT_SQL = f"""WITH {views.ENTRIES}
SELECT DISTINCT 'deny' AS action, 'any' AS process, domain AS remote_domains FROM entries"""


def merge_all_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sorted master list of every published domain, and read it back line by line."""
    dataset = Dataset(spark, data_dir)
    output_path = dataset.output("master")
    list_files.write_master_list(dataset.entries, output_path)
    return list_files.read_master_list(spark, output_path)


MERGE_ALL_LISTS_SQL = f"""WITH {views.ENTRIES}
SELECT row_number() OVER (ORDER BY domain) AS pos, domain FROM entries GROUP BY domain"""


def merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the list sets served to subscribers and merge each one."""
    dataset = Dataset(spark, data_dir)
    list_sets_df = dataset.served_selections.select(
        F.sort_array("lists").alias("lists")
    ).distinct()
    # The merged output is large, so group by a surrogate key and join the long label afterwards.
    keyed_sets_df = materialize(
        list_sets_df.withColumn("set_id", F.monotonically_increasing_id())
    )
    labels_df = keyed_sets_df.select(
        "set_id", join_sorted(F.col("lists")).alias("selection")
    )
    merged_df = merge.merge_selections(
        dataset.entries, requests.explode_selections(keyed_sets_df), "set_id"
    )
    return measured_join(merged_df, labels_df, "set_id").select(
        "selection", "domain", "n_lists"
    )


MERGE_BATCH_SQL = f"""WITH {views.SERVED}, {views.ENTRIES}
SELECT selection, domain, count(*) AS n_lists
FROM (SELECT DISTINCT array_to_string(list_sort(lists), ',') AS selection,
             unnest(lists) AS list_name FROM served)
JOIN entries USING (list_name) GROUP BY ALL"""


def ruleset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each usable preset's ruleset as ordered part files, and read the rules back."""
    dataset = Dataset(spark, data_dir)
    usable_presets_df = presets.check(dataset.presets, dataset.published).filter(
        F.col("error").isNull()
    )
    documents_df = materialize(
        usable_presets_df.select(
            F.format_string("%d.json", "preset_id").alias("file_name"), "lists"
        )
    )
    rulesets.write_rulesets(
        merge.add_ruleset_headers(documents_df, dataset.registry, Publisher()),
        merge.merge_selections(
            dataset.entries, requests.explode_selections(documents_df), "file_name"
        ),
        dataset.output("rulesets"),
    )
    return rulesets.read_rules(spark, dataset.output("rulesets"), in_parts=True)


RULESET_EXPORT_SQL = f"""WITH {views.ENTRIES}, {views.PUBLISHED}, {views.PRESETS}
SELECT preset_id || '.json' AS file_name,
       row_number() OVER (PARTITION BY preset_id ORDER BY domain) AS pos,
       'deny' AS action, 'any' AS process, domain AS remote_domains
FROM members JOIN entries USING (list_name) GROUP BY preset_id, domain"""


def refresh_then_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store, publish a ruleset for every usable preset, and read the rules back."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("rulesets")
    report_df = refresh_and_publish_presets(
        dataset.imported_store(), dataset.current_run(), dataset.presets, output_dir
    )
    dataset.keep(
        report_df.filter(F.col("error").isNotNull()).drop("file_name"),
        "unusable_presets",
    )
    return (
        rulesets.read_rules(spark, output_dir)
        .join(report_df, "file_name")
        .select("preset_id", "pos", F.col("remote_domains").alias("domain"))
    )


REFRESH_THEN_MERGE_SQL = f"""WITH {views.REFRESHED}, {views.PUBLISHED_AFTER_RUN}, {views.PRESETS}
SELECT preset_id, row_number() OVER (PARTITION BY preset_id ORDER BY domain) AS pos, domain
FROM members JOIN refreshed USING (list_name) GROUP BY preset_id, domain"""

"""Build ruleset documents: one for a selection, or one per recommended preset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.errors import SelectionRejectedError
from hostsieve.operators import merge, presets, requests
from hostsieve.plans.refresh import RefreshRun, refresh_store
from hostsieve.scale.scratch import materialize, create_scratch_dir, scratch_scope
from hostsieve.session import configure, create_single_row_df
from hostsieve.settings import Publisher
from hostsieve.sources.config import read_registry
from hostsieve.sources.list_files import read_selected_domains
from hostsieve.sources.rulesets import write_ruleset, write_rulesets
from hostsieve.sources.store import ListStore
from hostsieve.sources.text_parts import concat_document, concat_documents


def validate_selection(spark: SparkSession, selection: str) -> list[str]:
    """Return the list names in a selection such as `a,b`.

    Raises `SelectionRejectedError` if the selection fails request validation.
    """
    selection_df = create_single_row_df(
        spark, requests.parse_selection(F.lit(selection)).alias("lists")
    )
    names, result = selection_df.select(
        "lists", requests.first_validation_error(F.lit("GET"), F.col("lists"))
    ).first()
    if result.error:
        raise SelectionRejectedError(*result)
    return names


def build_ruleset(
    spark: SparkSession,
    selection: str,
    list_folder: str,
    registry_file: str,
    output: str,
    publisher: Publisher = Publisher(),
    in_parts: bool = False,
) -> None:
    """Merge the selected list files into one JSON ruleset with licence attribution.

    `output` is a file, or a new folder of part files if `in_parts` is set. Nothing is written if
    the selection is rejected (`SelectionRejectedError`), the registry is invalid (`ConfigError`) or
    a list has no file (`ListsNotFoundError`). The checks run in that order.
    """
    names = validate_selection(configure(spark), selection)
    selection_df = create_single_row_df(spark, F.lit(names).alias("lists"))
    with scratch_scope(spark):
        registry = read_registry(spark, registry_file)
        parts_folder = (
            output if in_parts else f"{create_scratch_dir(spark, 'ruleset')}/parts"
        )
        write_ruleset(
            merge.add_ruleset_headers(
                selection_df, merge.select_lists(registry, names), publisher
            ),
            read_selected_domains(spark, list_folder, names),
            parts_folder,
        )
        if not in_parts:
            concat_document(spark, parts_folder, output)


def publish_presets(
    store: ListStore,
    recommended_presets: DataFrame,
    registry: DataFrame,
    output_folder: str,
    publisher: Publisher = Publisher(),
    in_parts: bool = False,
) -> DataFrame:
    """Write `preset-ID.json` for each valid preset, or part files to a new folder if `in_parts`.

    Returns every preset with its `file_name`, or with the `error` and `detail` of its rejection.
    """
    manifest = store.manifest.read()
    file_name = F.when(
        F.col("error").isNull(), F.format_string("preset-%d.json", "preset_id")
    )
    report = materialize(
        presets.check(recommended_presets, manifest).withColumn("file_name", file_name)
    )
    valid_presets = report.filter(F.col("error").isNull()).select("file_name", "lists")
    members = requests.explode_selections(valid_presets)
    entries = store.entries(merge.select_lists(manifest, members))
    with scratch_scope(store.spark):
        parts_folder = (
            output_folder
            if in_parts
            else f"{create_scratch_dir(store.spark, 'rulesets')}/parts"
        )
        write_rulesets(
            merge.add_ruleset_headers(valid_presets, registry, publisher),
            merge.merge_selections(entries, members, "file_name"),
            parts_folder,
        )
        if not in_parts:
            concat_documents(store.spark, parts_folder, output_folder)
    return report.select("preset_id", "preset", "file_name", "error", "detail")


def refresh_and_publish_presets(
    store: ListStore,
    run: RefreshRun,
    recommended_presets: DataFrame,
    output_folder: str,
    publisher: Publisher = Publisher(),
) -> DataFrame:
    """Refresh the store, then run `publish_presets` on the refreshed lists."""
    refresh_store(store, run)
    return publish_presets(
        store, recommended_presets, run.registry, output_folder, publisher
    )

"""Input tables, shared derived DataFrames and default parameters for the queries."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from hostsieve.operators import presets, published, requests, versions
from hostsieve.plans.refresh import Downloads, RefreshRun, import_lines
from hostsieve.scale.scratch import materialize, create_output_dir, save
from hostsieve.sources.store import ListStore
from hostsieve.sources.tables import Tables
from hostsieve.streaming.runner import FileStreamSource

RUN_AT = datetime(2025, 3, 2, 3, tzinfo=UTC)
ROLLBACK_TO = datetime(2025, 3, 11, 3, tzinfo=UTC)


class Dataset(Tables):
    """The input tables and dedicated output directory for a single query."""

    @property
    def published(self) -> DataFrame:
        """The names of the published lists."""
        return published.list_names(self.published_lines)

    @property
    def entries(self) -> DataFrame:
        """The published `list_name` and `domain` pairs. May contain duplicates."""
        return published.extract_entry_lines(self.published_lines)

    @property
    def accepted_versions(self) -> DataFrame:
        """The archived downloads that pass validation. May contain duplicates."""
        return versions.get_accepted_versions(self.feed_versions)

    @property
    def subscriptions(self) -> DataFrame:
        """The lists that each client most recently requested."""
        return requests.subscriptions(self.requests)

    @property
    def served_selections(self) -> DataFrame:
        """The distinct list selections for which a ruleset was served."""
        return requests.served_selections(self.requests, self.published)

    @cached_property
    def preset_members(self) -> DataFrame:
        """The member lists of the presets that can be served before the current run."""
        return materialize(presets.get_usable_members(self.presets, self.published))

    @cached_property
    def verdicts(self) -> DataFrame:
        """The download validation results of the current run."""
        return self.current_run().verdicts

    def current_run(self, run_at: datetime = RUN_AT) -> RefreshRun:
        """Build the refresh run for the downloads in the input tables."""
        downloads = Downloads(self.fetches, self.raw_lines)
        return RefreshRun(
            self.registry, downloads, run_at, run_id=int(run_at.timestamp())
        )

    def imported_store(self) -> ListStore:
        """Create a list store seeded from the published files."""
        store = ListStore(self.spark, self.output("store"))
        import_lines(store, self.published_lines)
        return store

    def arrivals(self, table: str) -> FileStreamSource:
        """Return a file stream source for a table. The glob also supports single-file tables."""
        return FileStreamSource(self.path(f"{{{table}}}"), self.output("checkpoint"))

    def output(self, name: str) -> str:
        """Return the path for `name` in this query's output directory."""
        return f"{self._output_folder}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame as a table in the output directory and read it back."""
        return save(df, self.output(name))

    @cached_property
    def _output_folder(self) -> str:
        return create_output_dir(self.spark, "query")

"""Read a directory of Parquet files as a stream and pass each micro-batch to a handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hostsieve.scale.scratch import create_scratch_dir, scratch_scope
from hostsieve.session import configure


@dataclass(frozen=True)
class FileStreamSource:
    """A file stream's input path, checkpoint location and trigger settings.

    If `every` is set to a trigger interval such as `"1 minute"`, the query runs until stopped.
    Otherwise it processes the available files and exits; the next run resumes from the checkpoint.
    """

    path: str
    checkpoint: str
    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the input files."""
        reader = configure(spark).readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def process(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Call `handler` with each micro-batch and a commit label that is stable across replays."""
        spark = stream_df.sparkSession

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Materializing the batch runs stateful operators only once. Reading it back in the
            # caller's session restores adaptive query execution, which streaming disables.
            with scratch_scope(spark):
                path = f"{create_scratch_dir(spark, 'batch')}/rows"
                batch.write.parquet(path)
                materialized_batch = spark.read.schema(batch.schema).parquet(path)
                handler(materialized_batch, f"batch-{batch_id}-{query_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        writer.option("checkpointLocation", self.checkpoint).start().awaitTermination()

"""Store intermediate results in the cluster's shared directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hostsieve.errors import HostsieveError
from hostsieve.session import is_local, with_defaults
from hostsieve.sources.paths import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Directory for query outputs (stores, files and reports) that persist after the application exits.
OUTPUT_DIR_KEY = "spark.hostsieve.outputDir"

_STEPS_PER_PLAN = 5
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise HostsieveError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="hostsieve-")
    filesystem, path = resolve_hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the shared one, deleted when its scope or the application ends."""
    scratch_dir = (
        f"{_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    filesystem, path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    if _scope.get() is None:
        filesystem.deleteOnExit(path)
    return scratch_dir


def create_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new output path under `spark.hostsieve.outputDir`, or in scratch space if unset."""
    if output_root := spark.conf.get(OUTPUT_DIR_KEY, None):
        return f"{output_root}/{prefix}-{uuid.uuid4().hex}"
    return create_scratch_dir(spark, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, which long-running jobs must do."""
    scope_dir = create_scratch_dir(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, path = resolve_hadoop_path(spark, scope_dir)
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)


def run_with_scratch_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job, save its result as a scratch table and delete its intermediate tables."""
    path = f"{create_scratch_dir(spark, 'result')}/rows"
    with scratch_scope(spark):
        return save(job(), path)


def save(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Spark cleans up the write's shuffle files."""
    with with_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner the actual size of the result, so a small one
    is broadcast without the other side of the join being shuffled first.
    """
    return save(df, f"{create_scratch_dir(df.sparkSession, 'step')}/rows", compression)


def iterate(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame], n_iterations: int
) -> DataFrame:
    """Apply `step` repeatedly, truncating the lineage periodically.

    `step` should read its input only once. Iterations within one plan reuse the shuffles of any
    static tables they join.
    """
    df = initial_df
    for i in range(n_iterations):
        df = step(materialize(df) if i and i % _STEPS_PER_PLAN == 0 else df)
    return df

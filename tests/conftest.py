import pytest
from pyspark.sql import SparkSession

from hostsieve.scale.joins import BROADCAST_SETTING
from hostsieve.session import configure
from tests import awkward
from tests.helpers import settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    # Tests run thousands of tiny jobs, so whole-stage codegen would cost more than it saves.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.wholeStage", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so the tests use an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths by disabling broadcast joins and partition coalescing."""
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BROADCAST_SETTING: "-1",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.make_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(awkward_tables, data_dir)
    return str(data_dir)

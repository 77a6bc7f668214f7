"""Tests that every query runs and matches its reference SQL, if it has one."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hostsieve.queries.catalog import discover_queries, get_reference_sql
from tests import awkward
from tests.compare import assert_matches_sql, get_data_dir
from tests.helpers import recorded_plans

QUERIES = discover_queries()
SLOW_PLAN_OPERATORS = ("Cartesian", "NestedLoop", "BatchEvalPython")


def check_plan(plan: str) -> None:
    assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan], plan


def check(name: str, spark, folder: str) -> None:
    result = QUERIES[name](spark, folder)
    if sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result, sql, folder)
    else:
        result.collect()
    check_plan(result._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, tmp_path_factory):
    """Submit the selected query checks and yield their futures, keyed by (name, tables).

    Checks run concurrently because one small query cannot keep Spark busy. Queries on the
    sample tables run with whole-stage code generation enabled, as in production.
    """
    empty_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(dict.fromkeys(awkward.SCHEMAS, []), empty_dir)
    run_configs = {"awkward": (spark, awkward_dir), "empty": (spark, str(empty_dir))}
    if "TEST_DATA_DIR" in os.environ:
        codegen_session = spark.newSession()
        codegen_session.conf.set("spark.sql.codegen.wholeStage", "true")
        run_configs["sample"] = codegen_session, get_data_dir("sf0.001")
    items = (item for item in request.session.items if item.module is request.module)
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    with recorded_plans(check_plan):
        yield {
            (name, tables): pool.submit(check, name, *run_configs[tables])
            for name, tables in selected
            if tables in run_configs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    if (name, tables) not in checks:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    checks[name, tables].result()

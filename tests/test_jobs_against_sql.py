"""Compare each job that has a SQL equivalent with that reference query, run in DuckDB on the same tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tallygraph.cli import JOBS
from tallygraph.sources.inputs import SCHEMAS
from tests.support import (
    SHUFFLE_HEAVY_CONF,
    assert_matches_sql,
    write_input_tables,
    settings,
)

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def run_checks_concurrently(request, check):
    """Run ``check`` for each selected job whose test uses the requesting fixture, and return the futures by job name.

    Small jobs leave most cores idle, and running them concurrently also verifies that they can share a SparkSession.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


def matching_rows(spark, input_dir):
    return lambda name: assert_matches_sql(
        JOBS[name](spark, input_dir), input_dir, SQL_BY_JOB[name]
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_tables):
    return run_checks_concurrently(request, matching_rows(spark, sample_tables))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_tables):
    with settings(
        spark, {**SHUFFLE_HEAVY_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_checks_concurrently(request, matching_rows(spark, awkward_tables))


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    def run_job(name):
        documented_tables = re.findall(
            r"``(\w+)``", JOBS[name].__doc__.split("Reads ")[1]
        )
        return JOBS[name](
            spark,
            {table: f"{empty_tables}/{table}.parquet" for table in documented_tables},
        )

    return run_checks_concurrently(request, run_job)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    assert on_sample_tables[name].result() > 0


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases_with_hot_keys_and_non_utc_time_zone(
    on_awkward_tables, name
):
    assert on_awkward_tables[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables_with_only_documented_inputs(
    on_empty_tables, empty_tables, name
):
    result = on_empty_tables[name].result()
    if name in SQL_BY_JOB:
        assert_matches_sql(result, empty_tables, SQL_BY_JOB[name])
    elif name == "approx_separation_profile":
        assert [row.approx_pairs for row in result.collect()] == [0] * 11
    else:
        assert result.isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "bfs_distances",
        "node_pagerank",
        "connected_components",
        "customer_spend_concentration",
    ],
)
def test_recovers_from_repeated_cache_and_shuffle_file_loss(
    spark, crowded, awkward_tables, monkeypatch, name
):
    original_write = DataFrameWriter.parquet
    spark_env = spark._jsc.sc().env()

    def write_then_simulate_executor_loss(*args):
        original_write(*args)
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_executor_loss)
    assert matching_rows(spark, awkward_tables)(name) > 0

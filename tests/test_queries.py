"""Compare every query with its reference SQL definition on ordinary, messy and empty tables."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from herdpool.queries import all_queries
from herdpool.queries.definitions import list_sql_queries, load_sql_definition
from herdpool.session import settings
from tests.support import assert_same_table, physical_plan, run_sql

QUERIES = all_queries()


def run_all(
    spark: SparkSession, folder: str, query_names: list[str]
) -> dict[str, Future]:
    """Return a future for each query's rows and final plan. Small queries mostly wait, so run them concurrently."""

    def run_query(name: str) -> tuple[pa.Table, str]:
        result = QUERIES[name](spark, folder)
        return result.toArrow(), physical_plan(result)

    with ThreadPoolExecutor(6) as executor:
        return {name: executor.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_ordinary_tables(spark, data_dir):
    return run_all(spark, data_dir, list_sql_queries())


@pytest.fixture(scope="module")
def on_messy_tables(spark, messy_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return run_all(spark, messy_dir, list_sql_queries())


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_all(spark, empty_dir, list(QUERIES))


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(on_ordinary_tables, data_dir, name):
    result, plan = on_ordinary_tables[name].result()
    assert_same_table(result, run_sql(data_dir, load_sql_definition(name)))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition_on_messy_tables_without_broadcasts(
    on_messy_tables, messy_dir, name
):
    result, _ = on_messy_tables[name].result()
    assert_same_table(result, run_sql(messy_dir, load_sql_definition(name)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(on_empty_tables, empty_dir, name):
    result, _ = on_empty_tables[name].result()
    if name in list_sql_queries():
        assert_same_table(result, run_sql(empty_dir, load_sql_definition(name)))
    else:
        assert result.num_rows == (4 if name == "methane_mixed_model" else 0)


def test_every_query_has_docstring_and_standard_signature():
    for query in QUERIES.values():
        assert inspect.getdoc(query)
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]

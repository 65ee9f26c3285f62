"""Test that every plan with a reference SQL query matches DuckDB's result."""

import importlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import (
    diff_tables,
    get_selected_params,
    run_concurrently,
    run_duckdb_query,
)
from tidemark.cli import available_plans


def get_reference_sql(plan):
    sql_module = importlib.import_module(f"{plan.__module__}_sql")
    return getattr(sql_module, plan.__name__.upper(), None)


PLANS = available_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_plans(request, spark, data_dir):
    """Run the selected plans concurrently, producing (DataFrame, actual rows, expected rows) for each."""

    def run_plan(name):
        result_df = PLANS[name](spark, data_dir)
        query = get_reference_sql(PLANS[name])
        return (
            result_df,
            result_df.toArrow(),
            query and run_duckdb_query(data_dir, query),
        )

    return run_concurrently(run_plan, get_selected_params(request, "name"))


def assert_scalable_plan(df):
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ] == []


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_tables):
    """Run plans on the sample tables, also checking the physical plan of each checkpoint and write."""
    original_checkpoint = DataFrame.checkpoint
    original_save = DataFrameWriter.save

    def checked_checkpoint(df):
        assert_scalable_plan(df)
        return original_checkpoint(df)

    def checked_save(writer, path):
        assert_scalable_plan(writer._df)
        original_save(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", checked_checkpoint)
        patch.setattr(DataFrameWriter, "save", checked_save)
        return run_plans(request, spark, sample_tables)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_tables):
    return run_plans(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_tables):
    return run_plans(request, spark, empty_tables)


@pytest.fixture(scope="module")
def on_large_paths(request, large_spark, awkward_tables):
    return run_plans(request, large_spark, awkward_tables)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_duckdb_on_sample_tables(on_samples, name):
    result_df, actual, expected = on_samples[name].result()
    assert diff_tables(actual, expected) == ""
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_duckdb_on_edge_case_tables(on_awkward, name):
    _, actual, expected = on_awkward[name].result()
    assert diff_tables(actual, expected) == ""
    assert actual.num_rows > 0

"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.tables import SCHEMAS

NAN = math.nan
INF = math.inf
START = dt.datetime(2025, 3, 3, tzinfo=dt.UTC)


def get_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> dt.datetime:
    """Return the timestamp ``seconds`` after ``START``, a midnight aligned with every time grid."""
    return START + dt.timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and tuples or dicts; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a monitoring table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write each monitoring table as three Parquet files and return the folder; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, []))
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                make_arrow_table(schema, rows[part::3]), table_dir / f"{part}.parquet"
            )
    return str(folder)


def corrupt_files(*files: Path) -> None:
    """Corrupt files so that a test can verify a job does not read them."""
    assert files
    for file in files:
        file.write_text("deliberately corrupted, so that reading it would fail")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the monitoring tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(sql).arrow())


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Summarise table differences, ignoring row order and rounding; return "" if there are none."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    pairs = zip_longest(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [pair for pair in pairs if not same(*pair)]
    if not mismatches:
        return ""
    count_summary = f"{actual.num_rows} rows, expected {expected.num_rows}"
    return f"{count_summary}; {len(mismatches)} differ, first {mismatches[0][0]}, expected {mismatches[0][1]}"


def same(actual: object, expected: object) -> bool:
    """Compare two values with a floating-point tolerance, recursing into lists and tuples."""
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple], *columns: str) -> None:
    """Assert that ``df``, limited to ``columns`` if given, has exactly the expected rows in any order."""
    for actual_row, expected_row in zip_longest(
        collect_sorted_rows(df, *columns), sorted(expected, key=_row_sort_key)
    ):
        assert same(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values for the module's selected tests that use the requesting fixture."""
    module_tests = [item for item in request.session.items if item.path == request.path]
    dependent_tests = [
        item for item in module_tests if request.fixturename in item.fixturenames
    ]
    return [item.callspec.params[param_name] for item in dependent_tests]


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool, since one query on small data leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors cannot change the order."""
    exact_key = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key, [
        (1, v) if isinstance(v, float) and v == v else (0, v is None) for v in row
    ]

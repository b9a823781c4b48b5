"""Helpers for comparing Spark results with reference SQL run on the same tables."""

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from isotherm.definitions import inline_shared_views, get_sql_definition
from isotherm.schema import TABLE_SCHEMAS


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def read_shared_view(data_dir, view_name: str) -> pd.DataFrame:
    """Read an input table or a view shared by the SQL definitions."""
    return run_sql(data_dir, inline_shared_views(f"FROM {view_name}")).to_pandas()


def assert_matches_sql(result: DataFrame, query, data_dir) -> None:
    """Assert that a result matches the output of the query's SQL definition."""
    expected = run_sql(data_dir, get_sql_definition(query))
    assert_same_table(result.select(expected.column_names).toArrow(), expected)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order; floats may differ by ``tolerance``, NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same column names, column types and rows."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), tolerance)


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(t) else str(t) for t in table.schema.types
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        "" if value is None or isinstance(value, float) else f"={value}"
        for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_keys, [math.inf if math.isnan(value) else value for value in floats]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b

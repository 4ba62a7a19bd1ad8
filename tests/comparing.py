"""Helpers for inspecting Spark results and comparing them with each other or with reference SQL run in DuckDB."""

import io
import math
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from timepoint.definitions import get_reference_sql
from timepoint.schemas import TABLE_COLUMNS


def connect_duckdb(folder: str, **dataframes: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables and any given DataFrames as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_COLUMNS:
        path = Path(folder, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for name, df in dataframes.items():
        connection.register(name, to_arrow(df))
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with naive UTC timestamps, regardless of the session or system time zone."""
    table = df.toArrow()
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else to_arrow(result)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, comparing floats with a tolerance and treating NaNs as equal."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_result(actual: DataFrame, expected: DataFrame) -> None:
    assert sorted(actual.dtypes) == sorted(
        expected.dtypes
    ), f"got {actual.dtypes}, expected {expected.dtypes}"
    assert_same_rows(to_tuples(actual), to_tuples(expected.select(*actual.columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `folder` to its modification time in nanoseconds."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*.parquet")
    }


def assert_matches_reference_sql(df: DataFrame, query: Callable, folder: str) -> None:
    """Assert that column names, types and rows match the reference SQL, including row order if it ends in ORDER BY."""
    reference = get_reference_sql(query)
    expected = pa.table(connect_duckdb(folder).sql(reference.sql))
    actual = to_arrow(df).drop_columns(list(reference.open_columns))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"got {actual.schema}, expected {expected.schema}"
    ordered = reference.sql.strip().splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(to_tuples(actual), to_tuples(expected), ordered)


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return (
        repr(non_floats),
        [f"{value + 0.0:.10g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
        math.isnan(actual) and math.isnan(expected)
    )

"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.queries.sql import duckdb_sql


def rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    return _to_sorted_tuples(df.select(*columns or ["*"]).toArrow())


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_duckdb_sql(data_dir, duckdb_sql(query_name))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing double columns last so that rounding errors do not reorder them."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    return sorted(
        _to_tuples(table),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_results_equal(
    actual_df: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, with a tolerance of 1e-9 for doubles."""
    actual = actual_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(expected)
    to_rows = _to_tuples if ordered else _to_sorted_tuples
    for actual_row, expected_row in zip(to_rows(actual), to_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows of {expected.num_rows}"

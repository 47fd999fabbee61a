"""Compare DataFrames with DuckDB query results. Row order is ignored, and only doubles are compared with a tolerance."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame has the same columns and rows as the SQL result, and return the row count."""
    expected_columns, expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected_columns
    ), f"found the columns {df.columns}, expected {expected_columns}"
    actual = collect_sorted_rows(df)
    for row, expected_row in zip(actual, _sort_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    return len(expected)


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return value == wanted


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(0,) if value is None else (1, value) for value in row]
    )

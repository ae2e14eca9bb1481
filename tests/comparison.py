"""Compare a job's output with a reference SQL query run in DuckDB over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual = _plain(result_df.toArrow())
    expected = _plain(run_sql(query, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def _plain(table: pa.Table) -> pa.Table:
    """Cast timestamps to int64 so comparisons are independent of session time zones."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), repr(row)

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

"""Compares results as multisets of rows, also checking column names and types."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sorted_rows(_cast_to_timezone(table, "UTC"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    actual_table = _cast_to_timezone(actual.toArrow(), None)
    expected_table = _cast_to_timezone(
        expected.toArrow() if isinstance(expected, DataFrame) else expected, None
    )
    assert _columns(actual_table) == _columns(expected_table)
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        if actual_row != expected_row:
            assert all(
                map(_is_close, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert actual_table.num_rows == expected_table.num_rows


def _cast_to_timezone(table: pa.Table, tz: str | None) -> pa.Table:
    fields = (
        (
            field.with_type(pa.timestamp("us", tz))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def _columns(fields: pa.Table | pa.StructType) -> list[tuple]:
    return [
        (field.name, _type_name(field.type))
        for field in getattr(fields, "schema", fields)
    ]


def _type_name(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    return _columns(data_type) if pa.types.is_struct(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

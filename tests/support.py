"""Helpers for building rows, interrupting jobs and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop(*_: Any) -> None:
    """Raise ``Stopped``. Use as a stub to simulate a crash in the replaced function."""
    raise Stopped


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def query_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each table in the source directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_pattern, hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def list_data_files(directory: Path) -> set[Path]:
    """List part files recursively. Each write generates new file names."""
    return set(directory.rglob("part-*"))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        if pa.types.is_primitive(actual_field.type) or pa.types.is_decimal(
            actual_field.type
        ):
            assert (
                pa.types.is_timestamp(actual_field.type)
                or actual_field.type == expected_field.type
            ), (actual_field, expected_field)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _sorted_rows(table: pa.Table) -> list[list[Any]]:
    rows = [
        [_strip_timezone(value) for value in row.values()] for row in table.to_pylist()
    ]
    non_float_indexes = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indexes]))


def _strip_timezone(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs

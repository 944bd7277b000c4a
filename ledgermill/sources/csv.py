r"""Lossless serialization of nested rows to CSV with a header.

Structs are flattened to columns with dotted names, and arrays and maps are encoded as JSON. Null is
written as ``\N`` to distinguish it from the empty string; strings that would collide with that
marker are escaped with an extra backslash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, from_json, lit, substr, to_json, when
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ledgermill.operators.nested import (
    flatten_structs,
    quoted_column,
    unflatten_structs,
)
from ledgermill.sinks.tables import empty_table

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
QUOTING_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to NUL, which would cause a NUL character before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOSSLESS_OPTIONS = QUOTING_OPTIONS | {
    "lineSep": "\n",
    "nullValue": r"\N",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_NULL_MARKER_PATTERN = r"\A\\+N\z"


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV, preserving quoted commas and newlines. Fail on invalid headers or values."""
    defaults = QUOTING_OPTIONS | {"enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**(defaults | options))
        .csv(path, multiLine=True)
    )


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Flatten and encode nested columns for writing to CSV."""
    flat_df = flatten_structs(df)
    return flat_df.select(
        *(_encode(field).alias(field.name) for field in flat_df.schema)
    )


def read_nested_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read flattened CSV files and restore their original nested ``schema``."""
    empty_df = empty_table(spark, schema)
    csv_df = scan_csv(spark, path, to_csv_columns(empty_df).schema, **LOSSLESS_OPTIONS)
    decoded_cols = (
        _decode(field).alias(field.name) for field in flatten_structs(empty_df).schema
    )
    return unflatten_structs(csv_df.select(*decoded_cols), schema)


def _encode(field: StructField) -> Column:
    value = quoted_column(field.name)
    if isinstance(field.dataType, ArrayType | MapType):
        return to_json(value)
    if isinstance(field.dataType, StringType):
        return when(_matches_null_marker(value), concat(lit("\\"), value)).otherwise(
            value
        )
    return value


def _decode(field: StructField) -> Column:
    value = quoted_column(field.name)
    if isinstance(field.dataType, ArrayType | MapType):
        return from_json(value, field.dataType)
    if isinstance(field.dataType, StringType):
        return when(_matches_null_marker(value), substr(value, lit(2))).otherwise(value)
    return value


def _matches_null_marker(text: Column) -> Column:
    return text.startswith("\\") & text.rlike(_NULL_MARKER_PATTERN)

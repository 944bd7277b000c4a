"""Operators for reshaping nested records and combining batches with schema drift."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, struct, when
from pyspark.sql.types import DataType, StructType


def quoted_column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns with dotted names. Arrays and maps are unchanged."""
    return df.select(
        *(
            reduce(
                lambda value, name: value[name], path[1:], quoted_column(path[0])
            ).alias(separator.join(path))
            for path in _iter_leaf_paths(df.schema)
        )
    )


def unflatten_structs(
    df: DataFrame, schema: StructType, separator: str = "."
) -> DataFrame:
    """Reverse ``flatten_structs``. A struct whose fields are all null becomes null."""

    def get_leaf_column(path: tuple[str, ...]) -> Column:
        return quoted_column(separator.join(path))

    def rebuild(path: tuple[str, ...], data_type: DataType) -> Column:
        if not isinstance(data_type, StructType):
            return get_leaf_column(path)
        not_null_checks = (
            get_leaf_column(leaf_path).isNotNull()
            for leaf_path in _iter_leaf_paths(data_type, path)
        )
        fields = (rebuild((*path, f.name), f.dataType).alias(f.name) for f in data_type)
        return when(
            reduce(lambda left, right: left | right, not_null_checks), struct(*fields)
        )

    return df.select(*(rebuild((f.name,), f.dataType).alias(f.name) for f in schema))


def _iter_leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def unnest_records(df: DataFrame, column: str, keep_cols: Sequence[str]) -> DataFrame:
    """Explode an array into one row per element, with ``keep_cols`` and a 1-based ``position``.

    Struct elements are expanded into columns; other elements keep the array column's name. Null
    arrays, empty arrays and a missing column all produce no rows.
    """
    if column not in df.columns:
        return df.select(*keep_cols, lit(1).alias("position")).limit(0)
    is_struct = isinstance(df.schema[column].dataType.elementType, StructType)
    element = col("_element.*") if is_struct else col("_element").alias(column)
    exploded = df.select(*keep_cols, posexplode(column).alias("_index", "_element"))
    return exploded.select(*keep_cols, (col("_index") + 1).alias("position"), element)


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )

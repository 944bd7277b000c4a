"""Column expressions and DataFrame transformations shared by several operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    transform,
    translate,
    xxhash64,
)

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.operators.keys import skew_safe_join
from ledgermill.session import default_setting
from ledgermill.sinks.tables import write_table
from ledgermill.workspace import create_scratch_folder

ROW_KEY = ("row_high", "row_low")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Casting to string and back preserves the bytes."""
    return array_join(parts.cast("array<string>"), "").cast("binary")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def row_key(*columns: ColumnOrName) -> list[Column]:
    """Return a 96-bit hash of ``columns`` as the two columns named in ``ROW_KEY``.

    Use it as a surrogate key to join results back to their rows. Unlike an id it is never null,
    and barring hash collisions it is shared only by duplicate rows, whose results are the same.
    """
    return [xxhash64(*columns).alias(ROW_KEY[0]), F.hash(*columns).alias(ROW_KEY[1])]


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it collides with no column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    temp_col = get_unused_column_name(df, "fields")
    struct_df = df.select("*", struct_col.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    key_exprs: Sequence[Column],
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` where its ``on`` columns equal ``key_exprs``, adding its other columns."""
    value_cols = [name for name in lookup_df.columns if name not in on]
    join_keys = [get_unused_column_name(df, f"key_{index}") for index in range(len(on))]
    keyed_df = df.select("*", *map(Column.alias, key_exprs, join_keys)).drop(
        *value_cols
    )
    keyed_lookup_df = lookup_df.select(*on, *value_cols).toDF(*join_keys, *value_cols)
    return skew_safe_join(keyed_df, keyed_lookup_df, join_keys, how).drop(*join_keys)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` in a scratch folder and clean up its upstream shuffle files."""
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_table(
            df, f"{folder or create_scratch_folder(df.sparkSession)}/rows"
        )

"""Distributed expansion of integer ranges that may be too large for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_NUMBERS_PER_SLICE = 16_384


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive. Requires ``first <= last``.

    Ranges are split into slices, which are repartitioned across all cores before being exploded.
    """
    slice_starts = sequence(first, last, lit(_NUMBERS_PER_SLICE))
    slices = df.withColumn("_slice", explode(slice_starts))
    repartitioned = slices.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *slices.columns
    )
    numbers = sequence("_slice", least(col("_slice") + (_NUMBERS_PER_SLICE - 1), last))
    return repartitioned.withColumn(output_col, explode(numbers)).drop("_slice")

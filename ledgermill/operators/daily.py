"""Operators for daily time series.

These windows run over rows already aggregated to daily grain, so their size is bounded by the
number of days rather than the number of transactions.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from ledgermill.functions.columns import ColumnOrName


def date_spine(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Generate every ``date`` from ``start`` to ``end``, defaulting to the date range of ``df``."""
    bounds = df.agg(
        coalesce(lit(start), F.min("date")).alias("start"),
        coalesce(lit(end), F.max("date")).alias("end"),
    )
    days = when(col("start") <= col("end"), sequence("start", "end"))
    return bounds.select(explode(days).alias("date"))


def densify_daily(
    *series: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Outer-join daily series on ``date`` and add rows with null metrics for missing dates.

    The date range covers all series and is extended, never truncated, to include ``start`` and
    ``end``. Missing dates are generated from the preceding row, so each series is computed once.
    """
    merged = reduce(lambda left, right: left.join(right, "date", "full"), series)
    if bounds := sorted({start, end} - {None}):
        boundary_dates = merged.sparkSession.range(1).select(
            explode(lit(bounds)).alias("date")
        )
        merged = merged.join(boundary_dates, "date", "full")

    next_date = lead("date").over(Window.orderBy("date"))
    spans = merged.withColumn("_through", coalesce(date_sub(next_date, 1), "date"))
    days = spans.withColumn("_day", explode(sequence("date", "_through")))
    is_original = col("_day") == col("date")
    metrics = [
        when(is_original, col(name)).alias(name) for name in merged.drop("date").columns
    ]
    return days.select(col("_day").alias("date"), *metrics)


def running_total(value: ColumnOrName, *partition_by: str) -> Column:
    """Return the inclusive cumulative sum of ``value`` by ``date``. Expects one row per date."""
    window = Window.partitionBy(*partition_by).orderBy("date")
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_first_date(df: DataFrame, *actor_cols: str) -> DataFrame:
    """Add each actor's ``first_date``. Expects at most one row per actor and ``date``."""
    return df.withColumn(
        "first_date", F.min("date").over(Window.partitionBy(*actor_cols))
    )

"""Window functions for groups that are too large for a single task.

A standard window sorts an entire group in one task. ``SplitWindow`` splits each group into
partitions that are contiguous in the sort order. Each partition is aggregated to one summary row, a
window over the summaries computes the value carried in from other partitions, and a window within
the partition produces the final result. The results match those of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, max_by, min_by, struct

from ledgermill.functions.columns import ColumnOrName, as_column, zero_if_null

_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function evaluated in three phases.

    ``summarize`` aggregates a partition, given its rows' sort key. ``carry`` computes one value per
    partition from the group's summaries. ``finish`` combines that value with the partition's rows.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class SplitWindow:
    """A window grouped on ``by``, sorted by ``order`` and split into partitions by ``part``.

    ``part`` must be non-decreasing in ``order``, such as the epoch minute of a timestamp. The
    ``by`` columns and ``part`` must not be null.
    """

    by: Sequence[str]
    order: Sequence[str]
    part: Column

    def apply(self, df: DataFrame, **functions: SplitWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        keys = [*self.by, _PARTITION_COLUMN]
        summary_window = Window.partitionBy(*self.by).orderBy(_PARTITION_COLUMN)
        local_window = Window.partitionBy(*keys).orderBy(*self.order)
        summary_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, function in functions.items():
            temp_col = f"_carried_{name}"
            summary_exprs.append(
                function.summarize(struct(*self.order)).alias(temp_col)
            )
            carry_exprs.append(
                function.carry(col(temp_col), summary_window).alias(temp_col)
            )
            result_exprs.append(
                function.finish(col(temp_col), local_window).alias(name)
            )

        partitioned = df.withColumn(_PARTITION_COLUMN, self.part)
        carry_values = (
            partitioned.groupBy(*keys).agg(*summary_exprs).select(*keys, *carry_exprs)
        )
        return partitioned.join(carry_values, keys, "left").select(
            *df.columns, *result_exprs
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def row_number() -> SplitWindowFunction:
    """Return the 1-based row number within the group."""
    return SplitWindowFunction(
        summarize=lambda _: F.count("*"),
        carry=lambda count, window: zero_if_null(
            F.sum(count).over(_preceding_rows(window))
        ),
        finish=lambda offset, window: offset + F.row_number().over(window),
    )


def sum_preceding(value: ColumnOrName) -> SplitWindowFunction:
    """Return the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return SplitWindowFunction(
        summarize=lambda _: F.sum(value),
        carry=lambda subtotal, window: zero_if_null(
            F.sum(subtotal).over(_preceding_rows(window))
        ),
        finish=lambda offset, window: offset
        + zero_if_null(F.sum(value).over(_preceding_rows(window))),
    )


def group_sum(value: ColumnOrName) -> SplitWindowFunction:
    """Return the sum of ``value`` over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SplitWindowFunction(
        summarize=lambda _: F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*unbounded_frame)
        ),
        finish=lambda total, _: total,
    )


def running_max(value: ColumnOrName) -> SplitWindowFunction:
    """Return the maximum ``value`` up to the current row, including ties in the sort order."""
    return SplitWindowFunction(
        summarize=lambda _: F.max(value),
        carry=lambda partition_max, window: F.max(partition_max).over(
            _preceding_rows(window)
        ),
        finish=lambda preceding_max, window: greatest(
            preceding_max, F.max(value).over(window)
        ),
    )


def lag(value: ColumnOrName) -> SplitWindowFunction:
    """Return ``value`` from the previous row in the group."""
    return _make_offset_function(value, F.lag, max_by)


def lead(value: ColumnOrName) -> SplitWindowFunction:
    """Return ``value`` from the next row in the group."""
    return _make_offset_function(value, F.lead, min_by)


def _make_offset_function(
    value: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> SplitWindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from a partition boundary.
    wrapped = struct(as_column(value).alias("value"))
    return SplitWindowFunction(
        summarize=lambda sort_key: boundary_fn(wrapped, sort_key),
        carry=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        finish=lambda carry_value, window: coalesce(
            offset_fn(wrapped).over(window), carry_value
        )["value"],
    )

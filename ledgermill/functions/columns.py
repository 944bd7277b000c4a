"""Small general-purpose column expressions."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, coalesce, col, explode, lit

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division. The ``/`` operator uses doubles, losing precision above 2^53."""
    return call_function("div", as_column(dividend), lit(divisor))


def within(column: ColumnOrName, first: Any | None, last: Any | None) -> Column:
    """Return whether a value is in an inclusive range. ``None`` leaves that side unbounded."""
    column = as_column(column)
    meets_lower_bound = lit(True) if first is None else column >= first
    meets_upper_bound = lit(True) if last is None else column <= last
    return meets_lower_bound & meets_upper_bound


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so that later filters do not recompute an expensive expression.

    The optimizer inlines an expression into every filter pushed past it, but cannot push a filter
    past the generator it depends on. Use at most one such column per ``select``.
    """
    return explode(array(expression))

"""Reusable, declarative data quality tests and reconciliation of daily series."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from ledgermill.functions.columns import ColumnOrName, as_column, zero_if_null
from ledgermill.operators.nested import union_by_name

# Maximum relative difference from an independent reference before a daily count is flagged.
DEFAULT_TOLERANCE = Decimal("0.02")


@dataclass(frozen=True)
class RowTest:
    """A predicate that every value in a column must satisfy. A null result counts as a pass."""

    column: str
    name: str
    holds: Callable[[Column], Column]


@dataclass(frozen=True)
class UniqueTest:
    """A uniqueness test on a column. Each duplicated value counts as one violation."""

    column: str


type ColumnTest = RowTest | UniqueTest


def not_null(column: str) -> RowTest:
    """Build a test that the column contains no nulls."""
    return RowTest(column, "not_null", lambda value: value.isNotNull())


def accepted_values(column: str, values: Collection[object]) -> RowTest:
    """Build a test that every value is one of ``values``."""
    return RowTest(column, "accepted_values", lambda value: value.isin(*values))


def accepted_range(column: str, minimum: int, inclusive: bool = True) -> RowTest:
    """Build a test that every value is above ``minimum``, or equal to it if ``inclusive``."""
    return RowTest(
        column,
        "accepted_range",
        lambda value: value >= minimum if inclusive else value > minimum,
    )


def run_tests(df: DataFrame, table_name: str, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test with its ``violations`` count. All row tests share a single scan."""
    results = [
        _count_duplicates(df, test) for test in tests if isinstance(test, UniqueTest)
    ]
    if row_tests := [test for test in tests if isinstance(test, RowTest)]:
        results.append(_count_violations(df, row_tests))
    return union_by_name(results).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "test",
        "violations",
        "rows_checked",
        (col("violations") == 0).alias("passed"),
    )


def _count_violations(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    outcomes = (
        struct(
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test"),
            count_if(~test.holds(col(test.column))).alias("violations"),
        )
        for test in tests
    )
    counts = df.agg(
        array(*outcomes).alias("outcomes"), count("*").alias("rows_checked")
    )
    return counts.select(inline("outcomes"), "rows_checked")


def _count_duplicates(df: DataFrame, test: UniqueTest) -> DataFrame:
    value_counts = df.groupBy(col(test.column).alias("value")).count()
    return value_counts.agg(
        lit(test.column).alias("column_name"),
        lit("unique").alias("test"),
        count_if(col("value").isNotNull() & (col("count") > 1)).alias("violations"),
        zero_if_null(F.sum("count")).alias("rows_checked"),
    )


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Count a table's null, distinct and duplicate keys, and the keys with conflicting rows.

    Rows are compared by a SHA-256 digest of all their columns, so only 32 bytes per row are
    shuffled along with the key.
    """
    digest = unhex(sha2(to_json(struct(*df.columns)), 256))
    key_counts = (
        df.groupBy(col(key).alias("key"), digest.alias("digest"))
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
    )
    has_key = col("key").isNotNull()
    return key_counts.agg(
        zero_if_null(F.sum("rows")).alias("row_count"),
        zero_if_null(F.sum(when(~has_key, col("rows")))).alias("null_keys"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & (col("variants") > 1)).alias("conflicting_keys"),
    )


def within_tolerance(
    difference: ColumnOrName, base: ColumnOrName, tolerance: Decimal
) -> Column:
    """Return whether ``abs(difference)`` is at most ``base * tolerance``, compared exactly."""
    return F.abs(difference) <= as_column(base) * lit(tolerance)


def reconcile(
    actual: DataFrame, reference: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare two tables of daily counts with the same columns.

    Returns one row per date and metric. A date missing from either side counts as 0 on that side.
    """
    metrics = actual.drop("date").columns
    difference = col("ours") - col("theirs")
    return (
        actual.unpivot("date", metrics, "metric", "ours")
        .join(
            reference.unpivot("date", metrics, "metric", "theirs"),
            ["date", "metric"],
            "full",
        )
        .fillna(0, ["ours", "theirs"])
        .withColumns(
            {
                "difference": difference,
                "relative_difference": try_divide(difference, "theirs"),
                "within_tolerance": within_tolerance(difference, "theirs", tolerance),
            }
        )
    )

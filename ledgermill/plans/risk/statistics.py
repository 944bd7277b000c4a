"""Repeat-hack statistics, computed from one row of counts per cohort.

Two caveats apply. The contingency cell "hacked again but never before" is a structural zero, so a
small p-value alone is not evidence of repeat risk. Also, the first-hack probability has two
estimates: the relative risk uses the proportion of projects ever hacked, while the Markov chain
uses the proportion hacked exactly once.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    inline,
    lit,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ledgermill.functions.amounts import to_decimal
from ledgermill.functions.columns import zero_if_null
from ledgermill.operators.fisher import CELLS, HALDANE_CORRECTION, fisher_exact

STATES = ("never", "once", "multiple")

# Probabilities below this threshold are reported as 0 because they lose precision near underflow.
_NEGLIGIBLE_THRESHOLD = 1e-200


def count_states(
    projects: DataFrame, group_cols: Sequence[str] = (), population: int | None = None
) -> DataFrame:
    """Count incidents and projects with zero, one or multiple hacks.

    If the input omits projects that were never hacked, ``population`` gives the total number of
    projects. A null hack count is treated as zero.
    """
    times_hacked = col("times_hacked")
    project_count = (
        F.count("*") if population is None else lit(population).cast("bigint")
    )
    hacked_count = count_if(times_hacked >= 1)
    return projects.groupBy(*group_cols).agg(
        project_count.alias("projects"),
        (project_count - hacked_count).alias("never_hacked"),
        count_if(times_hacked == 1).alias("hacked_once"),
        count_if(times_hacked > 1).alias("hacked_multiple"),
        hacked_count.alias("hacked"),
        zero_if_null(F.sum(times_hacked)).alias("total_incidents"),
    )


def _contingency_cells() -> dict[tuple[bool, bool], Column]:
    """Return the 2x2 table's cells in row-major order, keyed by (hacked before, hacked again)."""
    return {
        (True, False): col("hacked_once"),
        (True, True): col("hacked_multiple"),
        (False, False): col("never_hacked"),
        (False, True): lit(0).cast("bigint"),
    }


def build_contingency_table(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each cohort's four cell counts, with and without the Haldane-Anscombe correction."""
    correction = lit(Decimal(str(HALDANE_CORRECTION)))
    cells = (
        struct(
            lit(hacked_before).alias("hacked_before"),
            lit(hacked_again).alias("hacked_again"),
            count.alias("observed"),
            (count + correction).cast("decimal(20,1)").alias("corrected"),
        )
        for (hacked_before, hacked_again), count in _contingency_cells().items()
    )
    return counts.select(*group_cols, inline(array(*cells)))


def run_fisher_exact_test(
    counts: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    """Run a two-sided Fisher's exact test on each cohort's observed counts."""
    cells = dict(zip(CELLS, _contingency_cells().values(), strict=True))
    return fisher_exact(counts.withColumns(cells), group_cols, alpha)


def first_hack_probability() -> Column:
    """Return the first-hack probability used by the Markov chain."""
    return try_divide("hacked_once", "projects")


def repeat_hack_probability() -> Column:
    """Return the probability that a hacked project is hacked again, or null if none was hacked."""
    return try_divide("hacked_multiple", "hacked")


def relative_risks() -> dict[str, Column]:
    """Return metrics comparing the repeat-hack probability with both first-hack estimates."""
    p_repeat = repeat_hack_probability()
    p_first = try_divide("hacked", "projects")
    # Cross-multiply to compare the two fractions exactly.
    repeat_scaled = to_decimal("hacked_multiple") * to_decimal("projects")
    once_scaled = to_decimal("hacked_once") * to_decimal("hacked")
    return {
        "p_again": p_repeat,
        "p_first": p_first,
        "relative_risk": try_divide(p_repeat, p_first),
        "repeat_percent": 100 * p_repeat,
        "p_never_to_once": first_hack_probability(),
        "transition_ratio": try_divide(p_repeat, first_hack_probability()),
        "repeat_more_likely": when(col("hacked") > 0, repeat_scaled > once_scaled),
    }


def transition_matrix(first: Column, repeat: Column) -> Column:
    """Return the Markov transition matrix as an array of rows, in ``STATES`` order."""
    zero, one = lit(0.0), lit(1.0)
    return array(
        array(1 - first, first, zero),
        array(zero, 1 - repeat, repeat),
        array(zero, zero, one),
    )


def build_transition_table(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the transition matrices in long format, with nine rows per cohort."""
    matrix = transition_matrix(first_hack_probability(), repeat_hack_probability())
    entries = (
        struct(
            lit(from_state).alias("from_state"),
            lit(to_state).alias("to_state"),
            matrix[row][column].alias("probability"),
        )
        for row, from_state in enumerate(STATES)
        for column, to_state in enumerate(STATES)
    )
    return counts.select(*group_cols, inline(array(*entries)))


def distribution_after(matrix: Column, steps: Column) -> Column:
    """Return the distribution over ``STATES`` after ``steps`` transitions from the first state.

    The matrix power uses exponentiation by squaring. Only non-negative numbers are added,
    so very small probabilities retain their precision.
    """
    indexes = range(len(STATES))

    def multiply_vector_matrix(vector: Column, right: Column) -> Column:
        return array(*(sum(vector[k] * right[k][j] for k in indexes) for j in indexes))

    def multiply_matrices(left: Column, right: Column) -> Column:
        return transform(left, lambda row: multiply_vector_matrix(row, right))

    def square_and_multiply(acc: Column, bit: Column) -> Column:
        squared = multiply_matrices(acc, acc)
        return when(bit == "1", multiply_matrices(squared, matrix)).otherwise(squared)

    identity = array(*(lit([float(i == j) for j in indexes]) for i in indexes))
    bits = split(F.bin(steps), "")
    power = aggregate(bits, identity.cast("array<array<double>>"), square_and_multiply)
    return transform(
        power[0], lambda p: when(p < _NEGLIGIBLE_THRESHOLD, 0.0).otherwise(p)
    )

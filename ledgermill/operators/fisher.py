"""Fisher's exact test for 2x2 contingency tables with arbitrarily large counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    exp,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from ledgermill.operators.sequences import explode_range

CELLS = ("a", "b", "c", "d")

# The Haldane-Anscombe correction, added to every cell to keep the odds ratio finite.
HALDANE_CORRECTION = 0.5

# Relative tolerance for treating a table's probability as tied with that of the observed table.
_TIE_TOLERANCE = 1e-7
# A p-value within this tolerance of alpha is treated as equal to it, and so is not significant.
_ALPHA_TOLERANCE = 1e-11

_STIRLING_THRESHOLD = 16


def fisher_exact(
    tables: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a two-sided test on each table ``[[a, b], [c, d]]``, keyed by the ``by`` columns.

    Returns ``log10_p_value``, which stays finite where the p-value itself would underflow, whether
    the result is ``significant`` at level ``alpha``, and the odds ratio with and without the
    Haldane-Anscombe correction. All tables with the same margins are enumerated, in slices
    distributed across the cluster.
    """
    if not 0 < alpha <= 1:
        raise ValueError(
            f"The significance level must be above 0 and at most 1, not {alpha}."
        )
    a, b, c, d = map(col, CELLS)
    observed = tables.select(*by, *CELLS, _log_weight(a).alias("_observed"))
    candidates = explode_range(observed, "_top_left", a - least(a, d), a + least(b, c))
    weighted = candidates.withColumn("_weight", _log_weight(col("_top_left")))

    log_ratio = col("_weight") - col("_observed")
    tail_sum = F.sum(when(log_ratio <= math.log1p(_TIE_TOLERANCE), exp(log_ratio)))
    log_p = F.max("_observed") + log(tail_sum) - log(F.sum(exp("_weight")))
    results = weighted.groupBy(*by, *CELLS).agg(least(log_p, lit(0.0)).alias("_log_p"))
    return results.select(
        *by,
        F.round(col("_log_p") / math.log(10), 8).alias("log10_p_value"),
        (col("_log_p") < math.log(alpha) - _ALPHA_TOLERANCE).alias("significant"),
        _odds_ratio(0.0).alias("odds_ratio"),
        _odds_ratio(HALDANE_CORRECTION).alias("odds_ratio_haldane"),
    )


def _odds_ratio(correction: float) -> Column:
    a, b, c, d = (col(cell) + correction for cell in CELLS)
    return try_divide(a * d, b * c)


def _log_weight(top_left: Column) -> Column:
    """Return the unnormalized log probability of this top-left count, given the table's margins.

    Subtracting log factorials causes catastrophic cancellation at large counts. The saddle-point
    form (C. Loader, "Fast and Accurate Computation of Binomial Probabilities", 2000) compares each
    cell with its expected value instead, and keeps the most likely table's weight near 1.
    """
    a, b, c, d = (col(cell).cast("double") for cell in CELLS)
    shift = top_left - a
    total = a + b + c + d
    return -(
        _cell_neg_log_likelihood(a + shift, try_divide((a + b) * (a + c), total))
        + _cell_neg_log_likelihood(b - shift, try_divide((a + b) * (b + d), total))
        + _cell_neg_log_likelihood(c - shift, try_divide((c + d) * (a + c), total))
        + _cell_neg_log_likelihood(d + shift, try_divide((c + d) * (b + d), total))
    )


def _cell_neg_log_likelihood(count: Column, expected: Column) -> Column:
    residual = count - expected
    deviance = count * log1p(try_divide(residual, expected)) - residual
    return when(count > 0, deviance + _log_factorial_remainder(count)).otherwise(
        zeroifnull(expected)
    )


def _log_factorial_remainder(n: Column) -> Column:
    """Compute ``ln n! - (n ln n - n)`` for n > 0: a lookup for small n, else Stirling's series."""
    exact = [
        math.lgamma(k + 1) - k * math.log(k) + k for k in range(1, _STIRLING_THRESHOLD)
    ]
    n_squared = n * n
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / n_squared) / n_squared) / n_squared
    ) / n
    tabulated = element_at(lit(exact), n.cast("int"))
    return when(n < _STIRLING_THRESHOLD, tabulated).otherwise(
        log(2 * math.pi * n) / 2 + series
    )

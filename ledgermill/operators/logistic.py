"""L2-regularized logistic regression on a few features, fitted with Newton's method.

With few coefficients, a single aggregation computes the loss, gradient and full Hessian. The fit
converges to full precision in a few passes, whereas a quasi-Newton solver needs dozens.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log1p

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-7
# Floating-point summation order alone can change the loss by about this relative amount.
_LOSS_TOLERANCE = 1e-12


def log_odds(coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    """Return the linear score. ``coefficients`` is the intercept, then one weight per feature."""
    intercept, *weights = map(float, coefficients)
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(intercept))


def probability(score: Column) -> Column:
    """Apply the logistic (sigmoid) function to a score."""
    return 1 / (1 + exp(-score))


def fit_logistic(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], penalty: float = 1.0
) -> list[float] | None:
    """Fit the intercept and weights. Return ``None`` unless the boolean label has both classes.

    Minimizes the total log loss plus ``penalty`` times half the sum of the squared weights.
    """
    n_rows, n_positives = df.agg(count("*"), count_if(label_col)).first()
    if n_positives in (0, n_rows):
        return None

    ridge = np.array([0.0] + [penalty] * len(feature_cols))
    coefficients = np.array(
        [np.log(n_positives / (n_rows - n_positives))] + [0.0] * len(feature_cols)
    )
    previous_loss = np.inf
    step = np.zeros_like(coefficients)
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, label_col, feature_cols, candidate
        )
        loss += ridge @ candidate**2 / 2
        if not loss <= previous_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        coefficients, previous_loss = candidate, loss
        step = -np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * candidate)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return (coefficients + step).tolist()
    raise ArithmeticError(f"The fit did not converge in {_MAX_ITERATIONS} passes.")


def _compute_loss_and_derivatives(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, its gradient and its Hessian in a single pass over the data."""
    inputs = [lit(1.0), *map(col, feature_cols)]
    score = col("_score")
    predicted = col("_predicted")
    label = col(label_col).cast("double")
    softplus = greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))
    variance = predicted * (1 - predicted)
    loss, gradient, hessian = (
        df.withColumn("_score", log_odds(coefficients, inputs[1:]))
        .withColumn("_predicted", probability(score))
        .agg(
            F.sum(softplus - label * score),
            array(*(F.sum((predicted - label) * x) for x in inputs)),
            array(*(F.sum(variance * x * y) for x, y in product(inputs, repeat=2))),
        )
        .first()
    )
    return loss, np.array(gradient), np.reshape(hessian, (len(inputs), len(inputs)))

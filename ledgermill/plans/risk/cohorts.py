"""Repeat-hack statistics per project cohort, defined by category and chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, zeroifnull

from ledgermill.plans.risk import statistics
from ledgermill.sources.landed import HACK_HISTORY

COHORT_COLUMNS = ("category", "chain")
FORECAST_STEPS = (0, 1, 10, 100, 1000)


def risk_state_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count incidents and projects with zero, one or multiple hacks per cohort."""
    projects = HACK_HISTORY.read(spark, source).fillna("unknown", COHORT_COLUMNS)
    return statistics.count_states(projects, COHORT_COLUMNS)


def risk_contingency(spark: SparkSession, source: str) -> DataFrame:
    """Build each cohort's 2x2 contingency table of prior and repeat hacks, raw and corrected."""
    return statistics.build_contingency_table(
        risk_state_counts(spark, source), COHORT_COLUMNS
    )


def risk_fisher_exact(
    spark: SparkSession, source: str, *, alpha: float = 0.05
) -> DataFrame:
    """Run a two-sided Fisher's exact test per cohort at significance level ``alpha``."""
    return statistics.run_fisher_exact_test(
        risk_state_counts(spark, source), COHORT_COLUMNS, alpha
    )


def risk_relative(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cohort's relative risk of a repeat hack versus a first hack."""
    metrics = (value.alias(name) for name, value in statistics.relative_risks().items())
    return risk_state_counts(spark, source).select(*COHORT_COLUMNS, *metrics)


def risk_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each cohort's three-state Markov transition matrix."""
    return statistics.build_transition_table(
        risk_state_counts(spark, source), COHORT_COLUMNS
    )


def risk_state_after(
    spark: SparkSession, source: str, *, steps: tuple[int, ...] = FORECAST_STEPS
) -> DataFrame:
    """Forecast each cohort's Markov state distribution, starting from ``never``.

    Cohorts with no hacks remain in that state.
    """
    if min(steps) < 0:
        raise ValueError("A chain cannot run for a negative number of steps.")
    matrix = statistics.transition_matrix(
        statistics.first_hack_probability(),
        zeroifnull(statistics.repeat_hack_probability()),
    )
    distribution = statistics.distribution_after(col("matrix"), col("steps"))
    probabilities = (
        col("shares")[i].alias(f"p_{state}")
        for i, state in enumerate(statistics.STATES)
    )
    return (
        risk_state_counts(spark, source)
        .select(
            *COHORT_COLUMNS,
            matrix.alias("matrix"),
            explode(lit(list(steps))).alias("steps"),
        )
        .withColumn("shares", distribution)
        .select(*COHORT_COLUMNS, "steps", *probabilities)
    )

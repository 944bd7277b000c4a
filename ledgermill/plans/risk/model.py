"""Logistic regression model that predicts whether a hacked project is hacked again."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from ledgermill.operators.logistic import fit_logistic, log_odds, probability
from ledgermill.sinks.tables import write_table
from ledgermill.sources.landed import HACK_HISTORY
from ledgermill.workspace import cached, output_folder

COEFFICIENTS = ("intercept", "log_tvl", "audits")


def _feature_columns() -> list[Column]:
    return [
        log1p("tvl_usd").alias("log_tvl"),
        col("audits").cast("double").alias("audits"),
    ]


def _has_valid_features() -> Column:
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    tvl = col("tvl_usd")
    return (tvl >= 0) & (tvl < float("inf")) & col("audits").isNotNull()


def _is_training_row() -> Column:
    return _has_valid_features() & (col("times_hacked") >= 1)


def train(projects: DataFrame) -> DataFrame:
    """Fit the model on hacked projects and return one row of coefficients.

    The coefficients are null unless the training data contains both classes.
    """
    label = (col("times_hacked") > 1).alias("repeat")
    with cached(
        projects.filter(_is_training_row()).select(label, *_feature_columns())
    ) as train_df:
        coefficients = fit_logistic(train_df, "repeat", COEFFICIENTS[1:])
    named_values = zip(
        COEFFICIENTS, coefficients or [None] * len(COEFFICIENTS), strict=True
    )
    columns = (lit(value).cast("double").alias(name) for name, value in named_values)
    return projects.sparkSession.range(1, numPartitions=1).select(*columns)


def score(projects: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted probability ``p_repeat``, or null for projects with invalid features."""
    coefficients = tuple(model.select(*COEFFICIENTS).first())
    if None in coefficients:
        return projects.withColumn("p_repeat", lit(None).cast("double"))
    prediction = probability(log_odds(coefficients, _feature_columns()))
    return projects.withColumn("p_repeat", when(_has_valid_features(), prediction))


def risk_repeat_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train the model on total value locked (TVL) and audits, save it, and score all projects."""
    projects = HACK_HISTORY.read(spark, source)
    model = write_table(
        train(projects), f"{output_folder(spark, output, 'risk')}/repeat_model"
    )
    in_training = coalesce(_is_training_row(), lit(False)).alias("in_training")
    return score(projects, model).select("project_id", in_training, "p_repeat")

"""Repeat-hack study across all projects, summarizing an incident CSV in a single report row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgermill.plans.risk import statistics
from ledgermill.sources.csv import QUOTING_OPTIONS, scan_csv
from ledgermill.sources.landed import HACK_HISTORY
from ledgermill.workspace import output_folder

HACK_COUNT_HEADER = "Number of times hacked"
INCIDENT_CSV_SCHEMA = HACK_HISTORY.schema.replace(
    "times_hacked", f"`{HACK_COUNT_HEADER}`"
)

# The Markov chain is assumed to have converged after this many steps.
LONG_RUN_STEPS = 1000


def export_incidents(projects: DataFrame, folder: str) -> str:
    """Write the incident CSV for spreadsheets (header row, nulls as blanks) and return its path."""
    path = f"{folder}/incidents_csv"
    export_df = projects.withColumnRenamed("times_hacked", HACK_COUNT_HEADER)
    export_df.write.options(**QUOTING_OPTIONS).csv(path, mode="overwrite")
    return path


def read_incidents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an incident CSV. ``schema`` must include the hack count column."""
    return scan_csv(spark, path, schema).withColumnRenamed(
        HACK_COUNT_HEADER, "times_hacked"
    )


def run_study(
    projects: DataFrame, population: int | None = None, alpha: float = 0.05
) -> DataFrame:
    """Return one row with the counts, Fisher's exact test, relative risks and Markov forecast."""
    counts = statistics.count_states(projects, population=population)
    if population is not None and population < (hacked := counts.first()["hacked"]):
        raise ValueError(
            f"A population of {population} cannot hold {hacked} hacked projects."
        )
    risks = statistics.relative_risks()
    matrix = statistics.transition_matrix(
        statistics.first_hack_probability(), statistics.repeat_hack_probability()
    )
    long_run_distribution = statistics.distribution_after(
        col("matrix"), lit(LONG_RUN_STEPS)
    )
    fisher_results = statistics.run_fisher_exact_test(counts, counts.columns, alpha)
    return fisher_results.withColumn("matrix", matrix).select(
        "projects",
        "total_incidents",
        "never_hacked",
        "hacked_once",
        "hacked_multiple",
        "log10_p_value",
        "significant",
        "odds_ratio_haldane",
        risks["relative_risk"].alias("relative_risk"),
        risks["transition_ratio"].alias("transition_ratio"),
        long_run_distribution[statistics.STATES.index("multiple")].alias(
            "share_multiple"
        ),
    )


def risk_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    population: int | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Export the incident list as CSV and run the full study on the exported data.

    ``population`` overrides the row count when the list omits projects that were never hacked.
    """
    path = export_incidents(
        HACK_HISTORY.read(spark, source), output_folder(spark, output, "risk")
    )
    return run_study(
        read_incidents(spark, path, INCIDENT_CSV_SCHEMA), population, alpha
    )


def risk_study_of_csv(
    spark: SparkSession,
    source: str,
    *,
    population: int | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Run the study on any headed CSV with the column "Number of times hacked", given as source."""
    schema = StructType()
    for name in (
        spark.read.options(**QUOTING_OPTIONS).csv(source, multiLine=True).columns
    ):
        schema.add(name, "integer" if name == HACK_COUNT_HEADER else "string")
    return run_study(read_incidents(spark, source, schema), population, alpha)

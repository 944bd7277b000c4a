"""Read and write plain Parquet tables."""

import secrets
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgermill import files
from ledgermill.session import default_setting, on_one_machine

SUCCESS_MARKER = "_SUCCESS"

_LISTING_JOB_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = lit(None).cast(_as_struct(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
    paths = [path] if files.exists(spark, path) else []
    return read_folders(spark, path, paths, schema).select(*_as_struct(schema).names)


def read_folders(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """Read zero or more folders of a table, including the partition columns in their paths."""
    if not folders:
        return empty_table(spark, schema)
    # Spark launches a job to list many folders in parallel, which only pays off on a cluster.
    driver_listing = default_setting(spark, _LISTING_JOB_THRESHOLD, "100000")
    with driver_listing if on_one_machine(spark) else nullcontext():
        return spark.read.schema(schema).option("basePath", base_path).parquet(*folders)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_table`` has finished writing to ``path``."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def save_table(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Overwrite the entire table with ``rows``.

    With a ``partition`` column, the rows are rebalanced first so that small partitions are written
    as a single file and skewed ones are split across tasks.
    """
    if partition:
        rows = rows.hint("rebalance", partition)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, mode="overwrite", partitionBy=partition)


def append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``rows`` to a table.

    A killed job leaves completed task output in the table's staging folder, which the next append
    would commit along with its own. A random attempt ID isolates each append's output.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def write_table(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Call ``save_table`` and read the result back so that later steps do not recompute it."""
    save_table(rows, path, partition)
    return read_table(rows.sparkSession, path, rows.schema)

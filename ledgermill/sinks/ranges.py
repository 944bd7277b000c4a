"""Parquet tables partitioned by height range and sorted in chain order."""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import StructType

from ledgermill import files
from ledgermill.session import default_setting, on_one_machine
from ledgermill.sinks.tables import (
    append_writer,
    is_complete,
    read_folders,
    read_table,
    save_table,
)
from ledgermill.workspace import cached

RANGE = "range_start"

# Maximum number of partitions to check individually instead of listing the table directory.
_SMALL_PARTITION_COUNT = 32


@dataclass(frozen=True)
class SplitPoints:
    """Explicit boundaries for range partitioning.

    ``position`` increases in chain order. ``cuts`` are ascending positions that each start a new
    Spark partition.
    """

    position: Column
    cuts: Sequence[int]

    def task(self) -> Column:
        """Return the partition ID: the number of ``cuts`` <= ``position``, using binary search."""
        boundaries = from_json(lit(str(list(self.cuts))), "array<bigint>")
        steps = [1 << bit for bit in range(len(self.cuts).bit_length(), -1, -1)]

        def advance_index(index: Column, step: Column) -> Column:
            can_advance = get(boundaries, index + step - 1) <= self.position
            return when(can_advance, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance_index)


def sort_in_chain_order(
    rows: DataFrame, sort_cols: Sequence[str], split: SplitPoints | None = None
) -> DataFrame:
    """Range-partition and sort rows so that a skewed range is split into consecutive files.

    Without ``split``, Spark samples the rows to choose boundaries. On a cluster, adaptive query
    execution then sizes the partitions. In local mode, opening files costs more than writing them,
    so one partition per core is used regardless of data size.
    """
    if split:
        return rows.repartitionById(
            len(split.cuts) + 1, split.task()
        ).sortWithinPartitions(*sort_cols)
    spark = rows.sparkSession
    num_partitions_arg = (
        [spark.sparkContext.defaultParallelism] if on_one_machine(spark) else []
    )
    return rows.repartitionByRange(
        *num_partitions_arg, *sort_cols
    ).sortWithinPartitions(*sort_cols)


def replace_partitions(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    partition: str = RANGE,
    split: SplitPoints | None = None,
    **options: str,
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all other partitions untouched.

    ``options`` are passed to the Spark writer and may override the default Parquet ``format``.
    """
    spark = rows.sparkSession
    # Cache when Spark samples for range boundaries, to avoid computing the rows twice.
    with _wide_row_codegen_settings(spark), nullcontext() if split else cached(rows):
        sorted_df = sort_in_chain_order(rows, [partition, *order], split)
        if files.exists(spark, path):
            writer = sorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        else:
            # For a new table, appending avoids dynamic overwrite's extra rename of each partition.
            writer = append_writer(sorted_df)
        writer.format("parquet").save(path, partitionBy=partition, **options)


def append_partitions(
    rows: DataFrame, path: str, order: Sequence[str], partition: str = RANGE
) -> None:
    """Append ``rows`` to their partitions as new files."""
    with _wide_row_codegen_settings(rows.sparkSession), cached(rows):
        append_writer(sort_in_chain_order(rows, [partition, *order])).parquet(
            path, partitionBy=partition
        )


def _wide_row_codegen_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit codegen method size, since wide rows generate methods too large to JIT-compile."""
    return default_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def store_ranges(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    owned: Collection[str],
    first_range: int = 0,
    split: SplitPoints | None = None,
) -> None:
    """Overwrite range partitions, computing ``rows`` once and without scanning other ranges.

    ``owned`` lists every range the run is responsible for. Existing owned ranges that receive no
    rows are truncated. An empty table gets one empty file, in an owned range or else in
    ``first_range``, so that readers can infer its schema.
    """
    spark = rows.sparkSession

    def list_part_files(range_start: str) -> list[str]:
        return files.glob_paths(spark, f"{path}/{RANGE}={range_start}/part-*")

    table_existed = is_complete(spark, path)
    previous_files = {
        start: list_part_files(start)
        for start in list_stored_partitions(spark, path, among=owned)
    }
    replace_partitions(rows, path, order, split=split)
    # Each write generates unique file names, so unchanged files mean the range received no rows.
    empty_ranges = [
        start
        for start, paths in previous_files.items()
        if list_part_files(start) == paths
    ]
    if not table_existed and not list_stored_partitions(spark, path):
        empty_ranges = [min(owned, default=first_range)]
    for range_start in empty_ranges:
        save_table(rows.drop(RANGE).limit(0), f"{path}/{RANGE}={range_start}")


def write_ranges(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    owned: DataFrame | None = None,
    first_range: int = 0,
) -> DataFrame:
    """Call ``store_ranges`` with the ranges in ``owned`` and return the full stored table."""
    store_ranges(
        rows,
        path,
        order,
        () if owned is None else collect_partition_values(owned),
        first_range,
    )
    return read_table(rows.sparkSession, path, rows.schema)


def append_missing(
    rows: DataFrame, path: str, key: Sequence[str], ranges: Collection[str]
) -> None:
    """Append rows whose key is not yet in the table, scanning only the partitions in ``ranges``.

    ``rows`` must be unique on ``key`` and fall within ``ranges``. The write is idempotent: a retry
    appends only rows that were not already committed.
    """
    existing_df = read_partitions(rows.sparkSession, path, rows.schema, ranges)
    if existing_df.inputFiles():
        rows = rows.join(
            existing_df,
            [rows[name].eqNullSafe(existing_df[name]) for name in key],
            "left_anti",
        )
    append_partitions(rows, path, key)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    values: Collection[str],
    partition: str = RANGE,
) -> DataFrame:
    """Read the given partitions of a table without listing files in other partitions."""
    existing_values = sorted(
        list_stored_partitions(spark, path, partition, among=values)
    )
    return read_folders(
        spark,
        path,
        [f"{path}/{partition}={value}" for value in existing_values],
        schema,
    )


def list_stored_partitions(
    spark: SparkSession,
    path: str,
    partition: str = RANGE,
    among: Collection[str] | None = None,
) -> set[str]:
    """Return a table's existing partition values, optionally restricted to those in ``among``."""
    if among is not None and len(among) <= _SMALL_PARTITION_COUNT:
        return {
            value
            for value in among
            if files.exists(spark, f"{path}/{partition}={value}")
        }
    folders = files.glob_paths(spark, f"{path}/{partition}=*")
    values = {folder.rpartition("=")[2] for folder in folders}
    return values if among is None else values.intersection(among)


def collect_partition_values(rows: DataFrame, partition: str = RANGE) -> set[str]:
    """Collect the distinct partition values in ``rows`` (at most one per hour of history)."""
    return {str(value) for (value,) in rows.select(partition).distinct().collect()}

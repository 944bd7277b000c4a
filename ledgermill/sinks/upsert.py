"""Upserts into a partitioned Parquet table with a unique key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermill.sinks.ranges import (
    append_partitions,
    collect_partition_values,
    read_partitions,
    replace_partitions,
)
from ledgermill.sinks.tables import is_complete, read_table, save_table
from ledgermill.workspace import cached


def upsert_by_lowest_rank(
    df: DataFrame, path: str, key: str, rank: str, partition: str, redo_path: str
) -> None:
    """Upsert ``df`` into a table, keeping the row with the lowest ``rank`` for each key.

    The key must be unique in ``df`` and must determine the partition. New keys are appended. Only
    partitions with updated rows are rewritten, and their new content is first staged at
    ``redo_path``, so retrying with the same arguments completes an interrupted upsert.
    """
    spark = df.sparkSession

    def read_target(partitions: set[str]) -> DataFrame:
        return read_partitions(spark, path, df.schema, partitions, partition)

    with cached(df):
        source_partitions = collect_partition_values(df, partition)
        ranks_df = read_target(source_partitions).select(
            key, col(rank).alias("_stored_rank")
        )
        updates_df = df.join(ranks_df, key).filter(col(rank) < col("_stored_rank"))
        if not is_complete(spark, redo_path) and (
            stale_partitions := collect_partition_values(updates_df, partition)
        ):
            unchanged_df = read_target(stale_partitions).join(
                updates_df, key, "left_anti"
            )
            save_table(
                unchanged_df.unionByName(updates_df.drop("_stored_rank")), redo_path
            )
        if is_complete(spark, redo_path):
            replace_partitions(
                read_table(spark, redo_path, df.schema), path, [key], partition
            )
        append_partitions(
            df.join(read_target(source_partitions), key, "left_anti"),
            path,
            [key],
            partition,
        )

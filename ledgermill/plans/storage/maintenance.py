"""Backfill, repair and export tables partitioned by range."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgermill.chains import STELLAR
from ledgermill.functions.amounts import sum_base_units
from ledgermill.functions.columns import within
from ledgermill.functions.tokens import token_to_ledger_sequence, parse_paging_token
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.plans.stellar.tables import TOKEN_ORDER
from ledgermill.sinks.csv import export_ranges
from ledgermill.sinks.manifest import Manifest, iter_range_batches
from ledgermill.sinks.ranges import RANGE, replace_partitions
from ledgermill.sinks.tables import read_table
from ledgermill.sources.csv import read_nested_csv
from ledgermill.sources.landed import XLM_OPERATIONS, XLM_TRANSACTIONS
from ledgermill.workspace import materialize, output_folder

# Commit about a month of history at a time, so a failure loses at most that much work.
RANGES_PER_COMMIT = 720

_TRANSACTION_KEY = ("token", "paging_token")


def with_token_and_range(landed: DataFrame) -> DataFrame:
    """Add the numeric ``token`` and the ledger's range to landed Stellar rows."""
    ledger = (
        col("ledger")
        if "ledger" in landed.columns
        else token_to_ledger_sequence("token")
    )
    with_token = landed.withColumn("token", parse_paging_token("paging_token"))
    return with_token.withColumn(RANGE, STELLAR.range_start(ledger))


def _token_extent_aggregates() -> list[Column]:
    return [F.min("token").alias("first_token"), F.max("token").alias("last_token")]


def backfill_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    last: int | None = None,
    ranges_per_commit: int = RANGES_PER_COMMIT,
) -> DataFrame:
    """Backfill Stellar transactions from the lowest unfinished range and summarize each range.

    A range is marked as done only after its rows are written, so an interrupted run can resume:
    it overwrites partial output from unfinished ranges and skips completed ones. If ``last`` is
    set, the backfill stops after the range containing that ledger.
    """
    folder = output_folder(spark, output, "backfill")
    path = f"{folder}/transactions"
    transactions = with_token_and_range(XLM_TRANSACTIONS.read(spark, source))
    manifest = Manifest(spark, folder)
    ranges = transactions.select(RANGE).distinct().filter(within(RANGE, None, last))

    for batch in iter_range_batches(
        materialize(manifest.unfinished(ranges)), ranges_per_commit
    ):
        span = STELLAR.whole_ranges(*batch.agg(F.min(RANGE), F.max(RANGE)).first())
        with manifest.writing(batch):
            batch_rows = transactions.filter(within("ledger", *span)).join(
                batch, RANGE, "left_semi"
            )
            replace_partitions(
                deduplicate_by_key(batch_rows, _TRANSACTION_KEY), path, TOKEN_ORDER
            )

    grouped = read_table(spark, path, transactions.schema).groupBy(RANGE)
    totals = grouped.agg(
        count("*").alias("row_count"),
        *_token_extent_aggregates(),
        sum_base_units("fee_charged").alias("fee_charged"),
    )
    return manifest.done().join(totals, RANGE)


def repair_duplicate_ranges(
    df: DataFrame, path: str, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Rebuild only the range partitions that contain duplicate keys, using ``df`` as the source.

    Returns each stored range with its ``rows_before`` count and ``replaced`` flag.
    """
    key_counts = (
        read_table(df.sparkSession, path, df.schema).groupBy(RANGE, *key).count()
    )
    audit = materialize(
        key_counts.groupBy(RANGE).agg(
            F.sum("count").alias("rows_before"), (F.max("count") > 1).alias("replaced")
        )
    )
    affected_rows = df.join(audit.filter("replaced"), RANGE, "left_semi")
    replace_partitions(deduplicate_by_key(affected_rows, key), path, order)
    return audit


def write_ranges_parquet(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive landed Stellar operations by range, then repair the ranges with duplicates."""
    path = f"{output_folder(spark, output, 'archive')}/operations"
    operations = with_token_and_range(XLM_OPERATIONS.read(spark, source))
    replace_partitions(operations, path, TOKEN_ORDER)
    audit = repair_duplicate_ranges(operations, path, _TRANSACTION_KEY, TOKEN_ORDER)
    repaired = read_table(spark, path, operations.schema).groupBy(RANGE)
    repaired = repaired.agg(count("*").alias("rows_after"), *_token_extent_aggregates())
    return audit.join(repaired, RANGE).select(
        RANGE, "rows_before", "rows_after", "replaced", "first_token", "last_token"
    )


def write_ranges_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export Stellar transactions by range as flattened CSV with headers, and read them back."""
    path = f"{output_folder(spark, output, 'export')}/transactions_csv"
    transactions = deduplicate_by_key(
        with_token_and_range(XLM_TRANSACTIONS.read(spark, source)), _TRANSACTION_KEY
    )
    export_ranges(transactions, path, TOKEN_ORDER)
    return read_nested_csv(spark, path, transactions.schema).select(
        "paging_token",
        RANGE,
        "ledger",
        "successful",
        "fee_charged",
        "source_account_sequence",
        "memo",
        col("inner_transaction.hash").alias("inner_hash"),
        "preconditions.timebounds.max_time",
        "preconditions.ledgerbounds.max_ledger",
        "signatures",
    )


def export_table_csv(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    order: tuple[str, ...],
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Export a range-partitioned source table as CSV and return the row count per range.

    Rows are sorted by the ``order`` columns. ``first`` and ``last`` bound ``range_start``.
    """
    df = spark.read.parquet(source).filter(within(RANGE, first, last))
    export_ranges(df, f"{output}/export/{PurePosixPath(source).name}_csv", order)
    return df.groupBy(RANGE).agg(count("*").alias("row_count"))

"""Streaming ingestion by range. Blocks lag the chain head by one range; trades load on arrival."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgermill.chains import HEDERA, STELLAR, Chain
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.plans.hedera import blocks as hedera
from ledgermill.plans.stellar import tables as stellar
from ledgermill.sinks.ranges import RANGE, append_missing, collect_partition_values
from ledgermill.sinks.tables import read_table, save_table
from ledgermill.sources import landed
from ledgermill.streaming.runner import FILES_PER_BATCH, run_stream
from ledgermill.workspace import output_folder, run_concurrently

_STORED_TRANSACTION_SCHEMA = """
    consensus_timestamp string, range_start bigint, block_number bigint, transaction_id string,
    name string, result string, charged_tx_fee bigint
"""
_STORED_TRADE_SCHEMA = """
    paging_token string, range_start bigint, ledger bigint, token bigint, token_order int,
    ledger_close_time timestamp_ltz, trade_type string, base_amount decimal(19,7),
    counter_amount decimal(19,7)
"""


def _release_due_rows(
    chain: Chain, height_col: str, batch: DataFrame, batch_id: int, folder: str
) -> DataFrame:
    """Return the new and previously buffered rows whose range is now due.

    The remaining rows are buffered for the next batch. They span at most two ranges and include
    the chain head, so no other state is needed. Batches alternate between two buffer folders, so a
    retried batch reads the same input as its first attempt.
    """
    previous_path, current_path = (
        f"{folder}/waiting/{number % 2}" for number in (batch_id - 1, batch_id)
    )
    candidates = batch.unionByName(
        read_table(batch.sparkSession, previous_path, batch.schema)
    )
    head = candidates.agg(F.max(height_col)).first()[0]
    is_due = chain.is_due(height_col, lit(head).cast("bigint"))
    save_table(
        deduplicate_by_key(candidates.filter(~is_due), [height_col]), current_path
    )
    return candidates.filter(is_due)


def _append_missing_rows(
    spark: SparkSession,
    ranges: set[str],
    folder: str,
    **tables: tuple[DataFrame, Sequence[str]],
) -> None:
    """Append rows with new keys to each table. All rows must fall within ``ranges``."""
    if ranges:
        steps = (
            partial(append_missing, df, f"{folder}/{name}", key_cols, ranges)
            for name, (df, key_cols) in tables.items()
        )
        run_concurrently(spark, *steps)


def stream_ranges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest Hedera blocks and their transactions. Late blocks are appended to their range."""
    folder = output_folder(spark, output, "hedera_stream")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        blocks = hedera.build_block_table(
            _release_due_rows(HEDERA, "number", batch, batch_id, folder)
        )
        ranges = collect_partition_values(blocks)
        transactions = landed.HBAR_TRANSACTIONS.read(batch.sparkSession, source, ranges)
        _append_missing_rows(
            batch.sparkSession,
            ranges,
            folder,
            blocks=(blocks, hedera.BLOCK_ORDER),
            transactions=(
                hedera.build_transaction_table(transactions, blocks),
                hedera.CONSENSUS_ORDER,
            ),
        )

    run_stream(
        landed.HBAR_BLOCKS.stream(spark, source, files_per_batch),
        process_batch,
        folder,
        every,
    )
    return read_table(spark, f"{folder}/transactions", _STORED_TRANSACTION_SCHEMA)


def stream_stellar_ranges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    corrected: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest Stellar ledgers, transactions and operations, and return row counts per ledger."""
    folder = output_folder(spark, output, "stellar_stream")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ledgers = stellar.build_ledger_table(
            _release_due_rows(STELLAR, "sequence", batch, batch_id, folder)
        )
        ranges = collect_partition_values(ledgers)
        transactions = stellar.transaction_table(
            landed.XLM_TRANSACTIONS.read(batch.sparkSession, source, ranges),
            ledgers,
            corrected,
        )
        operations = stellar.build_operation_table(
            landed.XLM_OPERATIONS.read(batch.sparkSession, source, ranges),
            ledgers,
            corrected,
        )
        _append_missing_rows(
            batch.sparkSession,
            ranges,
            folder,
            ledgers=(ledgers, stellar.LEDGER_ORDER),
            transactions=(transactions, stellar.TOKEN_ORDER),
            operations=(operations, stellar.TOKEN_ORDER),
        )

    run_stream(
        landed.XLM_LEDGERS.stream(spark, source, files_per_batch),
        process_batch,
        folder,
        every,
    )

    ledger_counts = read_table(
        spark, f"{folder}/ledgers", f"sequence bigint, {RANGE} bigint"
    )
    for name in ("transactions", "operations"):
        df = read_table(spark, f"{folder}/{name}", "ledger bigint").toDF("sequence")
        counts = df.groupBy("sequence").agg(count("*").alias(f"stored_{name}"))
        ledger_counts = ledger_counts.join(counts, "sequence", "left")
    return ledger_counts.fillna(0)


def stream_stellar_trades(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest trades from overlapping scans, dropping duplicates and out-of-range rows.

    Trades are deduplicated against the stored ranges, so duplicates may arrive arbitrarily late.
    """
    folder = output_folder(spark, output, "stellar_trade_stream")
    trades = stellar.cast_trades(
        landed.XLM_TRADES.stream(spark, source, files_per_batch)
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        trades_and_key = stellar.deduplicate_trades(batch), stellar.TRADE_ORDER
        _append_missing_rows(
            batch.sparkSession,
            collect_partition_values(batch),
            folder,
            trades=trades_and_key,
        )

    run_stream(
        trades.filter(col(RANGE) == STELLAR.range_start("ledger")),
        process_batch,
        folder,
        every,
    )
    return read_table(spark, f"{folder}/trades", _STORED_TRADE_SCHEMA)

"""Jobs that write the five raw Stellar tables, partitioned by range, together or individually."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from ledgermill.chains import STELLAR
from ledgermill.functions.columns import within
from ledgermill.functions.tokens import token_to_ledger_sequence
from ledgermill.operators.windows import SplitWindow, row_number
from ledgermill.plans.stellar import tables
from ledgermill.plans.stellar.tables import (
    EFFECT_ORDER,
    LEDGER_ORDER,
    TOKEN_ORDER,
    TRADE_ORDER,
)
from ledgermill.plans.storage.bounds import (
    collect_extents,
    merge_extents,
    compute_split_points,
)
from ledgermill.plans.storage.ingest import IngestRun, UnresolvedReport
from ledgermill.sinks.ranges import (
    RANGE,
    SplitPoints,
    collect_partition_values,
    write_ranges,
)
from ledgermill.sinks.reports import write_report
from ledgermill.sources.landed import (
    API_RESPONSES,
    XLM_LEDGERS,
    XLM_OPERATIONS,
    XLM_TRADES,
    XLM_TRANSACTIONS,
    LandedTable,
)
from ledgermill.workspace import materialize, output_folder, run_concurrently

# Row numbers are computed in buckets of 2^20 tokens, equivalent to 256 transactions of one ledger.
_PART_BITS = 20

_SCAN_REPORT_SCHEMA = f"ledger bigint, {RANGE} bigint"
_LEDGER_REPORT_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (
        "sequence",
        RANGE,
        *tables.DECLARED_COUNTS,
        "transactions",
        "operations",
    )
)


def stellar_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first: int | None = None,
    last: int | None = None,
    corrected: bool = False,
    skip_done: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Ingest the ledger ranges behind the chain head into five tables and return an inventory.

    Failed stride checks and incomplete effect scans are reported; with ``strict`` they also fail
    the run before its ranges are marked complete. Ledgers that may be missing transactions or
    operations are also reported, but never fail the run.

    ``skip_done`` runs incrementally: it processes new ranges and reprocesses those with a new
    ledger, a new trade, a new row for a reported ledger, or a reported scan that is now complete.
    """
    scan_report = UnresolvedReport(
        "incomplete_effect_scans",
        _SCAN_REPORT_SCHEMA,
        partial(_recheck_incomplete_scans, source),
    )
    ledger_report = UnresolvedReport(
        "short_ledgers",
        _LEDGER_REPORT_SCHEMA,
        partial(_recheck_incomplete_ledgers, source, corrected),
    )
    heights = XLM_LEDGERS.read(spark, source).select("sequence")
    trade_fetch_heights = XLM_TRADES.read(spark, source).select("fetched_for")
    folder = _folder(spark, output, corrected)
    run = IngestRun(
        STELLAR,
        heights,
        folder,
        [scan_report, ledger_report],
        first,
        last,
        skip_done,
        trade_fetch_heights,
    )

    def read_landed(table: LandedTable) -> DataFrame:
        return table.read(spark, source, run.ranges)

    def write_transactions() -> DataFrame:
        df = tables.transaction_table(
            read_landed(XLM_TRANSACTIONS), pending_ledgers, corrected, spans
        )
        return run.store("transactions", df, TOKEN_ORDER, token_splits)

    def write_operations() -> DataFrame:
        df = tables.build_operation_table(
            read_landed(XLM_OPERATIONS), pending_ledgers, corrected, spans
        )
        return run.store("operations", df, TOKEN_ORDER, token_splits)

    def write_transactions_and_operations() -> list[DataFrame]:
        written_dfs = run_concurrently(spark, write_transactions, write_operations)
        run.report(
            ledger_report.report,
            tables.short_ledgers(pending_ledgers, *written_dfs, corrected),
        )
        return written_dfs

    def write_effects() -> DataFrame:
        scan = tables.scan_effects(read_landed(API_RESPONSES), pending_ledgers)
        run.report(scan_report.report, tables.incomplete_effect_scans(scan), strict)
        return run.store(
            "effects", tables.build_effect_table(scan), EFFECT_ORDER, ledger_splits
        )

    def write_trades() -> DataFrame:
        run.report(
            "stride_violations", tables.stride_violations(pending_ledgers), strict
        )
        raw_trades = run.restrict(read_landed(XLM_TRADES), "fetched_for")
        return run.store(
            "trades",
            tables.build_trade_table(raw_trades, pending_ledgers),
            TRADE_ORDER,
            token_splits,
        )

    with run.writing():
        pending_ledgers = materialize(
            tables.build_ledger_table(
                run.restrict(read_landed(XLM_LEDGERS), "sequence")
            )
        )
        extents = collect_extents(
            pending_ledgers, "sequence", "sequence", "tx_set_operation_count"
        )
        spans = merge_extents(extents, STELLAR)
        split_points = compute_split_points(
            extents, spark.sparkContext.defaultParallelism
        )
        ledger_splits = SplitPoints(col("ledger"), split_points)
        token_splits = SplitPoints(token_to_ledger_sequence("token"), split_points)
        ledgers, (transactions, operations), effects, trades = run_concurrently(
            spark,
            lambda: run.store(
                "ledgers",
                pending_ledgers,
                LEDGER_ORDER,
                SplitPoints(col("sequence"), split_points),
            ),
            write_transactions_and_operations,
            write_effects,
            write_trades,
        )
    written_tables = {
        "ledgers": (ledgers, "sequence"),
        "transactions": (transactions, "ledger"),
        "operations": (operations, "ledger"),
        "effects": (effects, "ledger"),
        "trades": (trades, "ledger"),
    }
    return run.inventory(written_tables, "ledger")


def _recheck_incomplete_scans(source: str, reported: DataFrame) -> DataFrame:
    responses = API_RESPONSES.read(
        reported.sparkSession, source, collect_partition_values(reported)
    )
    return tables.incomplete_effect_scans(
        tables.scan_effects_for_rows(responses, reported)
    )


def _recheck_incomplete_ledgers(
    source: str, corrected: bool, reported: DataFrame
) -> DataFrame:
    spark = reported.sparkSession
    ranges = collect_partition_values(reported)
    still_incomplete = tables.short_ledgers(
        reported,
        tables.transaction_table(
            XLM_TRANSACTIONS.read(spark, source, ranges), reported, corrected
        ),
        tables.build_operation_table(
            XLM_OPERATIONS.read(spark, source, ranges), reported, corrected
        ),
        corrected,
    )
    return still_incomplete.join(
        reported, ["sequence", "transactions", "operations"], "left_semi"
    )


def stellar_ledgers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Write ledgers ``first`` to ``last`` (inclusive) as a typed table partitioned by range.

    Partitions are overwritten in full, so a partially covered range is written with all its ledgers.
    """
    in_affected_ranges = within("sequence", *STELLAR.whole_ranges(first, last))
    ledgers = tables.build_ledger_table(
        XLM_LEDGERS.read(spark, source).filter(in_affected_ranges)
    )
    written_df = _write_stellar_ranges(
        ledgers, f"{_folder(spark, output)}/ledgers", LEDGER_ORDER
    )
    return written_df.filter(within("sequence", first, last)).select(
        "sequence",
        RANGE,
        "token",
        "hash",
        "prev_hash",
        "closed_at",
        "successful_transaction_count",
        "failed_transaction_count",
        "operation_count",
        "tx_set_operation_count",
        "total_coins",
        "fee_pool",
        "protocol_version",
    )


def stellar_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Write transactions for ledgers that have both successful and failed transactions."""
    ledgers = tables.build_ledger_table(XLM_LEDGERS.read(spark, source))
    df = tables.transaction_table(
        XLM_TRANSACTIONS.read(spark, source), ledgers, corrected
    )
    path = f"{_folder(spark, output, corrected)}/transactions"
    return _write_and_add_position(df, path, TOKEN_ORDER, ledgers).select(
        "paging_token",
        RANGE,
        "position",
        "id",
        "ledger",
        "created_at",
        "successful",
        "source_account",
        "fee_account",
        "fee_charged",
        "operation_count",
        "memo",
        col("preconditions.timebounds.max_time")
        .try_cast("decimal(20,0)")
        .alias("max_time"),
    )


def stellar_transactions_corrected(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write transactions for all non-empty ledgers."""
    return stellar_transactions(spark, source, output, corrected=True)


def stellar_operations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Write operations for ledgers with at least one applied operation."""
    ledgers = tables.build_ledger_table(XLM_LEDGERS.read(spark, source))
    df = tables.build_operation_table(
        XLM_OPERATIONS.read(spark, source), ledgers, corrected
    )
    path = f"{_folder(spark, output, corrected)}/operations"
    return _write_and_add_position(df, path, TOKEN_ORDER, ledgers).select(
        "paging_token",
        RANGE,
        "position",
        "ledger",
        "transaction_hash",
        "transaction_successful",
        "type",
        "source_account",
        "created_at",
        "from_account",
        "to_account",
        "asset_type",
        "asset_code",
        "asset_issuer",
        "amount",
        "price",
        "starting_balance",
    )


def stellar_operations_corrected(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write operations for every ledger that has any, even if they all failed."""
    return stellar_operations(spark, source, output, corrected=True)


def stellar_effects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write effects for ledgers whose paginated scan is complete, and report incomplete scans."""
    folder = _folder(spark, output)
    ledgers = tables.build_ledger_table(XLM_LEDGERS.read(spark, source))
    scan = tables.scan_effects(API_RESPONSES.read(spark, source), ledgers)
    incomplete_scans = tables.incomplete_effect_scans(scan)
    written_df, _ = run_concurrently(
        spark,
        lambda: _write_stellar_ranges(
            tables.build_effect_table(scan), f"{folder}/effects", EFFECT_ORDER, ledgers
        ),
        lambda: write_report(incomplete_scans, folder, "ledgers_without_effects"),
    )
    return written_df.select(
        "ledger",
        "position",
        RANGE,
        "id",
        "paging_token",
        "account",
        "type",
        "type_i",
        "created_at",
        "amount",
        "starting_balance",
        "asset_type",
        "asset_code",
        "asset_issuer",
    )


def stellar_trades(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated, in-bounds trades. Ranges that fail the stride check are left empty."""
    folder = _folder(spark, output)
    ledgers = tables.build_ledger_table(XLM_LEDGERS.read(spark, source))
    write_report(tables.stride_violations(ledgers), folder, "ranges_without_trades")
    df = tables.build_trade_table(XLM_TRADES.read(spark, source), ledgers)
    return _write_and_add_position(df, f"{folder}/trades", TRADE_ORDER, ledgers).select(
        RANGE,
        "paging_token",
        "position",
        "token",
        "token_order",
        "ledger",
        "ledger_close_time",
        "trade_type",
        "base_account",
        "counter_account",
        "base_asset_code",
        "counter_asset_code",
        "base_amount",
        "counter_amount",
    )


def _folder(spark: SparkSession, output: str | None, corrected: bool = False) -> str:
    return output_folder(
        spark, output, "stellar_corrected" if corrected else STELLAR.slug
    )


def _write_stellar_ranges(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    overwrite_ranges: DataFrame | None = None,
) -> DataFrame:
    return write_ranges(df, path, sort_cols, overwrite_ranges, STELLAR.first_height)


def _write_and_add_position(
    df: DataFrame, path: str, sort_cols: Sequence[str], ledgers: DataFrame
) -> DataFrame:
    """Overwrite the ranges in ``ledgers`` and return the rows with their per-range ``position``."""
    window = SplitWindow([RANGE], sort_cols, shiftright("token", _PART_BITS))
    return window.apply(
        _write_stellar_ranges(df, path, sort_cols, ledgers), position=row_number()
    )

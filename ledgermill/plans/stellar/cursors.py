"""Pagination cursors for trade scans. Trades can only be listed globally, not per ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.plans.stellar import tables
from ledgermill.sinks.ranges import RANGE
from ledgermill.sources.landed import XLM_LEDGERS, XLM_TRADES


def token_stride_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find ledgers whose token is not the previous token plus 2^32, which makes cursors unsafe."""
    return tables.stride_violations(
        tables.build_ledger_table(XLM_LEDGERS.read(spark, source))
    )


def token_segments(
    spark: SparkSession, source: str, *, count: int = tables.SEGMENTS_PER_RANGE
) -> DataFrame:
    """Split each range into cursor segments for parallel scans and count trades per segment."""
    ledgers = tables.build_ledger_table(XLM_LEDGERS.read(spark, source))
    segments = tables.build_cursor_segments(tables.compute_token_bounds(ledgers), count)
    trades = tables.deduplicate_trades(
        tables.cast_trades(XLM_TRADES.read(spark, source))
    )
    segment_keys = [RANGE, "segment"]
    grouped = tables.trim_to_bounds(trades, segments).groupBy(*segment_keys)
    trade_counts = segments.join(
        grouped.agg(F.count("*").alias("trade_count")), segment_keys, "left"
    )
    return trade_counts.fillna(0, "trade_count")

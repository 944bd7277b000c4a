"""Data quality checks for the landed tables and the daily tables built from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgermill.chains import XRP
from ledgermill.operators.nested import union_by_name
from ledgermill.operators.quality import RowTest, not_null, profile_key, run_tests
from ledgermill.operators.windows import SplitWindow, lag
from ledgermill.plans.hedera.blocks import BLOCK_TESTS
from ledgermill.plans.networks.usage import daily_table_tests, usage_tests
from ledgermill.plans.storage.heights import read_heights
from ledgermill.plans.xrp.build import read_parsed, compute_usage
from ledgermill.plans.xrp.models import build_consensus_table
from ledgermill.sinks.ranges import RANGE
from ledgermill.sources import landed
from ledgermill.workspace import materialize


def _is_positive_time(text: Column) -> Column:
    return text.rlike(r"\A(?=.*?[1-9])\d+(\.\d+)?\z")


TRANSACTION_TESTS = (
    not_null("name"),
    not_null("node"),
    not_null("result"),
    not_null("scheduled"),
    not_null("transaction_hash"),
    not_null("transaction_id"),
    not_null("valid_start_timestamp"),
    RowTest("consensus_timestamp", "positive", _is_positive_time),
    RowTest("valid_start_timestamp", "positive", _is_positive_time),
    RowTest("valid_duration_seconds", "positive", lambda seconds: seconds > 0),
    RowTest("transaction_id", "two_dashes", lambda text: text.like("%-%-%")),
)

RAW_KEYS = {
    landed.XRP_TRANSACTIONS: "hash",
    landed.HBAR_BLOCKS: "number",
    landed.HBAR_TRANSACTIONS: "consensus_timestamp",
    landed.XLM_LEDGERS: "sequence",
    landed.XLM_TRANSACTIONS: "paging_token",
    landed.XLM_OPERATIONS: "paging_token",
    landed.XLM_TRADES: "paging_token",
}


def check_daily_tables(spark: SparkSession, source: str) -> DataFrame:
    """Build the legacy XRP usage and consensus tables and run all their column tests."""
    usage = materialize(compute_usage(read_parsed(spark, source), corrected=False))
    return run_tests(usage, "xrp_network_usage", usage_tests(XRP)).unionByName(
        run_tests(build_consensus_table(usage), "xrp_consensus", daily_table_tests(XRP))
    )


def check_raw_invariants(spark: SparkSession, source: str) -> DataFrame:
    """Count the landed Hedera blocks and transactions that violate row-level invariants."""
    suites = {
        landed.HBAR_BLOCKS: BLOCK_TESTS,
        landed.HBAR_TRANSACTIONS: TRANSACTION_TESTS,
    }
    return union_by_name(
        run_tests(table.read(spark, source), table.name, tests)
        for table, tests in suites.items()
    )


def check_raw_keys(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw table's key for nulls, exact duplicates and conflicting duplicates."""
    return union_by_name(
        profile_key(table.read(spark, source), key).select(
            lit(table.name).alias("table_name"), lit(key).alias("key_column"), "*"
        )
        for table, key in RAW_KEYS.items()
    )


def check_chain_continuity(spark: SparkSession, source: str) -> DataFrame:
    """Find height gaps and hash mismatches in both chains, including across range boundaries."""
    heights = read_heights(spark, source)
    heights = heights.select(
        "network", RANGE, "height", "hash", "previous_hash"
    ).distinct()
    chain_window = SplitWindow(["network"], ["height"], col(RANGE))
    with_previous = chain_window.apply(heights, before=lag(struct("height", "hash")))

    gap_size = col("height") - col("before.height") - 1
    hashes_match = coalesce(col("previous_hash") == col("before.hash"), lit(False))
    problem = when(gap_size > 0, "gap").when(
        (gap_size == 0) & ~hashes_match, "hash_mismatch"
    )
    return with_previous.filter(problem.isNotNull()).select(
        "network",
        "height",
        col("before.height").alias("previous_height"),
        problem.alias("problem"),
        gap_size.alias("missing_heights"),
    )

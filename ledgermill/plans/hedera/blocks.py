"""Build the Hedera block and transaction tables.

Hedera has no native blocks: a block is an interval of consensus time. A transaction belongs to
the block whose interval contains its consensus timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgermill.chains import HEDERA
from ledgermill.functions.columns import with_pushdown_barrier, integer_divide, within
from ledgermill.functions.times import NANOS_PER_SECOND, consensus_nanos
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.operators.quality import RowTest, not_null
from ledgermill.operators.temporal import interval_join
from ledgermill.operators.windows import SplitWindow, row_number
from ledgermill.plans.storage.bounds import (
    Extent,
    Span,
    collect_extents,
    in_spans,
    merge_extents,
)
from ledgermill.sinks.ranges import RANGE, write_ranges
from ledgermill.sinks.reports import report_tests
from ledgermill.sources.landed import HBAR_BLOCKS, HBAR_TRANSACTIONS
from ledgermill.workspace import output_folder, run_concurrently

BLOCK_ORDER = ("number",)
CONSENSUS_ORDER = ("consensus_ns",)

# Sentinel join key for a landed block with a null number.
_MISSING_BLOCK_NUMBER = -(2**63)

BLOCK_TESTS = (
    not_null("count"),
    not_null("number"),
    not_null("timestamp.from"),
    not_null("timestamp.to"),
    RowTest("number", "not_negative", lambda number: number >= 0),
)


def build_block_table(raw_blocks: DataFrame) -> DataFrame:
    """Deduplicate landed blocks, add their range partition and flatten their timestamp bounds."""
    return deduplicate_by_key(raw_blocks, ["number"]).select(
        "number",
        HEDERA.range_start("number").alias(RANGE),
        col("timestamp.from").alias("timestamp_from"),
        col("timestamp.to").alias("timestamp_to"),
        *raw_blocks.drop("number", "timestamp").columns,
    )


def with_consensus_ns(
    df: DataFrame, time_col: str = "consensus_timestamp"
) -> DataFrame:
    """Add ``consensus_ns``, the consensus timestamp in nanoseconds."""
    return df.withColumn(
        "consensus_ns", with_pushdown_barrier(consensus_nanos(time_col))
    )


def join_to_blocks(df: DataFrame, blocks: DataFrame, *block_columns: str) -> DataFrame:
    """Interval-join rows to blocks on ``consensus_ns``, dropping rows outside every block.

    Each of ``block_columns`` is added as ``block_<name>``.
    """
    prefixed_columns = (col(name).alias(f"block_{name}") for name in block_columns)
    intervals = (
        blocks.withColumn(
            "from_ns", with_pushdown_barrier(consensus_nanos("timestamp_from"))
        )
        .withColumn("to_ns", with_pushdown_barrier(consensus_nanos("timestamp_to")))
        .select(*prefixed_columns, "from_ns", "to_ns")
    )
    joined = interval_join(df, intervals, "consensus_ns", "from_ns", "to_ns")
    return joined.drop("from_ns", "to_ns")


def collect_block_extents(blocks: DataFrame) -> list[Extent]:
    """Collect the consensus time bounds and declared transaction count of each range."""
    return collect_extents(blocks, "timestamp_from", "timestamp_to", "count")


def collect_block_time_spans(blocks: DataFrame) -> list[Span]:
    """Collect consensus time spans covering ``blocks``, as fixed-width strings for scan pruning."""
    return merge_extents(collect_block_extents(blocks), HEDERA)


def build_transaction_table(
    raw_transactions: DataFrame, blocks: DataFrame, time_spans: list[Span] | None = None
) -> DataFrame:
    """Return one row per landed transaction within ``blocks``, regardless of name or result."""
    in_time_spans = in_spans(
        "consensus_timestamp",
        collect_block_time_spans(blocks) if time_spans is None else time_spans,
    )
    matched = join_to_blocks(
        with_consensus_ns(raw_transactions.filter(in_time_spans)), blocks, "number"
    )
    deduplicated = deduplicate_by_key(matched, ["consensus_ns"])
    return deduplicated.withColumn(RANGE, HEDERA.range_start("block_number"))


def short_blocks(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the blocks that have fewer rows in ``transactions`` than their declared ``count``."""
    by_block = transactions.groupBy(col("block_number").alias("number"))
    actual_counts = by_block.agg(count("*").alias("transactions"))
    headers = blocks.select("number", RANGE, "timestamp_from", "timestamp_to", "count")
    blocks_with_counts = headers.join(actual_counts, "number", "left").fillna(
        0, "transactions"
    )
    return blocks_with_counts.filter(col("transactions") < col("count"))


def _consensus_order_window(partition_col: str) -> SplitWindow:
    return SplitWindow(
        [partition_col],
        CONSENSUS_ORDER,
        integer_divide("consensus_ns", NANOS_PER_SECOND),
    )


def hedera_blocks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first: int | None = None,
    last: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate blocks ``first`` to ``last`` (inclusive) and write them partitioned by range.

    Partitions are overwritten in full, so a partially covered range is written with all its blocks.
    """
    folder = output_folder(spark, output, HEDERA.slug)
    raw_blocks = HBAR_BLOCKS.read(spark, source)
    raw_blocks = raw_blocks.filter(within("number", *HEDERA.whole_ranges(first, last)))
    blocks, _ = run_concurrently(
        spark,
        lambda: write_ranges(
            build_block_table(raw_blocks), f"{folder}/blocks", BLOCK_ORDER
        ),
        lambda: report_tests(raw_blocks, HBAR_BLOCKS.name, BLOCK_TESTS, folder, strict),
    )
    return blocks.filter(within("number", first, last)).drop("other_fields")


def hedera_transactions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all transactions in landed blocks, partitioned by range and in consensus order."""
    blocks = build_block_table(HBAR_BLOCKS.read(spark, source))
    transactions = write_ranges(
        build_transaction_table(HBAR_TRANSACTIONS.read(spark, source), blocks),
        f"{output_folder(spark, output, HEDERA.slug)}/transactions",
        CONSENSUS_ORDER,
        owned=blocks,
    )
    numbered = _consensus_order_window(RANGE).apply(transactions, position=row_number())
    return numbered.select(
        "consensus_timestamp",
        RANGE,
        "position",
        "transaction_id",
        "transaction_hash",
        "name",
        "result",
        "entity_id",
        "node",
        "charged_tx_fee",
        "nonce",
        "scheduled",
        "memo_base64",
        "transfers",
    )


def assign_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Add each transaction's block and index within that block, or nulls if it has not landed.

    The block hash is larger than the rest of the row, so it is joined last to avoid shuffling a
    copy with every transaction.
    """
    raw_transactions = HBAR_TRANSACTIONS.read(spark, source)
    transactions = raw_transactions.select(
        "consensus_timestamp", "transaction_id"
    ).distinct()
    timestamps = with_consensus_ns(raw_transactions).select("consensus_ns").distinct()
    blocks = build_block_table(HBAR_BLOCKS.read(spark, source))
    blocks = blocks.withColumn("key", coalesce("number", lit(_MISSING_BLOCK_NUMBER)))
    matched = join_to_blocks(timestamps, blocks, "key")
    window = _consensus_order_window("block_key")
    # Both window passes reuse this shuffle, so the interval join runs only once. An explicit
    # partition count stops Spark from coalescing these narrow rows into fewer, larger sorts.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = matched.repartition(num_partitions, *window.by, window.part)
    numbered = window.apply(repartitioned, position=row_number())
    assigned = with_consensus_ns(transactions).join(numbered, "consensus_ns", "left")
    block_lookup = blocks.select("key", "number", "hash").toDF(
        "block_key", "block_number", "block_hash"
    )
    enriched = skew_safe_join(assigned, block_lookup, ["block_key"], "left")
    index = when(col("block_number").isNotNull(), col("position") - 1).alias(
        "index_in_block"
    )
    return enriched.select(*transactions.columns, "block_number", "block_hash", index)

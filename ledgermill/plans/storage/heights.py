"""Track landed and pending height ranges for Hedera and Stellar."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    when,
)

from ledgermill.chains import HEDERA, STELLAR, Chain
from ledgermill.functions.columns import integer_divide
from ledgermill.functions.times import (
    nanos_to_timestamp,
    consensus_nanos,
    parse_iso_timestamp,
)
from ledgermill.sinks.ranges import RANGE
from ledgermill.sinks.tables import write_table
from ledgermill.sources.landed import HBAR_BLOCKS, XLM_LEDGERS
from ledgermill.workspace import output_folder


def height_ranges(
    spark: SparkSession,
    chain: Chain,
    head: int,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Return ``first_height`` and ``last_height`` for each due range overlapping the given span."""
    first, last = chain.whole_ranges(first, last)
    range_starts = spark.range(
        max(first or 0, chain.first_height),
        head if last is None else min(head, last),
        chain.range_size,
    )
    return range_starts.filter(chain.is_due("id", lit(head))).select(
        col("id").alias(RANGE),
        col("id").alias("first_height"),
        chain.range_end("id").alias("last_height"),
    )


def read_heights(spark: SparkSession, source: str) -> DataFrame:
    """Read landed blocks and ledgers into a common schema, without deduplicating."""
    blocks = HBAR_BLOCKS.read(spark, source).select(
        lit(HEDERA.slug).alias("network"),
        col("number").alias("height"),
        HEDERA.range_start("number").alias(RANGE),
        "hash",
        "previous_hash",
        nanos_to_timestamp(consensus_nanos("timestamp.from")).alias("opened_at"),
        nanos_to_timestamp(consensus_nanos("timestamp.to")).alias("closed_at"),
    )
    ledgers = XLM_LEDGERS.read(spark, source).select(
        lit(STELLAR.slug).alias("network"),
        col("sequence").alias("height"),
        STELLAR.range_start("sequence").alias(RANGE),
        "hash",
        col("prev_hash").alias("previous_hash"),
        parse_iso_timestamp("closed_at").alias("opened_at"),
        parse_iso_timestamp("closed_at").alias("closed_at"),
    )
    return blocks.unionByName(ledgers)


def _value_by_chain(get_value: Callable[[Chain], Column | int]) -> Column:
    """Select a chain-specific value based on each row's ``network``."""
    return when(col("network") == HEDERA.slug, get_value(HEDERA)).otherwise(
        get_value(STELLAR)
    )


def _chain_range_window() -> WindowSpec:
    """Return a window over each chain's ranges: one per hour of history, regardless of volume."""
    return Window.partitionBy("network").orderBy(RANGE)


def chain_heads(spark: SparkSession, source: str) -> DataFrame:
    """Return each chain's highest landed height, its close time and the last due height."""
    return (
        read_heights(spark, source)
        .groupBy("network")
        .agg(
            F.max("height").alias("head"),
            max_by("closed_at", "height").alias("closed_at"),
        )
        .withColumn(
            "last_due_height", _value_by_chain(lambda chain: chain.last_due("head"))
        )
    )


def range_extents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the manifest of landed ranges: heights, times, missing heights and the chain head."""
    height_count = count_distinct("height")
    extents = (
        read_heights(spark, source)
        .groupBy("network", RANGE)
        .agg(
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
            height_count.alias("height_count"),
            (_value_by_chain(lambda chain: chain.range_size) - height_count).alias(
                "missing_heights"
            ),
            F.min("opened_at").alias("first_time"),
            F.max("closed_at").alias("last_time"),
        )
        .withColumn("holds_head", lead(RANGE).over(_chain_range_window()).isNull())
    )
    return write_table(extents, f"{output_folder(spark, output, 'ranges')}/extents")


def pending_ranges(spark: SparkSession, source: str) -> DataFrame:
    """List the spans of ranges that are due but have no landed height, to plan a backfill.

    The range containing the head has landed, so every such span is a gap before a landed range.
    """
    range_size = _value_by_chain(lambda chain: chain.range_size)
    gap_start = greatest(
        lag(RANGE).over(_chain_range_window()) + range_size,
        _value_by_chain(lambda chain: chain.first_height),
    )
    gap_end = least(
        col(RANGE) - 1, _value_by_chain(lambda chain: chain.last_due("head"))
    )
    gap_length = col("last_height") - col("first_height") + 1
    return (
        read_heights(spark, source)
        .groupBy("network", RANGE)
        .agg(F.max("height").alias("highest"))
        .withColumn("head", F.max("highest").over(Window.partitionBy("network")))
        .withColumns({"first_height": gap_start, "last_height": gap_end})
        .withColumn(
            "range_count",
            _value_by_chain(lambda chain: integer_divide(gap_length, chain.range_size)),
        )
        .filter(gap_length > 0)
        .select("network", "first_height", "last_height", "range_count", "head")
    )

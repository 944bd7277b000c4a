"""Reconciliation of landed data against expected totals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from ledgermill.chains import XRP
from ledgermill.functions.amounts import base_units_to_tokens, to_decimal
from ledgermill.functions.columns import zero_if_null
from ledgermill.functions.times import iso_date
from ledgermill.functions.tokens import token_to_ledger_sequence, parse_paging_token
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.operators.quality import DEFAULT_TOLERANCE, reconcile, within_tolerance
from ledgermill.plans.hedera.blocks import (
    build_block_table,
    join_to_blocks,
    with_consensus_ns,
)
from ledgermill.plans.stellar import tables as stellar
from ledgermill.plans.stellar.usage import activity
from ledgermill.plans.xrp.models import parse_transactions
from ledgermill.sources import landed


def reconcile_daily(
    spark: SparkSession, source: str, *, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare daily Stellar transaction counts with the counts declared in the ledger headers."""
    actual_counts = (
        activity(landed.XLM_TRANSACTIONS.read(spark, source))
        .groupBy("date")
        .agg(
            count("*").alias("total"),
            count_if("successful").alias("successful"),
            count_if(~col("successful")).alias("unsuccessful"),
        )
    )
    successful = zero_if_null("successful_transaction_count")
    failed = zero_if_null("failed_transaction_count")
    expected_counts = (
        landed.XLM_LEDGERS.read(spark, source)
        .withColumn("date", iso_date("closed_at"))
        .dropDuplicates(["sequence"])
        .groupBy("date")
        .agg(
            F.sum(successful + failed).alias("total"),
            F.sum(successful).alias("successful"),
            F.sum(failed).alias("unsuccessful"),
        )
    )
    return reconcile(actual_counts, expected_counts, tolerance)


def reconcile_incremental_loss(
    spark: SparkSession, source: str, *, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Count the XRP transactions dropped per day by the legacy incremental load.

    The legacy logic keeps only the first load containing a given date, and only if no earlier
    load contained a later date. The loss can therefore be computed from one row per day.
    """
    parsed = parse_transactions(landed.XRP_TRANSACTIONS.read(spark, source), "load_no")
    load_totals = parsed.groupBy("date", "load_no").agg(
        count("hash").alias("hashes"),
        zero_if_null(F.sum(to_decimal("fee"))).alias("fees"),
    )
    daily_totals = load_totals.groupBy("date").agg(
        F.sum("hashes").alias("full_count"),
        F.sum("fees").alias("full_fees"),
        F.min(struct("load_no", "hashes", "fees")).alias("earliest"),
    )
    first_load_reaching_date = F.min("earliest.load_no").over(
        Window.orderBy(desc("date"))
    )
    retained_load = when(
        col("earliest.load_no") == first_load_reaching_date, col("earliest")
    )
    lost_count = col("full_count") - zero_if_null("kept.hashes")
    lost_fees = col("full_fees") - zero_if_null("kept.fees")
    return daily_totals.withColumn("kept", retained_load).select(
        "date",
        "full_count",
        zero_if_null("kept.hashes").alias("kept_count"),
        lost_count.alias("lost_count"),
        base_units_to_tokens(lost_fees, XRP.fee_decimals).alias("lost_fees"),
        try_divide(lost_count, "full_count").alias("lost_share"),
        within_tolerance(lost_count, "full_count", tolerance).alias("within_tolerance"),
    )


def reconcile_block_counts(spark: SparkSession, source: str) -> DataFrame:
    """Find Hedera blocks whose declared transaction count or gas differs from the landed data."""
    transactions = landed.HBAR_TRANSACTIONS.read(spark, source).select(
        col("consensus_timestamp").alias("timestamp"), lit(1).alias("transactions")
    )
    results = landed.HBAR_RESULTS.read(spark, source)
    results = results.select("timestamp", col("gas_used").alias("gas"))
    events = transactions.unionByName(results, allowMissingColumns=True)
    events = with_consensus_ns(events, "timestamp").drop("timestamp").distinct()
    blocks = build_block_table(landed.HBAR_BLOCKS.read(spark, source))
    landed_totals = (
        join_to_blocks(events, blocks, "number")
        .groupBy(col("block_number").alias("number"))
        .agg(F.sum("transactions").alias("transactions"), F.sum("gas").alias("gas"))
    )
    comparison = blocks.join(landed_totals, "number", "left").select(
        "number",
        col("count").alias("declared_count"),
        zero_if_null("transactions").alias("landed_count"),
        col("gas_used").alias("declared_gas"),
        zero_if_null("gas").alias("landed_gas"),
    )
    return comparison.filter(
        "declared_count <> landed_count OR declared_gas <> landed_gas"
    )


def reconcile_ledger_counts(spark: SparkSession, source: str) -> DataFrame:
    """Find Stellar ledgers whose declared and landed transaction or operation counts differ.

    A null count in a ledger header is not treated as a mismatch.
    """
    ledgers = stellar.build_ledger_table(landed.XLM_LEDGERS.read(spark, source))
    transactions = landed.XLM_TRANSACTIONS.read(spark, source).select(
        "paging_token",
        col("ledger").alias("sequence"),
        lit(True).alias("is_transaction"),
    )
    operations = landed.XLM_OPERATIONS.read(spark, source).select(
        "paging_token",
        token_to_ledger_sequence(parse_paging_token("paging_token")),
        lit(False),
    )
    landed_counts = (
        transactions.union(operations)
        .distinct()
        .groupBy("sequence")
        .agg(
            count_if("is_transaction").alias("transactions"),
            count_if(~col("is_transaction")).alias("operations"),
        )
    )
    declared_count = col("successful_transaction_count") + col(
        "failed_transaction_count"
    )
    comparison = ledgers.join(landed_counts, "sequence", "left").select(
        "sequence",
        declared_count.alias("declared_transactions"),
        zero_if_null("transactions").alias("landed_transactions"),
        col("tx_set_operation_count").alias("declared_operations"),
        zero_if_null("operations").alias("landed_operations"),
    )
    return comparison.filter(
        "declared_transactions <> landed_transactions OR declared_operations <> landed_operations"
    )


def reconcile_skipped_ledgers(spark: SparkSession, source: str) -> DataFrame:
    """Count the records skipped per day by the legacy Stellar filters, based on ledger headers."""
    skips_transactions, skips_operations = (
        predicate(corrected=True) & ~predicate(corrected=False)
        for predicate in (stellar.has_transactions, stellar.has_operations)
    )
    transactions = zero_if_null("successful_transaction_count") + zero_if_null(
        "failed_transaction_count"
    )
    operations = zero_if_null("tx_set_operation_count")
    return (
        deduplicate_by_key(landed.XLM_LEDGERS.read(spark, source), ["sequence"])
        .groupBy(iso_date("closed_at").alias("date"))
        .agg(
            F.sum(transactions).alias("transactions"),
            zero_if_null(F.sum(when(skips_transactions, transactions))).alias(
                "skipped_transactions"
            ),
            F.sum(operations).alias("operations"),
            zero_if_null(F.sum(when(skips_operations, operations))).alias(
                "skipped_operations"
            ),
        )
    )

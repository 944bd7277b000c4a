"""Transaction-level Hedera analyses: timing, transfers, duplicates and test traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    contains,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    substring_index,
    unbase64,
    when,
)

from ledgermill.chains import HEDERA
from ledgermill.functions.amounts import sum_base_units, to_decimal
from ledgermill.functions.columns import ColumnOrName, zero_if_null
from ledgermill.functions.times import (
    NANOS_PER_SECOND,
    consensus_date,
    nanos_to_timestamp,
    consensus_nanos,
    consensus_text,
)
from ledgermill.operators.daily import running_total
from ledgermill.operators.nested import union_by_name, unnest_records
from ledgermill.plans.hedera import names
from ledgermill.sources.landed import HBAR_TRANSACTIONS

_TRANSFER_COLUMNS = {
    "hbar": "transfers",
    "token": "token_transfers",
    "staking_reward": "staking_reward_transfers",
}

# Memo substring that identifies the network's own acceptance test transactions.
_ACCEPTANCE_TEST = b"acceptance test"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"


def deduplicate_with_date(landed: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per transaction with its timestamp, UTC ``date`` and the given columns.

    Duplicates are identical in every column, so it is safe to deduplicate after the projection.
    """
    deduplicated = landed.select("consensus_timestamp", *columns).distinct()
    return deduplicated.withColumn("date", consensus_date("consensus_timestamp"))


def payer() -> Column:
    """Extract the payer account prefix from a transaction id in either ``-`` or ``@`` format."""
    return substring_index(substring_index("transaction_id", "-", 1), "@", 1).alias(
        "payer"
    )


def normalize_consensus_time(spark: SparkSession, source: str) -> DataFrame:
    """Parse timestamps to exact nanoseconds and compute each transaction's consensus delay."""
    times = HBAR_TRANSACTIONS.read(spark, source).select(
        "consensus_timestamp",
        consensus_nanos("valid_start_timestamp").alias("valid_start_ns"),
        "valid_duration_seconds",
    )
    times = times.distinct().withColumn(
        "consensus_ns", consensus_nanos("consensus_timestamp")
    )
    delay_ns = col("consensus_ns") - col("valid_start_ns")
    return times.select(
        "consensus_timestamp",
        "consensus_ns",
        nanos_to_timestamp("consensus_ns").alias("consensus_time"),
        "valid_start_ns",
        consensus_text("valid_start_ns").alias("valid_start_text"),
        delay_ns.alias("delay_ns"),
        (delay_ns > to_decimal("valid_duration_seconds") * NANOS_PER_SECOND).alias(
            "expired"
        ),
    )


def explode_transfers(landed: DataFrame, kind: str, *keep_cols: str) -> DataFrame:
    """Deduplicate transactions and explode the transfer array for the given ``kind``."""
    array_col = _TRANSFER_COLUMNS[kind]
    keep_cols = ("consensus_timestamp", *keep_cols)
    deduplicated = (
        landed.filter(array_size(array_col) > 0)
        .select(*keep_cols, array_col)
        .distinct()
    )
    return unnest_records(deduplicated, array_col, keep_cols).withColumn(
        "kind", lit(kind)
    )


def hedera_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Explode the three transfer arrays of all transactions into one table of transfer legs."""
    landed = HBAR_TRANSACTIONS.read(spark, source)
    legs = (
        explode_transfers(landed, kind, "transaction_id", "result")
        for kind in _TRANSFER_COLUMNS
    )
    return union_by_name(legs).select(
        "consensus_timestamp",
        "kind",
        "position",
        "transaction_id",
        "result",
        "account",
        "token_id",
        "amount",
        "is_approval",
    )


def hedera_account_flows(spark: SparkSession, source: str) -> DataFrame:
    """Compute each account's daily inflow, outflow and running net flow in HBAR and every token.

    Staking rewards are not added because the HBAR transfers already include them.
    """
    landed = HBAR_TRANSACTIONS.read(spark, source)
    hbar_transfers = explode_transfers(landed, "hbar").withColumn(
        "asset", lit(HEDERA.fee_token)
    )
    token_transfers = explode_transfers(landed, "token").withColumnRenamed(
        "token_id", "asset"
    )
    amount = to_decimal("amount")
    daily_flows = (
        hbar_transfers.unionByName(token_transfers)
        .dropna(subset=["account", "asset", "amount"])
        .groupBy(
            "account", "asset", consensus_date("consensus_timestamp").alias("date")
        )
        .agg(
            count("*").alias("legs"),
            sum_base_units(when(col("amount") > 0, amount)).alias("inflow"),
            sum_base_units(when(col("amount") < 0, -amount)).alias("outflow"),
        )
    )
    net_flow = col("inflow") - col("outflow")
    return daily_flows.withColumn(
        "running_net", running_total(net_flow, "account", "asset")
    )


def hedera_duplicate_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Find the original of each transaction submitted to multiple nodes and sum its duplicate fees.

    Child and scheduled transactions share their parent's id but are never the original.
    """
    landed = HBAR_TRANSACTIONS.read(spark, source)
    duplicates = (
        landed.filter(col("result") == names.DUPLICATE_TRANSACTION)
        .select("consensus_timestamp", "transaction_id", "charged_tx_fee")
        .distinct()
        .groupBy("transaction_id")
        .agg(
            count("*").alias("duplicates"),
            zero_if_null(F.sum("charged_tx_fee")).alias("duplicate_fees"),
            F.max("consensus_timestamp").alias("last_duplicate_timestamp"),
        )
    )
    candidates = landed.filter(
        (col("result") != names.DUPLICATE_TRANSACTION)
        & (col("nonce") == 0)
        & ~col("scheduled")
    )
    original = struct(
        col("consensus_timestamp").alias("original_timestamp"),
        col("result").alias("original_result"),
        col("node").alias("original_node"),
    )
    originals = candidates.groupBy("transaction_id").agg(
        F.min(original).alias("original")
    )
    joined = duplicates.join(originals, "transaction_id", "left")
    return joined.select(*duplicates.columns, "original.*")


def hedera_acceptance_test_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of acceptance test transactions by day and transaction type."""
    memo = col("memo_base64")
    is_base64 = (octet_length(memo) % 4 == 0) & memo.rlike(_BASE64_PATTERN)
    is_test = when(is_base64, contains(unbase64(memo), lit(_ACCEPTANCE_TEST)))
    landed = HBAR_TRANSACTIONS.read(spark, source)
    transactions = deduplicate_with_date(
        landed, "name", "charged_tx_fee", is_test.alias("is_test")
    )
    return transactions.groupBy("date", "name").agg(
        count("*").alias("transactions"),
        count_if("is_test").alias("test_transactions"),
        (count_if("is_test") / count("*")).alias("test_share"),
        sum_base_units(when(col("is_test"), col("charged_tx_fee"))).alias("test_fees"),
    )

"""Daily Hedera metrics for the network, its nodes and its contracts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    when,
)

from ledgermill.chains import HEDERA
from ledgermill.functions.columns import zero_if_null
from ledgermill.functions.times import consensus_date
from ledgermill.operators.daily import densify_daily, running_total, with_first_date
from ledgermill.plans.hedera import names
from ledgermill.plans.hedera.transactions import deduplicate_with_date, payer
from ledgermill.plans.networks.usage import aggregate_daily_activity, build_usage_table
from ledgermill.sources.landed import HBAR_RESULTS, HBAR_TRANSACTIONS
from ledgermill.workspace import materialize

# Consensus halts when more than 1 / _HALTING_PARTS of the network fails.
_HALTING_PARTS = 3


def _is_successful() -> Column:
    return col("result") == names.SUCCESS


def _is_call() -> Column:
    return col("name").isin(*names.CALLS) & col("entity_id").isNotNull()


def select_activity(landed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``date``, ``payer``, ``fee`` and ``successful`` for each distinct transaction."""
    fee = col("charged_tx_fee").alias("fee")
    return deduplicate_with_date(
        landed, payer(), _is_successful().alias("successful"), fee, *extra_cols
    )


def hedera_network_usage(spark: SparkSession, source: str) -> DataFrame:
    """Build the common daily usage table for Hedera, including contract call metrics."""
    landed = HBAR_TRANSACTIONS.read(spark, source)
    daily_activity = aggregate_daily_activity(
        select_activity(
            landed, (_is_call() & _is_successful()).alias("calls_contract")
        ),
        unique_contract_callers=col("calls_contract"),
    )
    daily = densify_daily(daily_activity, _aggregate_daily_contracts(landed))
    net_new_contracts = zero_if_null("new_contracts_deployed") - zero_if_null(
        "contracts_deleted"
    )
    return build_usage_table(
        daily.withColumn("active_contracts", running_total(net_new_contracts)), HEDERA
    )


def _aggregate_daily_contracts(landed: DataFrame) -> DataFrame:
    tx_type = col("name")
    is_contract_activity = _is_successful() & (
        _is_call() | tx_type.isin(names.CONTRACT_CREATE, names.CONTRACT_DELETE)
    )
    called_id = when(_is_call(), col("entity_id")).alias("called")
    daily_by_contract = (
        deduplicate_with_date(landed.filter(is_contract_activity), "name", called_id)
        .groupBy("called", "date")
        .agg(
            count("called").alias("calls"),
            count_if(tx_type == names.CONTRACT_CREATE).alias("created"),
            count_if(tx_type == names.CONTRACT_DELETE).alias("deleted"),
        )
    )
    was_called = col("calls") > 0
    is_first_date = col("date") == col("first_date")
    return (
        with_first_date(daily_by_contract, "called")
        .groupBy("date")
        .agg(
            F.sum("calls").alias("total_contract_calls"),
            count_if(was_called & is_first_date).alias("new_contracts_called"),
            count_if(was_called & ~is_first_date).alias("returning_contracts_called"),
            F.sum("created").alias("new_contracts_deployed"),
            F.sum("deleted").alias("contracts_deleted"),
        )
    )


def hedera_node_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily number of submitting nodes and their Nakamoto coefficient.

    The coefficient is the smallest number of nodes that handle over a third of the traffic. Window
    partitions are bounded at one row per node in the network's address book.
    """
    submitted = HBAR_TRANSACTIONS.read(spark, source).filter(col("node").isNotNull())
    date_window = Window.partitionBy("date")
    preceding_window = date_window.orderBy(desc("count"), "node").rowsBetween(
        Window.unboundedPreceding, -1
    )
    node_counts = (
        deduplicate_with_date(submitted, "node")
        .groupBy("date", "node")
        .count()
        .withColumn("ahead", zero_if_null(F.sum("count").over(preceding_window)))
        .withColumn(
            "needed", col("ahead") * _HALTING_PARTS <= F.sum("count").over(date_window)
        )
    )
    return node_counts.groupBy("date").agg(
        F.sum("count").alias("transactions"),
        count("*").alias("active_nodes"),
        min_by("node", "ahead").alias("top_node"),
        (F.max("count") / F.sum("count")).alias("top_node_share"),
        count_if("needed").alias("nakamoto_coefficient"),
    )


def hedera_contract_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report each contract's daily calls, failures, callers and gas, and rank it by gas."""
    calls = (
        HBAR_TRANSACTIONS.read(spark, source)
        .filter(_is_call() & (col("result") != names.DUPLICATE_TRANSACTION))
        .withColumns({"contract_id": col("entity_id"), "failed": ~_is_successful()})
        .select("consensus_timestamp", "contract_id", "failed", payer())
    )
    results = HBAR_RESULTS.read(spark, source).select(
        col("timestamp").alias("consensus_timestamp"),
        "contract_id",
        zero_if_null("gas_used").alias("gas"),
    )
    # Deduplicate both sides on the join keys so that each is shuffled only once.
    join_keys = ["consensus_timestamp", "contract_id"]
    usage = (
        calls.dropDuplicates(join_keys)
        .join(results.dropDuplicates(join_keys), join_keys, "left")
        .groupBy(consensus_date("consensus_timestamp").alias("date"), "contract_id")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            count_distinct("payer").alias("callers"),
            zero_if_null(F.sum("gas")).alias("gas_used"),
            count_if(col("gas").isNull()).alias("calls_without_result"),
        )
    )
    return _with_gas_rank(materialize(usage))


def _with_gas_rank(usage: DataFrame) -> DataFrame:
    """Add a daily ``gas_rank`` using a window over distinct gas totals rather than contracts.

    This bounds the window partition size: distinct totals sum to at most the day's total gas, so
    their count is below twice its square root.
    """
    gas_window = Window.partitionBy("date").orderBy(desc("gas_used"))
    preceding_count = F.sum("count").over(
        gas_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        usage.groupBy("date", "gas_used")
        .count()
        .withColumn("gas_rank", zero_if_null(preceding_count) + 1)
    )
    return usage.join(ranks, ["date", "gas_used"]).select(*usage.columns, "gas_rank")

"""Full builds of the XRP tables from all raw transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from ledgermill.chains import XRP
from ledgermill.functions.amounts import base_units_to_tokens
from ledgermill.operators.daily import running_total
from ledgermill.plans.networks.usage import daily_table_tests, usage_tests
from ledgermill.plans.xrp import models
from ledgermill.sinks.reports import report_tests, write_report
from ledgermill.sinks.tables import write_table
from ledgermill.sources.landed import XRP_TRANSACTIONS
from ledgermill.workspace import materialize, output_folder, run_concurrently


def read_parsed(spark: SparkSession, source: str) -> DataFrame:
    """Lazily parse the landed transactions. Columns unused by the downstream model are pruned."""
    return models.parse_transactions(XRP_TRANSACTIONS.read(spark, source))


def publish_usage(usage_df: DataFrame, folder: str) -> DataFrame:
    """Write the usage table and report its column test results without modifying any rows."""
    stored_df = write_table(usage_df, f"{folder}/network_usage")
    report_tests(stored_df, "xrp_network_usage", usage_tests(XRP), folder)
    return stored_df


def publish_consensus(consensus_df: DataFrame, folder: str) -> DataFrame:
    """Write the consensus table and report its column test results."""
    stored_df = write_table(consensus_df, f"{folder}/consensus")
    report_tests(stored_df, "xrp_consensus", daily_table_tests(XRP), folder)
    return stored_df


def xrp_transactions_parsed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write parsed transactions partitioned by date, quarantining rows with invalid close times."""
    raw_df = XRP_TRANSACTIONS.read(spark, source)
    return _store_parsed(raw_df, output_folder(spark, output, XRP.slug))


def _store_parsed(raw_df: DataFrame, folder: str) -> DataFrame:
    parsed_df, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: write_table(
            models.parse_transactions(raw_df), f"{folder}/transactions", "date"
        ),
        lambda: write_report(
            models.find_unparseable_transactions(raw_df),
            folder,
            "unreadable_close_times",
        ),
    )
    return parsed_df


def xrp_total_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Count transactions and sum their fees per day, across all types and results."""
    daily_df = (
        read_parsed(spark, source).groupBy("date").agg(*models.additive_aggregates())
    )
    fees = base_units_to_tokens("fees", XRP.fee_decimals).alias("transaction_fees")
    return daily_df.select("date", "total_transactions", fees)


def xrp_successful_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Count successful transactions per day, omitting days with none."""
    successful_df = read_parsed(spark, source).filter(models.succeeded())
    return successful_df.groupBy("date").agg(
        count("hash").alias("successful_transactions")
    )


def xrp_active_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily distinct counts of fee-paying accounts. Failed transactions also pay."""
    fee_paying_df = read_parsed(spark, source).filter(models.spends_fee())
    return fee_paying_df.groupBy("date").agg(
        count_distinct("account").alias("active_addresses")
    )


def xrp_first_seen(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the date on which each account first sent a transaction of any type."""
    return _store_first_seen(
        read_parsed(spark, source), output_folder(spark, output, XRP.slug)
    )


def _store_first_seen(parsed_df: DataFrame, folder: str) -> DataFrame:
    return write_table(models.first_seen(parsed_df), f"{folder}/first_seen")


def xrp_new_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Count the accounts seen for the first time on each day."""
    return models.new_addresses(models.first_seen(read_parsed(spark, source)))


def xrp_new_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Count the escrows created per day as a proxy for deployed contracts."""
    created_df = read_parsed(spark, source).filter(
        models.succeeded(models.ESCROW_OPEN_TYPES)
    )
    return created_df.groupBy("date").agg(count("hash").alias("new_contracts_deployed"))


def xrp_active_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the legacy running total of open escrows over days with both opens and closes."""
    changes_df = models.paired_escrow_changes(read_parsed(spark, source))
    return changes_df.withColumn("active_contracts", running_total("daily_change"))


def xrp_network_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build, write and test the daily usage table using the legacy rules.

    Also writes the intermediate parsed and first-seen tables. The date spine runs from ``start``
    to ``end``, which default to the earliest and latest transaction dates.
    """
    folder = output_folder(spark, output, XRP.slug)
    parsed_df = _store_parsed(XRP_TRANSACTIONS.read(spark, source), folder)
    daily_dfs = models.daily_totals(parsed_df), models.new_addresses(
        _store_first_seen(parsed_df, folder)
    )
    usage_df = models.network_usage(*daily_dfs, corrected=False, start=start, end=end)
    return publish_usage(usage_df, folder)


def xrp_network_usage_corrected(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build, write and test the daily usage table using the corrected rules.

    History before ``start`` still determines first-seen dates and the opening escrow balance.
    """
    usage_df = compute_usage(
        read_parsed(spark, source), corrected=True, start=start, end=end
    )
    return publish_usage(usage_df, output_folder(spark, output, "xrp_corrected"))


def compute_usage(
    parsed_df: DataFrame,
    corrected: bool,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the usage table in one scan of the parsed transactions, without publishing it."""
    by_account = parsed_df.groupBy(
        "date", "account", models.spends_fee().alias("active")
    )
    activity_df = materialize(by_account.agg(*models.additive_aggregates()))
    is_active = col("active")
    sum_exprs = (
        F.sum(name).alias(name)
        for name in activity_df.drop("date", "account", "active").columns
    )
    sender_count = when(bool_or(is_active), count(when(is_active, col("account"))))
    totals_df = activity_df.groupBy("date").agg(
        *sum_exprs, sender_count.alias("active_addresses")
    )
    first_seen_df = models.first_seen(
        activity_df.filter(is_active) if corrected else activity_df
    )
    daily_dfs = totals_df, models.new_addresses(first_seen_df)
    return models.network_usage(*daily_dfs, corrected=corrected, start=start, end=end)


def xrp_consensus(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build, write and test the daily consensus table, whose metrics are typed nulls."""
    consensus_df = models.build_consensus_table(read_parsed(spark, source), start, end)
    return publish_consensus(consensus_df, output_folder(spark, output, XRP.slug))

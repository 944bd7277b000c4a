"""Streaming XRP metrics. No watermark is set, because late rows must always be counted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgermill.plans.xrp import models
from ledgermill.plans.xrp.state import RevisedModels, Run
from ledgermill.sinks.runs import RunTable
from ledgermill.sinks.tables import read_table, save_table
from ledgermill.sources.landed import XRP_TRANSACTIONS
from ledgermill.streaming.runner import FILES_PER_BATCH, run_stream
from ledgermill.workspace import materialize, output_folder, run_concurrently


def stream_first_seen(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each account's first and last activity dates and its transaction count.

    The aggregates are held in Spark's state store, and each batch writes only updated accounts.
    """
    folder = output_folder(spark, output, "xrp_account_stream")
    schema = "account string, first_date date, last_date date, transactions bigint"
    account_table = RunTable(spark, f"{folder}/accounts", schema, key="account")
    accounts = (
        models.parse_transactions(
            XRP_TRANSACTIONS.stream(spark, source, files_per_batch)
        )
        .filter(col("account").isNotNull())
        .groupBy("account")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("hash").alias("transactions"),
        )
    )

    def process_batch(updated_accounts: DataFrame, batch_id: int) -> None:
        account_table.write(batch_id, updated_accounts)

    run_stream(accounts, process_batch, folder, every, cache=True)
    return account_table.read()


def stream_network_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the corrected usage table. Late rows update first-seen dates and later balances.

    Each batch upserts the affected dates and accounts, then rebuilds the usage table, which has
    only one row per day. All state is held in those tables, and a batch reads only the data for
    its own dates and accounts.
    """
    folder = output_folder(spark, output, "xrp_usage_stream")
    transactions = models.parse_transactions(
        XRP_TRANSACTIONS.stream(spark, source, files_per_batch)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = RevisedModels(batch.sparkSession, folder)
        run = Run(batch_id, load_no=batch_id)
        activity = materialize(models.aggregate_account_activity(batch))
        new_account_days = state.record_account_days(run, activity)

        def merge_addresses() -> None:
            state.merge_first_seen(run, models.first_seen(new_account_days))
            state.merge_new_addresses(run)

        merge_totals = partial(state.merge_totals, run, activity, new_account_days)
        run_concurrently(batch.sparkSession, merge_totals, merge_addresses)
        save_table(_compute_usage(state), f"{folder}/network_usage")

    run_stream(transactions, process_batch, folder, every)
    return read_table(
        spark,
        f"{folder}/network_usage",
        _compute_usage(RevisedModels(spark, folder)).schema,
    )


def _compute_usage(state: RevisedModels) -> DataFrame:
    return models.network_usage(
        state.totals.read(), state.new_addresses.read(), corrected=True
    )

"""Scheduled incremental XRP jobs.

Each job runs once per unprocessed ``load_no`` in ascending order, or once for all pending loads if
``at_once`` is set. The first run against an empty output is a full build. Later calls process only
newly landed data: new loads and late-arriving files from earlier loads.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.chains import XRP
from ledgermill.functions.amounts import base_units_to_tokens
from ledgermill.functions.columns import zero_if_null
from ledgermill.plans.xrp import models
from ledgermill.plans.xrp.build import publish_consensus, publish_usage
from ledgermill.plans.xrp.loads import pending_runs
from ledgermill.plans.xrp.state import AppendOnlyModels, RevisedModels, Run
from ledgermill.sinks.runs import RunTable
from ledgermill.sinks.tables import read_table
from ledgermill.workspace import (
    materialize,
    output_folder,
    run_concurrently,
    scratch_scope,
)

_LEGACY_FOLDER = "xrp_incremental"
_CORRECTED_FOLDER = "xrp_incremental_corrected"


def incremental_transactions_parsed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Append parsed transactions dated after the table's latest date."""
    state = AppendOnlyModels(spark, output_folder(spark, output, _LEGACY_FOLDER))
    for run, parsed_df in pending_runs(state.transactions, source, at_once):
        state.extend_transactions(run, parsed_df)
    return state.transactions.read()


def incremental_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Append daily metrics after the latest stored date. Existing days are never updated."""
    state = AppendOnlyModels(spark, output_folder(spark, output, _LEGACY_FOLDER))
    for run, parsed_df in pending_runs(state.totals, source, at_once):
        state.extend_totals(run, parsed_df)
    return _daily_metrics(state.totals.read())


def incremental_daily_corrected(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Upsert daily metrics for every date in a load, so late-arriving rows are counted."""
    state = RevisedModels(spark, output_folder(spark, output, _CORRECTED_FOLDER))
    for run, parsed_df in pending_runs(state.totals, source, at_once):
        with scratch_scope(spark):
            activity_df = materialize(models.aggregate_account_activity(parsed_df))
            state.merge_totals(
                run, activity_df, state.record_account_days(run, activity_df)
            )
    return _daily_metrics(state.totals.read())


def _daily_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        "date",
        "load_no",
        "total_transactions",
        zero_if_null("successful_transactions").alias("successful_transactions"),
        zero_if_null("created").alias("new_contracts_deployed"),
        zero_if_null("active_addresses").alias("active_addresses"),
        base_units_to_tokens(zero_if_null("fees"), XRP.fee_decimals).alias(
            "transaction_fees"
        ),
    )


def incremental_first_seen(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Append new accounts to the first-seen lookup. Existing accounts are never updated."""
    state = AppendOnlyModels(spark, output_folder(spark, output, _LEGACY_FOLDER))
    for run, parsed_df in pending_runs(state.first_seen, source, at_once):
        state.extend_first_seen(run, state.extend_transactions(run, parsed_df))
    return state.first_seen.read()


def incremental_first_seen_corrected(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Upsert each load into the first-seen lookup. Late-arriving rows can backdate an account."""
    state = RevisedModels(spark, output_folder(spark, output, _CORRECTED_FOLDER))
    for run, parsed_df in pending_runs(state.first_seen, source, at_once):
        with scratch_scope(spark):
            state.merge_first_seen(
                run, materialize(models.first_seen(parsed_df, corrected=True))
            )
    return state.first_seen.read().drop("previous_date")


def incremental_active_contracts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Advance the legacy escrow balance by one day per run.

    The balance stalls at any day that does not have both an escrow open and an escrow close.
    """
    state = AppendOnlyModels(spark, output_folder(spark, output, _LEGACY_FOLDER))
    for run, parsed_df in pending_runs(state.balance, source, at_once):
        state.extend_transactions(run, parsed_df)
        state.advance_balance(run)
    return state.balance.read()


def incremental_active_contracts_corrected(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Maintain the daily escrow balance, recomputing all subsequent days when late rows arrive."""
    state = RevisedModels(spark, output_folder(spark, output, _CORRECTED_FOLDER))
    for run, parsed_df in pending_runs(state.balance, source, at_once):
        state.revise_balance(run, parsed_df)
    return state.balance.read()


def incremental_network_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Append to every legacy model, then rebuild and test the usage and consensus tables."""
    folder = output_folder(spark, output, _LEGACY_FOLDER)
    state = AppendOnlyModels(spark, folder)
    published_runs = RunTable(
        spark, f"{folder}/published_runs", "first_date date, last_date date"
    )

    def build_usage() -> DataFrame:
        daily_dfs = (
            state.totals.read(),
            state.new_addresses.read(),
            state.balance.read(),
        )
        return models.network_usage(*daily_dfs, corrected=False)

    def extend_addresses(run: Run, appended_df: DataFrame) -> None:
        state.extend_first_seen(run, appended_df)
        state.extend_new_addresses(run)

    for run, parsed_df in pending_runs(published_runs, source, at_once):
        appended_df = state.extend_transactions(run, parsed_df)
        run_concurrently(
            spark,
            partial(state.extend_totals, run, appended_df),
            partial(extend_addresses, run, appended_df),
            partial(state.advance_balance, run),
        )
        usage_df, _ = run_concurrently(
            spark,
            lambda: publish_usage(build_usage(), folder),
            lambda: publish_consensus(
                models.build_consensus_table(state.totals.read()), folder
            ),
        )
        date_bounds = F.min("date").alias("first_date"), F.max("date").alias(
            "last_date"
        )
        published_runs.write(run.number, usage_df.agg(*date_bounds))
    return read_table(spark, f"{folder}/network_usage", build_usage().schema)

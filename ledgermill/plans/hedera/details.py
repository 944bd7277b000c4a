"""Jobs that build detail tables from all landed transactions, even those without a landed block."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from ledgermill.operators.nested import union_by_name
from ledgermill.plans.hedera import lookups
from ledgermill.plans.hedera.lookups import DETAILS, DetailSpec
from ledgermill.sinks.reports import write_report
from ledgermill.sinks.tables import write_table
from ledgermill.sources.landed import HBAR_STATE_RESPONSES, HBAR_TRANSACTIONS
from ledgermill.workspace import output_folder, run_concurrently


def _build_detail_table(
    detail: DetailSpec,
    spark: SparkSession,
    source: str,
    output: str | None,
    ordered: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write a detail table with all its columns and report unmatched lookup requests."""
    folder = output_folder(spark, output, "hedera_details")
    matched, unmatched = detail.serve_all(spark, source)
    if ordered:
        matched = matched.orderBy(*detail.order)
    write_tasks = [partial(write_table, matched, f"{folder}/{detail.name}")]
    if unmatched is not None:
        report_name = f"missing_{detail.name}"
        write_tasks.append(
            partial(
                write_report, detail.missing(unmatched), folder, report_name, strict
            )
        )
    return run_concurrently(spark, *write_tasks)[0]


def successful_keys(spark: SparkSession, source: str) -> DataFrame:
    """Route successful transactions to detail tables and return the request keys for each table."""
    successful_txns = lookups.select_lookup_transactions(
        HBAR_TRANSACTIONS.read(spark, source)
    ).distinct()
    route_exprs = (
        when(
            detail.is_requested(),
            struct(
                lit(detail.name).alias("target"),
                "consensus_timestamp",
                col(detail.request_key).alias("request_key"),
            ),
        )
        for detail in DETAILS
    )
    return successful_txns.select(inline(array(*route_exprs))).filter(
        col("target").isNotNull()
    )


def missing_details(spark: SparkSession, source: str) -> DataFrame:
    """List unmatched single-document requests, with the reason, so they can be refetched."""
    details = (
        lookups.MESSAGES,
        lookups.TOKENS,
        lookups.CONTRACTS,
        lookups.CONTRACT_RESULTS,
        lookups.STATE_PROOFS,
    )

    def find_missing(detail: DetailSpec) -> DataFrame:
        return detail.missing(detail.serve_all(spark, source).unserved)

    return union_by_name(
        run_concurrently(spark, *(partial(find_missing, detail) for detail in details))
    )


def hedera_messages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of topic messages, one per successful submit, leaving them base64-encoded."""
    return _build_detail_table(lookups.MESSAGES, spark, source, output).select(
        "consensus_timestamp",
        "topic_id",
        "sequence_number",
        "payer_account_id",
        "message",
        "running_hash",
        "running_hash_version",
        col("chunk_info.number").alias("chunk_number"),
        col("chunk_info.total").alias("chunk_total"),
    )


def hedera_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of token state as of each successful transaction that can modify it."""
    return _build_detail_table(lookups.TOKENS, spark, source, output).select(
        "consensus_timestamp",
        "token_id",
        "modified_timestamp",
        "name",
        "symbol",
        "type",
        "memo",
        "pause_status",
        "treasury_account_id",
        "decimals",
        "total_supply",
        "max_supply",
        "deleted",
        "admin_key",
    )


def hedera_contracts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of contract metadata as of each successful create, update or delete."""
    return _build_detail_table(lookups.CONTRACTS, spark, source, output).select(
        "consensus_timestamp",
        "contract_id",
        "timestamp_from",
        "timestamp_to",
        "created_timestamp",
        "evm_address",
        "memo",
        "auto_renew_account",
        "obtainer_id",
        "auto_renew_period",
        "deleted",
        "runtime_bytecode",
    )


def hedera_contract_states(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of contract storage as of each successful lifecycle event or call."""
    return _build_detail_table(lookups.CONTRACT_STATES, spark, source, output).select(
        "consensus_timestamp", "slot", "contract_id", "value", "written_timestamp"
    )


def hedera_contract_states_fetched(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Build the contract storage table from the provider's slot lists, which need no prior history.

    A request with a missing page produces no rows. It is reported and, if ``strict`` is set, fails
    the run.
    """
    detail = replace(
        lookups.FETCHED_CONTRACT_STATES,
        name="fetched_contract_states",
        source=HBAR_STATE_RESPONSES,
    )
    return _build_detail_table(detail, spark, source, output, strict=strict).select(
        "consensus_timestamp",
        "slot",
        "contract_id",
        "address",
        "value",
        "written_timestamp",
    )


def hedera_contract_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of contract execution results, one per successful create or call."""
    return _build_detail_table(lookups.CONTRACT_RESULTS, spark, source, output).select(
        "consensus_timestamp",
        "transaction_id",
        "contract_id",
        "from_address",
        "to_address",
        "hash",
        "status",
        "function_parameters",
        "call_result",
        "amount",
        "gas_limit",
        "gas_used",
        "created_contract_ids",
    )


def hedera_contract_actions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the call trace table from paginated contract actions, sorted by timestamp and index."""
    return _build_detail_table(
        lookups.CONTRACT_ACTIONS, spark, source, output, ordered=True
    ).select(
        "transaction_id",
        "position",
        "consensus_timestamp",
        "action_index",
        "call_depth",
        "call_type",
        "call_operation_type",
        "caller",
        "recipient",
        "gas",
        "gas_used",
        "value",
        "input",
        "result_data_type",
    )


def hedera_state_proofs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of state proofs, one per successful transaction."""
    return _build_detail_table(lookups.STATE_PROOFS, spark, source, output).select(
        "consensus_timestamp",
        "transaction_id",
        "version",
        "address_books",
        "record_file.record_stream_object",
        "record_file.hashes_before",
        "record_file.hashes_after",
        "signature_files",
    )

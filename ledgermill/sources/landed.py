"""Landed tables: raw records as fetched or loaded, including duplicates and gaps.

Each is a Parquet file or folder named ``<name>.parquet`` in the source folder. Schemas are declared
rather than inferred, so a column missing from a file is read as null. In tables fetched from a
provider, ``other_fields`` holds the unmapped fields as a JSON object.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill import files
from ledgermill.sinks.tables import empty_table


@dataclass(frozen=True)
class LandedTable:
    """The name and DDL schema of a landed table.

    The fetcher writes to partition folders named ``<partition>=<range_start>``. Files may also be
    located anywhere else under the table path.
    """

    name: str
    schema: str
    partition: str = "range_start"

    def path(self, source: str) -> str:
        """Return the table's path within the source folder."""
        return f"{source}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, source: str, ranges: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table. With ``ranges``, prune other range partitions before listing files."""
        paths = [self.path(source)]
        if ranges is not None and (
            entries := files.glob_paths(spark, f"{paths[0]}/[^_.]*")
        ):
            selected_paths = [
                entry for entry in entries if self._may_hold(entry, ranges)
            ]
            paths = selected_paths if len(selected_paths) < len(entries) else paths
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def _may_hold(self, entry: str, ranges: Collection[str]) -> bool:
        column, _, value = entry.rpartition("/")[2].partition("=")
        return column != self.partition or value in ranges

    def stream(
        self, spark: SparkSession, source: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a stream that picks up new files regardless of modification time."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark ignores new files more than a week older than the latest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # File streams accept a single file only through a glob, hence the braces.
        return reader.parquet(
            f"{source}/{{{self.name}.parquet}}", recursiveFileLookup=True
        )


XRP_TRANSACTIONS = LandedTable(
    "xrp_transactions",
    """
    hash string, ledger_index bigint, close_time_human string, account string,
    transaction_type string, fee bigint, meta_data string, load_no int
    """,
)

HBAR_BLOCKS = LandedTable(
    "hbar_blocks",
    """
    number bigint, timestamp struct<`from`: string, `to`: string>, count bigint, gas_used bigint,
    size bigint, hash string, previous_hash string, hapi_version string, logs_bloom string,
    name string, other_fields string
    """,
)

HBAR_TRANSACTIONS = LandedTable(
    "hbar_transactions",
    """
    consensus_timestamp string, transaction_id string, transaction_hash string, name string,
    result string, entity_id string, node string, charged_tx_fee bigint, max_fee bigint,
    memo_base64 string, nonce bigint, parent_consensus_timestamp string, scheduled boolean,
    valid_start_timestamp string, valid_duration_seconds bigint,
    transfers array<struct<account: string, amount: bigint, is_approval: boolean>>,
    token_transfers array<struct<
        token_id: string, account: string, amount: bigint, is_approval: boolean>>,
    staking_reward_transfers array<struct<account: string, amount: bigint>>, other_fields string
    """,
)

HBAR_TOKENS = LandedTable(
    "hbar_tokens",
    """
    token_id string, modified_timestamp string, created_timestamp string, name string,
    symbol string, type string, memo string, supply_type string, pause_status string,
    treasury_account_id string, decimals bigint, initial_supply bigint, total_supply bigint,
    max_supply bigint, deleted boolean, freeze_default boolean,
    admin_key struct<_type: string, key: string>, supply_key struct<_type: string, key: string>,
    custom_fees struct<
        created_timestamp: string,
        fixed_fees: array<struct<amount: bigint, collector_account_id: string>>>,
    other_fields string
    """,
)

HBAR_CONTRACTS = LandedTable(
    "hbar_contracts",
    """
    contract_id string, timestamp_from string, timestamp_to string, created_timestamp string,
    evm_address string, memo string, auto_renew_account string, obtainer_id string,
    auto_renew_period bigint, deleted boolean, admin_key struct<_type: string, key: string>,
    bytecode string, runtime_bytecode string, other_fields string
    """,
)

HBAR_RESULTS = LandedTable(
    "hbar_results",
    """
    timestamp string, contract_id string, from_address string, to_address string, hash string,
    result string, status string, function_parameters string, call_result string,
    error_message string, amount bigint, gas_limit bigint, gas_used bigint,
    created_contract_ids array<string>,
    logs array<struct<index: bigint, contract_id: string, topics: array<string>, data: string>>,
    state_changes array<struct<
        contract_id: string, slot: string, value_read: string, value_written: string>>,
    other_fields string
    """,
)

XLM_LEDGERS = LandedTable(
    "xlm_ledgers",
    """
    sequence bigint, paging_token string, hash string, prev_hash string, closed_at string,
    successful_transaction_count bigint, failed_transaction_count bigint, operation_count bigint,
    tx_set_operation_count bigint, total_coins string, fee_pool string, base_fee_in_stroops bigint,
    base_reserve_in_stroops bigint, max_tx_set_size bigint, protocol_version bigint,
    header_xdr string,
    links struct<self: struct<href: string>, effects: struct<href: string, templated: boolean>>,
    other_fields string
    """,
)

XLM_TRANSACTIONS = LandedTable(
    "xlm_transactions",
    """
    paging_token string, id string, ledger bigint, created_at string, successful boolean,
    source_account string, fee_account string, source_account_sequence bigint, fee_charged bigint,
    max_fee bigint, operation_count bigint, memo_type string, memo string, envelope_xdr string,
    signatures array<string>, inner_transaction struct<hash: string, max_fee: bigint>,
    preconditions struct<
        timebounds: struct<min_time: string, max_time: string>,
        ledgerbounds: struct<min_ledger: bigint, max_ledger: bigint>>,
    other_fields string
    """,
)

XLM_OPERATIONS = LandedTable(
    "xlm_operations",
    """
    paging_token string, transaction_hash string, transaction_successful boolean, type string,
    type_i int, source_account string, created_at string, from_account string, to_account string,
    amount string, asset_type string, asset_code string, asset_issuer string, source_amount string,
    path array<struct<asset_type: string, asset_code: string, asset_issuer: string>>,
    source_asset_type string, source_asset_code string, source_asset_issuer string,
    selling_asset_type string, selling_asset_code string, selling_asset_issuer string,
    buying_asset_type string, buying_asset_code string, buying_asset_issuer string,
    offer_id string, price string, price_r struct<n: bigint, d: bigint>, account string,
    funder string, starting_balance string, into_account string, trustor string,
    trust_limit string, home_domain string, set_flags array<int>, name string, data string,
    other_fields string
    """,
)

XLM_TRADES = LandedTable(
    "xlm_trades",
    """
    paging_token string, fetched_for bigint, ledger_close_time string, trade_type string,
    base_account string, base_amount string, base_asset_type string, base_asset_code string,
    base_asset_issuer string, counter_account string, counter_amount string,
    counter_asset_type string, counter_asset_code string, counter_asset_issuer string,
    base_liquidity_pool_id string, liquidity_pool_fee_bp bigint, base_is_seller boolean,
    price struct<n: bigint, d: bigint>, other_fields string
    """,
)

_ATTEMPTS = """
    url string, attempt int, kind string, status int, body string, fetched_at timestamp_ltz
"""

API_RESPONSES = LandedTable("api_responses", _ATTEMPTS, partition="fetched_for")
HBAR_STATE_RESPONSES = LandedTable("hbar_state_responses", _ATTEMPTS)
PROVIDER_RESPONSES = LandedTable("provider_responses", _ATTEMPTS)

HACK_HISTORY = LandedTable(
    "hack_history",
    """
    project_id bigint, project_name string, category string, chain string, tvl_usd double,
    audits int, times_hacked int
    """,
)

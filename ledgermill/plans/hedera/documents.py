"""Parse fetched contract results and token snapshots into fully typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    left,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from ledgermill.functions.amounts import parse_hex_quantity
from ledgermill.operators.windows import SplitWindow, lag
from ledgermill.sinks.reports import write_report
from ledgermill.sinks.tables import write_table
from ledgermill.sources.endpoints import url_pattern
from ledgermill.sources.landed import PROVIDER_RESPONSES
from ledgermill.sources.records import (
    answered_records,
    documented_fields,
    repeated_names_allowed,
    unanswered_urls,
)
from ledgermill.workspace import output_folder, run_concurrently

QUANTITY_FIELDS = (
    "chain_id",
    "gas_price",
    "max_fee_per_gas",
    "max_priority_fee_per_gas",
)
TOKEN_KEYS = (
    "admin_key",
    "fee_schedule_key",
    "freeze_key",
    "kyc_key",
    "pause_key",
    "supply_key",
    "wipe_key",
)


def _store_documents(
    spark: SparkSession,
    source: str,
    output: str | None,
    kind: str,
    entity_col: str,
    **overrides: Column,
) -> DataFrame:
    """Write responses with the entity ID and timestamp from their URL, and report failed URLs."""
    responses = PROVIDER_RESPONSES.read(spark, source)
    pattern = url_pattern(kind)
    folder = output_folder(spark, output, "hedera_documents")
    url_columns = {
        name: regexp_extract("url", pattern, group_index)
        for group_index, name in enumerate((entity_col, "consensus_timestamp"), 1)
    }
    with repeated_names_allowed(spark):
        records = answered_records(responses.filter(col("url").rlike(pattern)), kind)
        typed_records = records.withColumns(documented_fields(kind)).withColumns(
            url_columns | overrides
        )
        documents, _ = run_concurrently(
            spark,
            lambda: write_table(
                typed_records.drop("kind", "position"), f"{folder}/{kind}s"
            ),
            lambda: write_report(
                unanswered_urls(responses, kind), folder, f"unanswered_{kind}s"
            ),
        )
    return documents


def hedera_result_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse each fetched contract result, including its position in the block and Ethereum fields."""
    quantity_columns = {name: parse_hex_quantity(name) for name in QUANTITY_FIELDS}
    return _store_documents(
        spark, source, output, "result", "entity_id", **quantity_columns
    ).select(
        *("entity_id", "consensus_timestamp", "contract_id", "result", "address"),
        *(
            "block_number",
            "block_hash",
            "block_gas_used",
            "transaction_index",
            "gas_used",
        ),
        *("type", "nonce", *QUANTITY_FIELDS, "access_list", "r", "s", "v"),
    )


def hedera_token_controls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the keys and fractional fees of each fetched token snapshot, and which keys changed.

    Adding or removing a key counts as a change. ``changed_keys`` is null for a token's first
    snapshot.
    """
    snapshots = _store_documents(spark, source, output, "token", "token_id").select(
        *("token_id", "consensus_timestamp", "treasury_account_id", *TOKEN_KEYS),
        transform("custom_fees.fractional_fees", _flatten_fee).alias("fractional_fees"),
    )
    # The first eight characters of a consensus timestamp define a 100-second bucket.
    window = SplitWindow(
        ["token_id"], ["consensus_timestamp"], left("consensus_timestamp", lit(8))
    )
    with_prev_keys = window.apply(snapshots, before=lag(struct(*TOKEN_KEYS)))
    prev_keys = col("before")
    key_changes = array(
        *(when(~prev_keys[key].eqNullSafe(col(key)), key) for key in TOKEN_KEYS)
    )
    changed_keys = when(prev_keys.isNotNull(), array_compact(key_changes))
    return with_prev_keys.select(*snapshots.columns, changed_keys.alias("changed_keys"))


def _flatten_fee(fee: Column) -> Column:
    fraction_columns = (
        fee["amount"][name].alias(name) for name in ("numerator", "denominator")
    )
    field_names = ("minimum", "maximum", "collector_account_id", "net_of_transfers")
    return when(
        fee.isNotNull(),
        struct(*fraction_columns, *(fee[name].alias(name) for name in field_names)),
    )

"""Fetched Stellar operations of all types, enriched with transaction results and traded offers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    substring_index,
    try_variant_get,
)

from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.sinks.tables import write_table
from ledgermill.sources.landed import PROVIDER_RESPONSES
from ledgermill.sources.records import (
    answered_records,
    documented_fields,
    repeated_names_allowed,
)
from ledgermill.workspace import output_folder, run_concurrently

_RESULT_COLUMNS = ("result_xdr", "result_meta_xdr")
_OFFER_ID_COLUMNS = ("base_offer_id", "counter_offer_id")


def stellar_operation_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all fetched operations, transactions and trades as fully typed tables and join them.

    Records are deduplicated by paging token, keeping the first by URL and position in the response.
    """
    responses = PROVIDER_RESPONSES.read(spark, source)
    folder = output_folder(spark, output, "stellar_details")
    order = struct("url", "position")

    def write_records(kind: str) -> DataFrame:
        token = try_variant_get("record", "$.paging_token", "string")
        records = answered_records(responses, kind).withColumn("paging_token", token)
        deduped = deduplicate_by_key(
            records.dropna(subset="paging_token"), ["paging_token"], order
        )
        return write_table(
            deduped.withColumns(documented_fields(kind)), f"{folder}/{kind}"
        )

    with repeated_names_allowed(spark):
        tasks = (
            partial(write_records, kind)
            for kind in ("operations", "transactions", "trades")
        )
        operations, transactions, trades = run_concurrently(spark, *tasks)

    results = deduplicate_by_key(transactions, ["id"], order)
    results = results.select(col("id").alias("transaction_hash"), *_RESULT_COLUMNS)
    offers = trades.groupBy(
        substring_index("paging_token", "-", 1).alias("paging_token")
    )
    offers = offers.agg(
        *(sort_array(collect_set(name)).alias(name) for name in _OFFER_ID_COLUMNS)
    )
    joined = skew_safe_join(operations, results, ["transaction_hash"], "left")
    return joined.join(offers, "paging_token", "left").select(
        *(
            "paging_token",
            "transaction_hash",
            "transaction_successful",
            "type",
            "source_account",
        ),
        *(
            "trustor",
            "trustee",
            "authorize",
            "sponsored_id",
            "begin_sponsor",
            "account_id",
        ),
        *(
            "claimable_balance_id",
            "data_account_id",
            "data_name",
            "trustline_account_id",
        ),
        *("trustline_asset", "signer_account_id", "offer_id", "bump_to"),
        *("liquidity_pool_id", "reserves_max", "reserves_min", "asset", "amount"),
        col("claimants.destination").alias("claimant_accounts"),
        *("balance_id", "claimant", "signer_key", "signer_weight", "master_key_weight"),
        *(
            "low_threshold",
            "med_threshold",
            "high_threshold",
            "set_flags",
            "clear_flags",
        ),
        *_RESULT_COLUMNS,
        *(coalesce(name, array()).alias(f"{name}s") for name in _OFFER_ID_COLUMNS),
    )

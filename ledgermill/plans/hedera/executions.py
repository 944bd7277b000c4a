"""Flatten contract result arrays into tables of logs, storage writes and created contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, get, lit

from ledgermill.functions.times import nanos_to_epoch_minute, consensus_nanos
from ledgermill.operators.nested import unnest_records
from ledgermill.operators.windows import SplitWindow, lag, lead
from ledgermill.sources.landed import HBAR_RESULTS


def _explode_distinct_results(
    results: DataFrame, array_col: str, *keep_cols: str
) -> DataFrame:
    """Deduplicate results and explode an array column, dropping empty arrays before the shuffle."""
    non_empty = (
        results.filter(array_size(array_col) > 0)
        .select(*keep_cols, array_col)
        .distinct()
    )
    return unnest_records(non_empty, array_col, keep_cols)


def extract_storage_writes(results: DataFrame) -> DataFrame:
    """Return the state changes that write a value.

    ``contract_id`` comes from the state change, not from its parent result.
    """
    return (
        _explode_distinct_results(results, "state_changes", "timestamp")
        .dropna(subset=["contract_id", "slot", "value_written"])
        .withColumn("written_ns", consensus_nanos("timestamp"))
    )


def hedera_contract_logs(spark: SparkSession, source: str) -> DataFrame:
    """Explode contract results into one row per event log, without decoding hex strings."""
    results = HBAR_RESULTS.read(spark, source).withColumnsRenamed(
        {"timestamp": "consensus_timestamp", "contract_id": "called_contract_id"}
    )
    return _explode_distinct_results(
        results, "logs", "consensus_timestamp", "called_contract_id"
    ).select(
        "consensus_timestamp",
        "position",
        "called_contract_id",
        col("index").alias("log_index"),
        "contract_id",
        get("topics", 0).alias("first_topic"),
        "topics",
        "data",
    )


def hedera_state_changes(spark: SparkSession, source: str) -> DataFrame:
    """List every storage slot write with its previous value and validity interval."""
    slot_window = SplitWindow(
        ["contract_id", "slot"],
        ["written_ns", "position"],
        nanos_to_epoch_minute("written_ns"),
    )
    history = slot_window.apply(
        extract_storage_writes(HBAR_RESULTS.read(spark, source)),
        previous_value=lag("value_written"),
        valid_to=lead("timestamp"),
    )
    return history.select(
        col("timestamp").alias("valid_from"),
        "position",
        "contract_id",
        "slot",
        "value_written",
        "previous_value",
        "valid_to",
    )


def hedera_created_contracts(spark: SparkSession, source: str) -> DataFrame:
    """List the contracts created by executions, flagging those deployed by a factory contract."""
    results = HBAR_RESULTS.read(spark, source)
    creations = _explode_distinct_results(
        results, "created_contract_ids", "timestamp", "contract_id", "from_address"
    )
    created_id = col("created_contract_ids")
    return creations.filter(created_id.isNotNull()).select(
        col("timestamp").alias("consensus_timestamp"),
        "position",
        created_id.alias("created_contract_id"),
        "contract_id",
        "from_address",
        coalesce(col("contract_id") != created_id, lit(False)).alias("by_factory"),
    )

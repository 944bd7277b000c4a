"""Hedera token history as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, try_subtract

from ledgermill.functions.times import nanos_to_epoch_minute, consensus_nanos
from ledgermill.operators.windows import SplitWindow, group_sum, lag, lead, row_number
from ledgermill.sources.landed import HBAR_TOKENS
from ledgermill.workspace import materialize

TRACKED_COLUMNS = (
    "name",
    "memo",
    "total_supply",
    "pause_status",
    "treasury_account_id",
    "deleted",
)


def hedera_token_history(spark: SparkSession, source: str) -> DataFrame:
    """Collapse each token's consecutive versions with identical tracked columns into one row."""
    versions = (
        HBAR_TOKENS.read(spark, source)
        .select(
            "token_id", col("modified_timestamp").alias("valid_from"), *TRACKED_COLUMNS
        )
        .distinct()
        .withColumn("version_ns", consensus_nanos("valid_from"))
    )
    token_window = SplitWindow(
        ["token_id"], ["version_ns"], nanos_to_epoch_minute("version_ns")
    )
    state = struct(*TRACKED_COLUMNS)
    with_previous = token_window.apply(
        versions, before=lag(state), number=row_number(), total=group_sum(lit(1))
    )
    changes = materialize(with_previous.filter(~state.eqNullSafe(col("before"))))
    intervals = token_window.apply(
        changes, following=lead(struct("valid_from", "number"))
    )
    return intervals.select(
        "token_id",
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        (coalesce("following.number", col("total") + 1) - col("number")).alias(
            "versions"
        ),
        "name",
        "memo",
        "total_supply",
        try_subtract("total_supply", "before.total_supply").alias("supply_change"),
        "pause_status",
        "treasury_account_id",
        "deleted",
    )

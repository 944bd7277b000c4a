"""Historical trustline counts per asset. Providers serve only the latest count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from ledgermill.functions.amounts import parse_stellar_amount
from ledgermill.functions.times import iso_date
from ledgermill.functions.tokens import token_to_ledger_sequence, parse_paging_token
from ledgermill.operators.windows import SplitWindow, lag
from ledgermill.sources.landed import XLM_OPERATIONS

_ASSET_KEY = ("asset_code", "asset_issuer")
_TRUSTLINE_KEY = ("trustor", *_ASSET_KEY)


def stellar_asset_trustlines(spark: SparkSession, source: str) -> DataFrame:
    """Count the trustlines opened, closed and still open per asset and day.

    A successful ``change_trust`` leaves its trustline open if its limit is above zero.
    """
    changes = (
        XLM_OPERATIONS.read(spark, source)
        .filter((col("type") == "change_trust") & col("transaction_successful"))
        .dropna(subset=[*_TRUSTLINE_KEY, "trust_limit"])
        .select(
            *_TRUSTLINE_KEY,
            iso_date("created_at").alias("date"),
            parse_paging_token("paging_token").alias("token"),
            (parse_stellar_amount("trust_limit") > 0).alias("is_open"),
        )
        .distinct()
    )
    trustline_window = SplitWindow(
        _TRUSTLINE_KEY,
        ["date", "token"],
        struct("date", token_to_ledger_sequence("token")),
    )
    is_open = col("is_open")
    was_open = col("was_open").eqNullSafe(True)
    daily_counts = (
        trustline_window.apply(changes, was_open=lag("is_open"))
        .groupBy(*_ASSET_KEY, "date")
        .agg(
            count("*").alias("changes"),
            count_if(is_open & ~was_open).alias("opened"),
            count_if(was_open & ~is_open).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy(*_ASSET_KEY).orderBy("date")
    return daily_counts.withColumn(
        "trustlines", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )

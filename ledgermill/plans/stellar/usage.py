"""Stellar usage metrics: daily activity, payments, trading and account funding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from ledgermill.chains import STELLAR
from ledgermill.functions.amounts import parse_stellar_amount
from ledgermill.functions.columns import zero_if_null
from ledgermill.functions.times import iso_date, parse_iso_hour
from ledgermill.functions.tokens import parse_paging_token, token_order
from ledgermill.operators.daily import densify_daily
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.operators.links import find_roots
from ledgermill.plans.networks.usage import aggregate_daily_activity, build_usage_table
from ledgermill.sources.landed import XLM_OPERATIONS, XLM_TRADES, XLM_TRANSACTIONS

# Operation types, and the asset type of the network's native token.
_PAYMENT = "payment"
_PATH_PAYMENTS = ("path_payment_strict_receive", "path_payment_strict_send")
_CREATE_ACCOUNT = "create_account"
_NATIVE = "native"


def activity(landed: DataFrame) -> DataFrame:
    """Return each distinct transaction's ``date``, ``payer``, ``fee`` and ``successful`` flag."""
    return landed.select(
        "paging_token",
        iso_date("created_at").alias("date"),
        coalesce("fee_account", "source_account").alias("payer"),
        "successful",
        col("fee_charged").alias("fee"),
    ).distinct()


def _asset_id(prefix: str = "") -> Column:
    """Return ``native`` or ``code:issuer``, since asset codes are not unique across issuers."""
    id_parts = (
        coalesce(f"{prefix}asset_{field}", lit("")) for field in ("code", "issuer")
    )
    native_id = when(col(f"{prefix}asset_type") == _NATIVE, _NATIVE)
    return native_id.otherwise(concat_ws(":", *id_parts)).alias(f"{prefix}asset")


def _sum_volume(amount_col: str) -> Column:
    return zero_if_null(F.sum(parse_stellar_amount(amount_col))).cast("decimal(38,7)")


def _filter_successful_operations(operations: DataFrame, *types: str) -> DataFrame:
    return operations.filter(col("transaction_successful") & col("type").isin(*types))


def stellar_network_usage(spark: SparkSession, source: str) -> DataFrame:
    """Build the common daily usage table for Stellar. Its contract columns are null."""
    daily_activity = aggregate_daily_activity(
        activity(XLM_TRANSACTIONS.read(spark, source))
    )
    return build_usage_table(densify_daily(daily_activity), STELLAR)


def stellar_payment_volume(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate daily payment count, volume, senders and receivers by the asset received."""
    payments = _filter_successful_operations(
        XLM_OPERATIONS.read(spark, source), _PAYMENT, *_PATH_PAYMENTS
    ).select(
        "paging_token",
        iso_date("created_at").alias("date"),
        _asset_id(),
        (col("type") != _PAYMENT).alias("by_path"),
        "amount",
        "from_account",
        "to_account",
    )
    return (
        payments.distinct()
        .groupBy("date", "asset")
        .agg(
            count("*").alias("payments"),
            count_if("by_path").alias("path_payments"),
            _sum_volume("amount").alias("volume"),
            count_distinct("from_account").alias("senders"),
            count_distinct("to_account").alias("receivers"),
        )
    )


def stellar_trade_aggregations(spark: SparkSession, source: str) -> DataFrame:
    """Compute hourly OHLC bars and volumes per asset pair, using the latest fetch of each trade."""
    fetched_trades = XLM_TRADES.read(spark, source).select(
        parse_paging_token("paging_token").alias("token"),
        "paging_token",
        "fetched_for",
        _asset_id("base_"),
        _asset_id("counter_"),
        parse_iso_hour("ledger_close_time").alias("hour_start"),
        "base_amount",
        "counter_amount",
        try_divide("price.n", "price.d").alias("price"),
    )
    trades = deduplicate_by_key(
        fetched_trades, ["token", "paging_token"], prefer=desc("fetched_for")
    )
    sort_key = struct("token", token_order("paging_token"))
    base_volume = _sum_volume("base_amount")
    counter_volume = _sum_volume("counter_amount")
    return (
        trades.withColumn("priced_at", when(col("price").isNotNull(), sort_key))
        .groupBy("base_asset", "counter_asset", "hour_start")
        .agg(
            count("*").alias("trades"),
            base_volume.alias("base_volume"),
            counter_volume.alias("counter_volume"),
            try_divide(counter_volume.cast("double"), base_volume.cast("double")).alias(
                "average_price"
            ),
            min_by("price", "priced_at").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "priced_at").alias("close_price"),
        )
    )


def stellar_funding_roots(spark: SparkSession, source: str) -> DataFrame:
    """Trace each new account to its root funder, to distinguish organic addresses from farms.

    Only an account's first creation is used. Traversal continues through a funder only if it was
    created earlier, so accounts that were merged and recreated cannot form a cycle.
    """
    creations = _filter_successful_operations(
        XLM_OPERATIONS.read(spark, source), _CREATE_ACCOUNT
    )
    first_creations = (
        creations.dropna(subset=["account", "funder"])
        .withColumn("token", parse_paging_token("paging_token"))
        .groupBy(col("account").alias("node"))
        .agg(F.min("token").alias("born"), min_by("funder", "token").alias("parent"))
    )
    parents = first_creations.select(
        col("node").alias("parent"), col("born").alias("parent_born")
    )
    parent_is_root = coalesce(col("parent_born") >= col("born"), lit(True))
    edges = skew_safe_join(first_creations, parents, ["parent"], "left").withColumn(
        "parent_is_root", parent_is_root
    )
    account_roots = find_roots(edges)
    tree_sizes = account_roots.groupBy("root").agg(count("*").alias("family_size"))
    return skew_safe_join(account_roots, tree_sizes, ["root"]).select(
        col("node").alias("account"),
        col("parent").alias("funder"),
        col("root").alias("root_account"),
        "depth",
        "family_size",
    )

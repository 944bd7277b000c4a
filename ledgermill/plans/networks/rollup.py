"""Cross-network metrics for XRP, Hedera and Stellar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    trunc,
    when,
)

from ledgermill.chains import HEDERA, STELLAR, XRP
from ledgermill.functions.amounts import base_units_to_tokens, to_decimal
from ledgermill.functions.columns import zero_if_null
from ledgermill.operators.daily import with_first_date
from ledgermill.operators.nested import union_by_name
from ledgermill.plans.hedera import usage as hedera
from ledgermill.plans.stellar import usage as stellar
from ledgermill.plans.xrp import models as xrp
from ledgermill.plans.xrp.build import read_parsed
from ledgermill.sinks.tables import write_table
from ledgermill.sources.landed import HBAR_TRANSACTIONS, XLM_TRANSACTIONS
from ledgermill.workspace import output_folder

GRAINS = ("day", "week", "month")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This sketch size keeps the normalized rank error below about 0.1%.
_SKETCH_SIZE = 4096


def _read_activity(spark: SparkSession, source: str) -> DataFrame:
    """Read each transaction's ``network``, ``date``, ``payer``, ``fee`` and success flag.

    An XRP row without a hash still has a payer and a fee, but is not ``counted`` as a transaction.
    """
    has_hash = col("hash").isNotNull()
    activity_by_network = {
        XRP: read_parsed(spark, source).select(
            "date",
            when(xrp.spends_fee(), col("account")).alias("payer"),
            (has_hash & xrp.succeeded()).alias("successful"),
            "fee",
            has_hash.alias("counted"),
        ),
        HEDERA: hedera.select_activity(HBAR_TRANSACTIONS.read(spark, source)),
        STELLAR: stellar.activity(XLM_TRANSACTIONS.read(spark, source)),
    }
    labelled = (
        df.withColumn("network", lit(network.name))
        for network, df in activity_by_network.items()
    )
    return union_by_name(labelled).fillna(True, "counted")


def network_usage_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate usage of the three networks by day, week and month, and write it to one table.

    Transactions are read once and pre-aggregated by address and day; all grains reuse that result.
    """
    daily_by_payer = (
        _read_activity(spark, source)
        .groupBy("network", "payer", "date")
        .agg(
            count_if("counted").alias("total_transactions"),
            count_if("successful").alias("successful_transactions"),
            F.sum(to_decimal("fee")).alias("fees"),
        )
    )
    periods = (
        struct(
            lit(grain).alias("grain"),
            (col("date") if grain == "day" else trunc("date", grain)).alias(
                "period_start"
            ),
        )
        for grain in GRAINS
    )
    new_payer = when(col("date") == col("first_date"), col("payer"))
    fees_by_network = (
        when(
            col("network") == network.name,
            base_units_to_tokens(
                zero_if_null(F.sum("fees")), network.fee_decimals
            ).cast("decimal(38,8)"),
        )
        for network in (XRP, HEDERA, STELLAR)
    )
    rollup = (
        with_first_date(daily_by_payer, "network", "payer")
        .select("*", inline(array(*periods)))
        .groupBy("network", "grain", "period_start")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("successful_transactions").alias("successful_transactions"),
            coalesce(*fees_by_network).alias("transaction_fees"),
            count_distinct("payer").alias("active_addresses"),
            count(new_payer).alias("new_addresses"),
        )
    )
    return write_table(
        rollup, f"{output_folder(spark, output, 'networks')}/usage_rollup"
    )


def approx_fee_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each network's daily median and tail fees, in base units.

    The KLL sketch stores fees as integers, so every estimate is an observed fee value.
    """
    estimates = (
        kll_sketch_get_quantile_bigint("sketch", lit(quantile)).alias(name)
        for name, quantile in QUANTILES.items()
    )
    return (
        _read_activity(spark, source)
        .filter(col("fee").isNotNull())
        .groupBy("network", "date")
        .agg(
            count("*").alias("fee_count"),
            F.min("fee").alias("min_fee"),
            F.max("fee").alias("max_fee"),
            kll_sketch_agg_bigint("fee", _SKETCH_SIZE).alias("sketch"),
        )
        .select("network", "date", "fee_count", "min_fee", "max_fee", *estimates)
    )

"""XRP address cohort retention and rolling active address counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from ledgermill.operators.daily import densify_daily
from ledgermill.plans.xrp.build import read_parsed
from ledgermill.plans.xrp.models import spends_fee

WINDOW_DAYS = (1, 7, 30)

# 2^15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def xrp_address_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new addresses. Weeks start on Monday.

    Each account's collected set is bounded by the number of weeks, regardless of transaction count.
    """
    transactions = read_parsed(spark, source).filter(
        spends_fee() & col("account").isNotNull()
    )
    accounts = transactions.groupBy("account").agg(
        collect_set(trunc("date", "week")).alias("weeks")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_addresses").over(Window.partitionBy("cohort_week"))
    return (
        accounts.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_addresses"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_addresses") / col("cohort_size"))
    )


def approx_active_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Estimate active addresses over trailing 1-, 7- and 30-day windows ending on each date.

    Each day is aggregated into one HyperLogLog sketch, so windows merge sketches, not account sets.
    """
    # Hash the account because sketches ignore the empty string, which counts as an account here.
    sender_hash = when(spends_fee() & col("account").isNotNull(), xxhash64("account"))
    sketches = read_parsed(spark, source).groupBy("date")
    sketches = densify_daily(
        sketches.agg(hll_sketch_agg(sender_hash, _SKETCH_BITS).alias("sketch"))
    )
    estimates = (
        struct(
            lit(days).alias("span_days"),
            hll_sketch_estimate(
                hll_union_agg("sketch").over(
                    Window.orderBy("date").rowsBetween(1 - days, 0)
                )
            ).alias("active_addresses"),
        )
        for days in WINDOW_DAYS
    )
    return sketches.withColumn("spans", array(*estimates)).select(
        "date", inline("spans")
    )

"""The daily usage table published for every network, and its data quality tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from ledgermill.chains import Network
from ledgermill.functions.amounts import base_units_to_tokens, to_decimal
from ledgermill.functions.columns import zero_if_null
from ledgermill.operators.daily import with_first_date
from ledgermill.operators.quality import (
    ColumnTest,
    UniqueTest,
    accepted_range,
    accepted_values,
    not_null,
)

_ACTIVITY_METRICS = (
    "active_addresses",
    "new_addresses",
    "returning_addresses",
    "total_transactions",
    "successful_transactions",
    "unsuccessful_transactions",
)
_CONTRACT_METRICS = (
    "active_contracts",
    "total_contract_calls",
    "new_contracts_called",
    "returning_contracts_called",
    "unique_contract_callers",
    "new_contracts_deployed",
)


def aggregate_daily_activity(
    transactions: DataFrame, **payer_conditions: Column
) -> DataFrame:
    """Aggregate ``date, payer, successful, fee`` rows to daily address, transaction and fee totals.

    Each entry in ``payer_conditions`` adds a column counting the payers that meet it at least once
    that day. Rows are pre-aggregated by payer and day before the shuffle to limit hot-key skew.
    """
    daily_by_payer = transactions.groupBy("payer", "date").agg(
        count("*").alias("transactions"),
        count_if("successful").alias("successes"),
        F.sum(to_decimal("fee")).alias("fees"),
        *(
            bool_or(condition).alias(name)
            for name, condition in payer_conditions.items()
        ),
    )
    new_payer = when(col("date") == col("first_date"), col("payer"))
    return (
        with_first_date(daily_by_payer, "payer")
        .groupBy("date")
        .agg(
            count("payer").alias("active_addresses"),
            count(new_payer).alias("new_addresses"),
            F.sum("transactions").alias("total_transactions"),
            F.sum("successes").alias("successful_transactions"),
            F.sum("fees").alias("fees"),
            *(count_if(name).alias(name) for name in payer_conditions),
        )
    )


def build_usage_table(daily: DataFrame, network: Network) -> DataFrame:
    """Project daily totals onto the published 17-column schema.

    ``daily`` has the columns from ``aggregate_daily_activity`` and the contract metrics that the
    network supports; unsupported metrics become typed nulls. Null values in supported metrics are
    published as 0, as are differences with a null operand.
    """
    daily = daily.withColumns(
        {
            "returning_addresses": col("active_addresses") - col("new_addresses"),
            "unsuccessful_transactions": (
                col("total_transactions") - col("successful_transactions")
            ),
        }
    )

    def build_metric_column(name: str) -> Column:
        return (
            (zero_if_null(name) if name in daily.columns else lit(None))
            .cast("bigint")
            .alias(name)
        )

    return daily.select(
        "date",
        *network_labels(network),
        *map(build_metric_column, _ACTIVITY_METRICS),
        base_units_to_tokens(zero_if_null("fees"), network.fee_decimals).alias(
            "transaction_fees"
        ),
        lit(network.fee_token).alias("transaction_fee_token"),
        *map(build_metric_column, _CONTRACT_METRICS),
    )


def network_labels(network: Network) -> list[Column]:
    """Return the literal ``network`` and ``slug`` columns of a daily table."""
    return [lit(network.name).alias("network"), lit(network.slug).alias("slug")]


def daily_table_tests(network: Network) -> list[ColumnTest]:
    """Return the data quality tests shared by all of a network's daily tables."""
    return [
        UniqueTest("date"),
        not_null("date"),
        accepted_values("network", [network.name]),
        accepted_values("slug", [network.slug]),
    ]


def usage_tests(network: Network) -> list[ColumnTest]:
    """Return the data quality tests for the usage table of a network that supports contracts."""
    metrics = (
        *_ACTIVITY_METRICS,
        "transaction_fees",
        "active_contracts",
        "new_contracts_deployed",
    )
    return [
        *daily_table_tests(network),
        accepted_values("transaction_fee_token", [network.fee_token]),
        *(not_null(metric) for metric in metrics),
        *(accepted_range(metric, minimum=0) for metric in metrics),
    ]

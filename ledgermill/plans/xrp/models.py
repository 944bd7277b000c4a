"""XRP models, implemented as DataFrame transformations.

The ledger has no contracts, so escrows are used as a proxy. The usage table has two versions.
The legacy rules preserve backward compatibility with previously published series:

* new addresses include accounts that only sent validator-list updates and are never active;
* returning addresses are 0 on days with no new addresses, and unsuccessful transactions are 0 on
  days with no successful transactions;
* the escrow balance is updated and reported only on days with both an escrow open and a close.

The corrected rules remove these three exceptions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, when

from ledgermill.chains import XRP
from ledgermill.functions.amounts import to_decimal
from ledgermill.functions.columns import with_pushdown_barrier, zero_if_null, within
from ledgermill.functions.json import parse_json_object
from ledgermill.functions.times import close_date
from ledgermill.operators.daily import date_spine, densify_daily, running_total
from ledgermill.plans.networks.usage import network_labels, build_usage_table

# The ledger's success result code and the transaction types that the metrics filter on.
SUCCESS = "tesSUCCESS"
VALIDATOR_LIST_UPDATE = "UNLModify"
ESCROW_OPEN_TYPES = ("EscrowCreate",)
ESCROW_CLOSE_TYPES = ("EscrowCancel", "EscrowFinish")

PARSED_SCHEMA = """
    date date, hash string, account string, transaction_result string, transaction_type string,
    fee bigint
"""

# The ledger has no validator data, so these consensus metrics are always null.
_CONSENSUS_METRICS = {
    "total_validators": "bigint",
    "total_block_producers": "bigint",
    "total_stake": "decimal(38,6)",
    "stake_token": "string",
    "estimated_nakamoto_coefficient": "bigint",
}


def parse_transactions(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw rows into the schema all models use, dropping rows with unparseable close times."""
    meta_data = parse_json_object("meta_data", "TransactionResult string")
    dated_df = raw_df.withColumn(
        "date", with_pushdown_barrier(close_date("close_time_human"))
    )
    return dated_df.filter(col("date").isNotNull()).select(
        "date",
        "hash",
        "account",
        meta_data["TransactionResult"].alias("transaction_result"),
        "transaction_type",
        "fee",
        *extra_cols,
    )


def find_unparseable_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``parse_transactions`` drops."""
    return raw_df.filter(close_date("close_time_human").isNull())


def succeeded(types: tuple[str, ...] | None = None) -> Column:
    """Return a predicate for successful transactions, optionally restricted to ``types``."""
    is_success = col("transaction_result") == SUCCESS
    return (
        is_success
        if types is None
        else col("transaction_type").isin(*types) & is_success
    )


def spends_fee() -> Column:
    """Return a predicate for fee-paying transactions, whose senders count as active.

    Validator-list updates are issued by the network and pay no fee.
    """
    return col("transaction_type") != VALIDATOR_LIST_UPDATE


def _count_hashes(condition: Column) -> Column:
    """Count non-null hashes in rows matching ``condition``, or return null if no rows match."""
    return F.sum(when(condition, col("hash").isNotNull().cast("int")))


def additive_aggregates() -> list[Column]:
    """Return aggregates that can be summed across disjoint subsets of a day's rows.

    All except ``total_transactions`` are null when no rows match.
    """
    return [
        count("hash").alias("total_transactions"),
        _count_hashes(succeeded()).alias("successful_transactions"),
        _count_hashes(succeeded(ESCROW_OPEN_TYPES)).alias("created"),
        _count_hashes(succeeded(ESCROW_CLOSE_TYPES)).alias("closed"),
        F.sum(to_decimal("fee")).alias("fees"),
    ]


def daily_totals(transactions_df: DataFrame) -> DataFrame:
    """Compute ``additive_aggregates`` and ``active_addresses`` per day in a single pass."""
    sender_count = count_distinct(when(spends_fee(), col("account")))
    active_addresses = when(bool_or(spends_fee()), sender_count).alias(
        "active_addresses"
    )
    return transactions_df.groupBy("date").agg(*additive_aggregates(), active_addresses)


def aggregate_account_activity(transactions_df: DataFrame) -> DataFrame:
    """Compute ``additive_aggregates`` by ``date`` and active ``account``.

    Transactions that pay no fee are grouped under a null account.
    """
    account = when(spends_fee(), col("account")).alias("account")
    return transactions_df.groupBy("date", account).agg(*additive_aggregates())


def first_seen(transactions_df: DataFrame, corrected: bool = False) -> DataFrame:
    """Return the earliest ``date`` for each ``account``."""
    senders_df = transactions_df.filter(col("account").isNotNull())
    if corrected:
        senders_df = senders_df.filter(spends_fee())
    return senders_df.groupBy("account").agg(F.min("date").alias("date"))


def new_addresses(first_seen_df: DataFrame) -> DataFrame:
    """Count the accounts first seen on each day."""
    return first_seen_df.groupBy("date").agg(count("*").alias("new_addresses"))


def paired_escrow_changes(transactions_df: DataFrame) -> DataFrame:
    """Return the net ``daily_change`` in open escrows for days with both opens and closes."""
    escrows_df = transactions_df.filter(
        col("transaction_type").isin(*ESCROW_OPEN_TYPES, *ESCROW_CLOSE_TYPES)
    )
    daily_df = escrows_df.groupBy("date").agg(*additive_aggregates())
    net_change = col("created") - col("closed")
    return daily_df.filter(net_change.isNotNull()).select(
        "date", net_change.alias("daily_change")
    )


def with_escrow_balance(totals_df: DataFrame, corrected: bool) -> DataFrame:
    """Add ``active_contracts``, the running balance of open escrows, to daily totals."""
    if corrected:
        balance = running_total(zero_if_null("created") - zero_if_null("closed"))
    else:
        net_change = col("created") - col("closed")
        balance = when(net_change.isNotNull(), running_total(net_change))
    return totals_df.withColumn("active_contracts", balance)


def network_usage(
    *daily_dfs: DataFrame,
    corrected: bool,
    start: date | None = None,
    end: date | None = None
) -> DataFrame:
    """Build the usage table from the outputs of ``daily_totals`` and ``new_addresses``.

    The escrow balance is derived here unless an input already has ``active_contracts``. History
    before ``start`` still counts towards the balance.
    """
    daily_df = densify_daily(*daily_dfs, start=start, end=end)
    if "active_contracts" not in daily_df.columns:
        daily_df = with_escrow_balance(daily_df, corrected)
    if corrected:
        daily_df = daily_df.fillna(0, ["new_addresses", "successful_transactions"])
    daily_df = daily_df.withColumnRenamed("created", "new_contracts_deployed")
    return build_usage_table(daily_df.filter(within("date", start, end)), XRP).orderBy(
        "date"
    )


def build_consensus_table(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Build the consensus table on a date spine that defaults to the date range of ``df``."""
    metrics = (
        lit(None).cast(dtype).alias(name) for name, dtype in _CONSENSUS_METRICS.items()
    )
    spine_df = date_spine(df, start, end)
    return spine_df.select("date", *network_labels(XRP), *metrics).orderBy("date")

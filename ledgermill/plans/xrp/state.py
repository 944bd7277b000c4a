"""Persisted XRP models and the steps that incrementally update them for each run.

Each step writes only new or changed rows and reads its own table as it was before the run. This
makes steps idempotent, so a run that fails between table writes can safely be retried.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    flatten,
    least,
    lit,
    stack,
    struct,
)

from ledgermill.functions.columns import zero_if_null
from ledgermill.operators.daily import densify_daily, running_total
from ledgermill.plans.xrp import models
from ledgermill.sinks.runs import RunTable

TOTALS_SCHEMA = """
    date date, total_transactions bigint, successful_transactions bigint, created bigint,
    closed bigint, fees decimal(29,0), active_addresses bigint
"""


class Run(NamedTuple):
    """A run's sequence number and source load number."""

    number: int
    load_no: int


class AppendOnlyModels:
    """Legacy models: each run appends dates after the high-water mark and never updates rows.

    This is cheap, but partially loaded days stay incomplete and late-arriving rows are dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.transactions = RunTable(
            spark,
            f"{folder}/transactions",
            models.PARSED_SCHEMA,
            partition="date",
            snapshots=False,
        )
        self.totals = RunTable(
            spark, f"{folder}/daily_totals", f"{TOTALS_SCHEMA}, load_no int"
        )
        self.first_seen = RunTable(
            spark, f"{folder}/first_seen", "account string, date date, load_no int"
        )
        self.new_addresses = RunTable(
            spark, f"{folder}/new_addresses", "date date, new_addresses bigint"
        )
        self.balance = RunTable(
            spark, f"{folder}/active_contracts", "date date, active_contracts bigint"
        )

    def extend_transactions(self, run: Run, parsed_df: DataFrame) -> DataFrame:
        """Append transactions for new dates and return the written rows."""
        self.transactions.write(
            run.number, _after_last_date(parsed_df, self.transactions)
        )
        return self.transactions.read_runs(run.number)

    def extend_totals(self, run: Run, parsed_df: DataFrame) -> None:
        """Append daily totals for new dates."""
        totals_df = models.daily_totals(_after_last_date(parsed_df, self.totals))
        self.totals.write(run.number, totals_df.withColumn("load_no", lit(run.load_no)))

    def extend_first_seen(self, run: Run, appended_df: DataFrame) -> None:
        """Append accounts not yet in the lookup. Null accounts never block other inserts."""
        existing_df = self.first_seen.read(before=run.number)
        new_df = models.first_seen(appended_df).join(
            existing_df, "account", "left_anti"
        )
        self.first_seen.write(
            run.number, new_df.withColumn("load_no", lit(run.load_no))
        )

    def extend_new_addresses(self, run: Run) -> None:
        """Append daily counts of the accounts inserted by this run."""
        inserted_df = self.first_seen.read_runs(run.number)
        self.new_addresses.write(run.number, models.new_addresses(inserted_df))

    def advance_balance(self, run: Run) -> None:
        """Initialize the escrow balance table if empty; otherwise append at most the next day.

        An empty table means no earlier run had a qualifying day, so only this run's rows are read.
        """
        transactions_df = self.transactions.read_runs(run.number)
        opening_balance = 0
        if (
            latest_row := self.balance.read(before=run.number)
            .orderBy(desc("date"))
            .first()
        ):
            next_date = latest_row.date + timedelta(days=1)
            opening_balance = latest_row.active_contracts
            transactions_df = self.transactions.read_partition(
                next_date, before=run.number + 1
            )
        changes_df = models.paired_escrow_changes(transactions_df)
        balance = running_total("daily_change") + opening_balance
        self.balance.write(
            run.number, changes_df.withColumn("active_contracts", balance)
        )


def _after_last_date(parsed_df: DataFrame, table: RunTable) -> DataFrame:
    max_date = _last_date(table)
    return parsed_df if max_date is None else parsed_df.filter(col("date") > max_date)


def _last_date(table: RunTable) -> date | None:
    """Return the table's latest date, or None if it is empty.

    Dates increase across runs, so only the latest non-empty run needs to be read.
    """
    for run_no in reversed(table.runs()):
        if max_date := table.read_runs(run_no).agg(F.max("date")).first()[0]:
            return max_date
    return None


class RevisedModels:
    """Corrected models: each run upserts all affected rows, so the result matches a full build."""

    def __init__(self, spark: SparkSession, folder: str):
        self.account_days = RunTable(
            spark,
            f"{folder}/account_days",
            "date date, account string",
            snapshots=False,
        )
        self.totals = RunTable(
            spark,
            f"{folder}/daily_totals",
            f"{TOTALS_SCHEMA}, load_no int, runs array<int>",
            key="date",
        )
        self.first_seen = RunTable(
            spark,
            f"{folder}/first_seen",
            "account string, date date, previous_date date, inserted_load_no int, load_no int",
            key="account",
        )
        self.new_addresses = RunTable(
            spark,
            f"{folder}/new_addresses",
            "date date, new_addresses bigint",
            key="date",
        )
        self.balance = RunTable(
            spark,
            f"{folder}/active_contracts",
            "date date, created bigint, closed bigint, active_contracts bigint",
            key="date",
        )

    def record_account_days(self, run: Run, activity_df: DataFrame) -> DataFrame:
        """Write and return the (date, active account) pairs not seen in earlier runs.

        Deduplicating pairs makes daily distinct counts additive, so late-arriving rows never force
        a rescan of the day's transactions. The ``runs`` column in the totals lists the runs that
        contain each date's pairs, so only those run folders are read.
        """
        affected_days = (
            self.totals.read(before=run.number, keys=activity_df)
            .select("date", "runs")
            .collect()
        )
        existing_df = self.account_days.read_runs(
            *{run_no for day in affected_days for run_no in day.runs}
        )
        existing_df = existing_df.filter(
            col("date").isin([day.date for day in affected_days])
        )
        new_df = activity_df.dropna(subset="account").join(
            existing_df, ["date", "account"], "left_anti"
        )
        self.account_days.write(run.number, new_df.sortWithinPartitions("date"))
        return self.account_days.read_runs(run.number)

    def merge_totals(
        self, run: Run, activity_df: DataFrame, new_account_days_df: DataFrame
    ) -> None:
        """Add the run's ``aggregate_account_activity`` output to the affected daily totals."""
        account_day_cols = lit(1).alias("active_addresses"), lit([run.number]).alias(
            "runs"
        )
        deltas_df = activity_df.drop("account").withColumn("load_no", lit(run.load_no))
        deltas_df = deltas_df.unionByName(
            new_account_days_df.select("date", *account_day_cols),
            allowMissingColumns=True,
        )
        agg_overrides = {
            "load_no": F.max("load_no"),
            "runs": flatten(collect_set("runs")),
        }
        self.totals.write(
            run.number, _apply_deltas(self.totals, run, deltas_df, **agg_overrides)
        )

    def merge_first_seen(self, run: Run, first_seen_df: DataFrame) -> None:
        """Insert new accounts and update existing ones when an earlier date arrives.

        ``first_seen_df`` must have one date per account. Ties are broken by the lowest load number,
        regardless of arrival order.
        """
        existing_df = self.first_seen.read(before=run.number, keys=first_seen_df)
        existing_df = existing_df.select(
            "account", struct("date", "load_no").alias("old"), "inserted_load_no"
        )
        load_no = lit(run.load_no).alias("load_no")
        earliest = least(struct("date", load_no), "old")
        inserted_load_no = least(load_no, "inserted_load_no")
        changed_df = first_seen_df.join(existing_df, "account", "left").filter(
            ~earliest.eqNullSafe(col("old"))
            | (inserted_load_no != col("inserted_load_no"))
        )
        updates = {
            "date": earliest.date,
            "load_no": earliest.load_no,
            "inserted_load_no": inserted_load_no,
        }
        updates["previous_date"] = col("old.date")
        self.first_seen.write(run.number, changed_df.withColumns(updates))

    def merge_new_addresses(self, run: Run) -> None:
        """Update counts for each changed account: +1 on its new first-seen date, -1 on the old."""
        deltas = stack(lit(2), "date", lit(1), "previous_date", lit(-1))
        deltas_df = self.first_seen.read_runs(run.number).select(
            deltas.alias("date", "new_addresses")
        )
        self.new_addresses.write(
            run.number, _apply_deltas(self.new_addresses, run, deltas_df.dropna())
        )

    def revise_balance(self, run: Run, parsed_df: DataFrame) -> None:
        """Recompute the escrow balance from the run's earliest date, filling any earlier gaps."""
        deltas_df = parsed_df.groupBy("date").agg(*models.additive_aggregates())
        deltas_df = deltas_df.select(
            "date",
            col("created").alias("more_created"),
            col("closed").alias("more_closed"),
            lit(1).alias("touched"),
        )
        daily_df = densify_daily(
            self.balance.read(before=run.number), deltas_df
        ).select(
            "date",
            (zero_if_null("created") + zero_if_null("more_created")).alias("created"),
            (zero_if_null("closed") + zero_if_null("more_closed")).alias("closed"),
            (col("active_contracts").isNull() | (running_total("touched") > 0)).alias(
                "revised"
            ),
        )
        balance_df = models.with_escrow_balance(daily_df, corrected=True)
        self.balance.write(run.number, balance_df.filter("revised"))


def _apply_deltas(
    table: RunTable, run: Run, deltas_df: DataFrame, **agg_overrides: Column
) -> DataFrame:
    """Add deltas to the stored values, returning only the affected dates.

    Columns are summed unless ``agg_overrides`` specifies a different aggregate.
    """
    existing_df = table.read(before=run.number).select(
        *deltas_df.columns, lit(False).alias("changed")
    )
    agg_exprs = (
        agg_overrides.get(name, F.sum(name)).alias(name)
        for name in deltas_df.drop("date").columns
    )
    return (
        existing_df.unionByName(deltas_df.withColumn("changed", lit(True)))
        .groupBy("date")
        .agg(*agg_exprs, bool_or("changed").alias("changed"))
        .filter("changed")
    )

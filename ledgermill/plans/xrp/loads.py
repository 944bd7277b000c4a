"""Assign landed XRP loads to runs so that every row is processed exactly once.

A load may arrive as multiple files at different times. Each folder of incremental tables therefore
has a ``deliveries`` table that maps each (load, file) pair to a run. It is written before a run
starts and is shared by all tables in the folder.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from ledgermill.plans.xrp import models
from ledgermill.plans.xrp.state import Run
from ledgermill.sinks.runs import RunTable
from ledgermill.sources.landed import XRP_TRANSACTIONS

_DELIVERY_SCHEMA = "load_no int, file string, row_count bigint, run_no int"


class RewrittenLoadError(RuntimeError):
    """A load's row count increase does not match its new files, so new rows cannot be isolated."""


class _Delivery(NamedTuple):
    load_no: int
    file: str
    row_count: int
    run_no: int = 0


def pending_runs(
    target: RunTable, source: str, at_once: bool
) -> Iterator[tuple[Run, DataFrame]]:
    """Yield each run that the target has not yet processed, along with its parsed rows.

    Each load with new data gets its own run, in ascending order. With ``at_once``, all new data
    goes into a single run.
    """
    raw_df = XRP_TRANSACTIONS.read(target.spark, source)
    landed = [
        _Delivery(*row)
        for row in raw_df.groupBy("load_no", _relative_file_path()).count().collect()
    ]
    table = RunTable(
        target.spark, f"{target.path.rpartition('/')[0]}/deliveries", _DELIVERY_SCHEMA
    )
    planned = [_Delivery(*row) for row in table.read().collect()]
    if new_deliveries := _plan_deliveries(landed, planned, at_once):
        rows = pa.Table.from_pylist([delivery._asdict() for delivery in new_deliveries])
        table.write(
            new_deliveries[0].run_no, target.spark.createDataFrame(rows).coalesce(1)
        )

    deliveries_by_run = defaultdict(list)
    last_completed_run = max(target.runs(), default=0)
    for delivery in planned + new_deliveries:
        if delivery.run_no > last_completed_run:
            deliveries_by_run[delivery.run_no].append(delivery)
    for run_no, deliveries in sorted(deliveries_by_run.items()):
        rows = raw_df.filter(_delivery_filter(deliveries, _count_rows_by_load(landed)))
        yield Run(run_no, max(deliveries).load_no), models.parse_transactions(rows)


def _relative_file_path() -> Column:
    """Return a row's file path relative to the table, which is stable if the source is moved."""
    return substring_index("_metadata.file_path", XRP_TRANSACTIONS.path(""), -1)


def _count_rows_by_load(deliveries: Iterable[_Delivery]) -> Counter[int]:
    row_counts: Counter[int] = Counter()
    for delivery in deliveries:
        row_counts[delivery.load_no] += delivery.row_count
    return row_counts


def _plan_deliveries(
    landed: list[_Delivery], planned: list[_Delivery], at_once: bool
) -> list[_Delivery]:
    """Assign runs to new files in loads that gained rows. Ignore file changes in other loads."""
    row_deltas = _count_rows_by_load(landed) - _count_rows_by_load(planned)
    planned_keys = {d[:2] for d in planned}
    new_deliveries = sorted(
        d for d in landed if d.load_no in row_deltas and d[:2] not in planned_keys
    )
    new_row_counts = _count_rows_by_load(new_deliveries)
    if rewritten := [
        load for load in row_deltas if new_row_counts[load] != row_deltas[load]
    ]:
        raise RewrittenLoadError(
            f"Loads {rewritten} were rewritten. Build into a new output."
        )
    next_run_no = max((d.run_no for d in planned), default=0) + 1
    run_by_load = {
        load: next_run_no + (0 if at_once else offset)
        for offset, load in enumerate(sorted(row_deltas))
    }
    return [d._replace(run_no=run_by_load[d.load_no]) for d in new_deliveries]


def _delivery_filter(
    deliveries: list[_Delivery], landed_counts: Counter[int]
) -> Column:
    """Build a predicate for rows in ``deliveries``. Only partial loads need a file path filter."""
    row_counts = _count_rows_by_load(deliveries)
    complete_loads = [
        load for load in row_counts if row_counts[load] == landed_counts[load]
    ]
    predicate = col("load_no").isin(complete_loads)
    for load in row_counts.keys() - complete_loads:
        file_paths = [d.file for d in deliveries if d.load_no == load]
        predicate |= (col("load_no") == load) & _relative_file_path().isin(file_paths)
    return col("load_no").isin(list(row_counts)) & predicate

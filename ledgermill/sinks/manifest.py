"""Manifest that tracks which ranges in an output folder have been fully written."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgermill.sinks.ranges import RANGE, collect_partition_values
from ledgermill.sinks.tables import append_writer, read_table

_METRIC_COLUMNS = ("heights", "undeclared", "unserved")
_SCHEMA = f"{RANGE} bigint, run_no int, done boolean" + "".join(
    f", {name} bigint" for name in _METRIC_COLUMNS
)


class Manifest:
    """Per-run interface to an append-only range log. A range's latest entry determines its status.

    Parquet has no atomic multi-table commit, so readers that need complete ranges should use
    ``done``. Ingested ranges also record metrics: counts of ``heights``, ``undeclared`` rows and
    ``unserved`` requests.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._path = f"{output}/manifest"
        self.run_no: int = (self._entries().agg(F.max("run_no")).first()[0] or 0) + 1

    def done(self, *metric_cols: str) -> DataFrame:
        """Return each completed ``range_start`` with its latest ``run_no`` and ``metric_cols``."""
        latest_entry = F.max(struct("run_no", "done", *metric_cols)).alias("last")
        latest_df = self._entries().groupBy(RANGE).agg(latest_entry)
        return latest_df.filter(col("last.done")).select(RANGE, "last.*").drop("done")

    def unfinished(self, ranges_df: DataFrame) -> DataFrame:
        """Return the ranges in ``ranges_df`` that are not marked complete."""
        return ranges_df.join(self.done(), RANGE, "left_anti")

    @contextmanager
    def writing(self, ranges_df: DataFrame) -> Iterator[None]:
        """Mark the ranges as in progress on entry and as complete if the block succeeds."""
        self.begin(ranges_df)
        yield
        self.finish(ranges_df)

    def begin(self, ranges_df: DataFrame) -> None:
        """Mark the ranges as in progress, even if they were previously complete."""
        self._append(ranges_df, done=False)

    def finish(self, ranges_df: DataFrame) -> None:
        """Mark the ranges as complete, recording any metric columns in ``ranges_df``."""
        self._append(ranges_df, done=True)

    def _entries(self) -> DataFrame:
        return read_table(self._spark, self._path, _SCHEMA)

    def _append(self, ranges_df: DataFrame, done: bool) -> None:
        status_cols = lit(self.run_no).alias("run_no"), lit(done).alias("done")
        metric_cols = [name for name in _METRIC_COLUMNS if name in ranges_df.columns]
        append_writer(ranges_df.select(RANGE, *status_cols, *metric_cols)).parquet(
            self._path
        )


def iter_range_batches(ranges_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield consecutive batches of ranges in ascending order for sequential processing."""
    for range_starts in batched(
        sorted(map(int, collect_partition_values(ranges_df))), batch_size
    ):
        yield ranges_df.filter(col(RANGE).between(range_starts[0], range_starts[-1]))

"""Incremental tables stored as one folder per run or micro-batch."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from ledgermill import files
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.sinks.tables import (
    SUCCESS_MARKER,
    is_complete,
    read_folders,
    save_table,
)

# Number of runs between full snapshots, which limit how many folders a read has to open.
SNAPSHOT_EVERY = 32


@dataclass(frozen=True)
class RunTable:
    """A table stored as ``run=<n>`` folders, each holding that run's inserts and updates.

    A run is committed once its folder has Spark's success marker, so an interrupted run leaves the
    previous version readable and a committed run is never rewritten. With a ``key``, a row replaces
    rows from earlier runs with the same key; without one, the table is append-only. Disable
    ``snapshots`` for tables that are never read in full.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str | None = None
    partition: str | None = None
    snapshots: bool = True

    def runs(self) -> list[int]:
        """Return the committed run numbers in ascending order."""
        return self._finished(self.path)

    def write(self, run: int, df: DataFrame) -> None:
        """Write a run's new and updated rows, unless the run is already committed."""
        run_path = f"{self.path}/run={run}"
        if is_complete(self.spark, run_path):
            return
        save_table(df.to(StructType.fromDDL(self.schema)), run_path, self.partition)
        if (
            self.snapshots
            and len(self._since_snapshot(before=run + 1)[1]) >= SNAPSHOT_EVERY
        ):
            save_table(self.read(before=run + 1), f"{self.path}_snapshots/run={run}")

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` the given run.

        ``keys`` filters a keyed table to the matching keys before row versions are deduplicated.
        """
        snapshot_runs, delta_runs = self._since_snapshot(before)
        df = self._read(self.path, delta_runs)
        if snapshot_runs:
            df = df.unionByName(self._read(f"{self.path}_snapshots", snapshot_runs))
        if keys is not None:
            df = df.join(keys, self.key, "left_semi")
        if self.key and len(snapshot_runs + delta_runs) > 1:
            df = deduplicate_by_key(df, [self.key], prefer=desc("run"))
        return df.select(*self._columns())

    def read_runs(self, *runs: int) -> DataFrame:
        """Read the rows written by the given committed runs."""
        return self._read(self.path, runs).select(*self._columns())

    def read_partition(self, value: object, before: int) -> DataFrame:
        """Read one partition from the runs ``before`` the given run. All must be committed."""
        folders = files.glob_paths(
            self.spark, f"{self.path}/run=*/{self.partition}={value}"
        )
        df = read_folders(self.spark, self.path, folders, f"{self.schema}, run bigint")
        return df.filter(col("run") < before).select(*self._columns())

    def _finished(self, path: str, before: int | None = None) -> list[int]:
        markers = files.glob_paths(self.spark, f"{path}/run=*/{SUCCESS_MARKER}")
        runs = (int(marker.split("/")[-2].removeprefix("run=")) for marker in markers)
        return sorted(run for run in runs if before is None or run < before)

    def _since_snapshot(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the run numbers of the latest snapshot, if any, and of the runs after it."""
        snapshot = self._finished(f"{self.path}_snapshots", before)[-1:]
        return snapshot, [
            run for run in self._finished(self.path, before) if [run] > snapshot
        ]

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _read(self, path: str, runs: Iterable[int]) -> DataFrame:
        folders = [f"{path}/run={run}" for run in runs]
        return read_folders(self.spark, path, folders, f"{self.schema}, run bigint")

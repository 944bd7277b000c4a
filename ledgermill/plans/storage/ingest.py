"""Ingestion logic shared by both chains: range selection, table writes and run summaries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, size

from ledgermill import files
from ledgermill.chains import Chain
from ledgermill.functions.columns import zero_if_null, within
from ledgermill.operators.nested import union_by_name
from ledgermill.sinks.manifest import Manifest
from ledgermill.sinks.ranges import RANGE, SplitPoints, read_partitions, store_ranges
from ledgermill.sinks.reports import write_report
from ledgermill.sinks.tables import read_folders
from ledgermill.workspace import materialize, run_concurrently, scratch_scope


@dataclass(frozen=True)
class UnresolvedReport:
    """A report of data missing from a run: responses, or rows declared by a block or ledger.

    ``retry`` rechecks the given report rows and returns the ``range_start`` of each unchanged row.
    """

    report: str
    schema: str
    retry: Callable[[DataFrame], DataFrame]


def _count_landed_by_range(
    chain: Chain,
    heights: DataFrame,
    undeclared_rows: DataFrame | None,
    first: int | None,
    last: int | None,
) -> DataFrame:
    """Count distinct heights and undeclared rows for each range with a landed height."""

    def count_by_range(df: DataFrame, name: str, count_expr: Column) -> DataFrame:
        filtered = df.toDF("height").filter(
            within("height", *chain.whole_ranges(first, last))
        )
        grouped = filtered.groupBy(chain.range_start("height").alias(RANGE))
        return grouped.agg(count_expr.cast("bigint").alias(name))

    counts = count_by_range(heights, "heights", size(collect_set("height")))
    undeclared_heights = (
        heights.limit(0) if undeclared_rows is None else undeclared_rows
    )
    counts = counts.join(
        count_by_range(undeclared_heights, "undeclared", count("*")), RANGE, "left"
    )
    return counts.fillna(0, "undeclared")


class IngestRun:
    """An ingestion run over the due ranges that have at least one landed height.

    ``heights`` has a single column. ``first`` and ``last`` limit the run to overlapping ranges.
    ``skip_done`` skips ranges completed by an earlier run, unless a new height or data listed as
    missing in ``unresolved_reports`` has since landed for them.

    Reports cannot detect missing rows that no block or ledger declares. ``undeclared_rows`` holds
    the height of each such landed row in a single column, and a range is also reprocessed when
    their count changes.
    """

    def __init__(
        self,
        chain: Chain,
        heights: DataFrame,
        folder: str,
        unresolved_reports: Sequence[UnresolvedReport],
        first: int | None = None,
        last: int | None = None,
        skip_done: bool = False,
        undeclared_rows: DataFrame | None = None,
    ):
        self._spark = heights.sparkSession
        self._chain = chain
        self._folder = folder
        self._manifest = Manifest(self._spark, folder)
        self._unserved = unresolved_reports
        self._reports: dict[str, DataFrame] = {}

        heights = heights.toDF("height")
        head = heights.agg(F.max("height")).scalar()
        landed_counts = _count_landed_by_range(
            chain, heights, undeclared_rows, first, last
        )
        ranges = landed_counts.filter(chain.is_due(RANGE, head))
        if skip_done:
            completed = self._settled(first, last).fillna(0, "undeclared")
            ranges = ranges.join(completed, landed_counts.columns, "left_anti")
        ranges_arrow = ranges.toArrow()
        self._ranges = self._spark.createDataFrame(ranges_arrow, ranges.schema)
        self._starts = ranges_arrow[RANGE].to_pylist()
        self.ranges = set(map(str, self._starts))

    def _settled(self, first: int | None, last: int | None) -> DataFrame:
        """Return completed ranges for which no previously missing data has landed."""
        completed = self._manifest.done("heights", "undeclared", "unserved")
        completed = materialize(
            completed.filter(within(RANGE, *self._chain.whole_ranges(first, last)))
        )
        run_numbers = (
            completed.filter(col("unserved") > 0).agg(collect_set("run_no")).first()[0]
        )
        if not run_numbers:
            return completed
        retries = (
            partial(self._retry, spec, completed, run_numbers)
            for spec in self._unserved
        )
        unresolved_counts = (
            union_by_name(run_concurrently(self._spark, *retries))
            .groupBy(RANGE)
            .count()
        )
        return completed.join(unresolved_counts, RANGE, "left").filter(
            zero_if_null("count") == col("unserved")
        )

    def _retry(
        self, spec: UnresolvedReport, completed: DataFrame, run_numbers: list[int]
    ) -> DataFrame:
        """Recheck a report for ``completed`` ranges and return the range of each unchanged row."""
        path = f"{self._folder}/reports/{spec.report}"
        folders = (f"{path}/run_no={run_no}" for run_no in run_numbers)
        existing_folders = [
            folder for folder in folders if files.exists(self._spark, folder)
        ]
        report_rows = read_folders(
            self._spark, path, existing_folders, f"{spec.schema}, run_no int"
        )
        pending = materialize(
            report_rows.join(completed, [RANGE, "run_no"], "left_semi").drop("run_no")
        )
        return (pending if pending.isEmpty() else spec.retry(pending)).select(RANGE)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Mark the run's ranges as done once the ``with`` block has written tables and reports."""
        self._manifest.begin(self._ranges.coalesce(1))
        with scratch_scope(self._spark):
            yield
        report_rows = union_by_name(
            self._reports[spec.report].select(RANGE) for spec in self._unserved
        )
        unresolved_counts = report_rows.groupBy(RANGE).agg(count("*").alias("unserved"))
        self._manifest.finish(
            self._ranges.join(unresolved_counts, RANGE, "left").fillna(0).coalesce(1)
        )

    def restrict(self, df: DataFrame, height_col: str) -> DataFrame:
        """Filter to rows whose ``height_col`` falls in one of the run's ranges."""
        span = self._chain.whole_ranges(
            min(self._starts, default=0), max(self._starts, default=0)
        )
        in_range = self._chain.range_start(height_col).isin(self._starts)
        return df.filter(within(height_col, *span) & in_range)

    def store(
        self, name: str, df: DataFrame, order: Sequence[str], split_points: SplitPoints
    ) -> DataFrame:
        """Overwrite the run's range partitions in one table and read them back."""
        path = f"{self._folder}/{name}"
        store_ranges(
            df, path, order, self.ranges, self._chain.first_height, split_points
        )
        return read_partitions(self._spark, path, df.schema, self.ranges)

    def report(self, name: str, issues: DataFrame, strict: bool = False) -> None:
        """Write a report to this run's partition, preserving reports from earlier runs."""
        partition_path = f"{name}/run_no={self._manifest.run_no}"
        self._reports[name] = write_report(issues, self._folder, partition_path, strict)

    def inventory(
        self, tables: Mapping[str, tuple[DataFrame, str]], suffix: str
    ) -> DataFrame:
        """Return the ``row_count`` and a column's minimum and maximum for each range and table."""
        combined = union_by_name(
            df.select(RANGE, lit(name).alias("table_name"), col(column).alias("value"))
            for name, (df, column) in tables.items()
        )
        stats = combined.groupBy(RANGE, "table_name").agg(
            count("*").alias("row_count"),
            F.min("value").alias(f"first_{suffix}"),
            F.max("value").alias(f"last_{suffix}"),
        )
        expected = self._ranges.select(
            RANGE, explode(lit(list(tables))).alias("table_name")
        )
        return expected.join(stats, [RANGE, "table_name"], "left").fillna(
            0, "row_count"
        )

"""CSV export partitioned by height range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermill.sinks.ranges import replace_partitions
from ledgermill.sources.csv import LOSSLESS_OPTIONS, to_csv_columns


def export_ranges(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write nested rows as flat CSV with a header, overwriting only the ranges in ``df``."""
    replace_partitions(
        to_csv_columns(df), path, sort_cols, format="csv", **LOSSLESS_OPTIONS
    )

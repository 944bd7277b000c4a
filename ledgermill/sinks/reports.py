"""Error reports: tables of rows that a job could not process, written alongside its output."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermill.operators.quality import ColumnTest, run_tests
from ledgermill.sinks.tables import write_table

logger = logging.getLogger(__name__)


class IncompleteRunError(RuntimeError):
    """Raised when a job finds problems in strict mode, after its report has been written."""


def write_report(
    problems: DataFrame, folder: str, name: str, strict: bool = False
) -> DataFrame:
    """Write ``problems`` to ``reports/<name>`` and return the written table.

    A non-empty report logs a warning, or raises ``IncompleteRunError`` in strict mode.
    """
    path = f"{folder}/reports/{name}"
    report_df = write_table(problems, path)
    _warn_or_raise(report_df.count(), path, strict)
    return report_df


def report_tests(
    df: DataFrame,
    table_name: str,
    tests: Sequence[ColumnTest],
    folder: str,
    strict: bool = False,
) -> None:
    """Write all test results to ``reports/<table_name>_tests``, then warn or raise on failures."""
    path = f"{folder}/reports/{table_name}_tests"
    results_df = write_table(run_tests(df, table_name, tests), path)
    _warn_or_raise(results_df.filter(~col("passed")).count(), path, strict)


def _warn_or_raise(problems: int, path: str, strict: bool) -> None:
    message = f"Problems found: {problems}. They are listed in {path}"
    if problems and strict:
        raise IncompleteRunError(message)
    if problems:
        logger.warning(message)

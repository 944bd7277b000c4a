"""Scratch storage shared by all executors, and helpers for multi-step jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgermill import files
from ledgermill.session import on_one_machine
from ledgermill.sinks.tables import write_table

_MAX_CONCURRENT_STEPS = 9

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the temp folder only on a single machine."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not on_one_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when its scope or the application ends."""
    path = f"{shared_folder(spark).rstrip('/')}/ledgermill-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. They must not be read later."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            files.remove_temp_dir(spark, folder)


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the table folder for a group of jobs, under ``output`` or a new scratch folder."""
    return f"{output or create_scratch_folder(spark)}/{name}"


def materialize(rows: DataFrame, partition: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    The table survives executor loss, truncates the lineage, allows column pruning and gives the
    optimizer accurate size statistics for choosing join strategies.
    """
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", partition
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps to finish before raising the first error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
    return [future.result() for future in futures]

"""Spark session configuration tuned for the jobs. These settings do not affect results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Speculative fetch tasks would send duplicate requests that count against the provider's quota.
    "spark.speculation": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.ui.showConsoleProgress": "false",
}

_default_ref_counts: Counter[tuple[int, str]] = Counter()
_defaults_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgermill").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=_SINGLE_MACHINE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set ``key`` to ``value`` unless the session already configures it.

    The setting is reference-counted, so nested and concurrent contexts are safe.
    """
    ref_key = (id(spark), key)
    with _defaults_lock:
        use_default = (
            _default_ref_counts[ref_key] > 0 or spark.conf.get(key, None) is None
        )
        if use_default:
            _default_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if use_default:
            with _defaults_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)

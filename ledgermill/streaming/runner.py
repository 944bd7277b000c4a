"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from ledgermill.session import default_setting, on_one_machine
from ledgermill.workspace import cached, scratch_scope

FILES_PER_BATCH = 1000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
    cache: bool = False,
) -> None:
    """Pass each micro-batch and its ID to ``batch_handler``, which must be idempotent.

    Returns once all available files are processed. With a ``trigger_interval`` such as
    ``"1 minute"``, polls for new files until the query is stopped. For streaming aggregations, a
    batch contains only the updated groups. ``cache`` persists each batch to avoid recomputing it.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession), (
            cached(batch) if cache else nullcontext()
        ):
            if cache:
                # A stateful operator commits only once all its rows are consumed, and the handler
                # may skip a retried batch, so force a full evaluation.
                batch.count()
            batch_handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_settings(stream.sparkSession):
        query = writer.start(
            outputMode="update", checkpointLocation=f"{folder}/checkpoint"
        )
    query.awaitTermination()


def _state_store_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply state store defaults, which are fixed at a query's first start and not tuned by AQE."""
    if on_one_machine(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        return default_setting(spark, "spark.sql.shuffle.partitions", cores)
    # Account state is never evicted, so on a cluster it must be stored off-heap.
    return default_setting(
        spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
    )

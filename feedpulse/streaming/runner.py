"""Run a streaming query, either once over the available files or on a recurring trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedpulse.session import unless_configured

# Per-post and per-user state outgrows the heap, so use RocksDB with changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count is only needed for metrics and adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    output: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID until all available data is processed.

    If ``every`` is an interval such as ``"5 minutes"``, poll for new files at that interval until
    stopped instead. For aggregations, a batch contains only the updated groups. On restart, an
    incomplete batch is replayed with the same ID, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with unless_configured(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

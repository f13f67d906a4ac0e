"""Start streaming queries and apply their micro-batches to stored tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallygraph import scratch
from tallygraph.session import default_settings
from tallygraph.sources.store import Store, Table

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap. A query retains the
# settings it was started with.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if none is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def apply_batches_exactly_once(
    rows: DataFrame,
    compute_changes: Callable[[Store, DataFrame], Mapping[Table, DataFrame]],
    folder: str,
    every: str | None = None,
    **settings: Any,
) -> StreamingQuery:
    """Apply each micro-batch to stored tables exactly once, for updates that are not idempotent.

    ``compute_changes`` returns the table changes for a batch. They are committed atomically with the batch id, so a
    batch that Spark replays after a restart is skipped. Fails if the tables were created with different ``settings``
    or by a query whose checkpoint has since been lost.
    """
    Store(rows.sparkSession, folder).require(**settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        store.require(stream=query_id)
        if batch_id > store.notes.get("batch", -1):
            with scratch.temporary(batch_df.sparkSession):
                store.commit(
                    compute_changes(store, batch_df),
                    stream=query_id,
                    batch=batch_id,
                    **settings,
                )
        else:
            # A replayed batch must still run so that any upstream aggregation commits its state.
            batch_df.write.format("noop").mode("append").save()

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(rows.sparkSession, writer, f"{folder}/progress", every)

"""Structured Streaming sinks that write to warehouse tables.

Spark's checkpoint, stored inside the warehouse, tracks processed input and replays the last
micro-batch after a restart. Every batch is applied as an upsert, so replays are idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from debtdrift.sources.warehouse import Warehouse

# State that never expires belongs on disk, not on the heap. Existing session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch of new or updated rows, in one transaction per batch.

    With a trigger ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one,
    it processes all available input and terminates.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.refresh()
        with warehouse.transaction():
            apply_batch(batch_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(commit_batch)
    )
    with _use_rocksdb_state_store(warehouse.spark):
        return writer.start()


def start_state_table(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    key: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that upserts a running aggregate, grouped by ``key``, into table ``name``."""
    warehouse.create(name, aggregate_df.schema)
    return start_stream(
        warehouse,
        name,
        aggregate_df,
        lambda batch_df: warehouse.upsert(name, batch_df, key),
        interval,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Set the RocksDB defaults temporarily, since a stream copies the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Helpers for running streaming queries with a `foreachBatch` handler."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airmart.scratch import releasing_stages
from airmart.session import SHUFFLE_PARTITIONS, default_settings, is_local
from airmart.sources import files
from airmart.sources.tables import format_version_label

# Without watermarks, state outgrows the heap; RocksDB keeps it on disk and checkpoints only what changed.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler(batch_df, label)` per micro-batch. A failed batch is replayed with the same rows and label."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_stages():
            batch_handler(batch_df, format_version_label(batch_id))

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.foreachBatch(process_batch)
    with default_settings(
        stream.sparkSession, _get_stream_settings(stream.sparkSession)
    ):
        query = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
        if not every:
            query.awaitTermination()
    return query


def get_current_stream_id(spark: SparkSession) -> str:
    """Return the query ID, which is stable for the lifetime of the checkpoint. Must be called within a micro-batch."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across writes. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = _STATE_STORE_SETTINGS | files.small_file_settings(spark)
    if is_local(spark):
        # Stateful streams can't coalesce partitions, and the default of 200 state stores would overload one machine.
        settings[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    return settings

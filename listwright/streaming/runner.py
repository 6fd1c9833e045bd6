"""Stream a table into a sink with exactly-once semantics across restarts.

Each run processes all available data and then stops, so it can be scheduled as often as needed.
The checkpoint is stored next to the output, and a later run with the same output resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from listwright.sources import parts
from listwright.sources.contact_tables import SCHEMAS, table_path

MAX_BYTES_PER_TRIGGER = 256 * 2**30

# These settings are pinned in the checkpoint on a stream's first run.
# Use RocksDB to keep unbounded state off the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a contact table with its declared schema, treating each micro-batch of new files as one delivery."""
    # The file source rejects a single-file path unless it is a glob; `{name}` matches only that name.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(pattern)
    )


def append_to_table(stream_df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Append a stream to a table and read it back. The sink's metadata log excludes files from failed attempts."""
    _run_query(
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        path,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def append_batches(
    stream_df: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to each micro-batch and append the result as one part of a `parts` table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not parts.has_part(batch_df.sparkSession, path, batch_id):
            parts.add_part(transform(batch_df), path, batch_id)

    _run_query(stream_df.writeStream.foreachBatch(write_batch), path)


def update_per_batch(
    stream_df: DataFrame,
    path: str,
    update: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Call `update` with each micro-batch and the path. It must be idempotent because batches can be replayed."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update(batch_df, path)

    _run_query(stream_df.writeStream.outputMode(mode).foreachBatch(write_batch), path)


def _run_query(writer: DataStreamWriter, path: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{path}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

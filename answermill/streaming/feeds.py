"""Input sources and runners for the streaming jobs.

Each job takes streaming DataFrames and returns a `DataStreamWriter`, so it works with any source and trigger. Object
store jobs take a stream of `object_key` values, one per new file, such as bucket event notifications.
Spark's built-in file source would skip empty files and the tag ".net".
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from answermill.sources.store import ObjectStore
from answermill.workspace import (
    open_files,
    qualify_path,
    scratch,
    session_settings,
    get_task_count,
)

# The jobs accept arbitrarily late rows, so state grows with the data and must be stored on disk, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs stop once caught up, so executors can unload each partition's state store to free disk and memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Serialize query startup so that no query reads or restores session settings meant for another.
_start_lock = threading.Lock()


class Feed:
    """A Parquet directory that producers append to and a streaming query reads from."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = schema
        # Write a marker file: Spark requires the directory to exist, and ignores files starting with an underscore.
        open_files(spark, self.path).put("_feed", b"")

    def publish(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path, compression="zstd")

    def published(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def stream_new_files(store: ObjectStore, prefix: str, state: str) -> DataFrame:
    """List a store that has no notifications, and stream the keys not published by an earlier call."""
    feed = Feed(store.spark, f"{state}/arrivals", "object_key string")
    feed.publish(store.list(prefix).join(feed.published(), "object_key", "left_anti"))
    return feed.stream()


def create_foreach_batch_writer(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls `process_batch` on each micro-batch and checkpoints under `state_dir`."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    return writer.outputMode(output_mode).foreachBatch(process_batch)


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    # Streaming shuffles are not resized at runtime, and the first run fixes the partition count permanently.
    with _start_lock, session_settings(
        spark,
        {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        },
    ):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter], *tables: DataFrame, num_batches: int = 3
) -> None:
    """Replay static tables through a job, one stream per table, restarting the query after each batch.

    Rows are assigned to batches by hash, so they arrive out of event-time order.
    """
    spark = tables[0].sparkSession
    feeds = [Feed(spark, scratch(spark, "feed"), table.schema) for table in tables]
    writer = job(*(feed.stream() for feed in feeds))
    for batch_index in range(num_batches):
        for feed, table in zip(feeds, tables):
            feed.publish(
                table.filter(
                    pmod(xxhash64(*table.columns), lit(num_batches)) == batch_index
                )
            )
        catch_up(spark, writer)

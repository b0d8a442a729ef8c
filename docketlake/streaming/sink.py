"""Streaming sink that writes each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketlake.operators.frames import write_parquet
from docketlake.session import new_scratch_path, settings_in_force, temporary_scratch
from docketlake.sources.filesystem import Folder
from docketlake.sources.warehouse import Warehouse

# Late data must never be dropped, so there are no watermarks and state is kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

COMPACTION_FOLDER_THRESHOLD = 64

# A streaming query copies the session config on startup, so queries must start one at a time.
_stream_start_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    *,
    compact: Sequence[str] = (),
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    The query triggers every ``interval`` (e.g. ``"5 minutes"``) or, if none is given, processes all
    available input and stops. Its checkpoint is stored in the warehouse under ``name``. The batch ID is
    committed atomically with the batch's writes, so a batch replayed after a restart is not written twice.
    Tables listed in ``compact`` are compacted whenever they become fragmented across many directories.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/streams/{name}"

    @temporary_scratch(spark)
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch evaluates it once, which is required to advance the streaming state even on replay.
        # Reading it back in the warehouse's session restores adaptive joins (AQE), which streams run without.
        staging_path = new_scratch_path(spark, "batch")
        write_parquet(batch_df, staging_path)
        if batch_id < warehouse.counters.get(checkpoint_dir, 0):
            return
        with warehouse.transaction():
            warehouse.counters[checkpoint_dir] = batch_id + 1
            write_batch(spark.read.schema(batch_df.schema).parquet(staging_path))
            for table in compact:
                if table in warehouse:
                    warehouse.compact(table, COMPACTION_FOLDER_THRESHOLD)

    if (
        warehouse.counters.get(checkpoint_dir)
        and not Folder(spark, checkpoint_dir).exists()
    ):
        raise FileNotFoundError(
            f"The stream has stored batches, but its saved progress in {checkpoint_dir} is gone."
        )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _stream_start_lock, settings_in_force(stream_df.sparkSession, STATE_SETTINGS):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

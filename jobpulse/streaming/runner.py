"""Starting a streaming job: trigger, checkpoint and blocking until a bounded run ends."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# The production trigger: one micro-batch every 500 seconds.
PRODUCTION_TRIGGER = {"processingTime": "500 seconds"}
# A bounded run: process everything available now (in as many batches as the source allows), then stop.
BOUNDED_TRIGGER = {"availableNow": True}
# Event-time lateness the funnel tolerates.
WATERMARK_DELAY = "3 minutes"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, output_mode: str = "append", name: str | None = None,
          rocksdb_state: bool = False, state_partitions: int | None = None, flush: bool = True) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``write_batch(batch, batch_id)``.

    Settings a query keeps from its start:

    - ``state_partitions``: state partitions of a first run (the checkpoint
      keeps the number for every restart); by default the session's shuffle
      partitions.
    - ``rocksdb_state``: keep aggregation state in RocksDB, off the JVM heap.
    - ``flush=False``: run no data-less batches, so a run that stops and later
      resumes goes through the same batches as one that never stopped.
    """
    spark = rows.sparkSession
    settings = {NO_DATA_BATCHES: "true" if flush else "false"}
    if state_partitions:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    if rocksdb_state:
        settings[STATE_STORE_SETTING] = ROCKSDB_STATE_STORE
    writer = (rows.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or PRODUCTION_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    with session_settings(spark, settings):
        return writer.start()


def run_bounded(rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", flush: bool = True) -> None:
    """Run until everything available has been processed; raise if the query failed.

    Running again on the same checkpoint resumes where the last run stopped;
    ``flush=False`` pauses without a data-less batch (see ``start``).
    """
    query = start(rows, write_batch, checkpoint, BOUNDED_TRIGGER, output_mode, flush=flush)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Apply settings while queries inside this block start (a query keeps the settings it started with)."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

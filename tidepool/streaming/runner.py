"""Starting stream queries: a processing-time trigger in service, available-now in batch runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise every state partition reserves several megabytes of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Sessions of a very active user are merged in each task before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Stream queries started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start(writer: DataStreamWriter, checkpoint: str, trigger_seconds: float | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. ``trigger_seconds=None`` drains what is available
    now and stops; otherwise micro-batches run every ``trigger_seconds``."""
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if trigger_seconds is None:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything currently available, then stop."""
    q = start(writer, checkpoint)
    q.awaitTermination()
    if q.exception():
        raise q.exception()

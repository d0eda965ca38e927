"""Starting stream queries with a checkpoint and an explicit trigger."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Keeps the state of de-duplication and aggregates on disk, not in the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          available_now: bool = False) -> StreamingQuery:
    """Start a query whose progress and state live in ``checkpoint``.

    ``trigger`` is a processing-time interval such as ``"2 seconds"``;
    ``available_now`` processes everything available, in several micro-batches
    if sources limit batch size, and then stops.  A query that starts anew keeps
    its state in ``STATE_STORE``; a restarted one stays with what it began with.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    conf, key = SparkSession.getActiveSession().conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, STATE_STORE)  # a query copies the settings when it starts
    try:
        return w.start()
    finally:
        conf.set(key, before)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process all available input, then stop; errors of the query are raised."""
    q = start(writer, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

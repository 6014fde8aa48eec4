"""Starting streaming queries with a checkpoint, a trigger and a sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.session import configure

# Micro-batch interval; progress is checkpointed once per micro-batch.
DEFAULT_TRIGGER = "500 milliseconds"


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, **run) -> StreamingQuery:
    """Start ``stream`` with ``on_batch`` as its sink; see ``_run`` for the other arguments."""
    return _run(stream, lambda writer: writer.foreachBatch(on_batch), checkpoint, **run)


def append(stream: DataFrame, path: str | None, checkpoint: str, format: str = "parquet",
           options: dict[str, str] | None = None, **run) -> StreamingQuery:
    """Start ``stream`` with an output format of Spark's or of your own as its sink.

    File formats append to the folder ``path``. Their sink keeps a log of its files, compacts
    it by itself and shows each micro-batch once, also after a replay.
    """
    target = (options or {}) | ({"path": path} if path else {})
    return _run(stream, lambda writer: writer.format(format).options(**target), checkpoint, **run)


def _run(stream: DataFrame, to_sink: Callable[[DataStreamWriter], DataStreamWriter], checkpoint: str,
         output_mode: str = "append", available_now: bool = False, drain: bool = False,
         trigger: str = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    """Start a query.

    ``available_now`` processes what is there and stops (including the final no-data
    batch that emits windows closed by the watermark). ``drain`` keeps the periodic
    trigger, waits until everything available is processed, then stops the query.

    State lives in the RocksDB state store, which keeps large state off the JVM heap and
    supports the multi-variable state of stateful processors.
    """
    configure(stream.sparkSession)
    writer = to_sink(stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    elif drain:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query

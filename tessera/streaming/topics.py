"""Topic tails, redelivery removal and the change-feed index as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import changes, records
from tessera.sinks.tables import latest_by_key, read_log, write_batch
from tessera.sources.tables import RECORD_SCHEMA
from tessera.streaming.runner import append, start

ENVELOPE_SCHEMA = "topic string, partition int, offset bigint, envelope string"
DOCUMENT_SCHEMA = "doc_id string, before string, after string, partition int, offset bigint"
REQUEST_SCHEMA = "partition int, offset bigint, index string, type string, id string, before string, after string"
REJECT_SCHEMA = "topic string, partition int, offset bigint, raw string, reason string"


def _envelopes(records_stream: DataFrame, topics: list[str] | None) -> DataFrame:
    return records.with_envelope(records_stream if topics is None else records_stream.where(F.col("topic").isin(topics)))


def tail(records_stream: DataFrame, out: str, checkpoint: str, topics: list[str] | None = None, **run) -> StreamingQuery:
    """Append every record (of ``topics``, if given) as a JSON envelope to the folder ``out``."""
    return append(_envelopes(records_stream, topics), out, checkpoint, **run)


def show_tail(records_stream: DataFrame, checkpoint: str, topics: list[str] | None = None, rows: int = 20, **run) -> StreamingQuery:
    """Print up to ``rows`` envelopes of every micro-batch."""
    return start(_envelopes(records_stream, topics), lambda df, _: df.show(rows, truncate=False), checkpoint, **run)


def tail_output(spark: SparkSession, out: str) -> DataFrame:
    """Everything a tail emitted: one row per record and micro-batch it appeared in."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def dedup(records_stream: DataFrame, out: str, checkpoint: str, within: str | None = None,
          **run) -> StreamingQuery:
    """Append each record (topic, partition, offset) once over the whole run to the folder ``out``.

    The seen positions live in the checkpointed state store. With ``within`` (a delay
    such as "1 hour") state is bounded: copies are recognised only within that delay of
    the record's producer time.
    """
    keys = ["topic", "partition", "offset"]
    if within:
        once = records_stream.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(keys)
    else:
        once = records_stream.dropDuplicates(keys)
    return append(once, out, checkpoint, **run)


def dedup_output(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated records emitted so far."""
    return spark.read.schema(RECORD_SCHEMA).parquet(out)


def send_requests(records_stream: DataFrame, output: str, checkpoint: str, rejects: str, path: str | None = None,
                  options: dict[str, str] | None = None, **run) -> tuple[StreamingQuery, StreamingQuery]:
    """Send every valid change event as an index request to a writer of the caller's choice.

    ``output`` is the name of an output format: one of Spark's, or a writer registered with
    ``operators.hooks.writer_format``. Invalid records are appended to the folder ``rejects``
    with the reason. Both streams read the records and keep their own progress below
    ``checkpoint``. A writer may see a request again after a restart, with the same position.
    """
    requests = append(changes.index_requests(records_stream), path, f"{checkpoint}/requests", output, options, **run)
    return requests, append(changes.rejects(records_stream), rejects, f"{checkpoint}/rejects", **run)


def sent_requests(spark: SparkSession, path: str) -> DataFrame:
    """Each request that was sent to parquet files in the folder ``path``, once."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path).distinct()


def index_changes(records_stream: DataFrame, index_log: str, rejects_log: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  write: Callable[[DataFrame, int], None] | None = None, **run) -> StreamingQuery:
    """Index change events by event time, setting bad records aside.

    Each micro-batch is parsed once; its documents, reduced to the latest per id inside
    the batch, go to the index log and its rejects (raw text and reason) to the reject
    log. The index is the latest document per id over the whole log. ``transform``, if
    given, rewrites each batch of records (same schema) before parsing, e.g. to mask or
    route them. ``write`` (documents, batch id) stores the documents elsewhere, e.g. by a
    Spark format or with ``operators.hooks.write_partitions``; it may see a batch again
    after a restart.
    """
    store = write or (lambda docs, batch_id: write_batch(docs, index_log, batch_id))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if transform is not None:
            df = transform(df)
        parsed = changes.parsed(df.select("topic", "partition", "offset", "value")).persist()
        try:
            m = F.col("members")
            docs = parsed.where(F.col("reason").isNull()).select(
                "topic", "partition", "offset", F.to_json(m["ts_ms"]).alias("doc_id"),
                F.to_json(m["before"]).alias("before"), F.to_json(m["after"]).alias("after"))
            store(changes.latest_documents(docs), batch_id)
            rej = parsed.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", F.col("text").alias("raw"), "reason")
            write_batch(rej, rejects_log, batch_id)
        finally:
            parsed.unpersist()

    return start(records_stream, on_batch, checkpoint, **run)


def current_index(spark: SparkSession, index_log: str) -> DataFrame:
    """The index: one document per id, the highest (offset, partition) winning."""
    log = read_log(spark, index_log, DOCUMENT_SCHEMA)
    return latest_by_key(log, ["doc_id"], ["offset", "partition"], ["before", "after", "partition", "offset"])


def current_rejects(spark: SparkSession, rejects_log: str) -> DataFrame:
    """Every rejected record once."""
    return read_log(spark, rejects_log, REJECT_SCHEMA).drop("batch_id").dropDuplicates(
        ["topic", "partition", "offset"])

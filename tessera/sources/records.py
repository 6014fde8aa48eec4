"""Topic record streams.

Every reader returns the message source's fixed record schema (key, value, topic,
partition, offset, timestamp, timestampType), so the same jobs run on a live topic or
on a folder of recorded records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import RECORD_SCHEMA


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Stream of records from a list of topics on a live broker.

    ``starting_offsets`` applies only to a first start; afterwards the checkpoint decides,
    which is how a restarted job resumes where it stopped. A JSON string of explicit
    per-partition offsets takes over from an earlier consumer group.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().selectExpr("key", "value", "topic", "partition", "offset",
                                    "timestamp", "timestampType")


def recorded_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of records from parquet files landing in ``path`` (earliest first)."""
    return table_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows of any parquet table whose files land in ``path``, a folder or a pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def starting_offsets_after(ranges: DataFrame) -> str:
    """``startingOffsets`` JSON resuming after the offsets in ``ranges``.

    ``ranges`` has ``topic, partition, next_offset`` (see ``records.offset_ranges``), one
    row per topic partition, so it is small enough to bring to the driver. Used to take
    over a topic from an earlier consumer without reprocessing or skipping records.
    """
    import json

    offsets: dict[str, dict[str, int]] = {}
    for r in ranges.select("topic", "partition", "next_offset").collect():
        offsets.setdefault(r.topic, {})[str(r.partition)] = int(r.next_offset)
    return json.dumps(offsets, sort_keys=True)

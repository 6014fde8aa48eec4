"""Named parquet tables in a folder, read with explicit schemas.

Timestamps are read as ``timestamp`` (UTC instants). Declaring the schema up front
avoids schema inference and lets the same schema drive the streaming readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The message source's fixed record schema.
RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")

SCHEMAS = {
    "visit_log": ("visit_id bigint, user_id bigint, url string, tag int, cost int, "
                  "visit_time timestamp, received_at timestamp"),
    "change_records": RECORD_SCHEMA,
    "message_records": RECORD_SCHEMA,
    "message_deliveries": RECORD_SCHEMA + ", delivered_at timestamp",
    "corpus_lines": "line_id bigint, file_path string, line_no int, line string",
    "city_lines": "line_id bigint, file_path string, line_no int, loaded_at timestamp, line string",
    "score_cells": "row_key string, family string, qualifier string, value binary, version bigint",
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A pattern that fits only table ``name``, for streams: it finds a single file as well as a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))

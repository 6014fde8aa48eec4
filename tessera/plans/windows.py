"""Windowed jobs over ``message_records``: counts, senders and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import utf8_text
from tessera.operators import windows
from tessera.sources.tables import read_table

NOTICE_TOPIC = "notice.v1"

# Distinct records placed in both 10-second windows, sliding every 5 seconds, that hold them.
_SLIDING_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_records
), w AS (
  SELECT *, unnest([s - 5000000, s]) AS start_us
  FROM (SELECT *, (epoch_us("timestamp") // 5000000) * 5000000 AS s FROM r)
)
"""

WINDOW_MESSAGE_COUNTS_SQL = _SLIDING_SQL + """
SELECT topic, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 10000000) AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM w GROUP BY topic, start_us
"""

TUMBLING_MESSAGE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_records)
SELECT topic, make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS window_start,
       count(*) AS messages, count(key) AS keyed, count(DISTINCT key) AS devices
FROM r GROUP BY ALL
"""


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_records")


def window_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and null values per topic in 10 s windows sliding every 5 s."""
    return windows.window_counts(_messages(spark, folder), "10 seconds", "5 seconds")


def tumbling_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, keyed messages and distinct devices per topic and minute."""
    return windows.sender_counts(_messages(spark, folder), "1 minute", None)


def approx_devices_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Exact messages and estimated distinct devices per topic in sliding windows."""
    return windows.approx_sender_counts(_messages(spark, folder), "10 seconds", "5 seconds")


def window_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Notice messages folded in one-minute windows sliding every thirty seconds."""
    msgs = windows.messages(_messages(spark, folder), NOTICE_TOPIC)
    return windows.window_fold(msgs, "1 minute", "30 seconds")


def keyed_window_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Notice messages folded per sending device in sliding 10 s windows."""
    msgs = windows.messages(_messages(spark, folder), NOTICE_TOPIC, keyed_only=True)
    msgs = msgs.withColumn("device", utf8_text("key"))
    return windows.window_fold(msgs, "10 seconds", "5 seconds", keys=("device",))

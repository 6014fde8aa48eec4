"""Topic-record jobs over ``message_records`` and ``change_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import records
from tessera.sources.tables import read_table

DISTINCT_MESSAGE_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_records
"""

PARTITION_OFFSET_RANGES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM (SELECT topic, "partition", "offset", "timestamp" FROM change_records
        UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM message_records)
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, max("offset") + 1 AS next_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY topic, "partition"
"""

LATE_MESSAGES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         epoch_us("timestamp") AS us
  FROM message_records
), m AS (
  SELECT *, max(us) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", CAST(floor((prior - us) / 1000) AS BIGINT) AS lateness_ms
FROM m WHERE prior - us > 60000000
"""


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_records")


def record_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every message record wrapped in its JSON envelope."""
    return records.with_envelope(_messages(spark, folder))


def record_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Message records without redelivered copies."""
    return records.distinct_records(_messages(spark, folder))


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset and time ranges of every partition of both topics' dumps."""
    cols = ["topic", "partition", "offset", "timestamp"]
    both = read_table(spark, folder, "change_records").select(*cols).unionByName(
        _messages(spark, folder).select(*cols))
    return records.offset_ranges(both)


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records over a minute behind the latest time of lower offsets in their partition."""
    return records.late_records(_messages(spark, folder))

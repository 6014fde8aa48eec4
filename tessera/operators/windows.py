"""Time windows over topic records: counts, distinct senders and ordered folds.

Windows are aligned to the epoch and half-open; a sliding window of length L every S
puts each record in L/S windows. Records are first made distinct with a hash ``distinct``:
a redelivery repeats the whole row of its (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.fold import prefixed_concat
from tessera.functions.text import utf8_text

RECORD_KEY = ["topic", "partition", "offset"]


def _window(length: str, slide: str | None):
    return F.window("timestamp", length, slide) if slide else F.window("timestamp", length)


def window_counts(records: DataFrame, length: str = "10 seconds", slide: str | None = "5 seconds") -> DataFrame:
    """Per topic and window: ``messages`` and ``null_values``."""
    d = records.select(*RECORD_KEY, "timestamp", F.col("value").isNull().alias("null_value")).distinct()
    return (d.groupBy("topic", _window(length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("null_value"), 1)).alias("null_values"))
            .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "null_values"))


def sender_counts(records: DataFrame, length: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Per topic and window: messages, keyed messages and distinct keys (byte equality)."""
    d = records.select(*RECORD_KEY, "timestamp", "key").distinct()
    return (d.groupBy("topic", _window(length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("key").alias("keyed"),
                 F.count_distinct("key").alias("devices"))
            .select("topic", F.col("w.start").alias("window_start"), "messages", "keyed", "devices"))


def approx_sender_counts(records: DataFrame, length: str = "10 seconds", slide: str | None = "5 seconds",
                         log_size: int = 14) -> DataFrame:
    """Per topic and window: exact messages and an estimate of distinct keys.

    The sketch stays as small as the few keys most windows have; at 2^14 registers its
    relative standard error is below 1%.
    """
    d = records.select(*RECORD_KEY, "timestamp", "key").distinct()
    return (d.groupBy("topic", _window(length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("key", log_size)), F.lit(0)).alias("devices_est"))
            .select("topic", F.col("w.start").alias("window_start"), "messages", "devices_est"))


def messages(records: DataFrame, topic: str | None = None, keyed_only: bool = False) -> DataFrame:
    """Distinct records of a topic with ``message`` = value as UTF-8 text ('' for null)."""
    r = records
    if topic is not None:
        r = r.where(F.col("topic") == topic)
    if keyed_only:
        r = r.where(F.col("key").isNotNull())
    return (r.select(*RECORD_KEY, "timestamp", "key",
                     F.coalesce(utf8_text("value"), F.lit("")).alias("message"))
            .distinct())


def window_fold(msgs: DataFrame, length: str, slide: str | None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fold each window's messages in (timestamp, partition, offset) order.

    Output: ``*keys, window_start, window_end, n, folded`` with the prefixed
    concatenation fold. The fold's output is as long as its input, so a window's text
    is assembled in one task by a native ordered string aggregate.
    """
    n, folded = prefixed_concat("message", ["timestamp", "partition", "offset"])
    return (msgs.groupBy(*keys, _window(length, slide).alias("w")).agg(n, folded)
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "folded"))

"""Event-time window streams: per-topic counts and ordered folds, emitted once per window.

Records are made distinct on (topic, partition, offset) within the watermark delay,
then grouped into windows; append mode emits a window once, after the watermark passes
its end, and drops it from the state. See the package doc for the control topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.fold import FOLD_PREFIX
from tessera.functions.text import utf8_text
from tessera.streaming.runner import append

KEYS = ["topic", "partition", "offset"]
COUNT_SCHEMA = "topic string, window_start timestamp, window_end timestamp, messages bigint"
FOLD_SCHEMA = "window_start timestamp, window_end timestamp, n bigint, folded string"


def _distinct(records_stream: DataFrame, delay: str) -> DataFrame:
    return records_stream.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(KEYS)


def _whole(query: StreamingQuery, drop_late: bool) -> StreamingQuery:
    """``query``, or an error if it has ended and Spark reports that it dropped late records."""
    if not drop_late and not query.isActive:
        dropped = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
        if dropped:
            raise ValueError(f"{dropped} records came later than the delay allows; choose a longer delay")
    return query


def window_counts(records_stream: DataFrame, out: str, checkpoint: str, delay: str = "15 minutes",
                  length: str = "10 seconds", slide: str = "5 seconds", control_topic: str | None = None,
                  drop_late: bool = False, **run) -> StreamingQuery:
    """Messages per topic and sliding window, each window written once when it closes.

    A record is dropped as late when its time is more than ``delay`` behind the newest
    time seen before the previous micro-batch (Spark judges late rows against the
    watermark of the batch before); choose the delay above the lateness the feed can have.
    A run that ends with records dropped raises an error unless ``drop_late`` asks for it.
    """
    r = _distinct(records_stream, delay)
    if control_topic:
        r = r.where(F.col("topic") != control_topic)
    counts = (r.groupBy("topic", F.window("timestamp", length, slide).alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages"))
    return _whole(append(counts, out, checkpoint, **run), drop_late)


def window_counts_output(spark: SparkSession, out: str) -> DataFrame:
    """Every window emitted so far."""
    return spark.read.schema(COUNT_SCHEMA).parquet(out)


def fold_messages(records_stream: DataFrame, out: str, checkpoint: str, topic: str,
                  delay: str = "15 minutes", length: str = "10 seconds", slide: str = "5 seconds",
                  prefix: str = FOLD_PREFIX, drop_late: bool = False, **run) -> StreamingQuery:
    """Fold one topic's messages per sliding window, emitting each window once when it closes.

    The open windows' messages are the checkpointed state, so a restart resumes them.
    Messages are ordered by (timestamp, partition, offset) when the window is emitted;
    the fold is ``prefix`` repeated n-1 times, then the messages in order. Late records
    are treated as in ``window_counts``.
    """
    r = _distinct(records_stream, delay).where(F.col("topic") == topic)
    msgs = r.select("timestamp", "partition", "offset", F.coalesce(utf8_text("value"), F.lit("")).alias("m"))
    grouped = (msgs.groupBy(F.window("timestamp", length, slide).alias("w"))
               .agg(F.collect_list(F.struct("timestamp", "partition", "offset", "m")).alias("items")))

    ordered, n = F.transform(F.array_sort("items"), lambda x: x["m"]), F.size("items").cast("bigint")
    folded = F.concat(F.repeat(F.lit(prefix), (n - 1).cast("int")), F.array_join(ordered, ""))
    out_rows = grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                              n.alias("n"), folded.alias("folded"))
    return _whole(append(out_rows, out, checkpoint, **run), drop_late)


def fold_output(spark: SparkSession, out: str) -> DataFrame:
    """Every folded window emitted so far."""
    return spark.read.schema(FOLD_SCHEMA).parquet(out)

"""Window counts of records that a relay ships in deliveries, published again when held-up records change them.

A window closes at the first delivery after which the newest record time of all topics is
``delay`` or more past its end. Its count is then published, and again after each later
delivery that adds to it, so lateness has no limit. Between micro-batches the stream keeps
only the windows still open and the newest time, in one small table per batch. What it
publishes are the records that are new to a window; ``revisions`` adds them up.

Deliveries have to arrive in the order of ``delivered_at``, each within one micro-batch. A
micro-batch may hold many. Copies of a record (same topic, partition and offset) arrive with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.sequences import count_below
from tessera.operators.windows import RECORD_KEY
from tessera.sinks.tables import read_batch, read_log, write_batch
from tessera.sources.tables import SCHEMAS
from tessera.streaming.runner import start

OPEN_SCHEMA = "topic string, window_start timestamp, window_end timestamp, messages bigint"
PUBLISHED_SCHEMA = OPEN_SCHEMA + ", delivered_at timestamp"
CLOCK_SCHEMA = "delivered_at timestamp, newest timestamp"
LATE_SCHEMA = SCHEMAS["message_deliveries"]


def _with_closing(windows: DataFrame, clocks: DataFrame, delay: str) -> DataFrame:
    """Add ``closed_at``: when the delivery that closed the window came, NULL while the window is open.

    ``clocks`` has a row for each delivery. Both its columns rise together, so each is sorted by itself.
    """
    rising = clocks.select("delivered_at", F.max("newest").over(Window.orderBy("delivered_at")).alias("newest"))
    times, newest = [rising.agg(F.sort_array(F.collect_list(c))).scalar() for c in ("delivered_at", "newest")]
    first = count_below(F.col("_newest"), F.col("window_end") + F.expr(f"INTERVAL {delay}"))
    return windows.withColumns({"_times": times, "_newest": newest}).withColumn("closed_at", F.get("_times", first)) \
        .drop("_times", "_newest")


def publish_revisions(deliveries: DataFrame, published_log: str, late_log: str, state: str, checkpoint: str,
                      delay: str = "3 minutes", length: str = "10 seconds", slide: str = "5 seconds",
                      control_topic: str | None = None, **run) -> StreamingQuery:
    """Publish the messages per topic and window at closing and at each later change.

    Records that came after one of their windows had closed also go to ``late_log``. Records
    of ``control_topic`` only move the newest time. ``state`` is a folder for what is carried
    from batch to batch; tables of earlier batches in it are no longer read.
    """
    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        clocks = read_batch(df.sparkSession, f"{state}/clock", CLOCK_SCHEMA, batch_id - 1).unionByName(
            df.groupBy("delivered_at").agg(F.max("timestamp").alias("newest")))
        records = df if control_topic is None else df.where(F.col("topic") != control_topic)

        def in_windows(rows: DataFrame) -> DataFrame:
            return rows.withColumn("w", F.window("timestamp", length, slide)).withColumns(
                {"window_start": F.col("w.start"), "window_end": F.col("w.end")}).drop("w")

        added = in_windows(records.select(*RECORD_KEY, "timestamp", "delivered_at").distinct()) \
            .groupBy("topic", "window_start", "window_end", "delivered_at").agg(F.count(F.lit(1)).alias("messages"))
        waiting = read_batch(df.sparkSession, f"{state}/open", OPEN_SCHEMA, batch_id - 1)
        counts = _with_closing(added.unionByName(waiting, allowMissingColumns=True), clocks, delay) \
            .withColumn("delivered_at", F.when(F.col("closed_at").isNotNull(), F.greatest("delivered_at", "closed_at"))) \
            .groupBy("topic", "window_start", "window_end", "delivered_at").agg(F.sum("messages").alias("messages")).persist()
        # A record's first window closes first, so that one alone tells whether the record is late.
        first_window = F.col("window_end") - F.expr(f"INTERVAL {slide}") <= F.col("timestamp")
        late = _with_closing(in_windows(records).where(first_window), clocks, delay).where("closed_at < delivered_at")
        try:
            write_batch(counts.where("delivered_at is not null"), published_log, batch_id)
            write_batch(late.drop("window_start", "window_end", "closed_at").dropDuplicates(RECORD_KEY), late_log, batch_id)
            write_batch(counts.where("delivered_at is null").drop("delivered_at"), f"{state}/open", batch_id)
            write_batch(clocks.agg(F.max("delivered_at").alias("delivered_at"), F.max("newest").alias("newest")),
                        f"{state}/clock", batch_id)
        finally:
            counts.unpersist()
            df.unpersist()

    return start(deliveries, on_batch, checkpoint, **run)


def revisions(spark: SparkSession, published_log: str) -> DataFrame:
    """Every publication so far: ``revision`` counts them per topic and window, ``messages`` is the whole window's count."""
    so_far = Window.partitionBy("topic", "window_start").orderBy("delivered_at")
    return read_log(spark, published_log, PUBLISHED_SCHEMA).select(
        "topic", "window_start", "window_end", F.row_number().over(so_far).alias("revision"), "delivered_at",
        F.sum("messages").over(so_far).alias("messages"))


def late_records(spark: SparkSession, late_log: str) -> DataFrame:
    """Records that came after a window of theirs had closed."""
    return read_log(spark, late_log, LATE_SCHEMA).drop("batch_id")

"""Next steps after anchor visits, kept current while visits keep arriving.

Each micro-batch appends its visits to a visit log partitioned by day, then recomputes
the next steps of the anchors of the users that batch touched. A visit arriving late
lands in its place in the user's order; only anchors up to three visits before it can
change. So a batch reads a recent suffix of the log -- every visit from ``lookback_days``
before its earliest visit on, which is a suffix of each user's sequence, so look-ahead
inside it is complete -- and earlier days only for users with fewer than three visits in
that suffix before their first new visit. The result view keeps, per anchor, the
newest computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import visits
from tessera.sinks.tables import latest_by_key, read_log, write_batch
from tessera.sources.tables import SCHEMAS
from tessera.streaming.runner import start

STEPS_SCHEMA = ("user_id bigint, visit_id bigint, url_1 string, url_2 string, url_3 string, "
                "cost_1 int, cost_2 int, cost_3 int")
LOG_SCHEMA = SCHEMAS["visit_log"] + ", day int"
# What the look-ahead needs of a visit.
COLUMNS = ["user_id", "visit_id", "url", "cost", "visit_time"]


def _day(col: str = "visit_time"):
    return F.floor(F.unix_micros(col) / 86_400_000_000).cast("int")


def follow_anchors(visits_stream: DataFrame, visits_log: str, steps_log: str, checkpoint: str,
                   anchor_url: str = visits.ANCHOR_URL, lookback_days: int = 1, steps: int = 3,
                   **run) -> StreamingQuery:
    """Keep the next ``steps`` steps after every anchor current as visits arrive."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.withColumn("day", _day()).persist()
        try:
            write_batch(df, visits_log, batch_id, partition_by=["day"])
            first = df.groupBy("user_id").agg(F.min(F.struct("visit_time", "visit_id")).alias("k0"))
            low = df.agg(F.min("day")).first()[0]
            if low is None:
                return
            log = read_log(spark, visits_log, LOG_SCHEMA).select("day", *COLUMNS)
            is_recent = F.col("day") >= low - lookback_days
            # The recent visits feed several branches of the plans below; keep them for this batch.
            recent = log.where(is_recent).join(first, "user_id").persist()
            before = F.struct("visit_time", "visit_id") < F.col("k0")
            short = (recent.groupBy("user_id").agg(F.count_distinct(F.when(before, F.col("visit_id"))).alias("n"))
                     .where(F.col("n") < steps).select("user_id"))
            earlier = log.where(~is_recent).join(short, "user_id", "left_semi").persist()
            try:
                history = recent.select(*COLUMNS).unionByName(earlier.select(*COLUMNS))
                write_batch(visits.next_steps(history, anchor_url, steps), steps_log, batch_id)
            finally:
                earlier.unpersist()
                recent.unpersist()
        finally:
            df.unpersist()

    return start(visits_stream, on_batch, checkpoint, **run)


def current_steps(spark: SparkSession, steps_log: str) -> DataFrame:
    """Per anchor visit, its newest next-steps row."""
    log = read_log(spark, steps_log, STEPS_SCHEMA)
    carry = ["user_id", "url_1", "url_2", "url_3", "cost_1", "cost_2", "cost_3"]
    return latest_by_key(log, ["visit_id"], ["batch_id"], carry).select(
        "user_id", "visit_id", *[c for c in carry if c != "user_id"])

"""Topic records: envelopes, redelivery removal, partition offset ranges, late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import envelope
from tessera.operators.sequences import prior_running_max

RECORD_KEY = ["topic", "partition", "offset"]


def with_envelope(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, envelope`` for every record (repeats kept)."""
    return records.select("topic", "partition", "offset", envelope().alias("envelope"))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, all columns unchanged.

    Redelivered copies repeat the whole row, so a hash ``distinct`` over the columns is
    exact and aggregates partially on the map side.
    """
    return records.distinct()


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, gaps, next offset, time range."""
    per_offset = records.groupBy(*RECORD_KEY).agg(F.min("timestamp").alias("ts"))
    return (per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select("topic", "partition", "min_offset", "max_offset", "records",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                (F.col("max_offset") + 1).alias("next_offset"), "first_ts", "last_ts"))


def late_records(records: DataFrame, threshold_ms: int = 60_000, chunk: int = 1_000_000) -> DataFrame:
    """Records whose time is over ``threshold_ms`` behind the latest time of lower offsets.

    The running maximum per partition is computed in offset chunks, so a hot partition is
    spread over many tasks (see ``sequences.prior_running_max``).
    """
    d = records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("us")).distinct()
    with_prior = prior_running_max(d, ["topic", "partition"], "offset", "us", chunk)
    lateness = F.floor((F.col("prior_max") - F.col("us")) / 1000).cast("bigint")
    return (with_prior.where(F.col("prior_max") - F.col("us") > threshold_ms * 1000)
            .select("topic", "partition", "offset", F.timestamp_micros("us").alias("timestamp"),
                    lateness.alias("lateness_ms")))

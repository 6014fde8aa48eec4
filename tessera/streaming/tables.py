"""Streams of table rows: city lines into the city table, text lines into word counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import utf8_text
from tessera.operators import cities, words
from tessera.sinks.tables import latest_by_key, read_log, write_batch
from tessera.streaming.runner import start

CELL_LOG_SCHEMA = ("line_id bigint, line_no int, loaded_at timestamp, row_key string, family string, "
                   "qualifier string, value string")
RECORD_CELL_SCHEMA = ("line_id bigint, timestamp timestamp, offset bigint, partition int, line string, row_key string, "
                      "family string, qualifier string, value string")
CITY_REJECT_SCHEMA = "line_id bigint, line string, reason string"
COUNT_SCHEMA = "word string, count bigint"


def lines_of_records(records: DataFrame) -> DataFrame:
    """City lines that arrive as the values of topic records; null values are left out.

    Adds ``line`` and ``line_id``, a hash of the record's position. Works on streams and on tables.
    """
    return records.where("value is not null").select(
        "topic", "partition", "offset", "timestamp", utf8_text("value").alias("line"),
        F.xxhash64("topic", "partition", "offset").alias("line_id"))


def upsert_cities(lines_stream: DataFrame, cells_log: str, rejects_log: str, checkpoint: str,
                  order: tuple[str, ...] = cities.LOAD_ORDER,
                  write: Callable[[DataFrame, int], None] | None = None, **run) -> StreamingQuery:
    """Write each micro-batch's cells and bad lines; the table is the newest cell per key.

    Cells carry their line's ``order`` columns, so the table does not depend on
    batch boundaries, and a replayed batch only adds an identical attempt. ``write``
    (cells, batch id) stores the cells elsewhere, e.g. by a Spark format or with
    ``operators.hooks.write_partitions``; it may see a batch again after a restart.
    """
    store = write or (lambda cells, batch_id: write_batch(cells, cells_log, batch_id))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            store(cities.line_cells(df, carry=("line_id", *order)), batch_id)
            write_batch(cities.rejected_lines(df), rejects_log, batch_id)
        finally:
            df.unpersist()

    return start(lines_stream, on_batch, checkpoint, **run)


def city_table(spark: SparkSession, cells_log: str) -> DataFrame:
    """Current city table from the cell log (see ``cities.upsert_state``)."""
    return cities.upsert_state(read_log(spark, cells_log, CELL_LOG_SCHEMA))


def city_table_of_records(spark: SparkSession, cells_log: str) -> DataFrame:
    """Current city table from the cell log of topic records, with the winning record's partition and offset."""
    return cities.upsert_state(read_log(spark, cells_log, RECORD_CELL_SCHEMA), cities.RECORD_ORDER, ("partition", "offset"))


def city_rejects(spark: SparkSession, rejects_log: str) -> DataFrame:
    """Bad city lines set aside so far."""
    return read_log(spark, rejects_log, CITY_REJECT_SCHEMA).drop("batch_id").dropDuplicates(["line_id"])


def count_words(lines_stream: DataFrame, counts_log: str, checkpoint: str, **run) -> StreamingQuery:
    """Running word counts; each micro-batch writes the counts it changed.

    The running totals live in the checkpointed state store (one entry per distinct
    token), so a restart resumes them.
    """
    counts = words.word_count(lines_stream.select("line"))
    return start(counts, lambda df, bid: write_batch(df, counts_log, bid), checkpoint,
                 output_mode="update", **run)


def current_counts(spark: SparkSession, counts_log: str) -> DataFrame:
    """The latest count of every token."""
    log = read_log(spark, counts_log, COUNT_SCHEMA)
    return latest_by_key(log, ["word"], ["batch_id"], ["count"])

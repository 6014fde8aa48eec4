"""Streaming jobs run over a folder of recorded tables until the input is drained.

Each job reads its table as a file stream (new files landing in the folder become new
micro-batches), runs on the 500 ms trigger into fresh log and checkpoint folders under
the shared folder until everything available is processed, then stops and returns what
the sink holds. Against a live topic the
same functions in ``tessera.streaming`` run with the default 500 ms trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.cities import RECORD_ORDER
from tessera.plans.changes import CHANGE_DOCUMENTS_SQL, DOCUMENT_INDEX_SQL
from tessera.plans.windows import WINDOW_MESSAGE_COUNTS_SQL
from tessera.session import work_dir
from tessera.sources.records import recorded_stream, table_stream
from tessera.sources.tables import SCHEMAS, table_pattern
from tessera.streaming import tables as table_streams
from tessera.streaming import topics

NOTICE_V2 = ["notice.v2"]

# Envelope of every change record, repeats kept.
CHANGE_TOPIC_ENVELOPES_SQL = """
SELECT topic, "partition", "offset",
       CAST(json_object('partition', "partition", 'offset', "offset", 'topic', topic,
                        'value', decode(value), 'key', decode(key)) AS VARCHAR) AS envelope
FROM change_records
"""

# The drained change index: documents by id, without their record position.
CHANGE_INDEX_SQL = "SELECT doc_id, before, after FROM (" + DOCUMENT_INDEX_SQL + ")"

# One request per distinct valid change event.
INDEX_REQUESTS_SQL = ("SELECT \"partition\", \"offset\", 'campusdb' AS index, 'data' AS type, doc_id AS id, before, after FROM ("
                      + CHANGE_DOCUMENTS_SQL + ")")

# Distinct messages per topic in 10 s windows sliding every 5 s.
STREAM_WINDOW_COUNTS_SQL = ("SELECT topic, window_start, window_end, messages FROM ("
                            + WINDOW_MESSAGE_COUNTS_SQL + ")")


def _records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return recorded_stream(spark, table_pattern(folder, name))


def run_topic_tail(spark: SparkSession, records_stream: DataFrame, topics_list: list[str] | None = None,
                   root: str | None = None) -> DataFrame:
    """Tail ``records_stream`` until drained; return the envelopes emitted."""
    root = root or work_dir(spark, "topic-tail")
    topics.tail(records_stream, f"{root}/out", f"{root}/checkpoint", topics=topics_list, drain=True)
    return topics.tail_output(spark, f"{root}/out")


def topic_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic tailed from its earliest record as JSON envelopes."""
    return run_topic_tail(spark, _records(spark, folder, "change_records"))


def topic_list_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The notice topics tailed as one stream, keeping only topics on the list."""
    return run_topic_tail(spark, _records(spark, folder, "message_records"), NOTICE_V2)


def run_change_index(spark: SparkSession, records_stream: DataFrame, root: str | None = None) -> DataFrame:
    """Index a change stream until drained; return the index (rejects are under ``root``)."""
    root = root or work_dir(spark, "change-index")
    topics.index_changes(records_stream, f"{root}/index", f"{root}/rejects", f"{root}/checkpoint",
                         drain=True)
    return topics.current_index(spark, f"{root}/index").select("doc_id", "before", "after")


def change_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic indexed by event time; bad records written aside."""
    return run_change_index(spark, _records(spark, folder, "change_records"))


def change_index_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic sent as index requests to an output format; each request that reached it, once."""
    root = work_dir(spark, "index-requests")
    topics.send_requests(_records(spark, folder, "change_records"), "parquet", f"{root}/checkpoint", f"{root}/rejects",
                         path=f"{root}/requests", drain=True)
    return topics.sent_requests(spark, f"{root}/requests")


def stream_record_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The notice topics streamed with redelivered records removed."""
    root = work_dir(spark, "record-dedup")
    topics.dedup(_records(spark, folder, "message_records"), f"{root}/out", f"{root}/checkpoint",
                 drain=True)
    return topics.dedup_output(spark, f"{root}/out")


def city_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """City lines streamed into the city table micro-batch by micro-batch."""
    root = work_dir(spark, "city-stream")
    lines = table_stream(spark, table_pattern(folder, "city_lines"), SCHEMAS["city_lines"])
    table_streams.upsert_cities(lines, f"{root}/cells", f"{root}/rejects", f"{root}/checkpoint",
                                drain=True)
    return table_streams.city_table(spark, f"{root}/cells")


def upsert_city_topic(spark: SparkSession, records_stream: DataFrame) -> DataFrame:
    """Upsert the city lines of a topic's records until drained; return the current city table."""
    root = work_dir(spark, "city-topic")
    table_streams.upsert_cities(table_streams.lines_of_records(records_stream), f"{root}/cells", f"{root}/rejects",
                                f"{root}/checkpoint", order=RECORD_ORDER, drain=True)
    return table_streams.city_table_of_records(spark, f"{root}/cells")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts of text lines arriving as a stream."""
    root = work_dir(spark, "word-stream")
    lines = table_stream(spark, table_pattern(folder, "corpus_lines"), SCHEMAS["corpus_lines"])
    table_streams.count_words(lines, f"{root}/counts", f"{root}/checkpoint", drain=True)
    return table_streams.current_counts(spark, f"{root}/counts")

"""Change-feed jobs over ``change_records``: documents, rejects, index and table state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import changes
from tessera.session import work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table

# Distinct records, their text and why each is (not) a valid change event.
CHANGE_EVENTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
), t AS (
  SELECT *, decode(value) AS txt FROM r
), e AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT coalesce(json_valid(txt), false) OR trim(txt) = '' THEN 'malformed_json'
         WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
         WHEN NOT (json_exists(txt, '$.before') AND json_exists(txt, '$.after')
                   AND json_exists(txt, '$.ts_ms')) THEN 'missing_field'
    END AS reason
  FROM t
), v AS (
  SELECT *, CAST(json_extract(txt, '$.ts_ms') AS VARCHAR) AS doc_id,
         CAST(json_extract(txt, '$.before') AS VARCHAR) AS "before",
         CAST(json_extract(txt, '$.after') AS VARCHAR) AS "after"
  FROM e WHERE reason IS NULL
)
"""

CHANGE_DOCUMENTS_SQL = CHANGE_EVENTS_SQL + """
SELECT "partition", "offset", doc_id, "before", "after" FROM v
"""

CHANGE_REJECTS_SQL = CHANGE_EVENTS_SQL + """
SELECT "partition", "offset", txt AS raw, reason FROM e WHERE reason IS NOT NULL
"""

DOCUMENT_INDEX_SQL = CHANGE_EVENTS_SQL + """
SELECT doc_id, "before", "after", "partition", "offset" FROM v
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY "offset" DESC, "partition" DESC) = 1
"""

POSITION_KEYED_DOCUMENTS_SQL = CHANGE_EVENTS_SQL + """
SELECT topic || ':' || "partition" || ':' || "offset" AS doc_id, doc_id AS ts, "before", "after" FROM v
"""

ID_COLLISIONS_SQL = CHANGE_EVENTS_SQL + """
SELECT doc_id, count(*) AS events, count(*) - 1 AS lost,
       arg_max("partition", ("offset", "partition")) AS kept_partition,
       max("offset") AS kept_offset
FROM v GROUP BY doc_id HAVING count(*) >= 2
"""

HOURLY_OP_COUNTS_SQL = CHANGE_EVENTS_SQL + """
SELECT date_trunc('hour', "timestamp") AS hour,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN reason IS NOT NULL THEN 'rejected'
            ELSE coalesce(json_extract_string(txt, '$.op'), 'none') END AS kind,
       count(*) AS records
FROM e GROUP BY ALL
"""

REPLAYED_TABLE_SQL = CHANGE_EVENTS_SQL + """
, ev AS (
  SELECT "partition", "offset", json_extract_string(txt, '$.op') AS op,
         CAST(json_extract(txt, '$.ts_ms') AS BIGINT) AS ts_ms,
         CASE WHEN json_extract_string(txt, '$.op') = 'd' THEN CAST(json_extract(txt, '$.before.ref') AS BIGINT)
              ELSE CAST(json_extract(txt, '$.after.ref') AS BIGINT) END AS ref,
         json_extract_string(txt, '$.after.username') AS username,
         json_extract_string(txt, '$.after.password') AS password,
         json_extract_string(txt, '$.after.comment') AS comment,
         CAST(json_extract(txt, '$.after.class_id') AS INTEGER) AS class_id,
         CAST(json_extract(txt, '$.after.updated_at') AS BIGINT) AS updated_at
  FROM v WHERE json_extract_string(txt, '$.op') IN ('c', 'r', 'u', 'd')
), last AS (
  SELECT * FROM ev WHERE ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ref ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT ref, username, password, comment, class_id, updated_at, op AS last_op, ts_ms AS last_ts_ms
FROM last WHERE op <> 'd'
"""

FEED_LAG_SQL = CHANGE_EVENTS_SQL + """
, l AS (
  SELECT "timestamp", epoch_us("timestamp") // 1000 - TRY_CAST(json_extract(txt, '$.ts_ms') AS BIGINT) AS lag
  FROM v
)
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, count(*) AS events,
       avg(lag) AS avg_lag_ms, max(lag) AS max_lag_ms, count(*) FILTER (WHERE lag < 0) AS clock_skewed
FROM l WHERE lag IS NOT NULL GROUP BY ALL
"""

# Events that change a source row, each (ref, ts_ms) once.
ROW_STATES_SQL = CHANGE_EVENTS_SQL + """
, ev AS (
  SELECT "partition", "offset", txt, json_extract_string(txt, '$.op') AS op, TRY_CAST(json_extract(txt, '$.ts_ms') AS BIGINT) AS ts_ms,
         CASE WHEN json_extract_string(txt, '$.op') = 'd' THEN TRY_CAST(json_extract(txt, '$.before.ref') AS BIGINT)
              ELSE TRY_CAST(json_extract(txt, '$.after.ref') AS BIGINT) END AS ref
  FROM v WHERE json_extract_string(txt, '$.op') IN ('c', 'r', 'u', 'd')
), st AS (
  SELECT * FROM ev WHERE ref IS NOT NULL AND ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ref, ts_ms ORDER BY "offset" DESC, "partition" DESC) = 1
)
"""

VALIDITY_PERIODS_SQL = ROW_STATES_SQL + """
, nx AS (SELECT *, lead(ts_ms) OVER (PARTITION BY ref ORDER BY ts_ms) AS next_ms FROM st)
SELECT ref, epoch_ms(ts_ms) AS valid_from, epoch_ms(next_ms) AS valid_to,
       json_extract_string(txt, '$.after.username') AS username, json_extract_string(txt, '$.after.password') AS password,
       json_extract_string(txt, '$.after.comment') AS comment, CAST(json_extract(txt, '$.after.class_id') AS INTEGER) AS class_id,
       CAST(json_extract(txt, '$.after.updated_at') AS BIGINT) AS updated_at
FROM nx WHERE op <> 'd'
"""

CLASS_ACTIVITY_SQL = ROW_STATES_SQL + """
, vs AS (SELECT DISTINCT ON (visit_id) *, epoch_us(visit_time) AS us FROM visit_log),
c AS (SELECT ref, ts_ms * 1000 AS us, CAST(json_extract(txt, '$.after.class_id') AS INTEGER) AS class_id FROM st)
SELECT CAST(timezone('UTC', visit_time) AS DATE) AS day, class_id, count(*) AS visits, count(DISTINCT user_id) AS users,
       CAST(sum(cost) AS BIGINT) AS total_cost
FROM vs ASOF LEFT JOIN c ON vs.user_id = c.ref AND vs.us >= c.us GROUP BY ALL
"""

INDEX_WITHOUT_DELETED_SQL = CHANGE_EVENTS_SQL + """
, ix AS (
  SELECT doc_id, "before", "after", TRY_CAST(json_extract(txt, '$.before.ref') AS BIGINT) AS b,
         TRY_CAST(json_extract(txt, '$.after.ref') AS BIGINT) AS a
  FROM v QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY "offset" DESC, "partition" DESC) = 1
), ev AS (
  SELECT "partition", "offset", json_extract_string(txt, '$.op') AS op,
         CASE WHEN json_extract_string(txt, '$.op') = 'd' THEN TRY_CAST(json_extract(txt, '$.before.ref') AS BIGINT)
              ELSE TRY_CAST(json_extract(txt, '$.after.ref') AS BIGINT) END AS ref
  FROM v WHERE json_extract_string(txt, '$.op') IN ('c', 'r', 'u', 'd')
), gone AS (SELECT ref FROM ev WHERE ref IS NOT NULL GROUP BY ref HAVING arg_max(op, ("offset", "partition")) = 'd')
SELECT doc_id, "before", "after" FROM ix
WHERE NOT EXISTS (FROM gone WHERE ref = b) AND NOT EXISTS (FROM gone WHERE ref = a)
"""


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


def change_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document of every distinct valid change event."""
    d = changes.documents(changes.distinct_records(_records(spark, folder), ("value",)))
    return d.select("partition", "offset", "doc_id", "before", "after")


def change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records that cannot become documents, with raw text and reason."""
    r = changes.rejects(changes.distinct_records(_records(spark, folder), ("value",)))
    return r.select("partition", "offset", "raw", "reason")


def build_index(spark: SparkSession, records: DataFrame, index_path: str) -> DataFrame:
    """Write the time-keyed document index to ``index_path`` and read it back."""
    write_table(changes.latest_documents(changes.documents(records)), index_path)
    return spark.read.parquet(index_path)


def document_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The document index: one document per ts_ms id, the latest record winning."""
    return build_index(spark, _records(spark, folder), work_dir(spark, "document-index"))


def document_upsert_lossless(spark: SparkSession, folder: str) -> DataFrame:
    """Documents keyed by record position, so none overwrite each other."""
    return changes.lossless_documents(_records(spark, folder))


def change_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids shared by several distinct events, which the time-keyed index loses."""
    return changes.id_collisions(_records(spark, folder))


def change_op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly change records per operation, tombstones and rejects apart."""
    return changes.op_counts(_records(spark, folder))


def change_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Valid change events as typed columns."""
    return changes.unwrap(changes.distinct_records(_records(spark, folder), ("value",)))


def change_replay_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current copy of the source table rebuilt from the change log."""
    return changes.replay_snapshot(_records(spark, folder))


def user_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per source row, its change events in record order."""
    return changes.change_history(_records(spark, folder))


def change_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delivery delay of the change feed, from event time to producer time."""
    return changes.feed_lag(_records(spark, folder))


def user_info_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every source row with its validity period, to look a row up as of a past time."""
    return changes.validity_periods(_records(spark, folder))


def change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Events that do not continue the state their source row was last left in: changes missing from the feed."""
    return changes.chain_breaks(_records(spark, folder))


def erase_deleted(spark: SparkSession, index_path: str, records: DataFrame, new_path: str) -> DataFrame:
    """Write the index without deleted users to ``new_path`` and read it back.

    Files of a written index do not change, so readers move on to the new folder; whoever
    owns the storage then removes the old one. Documents that a removed one had replaced do not come back.
    """
    write_table(changes.without_refs(spark.read.parquet(index_path), changes.deleted_refs(records)), new_path)
    return spark.read.parquet(new_path)


def change_index_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The document index after all documents of deleted users are removed from it."""
    root = work_dir(spark, "document-index")
    build_index(spark, _records(spark, folder), f"{root}/all")
    return erase_deleted(spark, f"{root}/all", _records(spark, folder), f"{root}/kept").select("doc_id", "before", "after")


def visit_class_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visits, users and time spent per school class, by the class each user was in at the time."""
    return changes.class_activity(read_table(spark, folder, "visit_log"), _records(spark, folder))

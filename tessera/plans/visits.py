"""Clickstream jobs over ``visit_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import visits
from tessera.sources.tables import read_table

DISTINCT_VISITS_SQL = "SELECT DISTINCT ON (visit_id) * FROM visit_log"

_SEQUENCE_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_log),
s AS (
  SELECT *,
    lead(url, 1) OVER w AS url_1, lead(url, 2) OVER w AS url_2, lead(url, 3) OVER w AS url_3,
    CASE WHEN lead(visit_id, 1) OVER w IS NULL THEN 0 ELSE lead(cost, 1) OVER w END AS cost_1,
    CASE WHEN lead(visit_id, 2) OVER w IS NULL THEN 0 ELSE lead(cost, 2) OVER w END AS cost_2,
    CASE WHEN lead(visit_id, 3) OVER w IS NULL THEN 0 ELSE lead(cost, 3) OVER w END AS cost_3
  FROM v WINDOW w AS (PARTITION BY {partition} ORDER BY visit_time, visit_id)
)
"""

ANCHOR_NEXT_STEPS_SQL = _SEQUENCE_SQL.format(partition="user_id") + """
SELECT user_id, visit_id, url_1, url_2, url_3, cost_1, cost_2, cost_3
FROM s WHERE url = 'https://www.studyhub.test/res'
"""

GLOBAL_ANCHOR_NEXT_STEPS_SQL = _SEQUENCE_SQL.format(partition="NULL") + """
SELECT visit_id, url_1, url_2, url_3, cost_1, cost_2, cost_3
FROM s WHERE url = 'https://www.studyhub.test/res'
"""

ANCHOR_PATH_COUNTS_SQL = _SEQUENCE_SQL.format(partition="user_id") + """
SELECT url_1, url_2, url_3, count(*) AS anchors, count(DISTINCT user_id) AS users
FROM s WHERE url = 'https://www.studyhub.test/res' GROUP BY url_1, url_2, url_3
"""

ANCHOR_FORWARD_FRAMES_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY visit_time, visit_id) AS rn FROM v)
SELECT a.visit_id AS anchor_id, CAST(b.rn - a.rn AS INTEGER) AS step, b.visit_id, b.url, b.cost
FROM n a JOIN n b ON a.user_id = b.user_id AND b.rn BETWEEN a.rn AND a.rn + 399
WHERE a.url = 'https://www.studyhub.test/res'
"""

ANCHOR_FRAME_STATS_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_log),
f AS (
  SELECT *, count(*) OVER w AS frame_rows, coalesce(sum(cost) OVER w, 0) AS frame_cost,
         count(*) FILTER (WHERE url = 'https://www.studyhub.test/res') OVER w AS anchors_in_frame
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visit_time, visit_id
                      ROWS BETWEEN CURRENT ROW AND 399 FOLLOWING)
)
SELECT visit_id AS anchor_id, user_id, CAST(frame_rows AS INTEGER) AS frame_rows,
       CAST(frame_cost AS BIGINT) AS frame_cost, CAST(anchors_in_frame AS INTEGER) AS anchors_in_frame
FROM f WHERE url = 'https://www.studyhub.test/res'
"""

ANCHOR_STEPS_IN_ORDER_SQL = _SEQUENCE_SQL.format(partition="user_id") + """
SELECT visit_time, visit_id, user_id, url_1, url_2, url_3, cost_1, cost_2, cost_3
FROM s WHERE url = 'https://www.studyhub.test/res' ORDER BY visit_time, visit_id
"""

VISIT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_log),
p AS (
  SELECT *, CASE WHEN epoch_us(visit_time) - epoch_us(lag(visit_time) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS starts
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visit_time, visit_id)
), n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY visit_time, visit_id) AS session FROM p)
SELECT user_id, min(visit_time) AS session_start, max(visit_time) AS session_end, count(*) AS visits,
       arg_min(url, (visit_time, visit_id)) AS entry_url, arg_max(url, (visit_time, visit_id)) AS exit_url,
       CAST(sum(cost) AS BIGINT) AS total_cost
FROM n GROUP BY user_id, session
"""

URL_COST_TOTALS_SQL = """
SELECT url, count(*) AS visits, CAST(sum(cost) AS BIGINT) AS total_cost, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT ON (visit_id) * FROM visit_log) GROUP BY url
"""

LATE_VISITS_DAILY_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_log)
SELECT CAST(timezone('UTC', visit_time) AS DATE) AS day, count(*) AS visits,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(visit_time) > 3600000000) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(visit_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM v GROUP BY ALL
"""


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_log")


def visit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The visit log without re-shipped copies."""
    return visits.distinct_visits(_visits(spark, folder))


def anchor_next_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Next three pages and costs after every anchor visit, per user."""
    return visits.next_steps(_visits(spark, folder))


def anchor_next_steps_global(spark: SparkSession, folder: str) -> DataFrame:
    """Next three pages and costs after every anchor, all visits as one sequence."""
    return visits.next_steps(_visits(spark, folder), per_user=False).drop("user_id")


def anchor_steps_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Next three pages after every anchor visit, with its time, in the order of the anchors."""
    return visits.next_steps(_visits(spark, folder), in_order=True)


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits in sessions that a pause of over 30 minutes ends."""
    return visits.sessions(_visits(spark, folder))


def anchor_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each three-page path follows the anchor."""
    return visits.path_counts(_visits(spark, folder))


def anchor_forward_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Each anchor and up to 399 following visits of its user, one row per step."""
    return visits.forward_frames(_visits(spark, folder))


def anchor_frame_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Length, total cost and anchors of every anchor's forward frame."""
    return visits.frame_stats(_visits(spark, folder))


def url_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, total cost and users per url."""
    return visits.url_cost_totals(_visits(spark, folder))


def approx_url_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of cost per busy url."""
    return visits.url_cost_quantiles(_visits(spark, folder))


def late_visits_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, visits delivered over an hour late and the worst delay."""
    return visits.late_daily(_visits(spark, folder))

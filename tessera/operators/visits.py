"""Clickstream: visits, anchor pages and what users do after them.

Visits are deduplicated on ``visit_id`` (a re-shipped visit repeats its row) and
ordered per user by (visit_time, visit_id). An *anchor* is a visit whose url equals a
given page exactly. The look-ahead operators use ``tessera.operators.sequences`` so a
user with a large share of all visits is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import sequences

# The page whose follow-up visits are studied.
ANCHOR_URL = "https://www.studyhub.test/res"
ORDER = ["visit_time", "visit_id"]


def distinct_visits(visits: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each visit_id once (``cols`` only, if given; all columns otherwise).

    A re-shipped visit repeats its whole row, so a hash ``distinct`` is exact.
    """
    return (visits.select(*cols) if cols else visits).distinct()


def next_steps(visits: DataFrame, anchor_url: str = ANCHOR_URL, steps: int = 3,
               per_user: bool = True, in_order: bool = False, **hot) -> DataFrame:
    """Per anchor visit: ``user_id, visit_id, url_1..k, cost_1..k`` of the next k visits.

    With ``in_order`` the rows begin with the anchors' ``visit_time`` and are sorted by
    (visit_time, visit_id).

    Past the end of the sequence url_k is null and cost_k is 0; a stored null cost stays
    null. With ``per_user=False`` all visits form one sequence.
    """
    v = distinct_visits(visits, ["visit_id", "user_id", "url", "cost", "visit_time"])
    raw = visits.select("user_id", *ORDER)
    keys = ["user_id"] if per_user else ["_seq"]
    if not per_user:
        v = v.withColumn("_seq", F.lit(0))
        raw = raw.withColumn("_seq", F.lit(0))
    hot_keys = sequences.measure_hot_keys(raw, keys, ORDER, **hot)
    f = sequences.follow(v, keys, ORDER, hot_keys, steps, ["url", "cost"], where=F.col("url") == anchor_url)
    urls = [F.col(f"next_{i}_url").alias(f"url_{i}") for i in range(1, steps + 1)]
    costs = [F.when(F.col(f"has_next_{i}"), F.col(f"next_{i}_cost")).otherwise(F.lit(0)).alias(f"cost_{i}")
             for i in range(1, steps + 1)]
    if in_order:
        # A sort first samples its input. Behind a shuffle of the anchors that doesn't repeat the look-ahead over all visits.
        return f.select("visit_time", "visit_id", "user_id", *urls, *costs).repartition("visit_id").orderBy(*ORDER)
    return f.select("user_id", "visit_id", *urls, *costs)


def sessions(visits: DataFrame, pause_seconds: int = 1800, **hot) -> DataFrame:
    """Each user's visits grouped into sessions: a pause of more than ``pause_seconds`` ends one.

    One row per session: ``user_id, session_start, session_end, visits, entry_url, exit_url,
    total_cost`` (of non-null costs; null if there are none). A session of a user with very
    many visits can run through any number of chunks; its sums are aggregated partially.
    """
    v = distinct_visits(visits, ["visit_id", "user_id", "url", "cost", "visit_time"])
    hot_keys = sequences.measure_hot_keys(visits.select("user_id", *ORDER), ["user_id"], ORDER, **hot)
    v = sequences.precede(v, ["user_id"], ORDER, hot_keys, ["visit_time"])
    pause = F.unix_micros("visit_time") - F.unix_micros("previous.visit_time")
    v = v.withColumn("starts", F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1)).drop("previous")
    numbered = sequences.number_rows(v, ["user_id"], ORDER, hot_keys, sums=("starts",))
    return numbered.groupBy("user_id", "cum_starts").agg(
        F.min("visit_time").alias("session_start"), F.max("visit_time").alias("session_end"), F.count(F.lit(1)).alias("visits"),
        F.min_by("url", F.struct(*ORDER)).alias("entry_url"), F.max_by("url", F.struct(*ORDER)).alias("exit_url"),
        F.sum("cost").cast("bigint").alias("total_cost")).drop("cum_starts")


def path_counts(visits: DataFrame, anchor_url: str = ANCHOR_URL, **hot) -> DataFrame:
    """How often each (url_1, url_2, url_3) follows the anchor: anchors and distinct users."""
    s = next_steps(visits, anchor_url, 3, **hot)
    return (s.groupBy("url_1", "url_2", "url_3")
            .agg(F.count(F.lit(1)).alias("anchors"), F.count_distinct("user_id").alias("users")))


def _numbered(visits: DataFrame, anchor_url: str, **hot) -> DataFrame:
    v = distinct_visits(visits, ["visit_id", "user_id", "url", "cost", "visit_time"])
    v = v.withColumn("is_anchor", (F.col("url") == anchor_url).cast("int"))
    hot_keys = sequences.measure_hot_keys(visits.select("user_id", *ORDER), ["user_id"], ORDER, **hot)
    return sequences.number_rows(v, ["user_id"], ORDER, hot_keys, sums=("cost", "is_anchor"))


def forward_frames(visits: DataFrame, anchor_url: str = ANCHOR_URL, frame: int = 400, **hot) -> DataFrame:
    """Each anchor and up to ``frame - 1`` following visits of the user, one row per step.

    Anchors are expanded into the positions their frame covers and equi-joined with the
    numbered visits on (user, position); the work grows with the output, not with
    frame size times all visits.
    """
    n = _numbered(visits, anchor_url, **hot).select("user_id", "pos", "key_rows", "visit_id", "url", "cost",
                                                    "is_anchor")
    anchors = (n.where(F.col("is_anchor") == 1)
               .select("user_id", F.col("visit_id").alias("anchor_id"), "pos",
                       F.explode(F.sequence(F.lit(0), F.least(F.lit(frame), F.col("key_rows") - F.col("pos")) - 1))
                       .alias("step")))
    targets = anchors.select("user_id", "anchor_id", F.col("step").cast("int").alias("step"),
                             (F.col("pos") + F.col("step")).alias("pos"))
    return (targets.join(n.select("user_id", "pos", "visit_id", "url", "cost"), ["user_id", "pos"])
            .select("anchor_id", "step", "visit_id", "url", "cost"))


def frame_stats(visits: DataFrame, anchor_url: str = ANCHOR_URL, frame: int = 400, **hot) -> DataFrame:
    """Per anchor: ``frame_rows``, ``frame_cost`` (non-null costs) and ``anchors_in_frame``.

    Running totals per user make each frame a difference of two totals: the anchor's
    and the one at the frame's last row, fetched with one equi-join.
    """
    n = _numbered(visits, anchor_url, **hot)
    anchors = (n.where(F.col("is_anchor") == 1)
               .select("user_id", F.col("visit_id").alias("anchor_id"),
                       F.least(F.lit(frame), F.col("key_rows") - F.col("pos")).alias("frame_rows"),
                       (F.col("cum_cost") - F.coalesce(F.col("cost"), F.lit(0))).alias("cost_before"),
                       (F.col("cum_is_anchor") - 1).alias("anchors_before"), "pos"))
    anchors = anchors.withColumn("end_pos", F.col("pos") + F.col("frame_rows") - 1)
    ends = n.select("user_id", F.col("pos").alias("end_pos"), F.col("cum_cost").alias("cost_end"),
                    F.col("cum_is_anchor").alias("anchors_end"))
    return (anchors.join(ends, ["user_id", "end_pos"])
            .select("anchor_id", "user_id", F.col("frame_rows").cast("int").alias("frame_rows"),
                    (F.col("cost_end") - F.col("cost_before")).cast("bigint").alias("frame_cost"),
                    (F.col("anchors_end") - F.col("anchors_before")).cast("int").alias("anchors_in_frame")))


def url_cost_totals(visits: DataFrame) -> DataFrame:
    """Per url: distinct visits, total of non-null costs (NULL if none), distinct users."""
    return (distinct_visits(visits, ["visit_id", "url", "cost", "user_id"]).groupBy("url")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("cost").cast("bigint").alias("total_cost"),
                 F.count_distinct("user_id").alias("users")))


def url_cost_quantiles(visits: DataFrame, min_visits: int = 100, accuracy: int = 1000) -> DataFrame:
    """Per url with at least ``min_visits`` non-null costs: n, approximate p50 and p90.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error
    about n / accuracy), so a hot url is summarized piecewise on the map side.
    """
    v = distinct_visits(visits, ["visit_id", "url", "cost"]).where(F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (v.groupBy("url").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .where(F.col("n") >= min_visits)
            .select("url", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def late_daily(visits: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of visit: visits, visits delivered over ``late_seconds`` late, worst delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("visit_time")
    day = F.date_from_unix_date(F.floor(F.unix_micros("visit_time") / 86_400_000_000).cast("int"))
    return (distinct_visits(visits, ["visit_id", "visit_time", "received_at"]).select(day.alias("day"), delay.alias("d"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("visits"),
                                F.count(F.when(F.col("d") > late_seconds * 1_000_000, 1)).alias("late"),
                                F.floor(F.max("d") / 1_000_000).cast("bigint").alias("max_delay_s")))

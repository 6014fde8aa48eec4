"""One key holding a third of all rows is split into bounded chunks, with exact results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import sequences, visits

SCHEMA = ("visit_id bigint, user_id bigint, url string, tag int, cost int, visit_time timestamp, "
          "received_at timestamp")
T0 = datetime(2026, 3, 2)


def skewed_visits(spark, n=3000, seed=7):
    """User 0 holds a third of the rows; others are spread over 200 users; some ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = 0 if i % 3 == 0 else rnd.randrange(1, 200)
        t = T0 + timedelta(seconds=rnd.randrange(0, 5000))
        url = visits.ANCHOR_URL if rnd.random() < 0.2 else f"https://www.studyhub.test/p{rnd.randrange(9)}"
        cost = None if rnd.random() < 0.1 else rnd.randrange(0, 100)
        rows.append((i, user, url, 1, cost, t, t))
    return spark.createDataFrame(rows, SCHEMA)


HOT = dict(hot_share=0.1, min_hot_rows=50, target_rows=40)


def test_hot_key_is_split_into_bounded_chunks(spark):
    df = skewed_visits(spark)
    hot = sequences.measure_hot_keys(df, ["user_id"], visits.ORDER, **HOT)
    assert [r.user_id for r in hot.collect()] == [0]
    chunks = sequences.assign_chunks(df, ["user_id"], visits.ORDER, hot)
    sizes = chunks.groupBy("user_id", "chunk").count()
    hot = sizes.where("user_id = 0")
    assert hot.count() > 10
    assert hot.agg(F.max("count")).first()[0] <= 3 * HOT["target_rows"]
    assert sizes.where("user_id <> 0").agg(F.countDistinct("chunk")).first()[0] == 1


def test_chunked_look_ahead_equals_plain_windows(spark):
    df = skewed_visits(spark)
    w = Window.partitionBy("user_id").orderBy("visit_time", "visit_id")
    plain = df.select("user_id", "visit_id", "url",
                      *[F.lead("url", i).over(w).alias(f"url_{i}") for i in (1, 2, 3)],
                      *[F.when(F.lead("visit_id", i).over(w).isNull(), 0).otherwise(F.lead("cost", i).over(w))
                        .alias(f"cost_{i}") for i in (1, 2, 3)]) \
        .where(F.col("url") == visits.ANCHOR_URL).drop("url")
    got = visits.next_steps(df, **HOT)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    frame = w.rowsBetween(0, 399)
    plain_stats = df.select("visit_id", "url", F.count(F.lit(1)).over(frame).alias("rows"),
                            F.coalesce(F.sum("cost").over(frame), F.lit(0)).alias("cost")) \
        .where(F.col("url") == visits.ANCHOR_URL)
    stats = {r.anchor_id: (r.frame_rows, r.frame_cost) for r in visits.frame_stats(df, **HOT).collect()}
    assert stats == {r.visit_id: (r.rows, r.cost) for r in plain_stats.collect()}


def test_rows_of_equal_times_are_split(spark):
    """Half of a hot user's visits share one time; the visit id tells them apart."""
    df = spark.range(4000).select(F.lit(1).alias("user_id"), F.col("id").alias("visit_id"),
                                  F.timestamp_seconds(F.when(F.col("id") % 2 == 0, 5000).otherwise(F.col("id"))).alias("visit_time"))
    hot = sequences.measure_hot_keys(df, ["user_id"], visits.ORDER, hot_share=0.1, min_hot_rows=50, target_rows=100)
    sizes = sequences.assign_chunks(df, ["user_id"], visits.ORDER, hot).groupBy("chunk").count().collect()
    assert len(sizes) == 40 and max(r["count"] for r in sizes) <= 125


def test_sessions_through_many_chunks_equal_a_plain_model(spark):
    """One user's visits fall into many chunks; pauses of exactly 30 minutes do not end a session."""
    rnd = random.Random(5)
    rows, at = [], {}
    for i in range(2500):
        user = 0 if i % 3 == 0 else rnd.randrange(1, 60)
        at[user] = at.get(user, 0) + rnd.choice([0, 5, 60, 1800] * 8 + [1801, 9000])
        t = T0 + timedelta(seconds=at[user])
        rows.append((i, user, f"p{rnd.randrange(9)}", 1, rnd.choice([None, -1, 7]), t, t))
    want = []
    for user in at:
        previous = None
        for i, _, url, _, cost, t, _ in sorted((r for r in rows if r[1] == user), key=lambda r: (r[5], r[0])):
            if previous is None or t - previous > timedelta(minutes=30):
                want.append([user, t, t, 0, url, url, None])
            session, previous = want[-1], t
            session[2], session[3], session[5] = t, session[3] + 1, url
            session[6] = session[6] if cost is None else (session[6] or 0) + cost
    df = spark.createDataFrame(rows + rows[:100], SCHEMA)
    for hot in ({}, HOT, HOT | {"target_rows": 5}):
        assert sorted(map(tuple, visits.sessions(df, **hot).collect()), key=str) == sorted(map(tuple, want), key=str)


def test_chunked_running_max_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = [("t", 0 if i % 3 else 1, i * 2, rnd.randrange(0, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, us bigint")
    got = sequences.prior_running_max(df, ["topic", "partition"], "offset", "us", chunk=37)
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prior_max", F.max("us").over(w))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_no_hot_key_plans_one_window_per_key(spark):
    df = skewed_visits(spark)
    assert sequences.measure_hot_keys(df, ["user_id"], visits.ORDER) is None
    plan = visits.next_steps(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_only_the_first_rows_of_chunks_are_carried_over(spark):
    """Of a hot key's rows, those that no other chunk needs are dropped before they are shuffled again."""
    plan = visits.next_steps(skewed_visits(spark), **HOT)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "LeftSemi" in plan


def test_look_ahead_keeps_visits_without_user_or_cost_and_repeats(spark):
    rows = [(i, None if i % 5 == 0 else i % 2, visits.ANCHOR_URL if i % 3 == 0 else None if i % 7 == 0 else f"p{i}",
             None if i % 4 == 0 else i, T0 + timedelta(seconds=i // 3)) for i in range(60)]
    df = spark.createDataFrame(rows + rows[::6], "visit_id bigint, user_id bigint, url string, cost int, visit_time timestamp")
    want = []
    for i, user, url, _, _ in rows:
        if url == visits.ANCHOR_URL:
            after = [(r[2], r[3]) for r in rows[i + 1:] if r[1] == user][:3]
            after += [(None, 0)] * (3 - len(after))
            want.append((user, i, *[u for u, _ in after], *[c for _, c in after]))
    for hot in ({}, dict(hot_share=0.0, min_hot_rows=0, target_rows=2)):
        got = visits.next_steps(df, **hot)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
    assert visits.next_steps(df.limit(0), in_order=True).count() == 0


def test_sorting_anchors_does_not_repeat_their_look_ahead(spark):
    """A sort samples its input, which runs all of it again back to the nearest shuffle."""
    plan = visits.next_steps(skewed_visits(spark), in_order=True)._jdf.queryExecution().executedPlan().toString()
    sorted_rows = plan.split("rangepartitioning", 1)[1]
    assert sorted_rows.index("Exchange") < sorted_rows.index("Window")


def test_burst_of_one_key_keeps_chunks_near_their_target(spark):
    """All but one of the key's visits fall into one hour of two weeks."""
    df = spark.range(4000).select("id", F.lit(1).alias("user_id"), F.when(F.col("id") == 0, 0).otherwise(
        13 * 86_400_000_000 + F.col("id") * 900_000).cast("bigint").alias("us"))
    hot = sequences.measure_hot_keys(df, ["user_id"], ["us"], hot_share=0.1, min_hot_rows=50, target_rows=100)
    sizes = sequences.assign_chunks(df, ["user_id"], ["us"], hot).groupBy("chunk").count().collect()
    assert len(sizes) == 40 and max(r["count"] for r in sizes) <= 125


def test_running_max_leaves_out_rows_with_nulls_and_keeps_repeats(spark):
    rows = [("t", 0, 1, 50), ("t", 0, 1, 50), ("t", 0, 12, 40), (None, 0, 2, 90), ("t", None, 2, 90),
            ("t", 0, None, 90), ("t", 0, 3, None), ("t", 0, 25, 45)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, us bigint")
    got = sequences.prior_running_max(df, ["topic", "partition"], "offset", "us", chunk=10)
    assert sorted(((r.offset, r.prior_max) for r in got.collect()), key=str) == [(1, 50), (1, None), (12, 50), (25, 50)]

"""Anchor look-ahead on small sequences, and the chunked (hot-key) path against SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tessera.operators import visits
from tessera.plans import visits as visit_jobs
from tests.oracle import assert_same

SCHEMA = ("visit_id bigint, user_id bigint, url string, tag int, cost int, visit_time timestamp, "
          "received_at timestamp")
T0 = datetime(2026, 3, 2)
RES = "http://res"
# Tiny thresholds so every user is split into chunks of a few rows.
HOT = dict(hot_share=0.0, min_hot_rows=0, target_rows=2)


def seq(user, urls_costs, start_id=0, step_s=1):
    return [(start_id + i, user, u, 3, c, T0 + timedelta(seconds=i * step_s), T0 + timedelta(seconds=i * step_s))
            for i, (u, c) in enumerate(urls_costs)]


def test_anchors_that_follow_each_other(spark):
    course = [(RES, 12), (RES, 7), ("http://quiz", 40), ("http://notes", 3), ("http://forum", 18), (RES, 9), ("http://exit", 2)]
    df = spark.createDataFrame(seq(1, course), SCHEMA)
    for hot in ({}, HOT):
        got = sorted(tuple(r)[1:] for r in visits.next_steps(df, RES, **hot).collect())
        assert got == [(0, RES, "http://quiz", "http://notes", 7, 40, 3),
                       (1, "http://quiz", "http://notes", "http://forum", 40, 3, 18),
                       (5, "http://exit", None, None, 2, 0, 0)]
        frames = {r.anchor_id: r.frame_rows for r in visits.frame_stats(df, RES, **hot).collect()}
        assert frames == {0: 7, 1: 6, 5: 2}


def test_end_of_sequence_no_anchor_and_interleaved_users(spark):
    rows = seq(1, [("a", 1), ("b", None), (RES, 3)]) + seq(2, [("x", 5), ("y", 6)], start_id=10)
    rows += seq(3, [(RES, 1), ("p", None), ("q", 2)], start_id=20)
    rows += [rows[0]]
    df = spark.createDataFrame(rows, SCHEMA)
    for hot in ({}, HOT):
        got = {r.visit_id: tuple(r)[2:] for r in visits.next_steps(df, RES, **hot).collect()}
        assert got == {2: (None, None, None, 0, 0, 0), 20: ("p", "q", None, None, 2, 0)}


def test_frames_longer_than_400(spark):
    rows = seq(1, [(RES, 1)] + [("u", i) for i in range(450)] + [(RES, 5)])
    df = spark.createDataFrame(rows, SCHEMA)
    for hot in ({}, dict(hot_share=0.0, min_hot_rows=0, target_rows=37)):
        frame = visits.forward_frames(df, RES, **hot)
        counts = {r.anchor_id: r[1] for r in frame.groupBy("anchor_id").count().collect()}
        assert counts == {0: 400, 451: 1}
        stats = {r.anchor_id: r for r in visits.frame_stats(df, RES, **hot).collect()}
        assert stats[0].frame_rows == 400 and stats[0].frame_cost == 1 + sum(range(399))
        assert stats[0].anchors_in_frame == 1 and stats[451].frame_cost == 5


def test_chunked_paths_equal_sql(spark, sf001):
    v = spark.read.parquet(f"{sf001}/visit_log.parquet")
    hot = dict(hot_share=0.001, min_hot_rows=10, target_rows=50)
    assert_same(visits.next_steps(v, visits.ANCHOR_URL, **hot), sf001, visit_jobs.ANCHOR_NEXT_STEPS_SQL)
    assert_same(visits.next_steps(v, visits.ANCHOR_URL, per_user=False, **hot).drop("user_id"), sf001,
                visit_jobs.GLOBAL_ANCHOR_NEXT_STEPS_SQL)
    assert_same(visits.frame_stats(v, visits.ANCHOR_URL, **hot), sf001, visit_jobs.ANCHOR_FRAME_STATS_SQL)
    assert_same(visits.forward_frames(v, visits.ANCHOR_URL, **hot), sf001, visit_jobs.ANCHOR_FORWARD_FRAMES_SQL)


def test_cost_quantiles_within_rank_tolerance(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/visit_log.parquet").drop_duplicates("visit_id")
    pdf = pdf[pdf.cost.notna()]
    got = {r.url: r for r in visit_jobs.approx_url_cost_quantiles(spark, sf001).collect()}
    sizes = pdf.groupby("url").size()
    assert set(got) == set(sizes[sizes >= 100].index)
    for url, r in got.items():
        costs = np.sort(pdf[pdf.url == url].cost.to_numpy())
        n = len(costs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(costs, v, "left") + 1, np.searchsorted(costs, v, "right")
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_skewed_window_is_partitioned(spark, sf001):
    plan = visit_jobs.anchor_next_steps(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("user_id" in line for line in windows)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

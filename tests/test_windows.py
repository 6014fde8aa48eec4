"""Window folds and counts: the five-message example, a pandas model, error bounds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.fold import FOLD_PREFIX, fold_sorted, prefixed_reducer
from tessera.operators import windows
from tessera.plans import windows as window_jobs
from tessera.sources.tables import RECORD_SCHEMA

EPOCH = datetime(1970, 1, 1)
P = FOLD_PREFIX


def messages_at(spark, items):
    rows = [(None, m.encode(), "t", 0, i, EPOCH + timedelta(seconds=s), 0) for i, (s, m) in enumerate(items)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_five_message_example(spark):
    df = windows.messages(messages_at(spark, [(1, "a"), (4, "b"), (5, "c"), (10, "d"), (31, "e")]))
    got = {int((r.window_start - EPOCH).total_seconds()): r.folded
           for r in windows.window_fold(df, "10 seconds", "5 seconds").collect()}
    assert got == {-5: P + "ab", 0: P + P + "abc", 5: P + "cd", 10: "d", 25: "e", 30: "e"}


def test_general_reducer_equals_closed_form(spark):
    items = [(i % 7, chr(97 + i % 26)) for i in range(40)]
    df = windows.messages(messages_at(spark, items))
    grouped = (df.groupBy(F.window("timestamp", "10 seconds", "5 seconds").alias("w"))
               .agg(F.array_sort(F.collect_list(F.struct("timestamp", "partition", "offset", "message"))).alias("s")))
    general = grouped.select(F.col("w.start").alias("window_start"),
                             fold_sorted(F.transform("s", lambda x: x["message"]), prefixed_reducer()).alias("g"))
    got = {r.window_start: r.g for r in general.collect()}
    closed = windows.window_fold(df, "10 seconds", "5 seconds").collect()
    assert len(closed) == len(got)
    for r in closed:
        start = int((r.window_start - EPOCH).total_seconds())
        ordered = [m for i, (s, m) in sorted(enumerate(items), key=lambda x: (x[1][0], x[0]))
                   if start <= s < start + 10]
        assert got[r.window_start] == r.folded == reduce(lambda a, b: P + a + b, ordered)


def model(folder: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{folder}/message_records.parquet").drop_duplicates(["topic", "partition", "offset"])
    pdf["m"] = pdf["value"].map(lambda b: "" if b is None else b.decode("utf-8", "replace"))
    pdf["us"] = pdf["timestamp"].map(lambda t: int(t.timestamp() * 1_000_000))
    return pdf


def folds(pdf: pd.DataFrame, length_us: int, slide_us: int, keys: list[str]) -> dict:
    out: dict = {}
    pdf = pdf.sort_values(["us", "partition", "offset"])
    for row in pdf.itertuples():
        last = row.us - row.us % slide_us
        for start in range(last, row.us - length_us, -slide_us):
            out.setdefault(tuple(getattr(row, k) for k in keys) + (start,), []).append(row.m)
    return {k: P * (len(v) - 1) + "".join(v) for k, v in out.items()}


def test_folds_match_model(spark, sf001):
    pdf = model(sf001)
    notice = pdf[pdf.topic == "notice.v1"]
    want = folds(notice, 60_000_000, 30_000_000, [])
    got = {(int(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1e6),): r.folded
           for r in window_jobs.window_fold(spark, sf001).collect()}
    assert got == want
    keyed = notice[notice.key.notna()].assign(device=lambda d: d.key.map(lambda b: b.decode("utf-8", "replace")))
    want = folds(keyed, 10_000_000, 5_000_000, ["device"])
    got = {(r.device, int(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1e6)): r.folded
           for r in window_jobs.keyed_window_fold(spark, sf001).collect()}
    assert got == want


def test_device_estimates_within_bound(spark, sf001):
    pdf = model(sf001)
    exact = {}
    for row in pdf.itertuples():
        last = row.us - row.us % 5_000_000
        for start in (last, last - 5_000_000):
            s = exact.setdefault((row.topic, start), [0, set()])
            s[0] += 1
            if row.key is not None:
                s[1].add(row.key)
    got = window_jobs.approx_devices_per_window(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, keys = exact[(r.topic, int(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1e6))]
        assert r.messages == n
        assert abs(r.devices_est - len(keys)) <= max(1, 0.05 * len(keys))

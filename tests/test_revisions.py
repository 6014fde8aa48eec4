"""Window counts published at closing and revised by held-up deliveries. All records are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tessera.session import work_dir
from tessera.sources.records import table_stream
from tessera.sources.tables import SCHEMAS
from tessera.streaming.revisions import late_records, publish_revisions, revisions

T0 = datetime(2026, 3, 9, 14)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def delivery(minute, *records):
    """Records (topic, offset, second) that came together ``minute`` minutes after the start."""
    return [(None, b"in", topic, 0, offset, at(second), 0, at(60 * minute)) for topic, offset, second in records]


DELIVERIES = [
    delivery(1, ("app", 1, 2), ("app", 2, 7), ("app", 2, 7), ("web", 1, 7)),
    delivery(2, ("web", 2, 190)),  # three minutes past the window 0-10, whose records came before
    delivery(3, ("app", 3, 8), ("app", 4, 185)),  # held up: 0-10 has closed, 5-15 has not
    delivery(4, ("end", 0, 9000)),
]
# (topic, start, revision, minute, messages)
EXPECTED = [
    ("app", -5, 1, 2, 1), ("app", 0, 1, 2, 2), ("app", 0, 2, 3, 3), ("app", 5, 1, 4, 2), ("app", 180, 1, 4, 1),
    ("app", 185, 1, 4, 1), ("web", 0, 1, 2, 1), ("web", 5, 1, 4, 1), ("web", 185, 1, 4, 1), ("web", 190, 1, 4, 1),
]


def publish(spark, root):
    stream = table_stream(spark, f"{root}/in/*", SCHEMAS["message_deliveries"])
    publish_revisions(stream, f"{root}/out", f"{root}/late", f"{root}/state", f"{root}/ck", control_topic="end", available_now=True)


@pytest.mark.parametrize("in_a_batch", [1, 3, 4])
def test_revisions_do_not_depend_on_micro_batches(spark, in_a_batch):
    root = work_dir(spark, "t-revisions")
    for i in range(0, len(DELIVERIES), in_a_batch):
        rows = [r for d in DELIVERIES[i:i + in_a_batch] for r in d]
        spark.createDataFrame(rows, SCHEMAS["message_deliveries"]).write.parquet(f"{root}/in/{i}")
        publish(spark, root)
    got = [tuple(r) for r in revisions(spark, f"{root}/out").orderBy("topic", "window_start", "revision").collect()]
    assert got == [(topic, at(s), at(s + 10), revision, at(60 * m), n) for topic, s, revision, m, n in EXPECTED]
    assert [(r.topic, r.offset) for r in late_records(spark, f"{root}/late").collect()] == [("app", 3)]


def test_replayed_delivery_is_published_once(spark):
    root = work_dir(spark, "t-revisions-replay")
    for i, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SCHEMAS["message_deliveries"]).write.parquet(f"{root}/in/{i}")
        publish(spark, root)
        if i == 2:  # as if the run had ended before it noted this batch as done
            for name in ("2", ".2.crc"):
                os.remove(f"{root}/ck/commits/{name}".replace("file:", ""))
    got = revisions(spark, f"{root}/out")
    assert got.count() == len(EXPECTED)
    assert got.where("topic = 'app'").agg({"messages": "sum"}).first()[0] == 10

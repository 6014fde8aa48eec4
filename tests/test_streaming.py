"""Streams equal their batch counterparts across micro-batches, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes, cities, windows, words
from tessera.session import work_dir
from tessera.sources.records import recorded_stream, table_stream
from tessera.sources.tables import RECORD_SCHEMA, SCHEMAS, read_table
from tessera.streaming import tables as table_streams
from tessera.streaming import topics
from tessera.streaming import windows as window_streams
from tessera.streaming.runner import start
from tests.oracle import as_set

CONTROL = "control.end"


def write_parts(df, dest, parts, first=0, last=None, order="timestamp"):
    """Append ``df`` to ``dest`` as one file per time slice, oldest first."""
    us = F.unix_micros(order)
    lo, hi = df.agg(F.min(us), F.max(us) + 1).first()
    tagged = df.withColumn("_p", F.floor((us - lo) * parts / (hi - lo)).cast("int"))
    for i in range(first, parts if last is None else last):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(dest)


def same(a, b):
    return as_set(a.collect()) == as_set(b.select(*a.columns).collect())


def test_tail_restart_emits_every_record_once(spark, sf001):
    rec = read_table(spark, sf001, "change_records")
    root = work_dir(spark, "t-tail")
    write_parts(rec, f"{root}/in", 5, last=2)
    run = dict(available_now=True)
    topics.tail(recorded_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/out", f"{root}/ck", **run)
    write_parts(rec, f"{root}/in", 5, first=2)
    topics.tail(recorded_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/out", f"{root}/ck", **run)
    out = topics.tail_output(spark, f"{root}/out")
    assert same(out.select("topic", "partition", "offset"), rec.select("topic", "partition", "offset"))
    assert out.select(F.countDistinct("envelope")).first()[0] == rec.dropDuplicates(
        ["topic", "partition", "offset"]).count()


def test_show_tail_prints_envelopes(spark, sf001, capsys):
    root = work_dir(spark, "t-show")
    read_table(spark, sf001, "change_records").limit(5).write.parquet(f"{root}/in")
    topics.show_tail(recorded_stream(spark, f"{root}/in"), f"{root}/ck", rows=3, available_now=True)
    assert capsys.readouterr().out.count('{"partition":') == 3


def test_replayed_batch_is_not_emitted_twice(spark, sf001):
    rec = read_table(spark, sf001, "message_records")
    root = work_dir(spark, "t-replay")
    write_parts(rec, f"{root}/in", 4)
    topics.dedup(recorded_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/out", f"{root}/ck",
                 available_now=True)
    # Simulate a crash after the sink wrote batch 3 but before the commit was recorded.
    commits = f"{root}/ck/commits".replace("file:", "")
    for name in ("3", ".3.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    topics.dedup(recorded_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/out", f"{root}/ck",
                 available_now=True)
    out = topics.dedup_output(spark, f"{root}/out")
    assert out.count() == rec.dropDuplicates(["topic", "partition", "offset"]).count()
    assert same(out, rec.dropDuplicates(["topic", "partition", "offset"]))


def test_change_index_restart_equals_batch(spark, data_root):
    folder = f"{data_root}/odd"
    rec = read_table(spark, folder, "change_records")
    root = work_dir(spark, "t-index")
    args = (f"{root}/index", f"{root}/rej", f"{root}/ck")
    write_parts(rec, f"{root}/in", 6, last=3)
    topics.index_changes(recorded_stream(spark, f"{root}/in", max_files_per_trigger=2), *args, available_now=True)
    write_parts(rec, f"{root}/in", 6, first=3)
    topics.index_changes(recorded_stream(spark, f"{root}/in", max_files_per_trigger=2), *args, available_now=True)
    batch = changes.latest_documents(changes.documents(rec)).select("doc_id", "before", "after", "partition", "offset")
    assert same(topics.current_index(spark, f"{root}/index"), batch)
    rej = topics.current_rejects(spark, f"{root}/rej").select("partition", "offset", "raw", "reason")
    assert same(rej, changes.rejects(changes.distinct_records(rec)).select("partition", "offset", "raw", "reason"))


def test_city_and_word_streams_equal_batch(spark, data_root):
    folder = f"{data_root}/odd"
    lines = read_table(spark, folder, "city_lines")
    root = work_dir(spark, "t-city")
    write_parts(lines, f"{root}/in", 4, order="loaded_at")
    s = table_stream(spark, f"{root}/in", SCHEMAS["city_lines"], max_files_per_trigger=1)
    table_streams.upsert_cities(s, f"{root}/cells", f"{root}/rej", f"{root}/ck", available_now=True)
    batch = cities.upsert_state(cities.line_cells(lines, carry=("line_id", "line_no", "loaded_at")))
    assert same(table_streams.city_table(spark, f"{root}/cells"), batch)
    assert table_streams.city_rejects(spark, f"{root}/rej").count() == cities.rejected_lines(lines).count()

    corpus = read_table(spark, folder, "corpus_lines").withColumn("t", F.timestamp_seconds("line_id"))
    root = work_dir(spark, "t-words")
    write_parts(corpus, f"{root}/in", 3, order="t")
    s = table_stream(spark, f"{root}/in", SCHEMAS["corpus_lines"] + ", t timestamp", max_files_per_trigger=1)
    table_streams.count_words(s, f"{root}/out", f"{root}/ck", available_now=True)
    assert same(table_streams.current_counts(spark, f"{root}/out"), words.word_count(corpus))


def test_window_streams_close_every_window_once(spark, sf001):
    rec = read_table(spark, sf001, "message_records")
    root = work_dir(spark, "t-win")
    write_parts(rec, f"{root}/in", 4)
    marker = rec.agg(F.max("timestamp").alias("t")).select(
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"),
        F.lit(CONTROL).alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        (F.col("t") + F.expr("INTERVAL 1 DAY")).alias("timestamp"), F.lit(0).alias("timestampType"))
    marker.write.mode("append").parquet(f"{root}/in")
    window_streams.window_counts(recorded_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/out",
                                 f"{root}/ck", control_topic=CONTROL, available_now=True)
    got = window_streams.window_counts_output(spark, f"{root}/out")
    assert got.groupBy("topic", "window_start").count().where("count > 1").count() == 0
    assert same(got, windows.window_counts(rec).drop("null_values"))
    window_streams.fold_messages(recorded_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/fold",
                                 f"{root}/fck", topic="notice.v1", available_now=True)
    batch = windows.window_fold(windows.messages(rec, "notice.v1"), "10 seconds", "5 seconds")
    assert same(window_streams.fold_output(spark, f"{root}/fold"), batch)


@pytest.mark.parametrize("windowed", [
    lambda records, out, ckpt: window_streams.fold_messages(records, out, ckpt, topic="notice.v1", available_now=True),
    lambda records, out, ckpt: window_streams.window_counts(records, out, ckpt, available_now=True),
])
def test_window_streams_look_up_each_record_once(spark, windowed):
    """Finding repeated records takes one lookup in state for each record read, and none to write or remove it."""
    root = work_dir(spark, "lookups")
    spark.range(300).select(
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("notice.v1").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(F.col("id") * 10 + 1_770_000_000).alias("timestamp"),
        F.lit(0).alias("timestampType")).write.parquet(f"{root}/in")
    query = windowed(recorded_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/checkpoint")
    dedupe = [op for p in query.recentProgress for op in p["stateOperators"] if op["operatorName"] == "dedupeWithinWatermark"]
    assert sum(op["numRowsUpdated"] for op in dedupe) == 300 and sum(op["numRowsRemoved"] for op in dedupe) > 0
    assert sum(op["customMetrics"]["rocksdbGetCount"] for op in dedupe) == 300


def test_runner_uses_a_fresh_checkpoint_folder(spark):
    root = work_dir(spark, "t-run")
    df = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    q = start(df, lambda b, i: None, f"{root}/ck", trigger="200 milliseconds")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.lastProgress is not None


def test_anchor_stream_revises_late_visits_and_sparse_users(spark):
    from datetime import datetime, timedelta

    from tessera.operators import visits as visit_ops
    from tessera.streaming.visits import current_steps, follow_anchors

    schema = SCHEMAS["visit_log"]
    t0 = datetime(2026, 3, 2)

    def v(i, user, url, days, cost=1, late_days=0.0):
        t = t0 + timedelta(days=days)
        return (i, user, url, 1, cost, t, t + timedelta(days=late_days))

    res = visit_ops.ANCHOR_URL
    batches = [
        # user 1 visits daily; user 2 has one visit, ten days before the others
        [v(1, 1, res, 0), v(2, 1, "a", 1), v(3, 1, res, 2), v(4, 2, res, -10)],
        [v(5, 1, "b", 3), v(6, 1, "c", 4), v(7, 2, "x", 5)],
        # a visit of user 1 arriving three days late, between visits 2 and 3
        [v(8, 1, "late", 1.5, late_days=3), v(9, 2, "y", 6), v(9, 2, "y", 6)],
        # user 3's anchor is followed by one visit, which is shipped four times
        [v(10, 3, res, 10), *[v(11, 3, "p", 12)] * 4],
        [v(12, 3, "q", 12.5)],
    ]
    root = work_dir(spark, "t-anchor")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in/b{i}")
    stream = table_stream(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
    follow_anchors(stream, f"{root}/visits", f"{root}/steps", f"{root}/ck", lookback_days=0, available_now=True)
    got = as_set(current_steps(spark, f"{root}/steps").collect())
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    assert got == as_set(visit_ops.next_steps(everything).collect())
    assert len(got) == 4


def test_anchor_stream_reads_a_visit_of_the_log_once_per_batch(spark, monkeypatch):
    from datetime import datetime, timedelta

    from tessera.streaming import visits as visit_streams

    reads, read = spark.sparkContext.accumulator(0), visit_streams.read_log

    @F.udf("boolean")
    def counted(_):
        reads.add(1)
        return True

    monkeypatch.setattr(visit_streams, "read_log", lambda *args: read(*args).where(counted("visit_id")))
    rows = [(i, i % 7, "a", 1, 1, datetime(2026, 3, 2) + timedelta(hours=i), datetime(2026, 3, 20)) for i in range(100)]
    root = work_dir(spark, "t-anchor-reads")
    spark.createDataFrame(rows, SCHEMAS["visit_log"]).coalesce(1).write.parquet(f"{root}/in")
    visit_streams.follow_anchors(table_stream(spark, f"{root}/in", SCHEMAS["visit_log"]), f"{root}/visits", f"{root}/steps",
                                 f"{root}/ck", available_now=True)
    assert reads.value == 100


def test_topic_list_tail_equals_filtered_envelopes(spark, sf001):
    from tessera.operators import records as record_ops
    from tessera.plans import streams as stream_jobs

    got = stream_jobs.topic_list_tail(spark, sf001)
    rec = read_table(spark, sf001, "message_records")
    want = record_ops.with_envelope(rec.where(F.col("topic") == "notice.v2"))
    assert got.count() == want.count()
    assert as_set(got.collect()) == as_set(want.collect())


def test_watermark_drops_records_later_than_the_delay(spark):
    from datetime import datetime, timedelta

    t0 = datetime(2026, 3, 7, 12, 0, 0)

    def rec(offset, seconds, topic="notice.v1"):
        return (None, b"m", topic, 0, offset, t0 + timedelta(seconds=seconds), 0)

    root = work_dir(spark, "t-wm")
    first = [rec(i, i) for i in range(0, 600, 7)]
    # Late rows are judged against the watermark of the batch before, hence one batch between.
    middle = [rec(900, 600), rec(901, 610)]
    late = [rec(1000, 100), rec(1001, 595)]
    end = [rec(0, 86400, CONTROL)]
    for i, rows in enumerate([first, middle, late, end]):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in/b{i}")

    def count(name, **late):
        window_streams.window_counts(recorded_stream(spark, f"{root}/in/*", max_files_per_trigger=1), f"{root}/{name}",
                                     f"{root}/{name}-ck", delay="3 minutes", control_topic=CONTROL, available_now=True, **late)

    with pytest.raises(ValueError, match="later than the delay"):
        count("whole")
    count("out", drop_late=True)
    got = window_streams.window_counts_output(spark, f"{root}/out")
    kept = spark.createDataFrame(first + middle + [rec(1001, 595)], RECORD_SCHEMA)
    assert as_set(got.collect()) == as_set(windows.window_counts(kept).drop("null_values").collect())


def test_cities_from_topic_records_through_a_writer(spark, tmp_path):
    from datetime import datetime

    from tessera.operators import cities
    from tessera.sources.tables import RECORD_SCHEMA
    from tessera.streaming.tables import RECORD_CELL_SCHEMA, lines_of_records, upsert_cities

    rows = [(None, v, "cities", 0, i + 2 ** 31, datetime(2026, 3, 2 + i), 0) for i, v in
            enumerate([b"Oslo,10.7,59.9", b"bad line", None, b"Oslo,10.8,59.9", b"Lima,-77,-12"])]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    records.write.parquet(str(tmp_path / "in"))
    upsert_cities(lines_of_records(recorded_stream(spark, str(tmp_path / "in"))), "", str(tmp_path / "rejects"),
                  str(tmp_path / "checkpoint"), order=cities.RECORD_ORDER, available_now=True,
                  write=lambda cells, batch: cells.write.format("json").mode("append").save(str(tmp_path / "cells")))
    stored = spark.read.schema(RECORD_CELL_SCHEMA).json(str(tmp_path / "cells"))
    table = {(r.row_key, r.qualifier): (r.value, r.offset - 2 ** 31)
             for r in cities.upsert_state(stored, cities.RECORD_ORDER, ("partition", "offset")).collect()}
    assert table == {("Oslo", "city_name"): ("Oslo", 3), ("Oslo", "lng"): ("10.8", 3), ("Oslo", "lat"): ("59.9", 3),
                     ("Lima", "city_name"): ("Lima", 4), ("Lima", "lng"): ("-77", 4), ("Lima", "lat"): ("-12", 4)}


@pytest.mark.parametrize("files", [1, 3])
def test_streamed_tables_may_be_folders_of_files(spark, files):
    from datetime import datetime

    from tessera.plans import streams as stream_jobs

    rows = [(None, b'{"before": null, "after": {"ref": 1}, "ts_ms": %d}' % i, "db", 0, i, datetime(2026, 3, 2), 0) for i in range(6)]
    folder = work_dir(spark, "t-table-folder")
    spark.createDataFrame(rows, RECORD_SCHEMA).repartition(files).write.parquet(f"{folder}/change_records.parquet")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/other_records.parquet")
    assert sorted(r.id for r in stream_jobs.change_index_requests(spark, folder).collect()) == list("012345")
    assert stream_jobs.topic_tail(spark, folder).count() == 6

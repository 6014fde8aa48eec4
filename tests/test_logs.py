"""Append-only logs: unfinished attempts, replayed batches and compaction."""

from __future__ import annotations

import os
import shutil

from tessera.sinks.tables import compact_log, read_log, write_batch

SCHEMA = "id bigint"


def ids(spark, log):
    return sorted((r.batch_id, r.id) for r in read_log(spark, log, SCHEMA).collect())


def test_unfinished_attempts_are_ignored(spark, tmp_path):
    log = str(tmp_path / "log")
    write_batch(spark.range(10).repartition(5), log, 0)
    whole = next((tmp_path / "log" / "batch_id=0").iterdir())
    partial = whole.with_name("attempt=0")
    os.mkdir(partial)
    shutil.copy(next(whole.glob("part-*.parquet")), partial)
    assert ids(spark, log) == [(0, i) for i in range(10)]
    write_batch(spark.range(10), log, 0)  # the batch is replayed after a restart
    assert ids(spark, log) == [(0, i) for i in range(10)]


def test_compaction_keeps_every_row_and_is_read_instead(spark, tmp_path):
    log = str(tmp_path / "log")
    assert ids(spark, log) == []
    compact_log(spark, log, SCHEMA)
    for batch in range(4):
        write_batch(spark.range(batch + 1), log, batch)
    before = ids(spark, log)
    compact_log(spark, log, SCHEMA)
    write_batch(spark.range(2), log, 4)
    assert ids(spark, log) == before + [(4, 0), (4, 1)]
    assert not any("batch_id=1/" in f for f in read_log(spark, log, SCHEMA).inputFiles())
    compact_log(spark, log, SCHEMA)
    assert ids(spark, log) == before + [(4, 0), (4, 1)]


def test_logs_do_not_depend_on_the_cluster_writing_success_files(spark, tmp_path):
    log, setting = str(tmp_path / "log"), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, "false")
    try:
        write_batch(spark.range(3), log, 0)
        compact_log(spark, log, SCHEMA)
        write_batch(spark.range(2), log, 1)
    finally:
        spark.conf.unset(setting)
    assert ids(spark, log) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]

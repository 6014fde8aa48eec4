"""User-code hooks: column maps, flat maps, pandas maps and per-task writers."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from tessera.operators import changes, hooks
from tessera.session import work_dir
from tessera.sources.records import recorded_stream
from tessera.sources.tables import read_table
from tessera.streaming import topics


def test_pandas_map(spark):
    df = spark.createDataFrame([(1, "Data is data"), (2, "")], "id int, line string")
    assert sorted(r.upper for r in hooks.map_pandas(df, "line", lambda s: s.str.upper(), "upper").collect()) == ["", "DATA IS DATA"]


class FileWriter:
    """Writes one JSON-lines file per task; stands in for a store connection."""

    def __init__(self, root, pid):
        self.f = open(os.path.join(root, f"part-{pid}.jsonl"), "w", encoding="utf-8")

    def write(self, row):
        self.f.write(json.dumps(row.asDict()) + "\n")

    def close(self):
        self.f.close()


def test_one_writer_per_task(spark):
    root = work_dir(spark, "t-writer").replace("file:", "")
    os.makedirs(root)
    df = spark.range(0, 100, numPartitions=4).withColumnRenamed("id", "n")
    hooks.write_partitions(df, lambda pid, root=root: FileWriter(root, pid))
    files = sorted(os.listdir(root))
    assert files == [f"part-{i}.jsonl" for i in range(4)]
    rows = [json.loads(line)["n"] for f in files for line in open(os.path.join(root, f), encoding="utf-8")]
    assert sorted(rows) == list(range(100))


class FileStore:
    """Stands in for a search index: tasks write files, and a committed micro-batch lists those that count."""

    def __init__(self, root):
        self.root = root

    def open(self, task):
        name = f"{task}-{uuid.uuid4().hex}.jsonl"
        writer = FileWriter(self.root, name)
        writer.close = lambda close=writer.close: close() or f"part-{name}.jsonl"
        return writer

    def commit(self, receipts, batch):
        with open(os.path.join(self.root, f"batch-{batch}"), "w", encoding="utf-8") as f:
            json.dump(receipts, f)

    def abort(self, receipts, batch):
        for name in receipts:
            os.remove(os.path.join(self.root, name))

    def rows(self):
        batches = [json.load(open(os.path.join(self.root, f), encoding="utf-8")) for f in os.listdir(self.root) if f.startswith("batch-")]
        return [json.loads(line) for names in batches for n in names for line in open(os.path.join(self.root, n), encoding="utf-8")]


def test_requests_reach_a_store_once_through_restarts(spark, data_root):
    folder = f"{data_root}/odd"
    records = read_table(spark, folder, "change_records").distinct()
    root = work_dir(spark, "t-requests").replace("file:", "")
    os.makedirs(f"{root}/store")
    store = FileStore(f"{root}/store")
    spark.dataSource.register(hooks.writer_format("file_store", store))

    def run():
        stream = recorded_stream(spark, f"{root}/in/*", max_files_per_trigger=1)
        topics.send_requests(stream, "file_store", f"{root}/ck", f"{root}/rejects", available_now=True)

    for part in range(3):
        records.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == part).coalesce(1).write.parquet(f"{root}/in/{part}")
        run()
    commits = f"{root}/ck/requests/commits"  # as if the last batch had been written, but not recorded
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    run()
    got = store.rows()
    want = changes.index_requests(records).collect()
    assert sorted(map(str, got)) == sorted(str(r.asDict()) for r in want) and len(got) > 50
    assert spark.read.parquet(f"{root}/rejects").count() == changes.rejects(records).count() > 0


def test_starting_offsets_after_ranges(spark, sf001):
    from tessera.operators.records import offset_ranges
    from tessera.sources.records import starting_offsets_after

    ranges = offset_ranges(read_table(spark, sf001, "message_records"))
    offsets = json.loads(starting_offsets_after(ranges))
    maxima = {(r.topic, r.partition): r.m for r in read_table(spark, sf001, "message_records")
              .groupBy("topic", "partition").agg(F.max("offset").alias("m")).collect()}
    assert {(t, int(p)): o - 1 for t, ps in offsets.items() for p, o in ps.items()} == maxima


def test_command_line_lists_every_folder_job():
    from tessera.cli import jobs

    names = jobs()
    assert {"word_count_job", "anchor_next_steps", "change_index_job", "score_table_scan"} <= set(names)
    assert all(fn.__code__.co_varnames[:2] == ("spark", "folder") for fn in names.values())

"""Parquet table writers and latest-wins views over append-only logs.

Nothing here deletes or overwrites existing files. A table that is updated by key (an
index, a cell store) is kept as a log: every micro-batch writes a new folder
``batch_id=N/attempt=<id>``. A replayed batch (after a restart) writes a second attempt
with the same content; readers keep one finished attempt per batch, so the log reads as
if each batch had been written once. The current state is resolved by one partially
aggregated ``max_by`` per key.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as parquet at ``path`` (by default refusing to replace anything)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts lineage in a way that survives lost executors, keeps a result from being
    computed twice, and tells Spark its true size, from which it chooses the joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, log_path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch of a log as a new attempt folder (optionally partitioned).

    Readers tell finished attempts by their _SUCCESS file, so it is asked for even where a cluster leaves it out.
    """
    w = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{log_path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed, which Spark marks with a _SUCCESS file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def _number(path: str, name: str) -> int:
    return int(re.search(rf"/{name}=(\d+)/", path + "/")[1])


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """All batches of a log, one finished attempt per batch, with a ``batch_id`` column.

    Attempts that a crash left unfinished are ignored. Batches up to the newest
    compaction are read from there.
    """
    merged = {_number(p, "through"): p for p in _finished(spark, f"{log_path}/compacted/through=*/attempt=*")}
    through = max(merged, default=-1)
    batches = {_number(p, "batch_id"): p for p in _finished(spark, f"{log_path}/batch_id=*/attempt=*")}
    newer = [p for n, p in sorted(batches.items()) if n > through]
    full = schema + ", batch_id bigint"
    log = spark.createDataFrame([], full)
    if newer:
        log = spark.read.schema(full).option("basePath", log_path).parquet(*newer).drop("attempt")
    if merged:
        old = spark.read.schema(full).parquet(merged[through])
        log = old.unionByName(log) if newer else old
    return log


def read_batch(spark: SparkSession, log_path: str, schema: str, batch_id: int) -> DataFrame:
    """What one micro-batch wrote, found without listing the others; an empty table before batch 0."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    attempts = _finished(spark, f"{log_path}/batch_id={batch_id}/attempt=*")
    if not attempts:
        raise FileNotFoundError(f"{log_path} has no finished batch {batch_id}")
    return spark.read.schema(schema).parquet(attempts[0])


def compact_log(spark: SparkSession, log_path: str, schema: str) -> None:
    """Merge all finished batches into one folder, so that reads stay cheap as batches add up.

    Run it now and then, beside the stream or between runs. Folders of merged batches are
    no longer read; whoever owns the storage may remove them.
    """
    done = [_number(p, "batch_id") for p in _finished(spark, f"{log_path}/batch_id=*/attempt=*")]
    if done:
        through = max(done)
        read_log(spark, log_path, schema).where(F.col("batch_id") <= through) \
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{log_path}/compacted/through={through}/attempt={uuid.uuid4().hex}")


def latest_by_key(log: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the ``carry`` columns of the row highest in ``order``."""
    win = F.max_by(F.struct(*carry), F.struct(*order))
    return log.groupBy(*keys).agg(win.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carry])

"""Spark session helpers and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage (HDFS, object store), because any executor may be lost and its work
re-run elsewhere. Only a local-mode session without that setting gets a private
temporary folder, so laptops and unit tests work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 1 << 23

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting and partition
    coalescing, and Arrow for the few pandas-backed operators.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Counting the rows in state would look up each key once more whenever it is written or removed.
    # A stream's progress therefore shows no total of them.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint dir set on the context). On a
    cluster this must be set; in local mode a private temporary folder is created once
    per session and registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS or object store)")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the shared checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Send this package's Python functions to workers by value, and rows in small batches.

    The few operators that run Python on executors (pandas summaries, stateful
    processors) then work without installing the package on every node.
    Batches are bounded in bytes, so that long texts do not fill a worker's memory.
    """
    from pyspark import cloudpickle

    import tessera

    cloudpickle.register_pickle_by_value(tessera)
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))

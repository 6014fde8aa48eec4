"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tessera.session import checkpoint_root, work_dir


def test_work_dirs_are_fresh_paths_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured is not None and root == configured.rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")

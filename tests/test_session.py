"""Shared work folders come from the session's checkpoint setting."""

from __future__ import annotations

from corate.session import checkpoint_root, fresh_work_dir


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root and (configured is None or root == configured.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir() is not None


def test_work_dirs_are_fresh_and_below_the_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)

"""Where jobs write: under the session's shared checkpoint folder, a fresh folder per job."""

from __future__ import annotations

from emplens.session import checkpoint_root, ensure_checkpoint_dir, new_work_dir


def test_work_folders_live_under_the_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/")


def test_checkpoints_use_the_same_folder(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    df = spark.range(5).checkpoint()
    assert df.count() == 5

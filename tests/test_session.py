"""The shared working folder used for checkpoints and job outputs."""

from __future__ import annotations

from tallyloom.session import fresh_dir, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_fresh_dirs_are_new_and_below_the_shared_folder(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark).rstrip("/") + "/job-")

"""Session helpers: shared folders and paths."""

from __future__ import annotations

from warehouse_kit.session import local_path, run_dir, shared_dir


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_local_paths():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
    assert local_path("hdfs://nn/x") == "hdfs://nn/x"

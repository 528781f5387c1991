"""Jobs write below the cluster's shared folder, each run into a fresh one."""

from __future__ import annotations

from cardledger import session


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert session.shared_dir(spark) == configured.rstrip("/")


def test_run_folders_are_fresh(spark):
    first, second = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(session.shared_dir(spark) + "/job-")

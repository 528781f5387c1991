"""Where jobs keep the files they write.

Jobs that must persist something (a corrected table, a snapshot, a streaming
checkpoint) write below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and a lost executor
does not lose the output.  Nothing here changes session settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (for example an object-store or HDFS path)"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

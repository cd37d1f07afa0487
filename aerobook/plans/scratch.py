"""Working folders for jobs that store tables or run streams.

They are created under the reliable checkpoint folder the session names
(``spark.checkpoint.dir``), which on a cluster is shared storage; a fresh
sub-folder is taken for every run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def scratch_dir(spark: SparkSession, name: str) -> str:
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"aerobook-{name}-{uuid.uuid4().hex[:12]}")

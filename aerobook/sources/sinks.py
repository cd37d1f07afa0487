"""Materialising intermediate results and writing stored tables."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The reliable checkpoint folder named by the session, if any."""
    sc = df.sparkSession.sparkContext
    return sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured (shared storage on a cluster), the rows
    are written there as Parquet, so a lost executor never forces a recomputation
    from the raw input and later readers load only the columns they use. Without
    one, the rows are persisted in memory and on disk.
    """
    base = checkpoint_dir(df)
    if base:
        path = f"{base.rstrip('/')}/aerobook-step-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Store ``df`` at ``path``, replacing what an earlier run stored there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)

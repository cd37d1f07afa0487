"""Intermediate tables as Parquet in the session's shared checkpoint folder.

A stored table cuts lineage and survives a lost executor. Each ``Scratch`` works
in a new folder below ``spark.checkpoint.dir`` and deletes only tables that it
wrote itself.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Scratch:
    def __init__(self, spark: SparkSession, name: str):
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
            base = tempfile.mkdtemp(prefix="aerobook-")
        self.spark = spark
        self.folder = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_apart(self, df: DataFrame, name: str, flag: str) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` in one pass as two tables, which can be dropped one by one: rows where ``flag`` is true, and the others."""
        df.write.partitionBy(flag).parquet(f"{self.folder}/{name}")
        kinds = [f"{name}/{flag}={kind}" for kind in ("true", "false")]
        self.written.update(kinds)
        schema = df.drop(flag).schema
        exists = lambda path: path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)
        paths = [f"{self.folder}/{kind}" for kind in kinds]
        return tuple(
            self.spark.read.schema(schema).parquet(p) if exists(self.spark._jvm.org.apache.hadoop.fs.Path(p)) else self.spark.createDataFrame([], schema) for p in paths
        )

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in set(names) & self.written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bloom_filtered_joins(spark: SparkSession):
    """Let Spark drop rows without a partner before it shuffles them, whatever the size of the tables.

    Neither side is broadcast meanwhile, as both may grow with the input.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {
        f"{bloom}enabled": "true",
        f"{bloom}applicationSideScanSizeThreshold": "0",
        f"{bloom}creationSideThreshold": "1g",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Locate and read the stored input tables of one data set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def table_version(spark: SparkSession, path: str) -> tuple:
    """What changes when files of a stored table are added or replaced: their names, sizes and times."""
    files, where = _file_system(spark, path)
    return tuple((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(where))

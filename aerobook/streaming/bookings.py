"""Streaming booking ingest: workbook rows arrive file by file and are cleaned on arrival.

Each micro-batch holds whole workbook files, so header rows are found inside
the batch. Cleaned rows are appended to a bookings table (valid) or a
quarantine table (rejected, with status). Before appending, rows whose
booking_seq is already stored are removed, so a file delivered again adds
nothing; each batch writes under its own batch id with overwrite, so a batch
replayed after a crash replaces its own partial output instead of doubling it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerobook.operators.cleaning import CLEAN_COLUMNS, clean_bookings
from aerobook.sources.tables import path_exists
from aerobook.sources.workbook import assemble_booking_rows
from aerobook.streaming.checkins import run_name

PNR_SCHEMA = (
    "row_seq bigint, file_name string, sheet_name string, table_no int, row_no int, "
    "cells array<struct<ss_index:int, data_type:string, value:string>>"
)


def _stored(spark: SparkSession, path: str, exclude_batch: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") != exclude_batch)


def stored_bookings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything ingested so far: valid bookings and quarantined rows with their status."""
    parts = []
    for name in ("bookings", "quarantine"):
        if path_exists(spark, os.path.join(out_dir, name)):
            parts.append(spark.read.parquet(os.path.join(out_dir, name)).select(*CLEAN_COLUMNS))
    if not parts:
        raise FileNotFoundError(f"nothing ingested under {out_dir}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ingest_batch(out_dir: str, run: str):
    """Store one micro-batch under ``run`` and its number, so that runs with other checkpoints keep their rows."""

    def handle(batch: DataFrame, number: int) -> None:
        batch_id = f"{run}-{number}"
        spark = batch.sparkSession
        # Kept apart from the cleaned rows, as every check of a field would otherwise read the cells again.
        raw = assemble_booking_rows(batch).persist()
        base = clean_bookings(raw).select(*CLEAN_COLUMNS).persist()
        cleaned = base
        lo, hi = base.agg(F.min("booking_seq"), F.max("booking_seq")).first()
        seen = []
        for name in ("bookings", "quarantine"):
            prior = _stored(spark, os.path.join(out_dir, name), batch_id)
            if prior is not None and lo is not None:
                # Only stored rows inside this batch's booking_seq range can repeat
                # it; Parquet min/max statistics skip the rest of the table.
                seen.append(prior.filter(F.col("booking_seq").between(lo, hi)).select("booking_seq"))
        for s in seen:
            cleaned = cleaned.join(s, "booking_seq", "left_anti")
        # Only a batch that brings a file twice is shuffled with all its columns.
        if not base.groupBy("booking_seq").count().filter("count > 1").isEmpty():
            cleaned = cleaned.dropDuplicates(["booking_seq"])
        cleaned = cleaned.withColumn("batch_id", F.lit(batch_id))
        for name, cond in (("bookings", F.col("status") == "valid"), ("quarantine", F.col("status") != "valid")):
            (
                cleaned.filter(cond)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(os.path.join(out_dir, name))
            )
        base.unpersist()
        raw.unpersist()

    return handle


def start_booking_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(PNR_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_dir)
    writer = rows.writeStream.foreachBatch(_ingest_batch(out_dir, run_name(checkpoint_dir))).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

"""Streams end where the batch jobs do: after a stop inside a micro-batch, after starting over, with late and repeated files."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aerobook.operators import checkin
from aerobook.plans import jobs
from aerobook.plans.scratch import scratch_dir
from aerobook.sources.tables import read_table
from aerobook.streaming import bookings


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    """The odd tables with their requests and workbooks delivered in several files."""
    odd, folder = os.path.join(data_dir, "odd"), scratch_dir(spark, "deliveries")
    read_table(spark, odd, "checkin_requests").repartitionByRange(4, "received_at").write.parquet(os.path.join(folder, "checkin_requests.parquet"))
    read_table(spark, odd, "pnr_rows").repartition(4, "file_name").write.parquet(os.path.join(folder, "pnr_rows.parquet"))
    return folder


@pytest.fixture
def stop_in(monkeypatch):
    """Make a stream fail in one micro-batch, after it has stored the batch and before it records that."""

    def arrange(module, maker, number):
        make = getattr(module, maker)

        def stopping(*args):
            handle = make(*args)

            def stored_then_stopped(batch, n):
                handle(batch, n)
                if n == number:
                    raise RuntimeError("stopped for the test")

            return stored_then_stopped

        monkeypatch.setattr(module, maker, stopping)

    yield arrange
    monkeypatch.undo()


def _stop_and_go_on(monkeypatch, stop_in, module, maker, job, spark, folder):
    """Run a job whose third batch is stopped, then call it again; returns its folder and last result."""
    out = scratch_dir(spark, "stopped")
    stop_in(module, maker, 2)
    with pytest.raises(StreamingQueryException):
        job(spark, folder, out_dir=out, files_per_batch=1)
    monkeypatch.undo()
    return out, job(spark, folder, out_dir=out, files_per_batch=1)


def test_booking_ingest_after_a_stop_and_a_repeated_file(spark, deliveries, monkeypatch, stop_in):
    folder = scratch_dir(spark, "again")
    shutil.copytree(deliveries, folder)
    out, _ = _stop_and_go_on(monkeypatch, stop_in, bookings, "_ingest_batch", jobs.streaming_booking_ingest, spark, folder)
    landing = os.path.join(folder, "pnr_rows.parquet")
    first = min(f for f in os.listdir(landing) if f.endswith(".parquet"))
    shutil.copy(os.path.join(landing, first), os.path.join(landing, "again-" + first))
    got = jobs.streaming_booking_ingest(spark, folder, out_dir=out)
    assert _same(got, jobs.clean_bookings(spark, deliveries))
    assert got.groupBy("booking_seq").count().filter(F.col("count") > 1).isEmpty()


def test_streams_over_single_files(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert _same(jobs.checkin_stream_hourly_table(spark, folder), checkin.checkin_hourly_counts(read_table(spark, folder, "checkin_requests")))
    assert _same(jobs.streaming_booking_ingest(spark, folder), jobs.clean_bookings(spark, folder))

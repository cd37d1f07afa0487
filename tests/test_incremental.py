"""Incremental forms end where a full run over all deliveries does."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from aerobook.config import BOOKING_FIELDS
from aerobook.operators import followup, inventory
from aerobook.plans import batch, jobs, updates
from aerobook.plans.pipeline import BookingPipeline
from aerobook.plans.scratch import scratch_dir
from aerobook.sources.tables import read_table
from aerobook.streaming.bookings import PNR_SCHEMA


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _in_plain_terms(tables):
    """Stored tables without flight and passenger numbers: flights by departure and route, people by identity."""
    flights = tables["flights"].select("flight_id", "departure", "origin", "dest")
    people = tables["passengers"]
    out = {"flights": tables["flights"].drop("flight_id")}
    # Vacant seats are the rest of each flight's 300, which their number shows.
    assert tables["seat_inventory"].count() == 300 * tables["flights"].count()
    for name in ("reservations", "seat_inventory", "manifest"):
        rows = tables[name].filter("passenger_id <> 0").drop("departure", "origin", "dest").join(flights, "flight_id").join(people, "passenger_id", "left")
        out[name] = rows.drop("flight_id", "passenger_id")
    return out


@pytest.fixture(scope="module")
def folder(spark):
    """Four made-up workbooks over three airports and days; from the third on, a fourth airport has bookings of its own."""
    rng, rows, seq = random.Random(4), [], 0
    cells = lambda values: [(None, "String", str(v)) for v in values]
    for book in range(4):
        file = f"week{book}.xml"
        rows.append((seq := seq + 1, file, "Sheet1", 1, 1, cells(BOOKING_FIELDS)))
        for n in range(160):
            origin, dest = rng.sample(["AAA", "BBB", "CCC"] if n % 8 else ["AAA", "BBB", "CCC", "DDD"], 2)
            if origin == "DDD" and book < 2:
                origin, dest = dest, origin
            # The last workbook leaves the first day alone.
            day = rng.choice([1, 2, 3]) if book < 3 else rng.choice([2, 3])
            who = (rng.choice(["Ann", "Bo", "Cy", "Di"]), "Lee", f"{rng.randint(1, 40)} Road", rng.randint(20, 24))
            time = f"{rng.randint(0, 23)}:{rng.randint(0, 59)}:7"
            values = (*who, origin, dest, f"2026-04-0{day}", rng.choice(["first", "business", "economy"]), time, rng.choice([0, 1, 3, 30, 90, "x"]))
            rows.append((seq := seq + 1, file, "Sheet1", 1, n + 2, cells(values)))
    folder = scratch_dir(spark, "made-up-books")
    tables = {
        "pnr_rows": spark.createDataFrame(rows, PNR_SCHEMA),
        "airport_lines": spark.createDataFrame([(1, "AAA"), (2, "BBB")], "line_no bigint, line string"),
        "checkin_requests": spark.range(1, seq).selectExpr(
            "id AS request_id", "id AS booking_seq", "TIMESTAMP_NTZ'2026-04-01 08:00:00' AS requested_at",
            "IF(id % 3 = 0, TIMESTAMP_NTZ'2026-05-02 08:00:00', TIMESTAMP_NTZ'2026-04-01 08:00:01') AS received_at", "'web' AS channel",
        ).filter("id % 2 = 0"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("split", ["week1.xml", "week3.xml"])
def test_added_files_give_the_tables_of_a_full_run(spark, folder, split):
    out, whole = scratch_dir(spark, "incremental-test"), scratch_dir(spark, "whole-test")
    pnr, lines = read_table(spark, folder, "pnr_rows"), read_table(spark, folder, "airport_lines")
    batch.store_run(BookingPipeline(spark, pnr.filter(F.col("file_name") < split)), lines, out)
    before, stored = {r.flight_id: r for r in batch.stored_tables(spark, out)["flights"].collect()}, _files(out)
    days = updates.add_delivery(spark, out, pnr.filter(F.col("file_name") >= split))
    tables = batch.stored_tables(spark, out)
    batch.store_run(BookingPipeline(spark, pnr), lines, whole)
    full = batch.stored_tables(spark, whole)
    got, wanted = _in_plain_terms(tables), _in_plain_terms(full)
    for table in got:
        assert _same(got[table], wanted[table].select(*got[table].columns)), table
    after = {r.flight_id: r for r in tables["flights"].collect()}
    assert all(after.get(i, r) == r for i, r in before.items()) and all(i in before or i > max(before) for i in after)
    assert tables["passengers"].count() == full["passengers"].count()
    # Files of days without a changed queue are the very files of the first run.
    untouched = {f for f in stored if "travel_day=" in f and not any(f"travel_day={d}" in f for d in days)}
    assert untouched <= _files(out) and bool(untouched) == (split == "week3.xml")
    assert updates.add_delivery(spark, out, pnr) == []


def test_a_delivery_rewrites_seats_without_copying_them(spark, folder, monkeypatch):
    pnr, out = read_table(spark, folder, "pnr_rows"), scratch_dir(spark, "no-copy")
    batch.store_run(BookingPipeline(spark, pnr.filter("file_name < 'week3.xml'")), read_table(spark, folder, "airport_lines"), out)
    copied, store = [], updates.materialize
    monkeypatch.setattr(updates, "materialize", lambda df: copied.append(df.columns) or store(df))
    assert updates.add_delivery(spark, out, pnr.filter("file_name >= 'week3.xml'"))
    assert copied and [*inventory.INVENTORY_COLUMNS, "travel_day"] not in copied
    tables = batch.stored_tables(spark, out)
    sold = tables["seat_inventory"].filter("passenger_id <> 0").select("flight_id", "seat_number", "passenger_id")
    assert _same(sold, tables["manifest"].select(*sold.columns))


def test_the_first_delivery_may_hold_everything(spark, folder):
    """No workbook comes before the first one, so the stored run that it is added to has no rows."""
    seats = jobs.incremental_allocation(spark, folder, split_file="week0.xml")
    whole = jobs.pipeline(spark, folder).assignments.select("seat_number", "booking_seq")
    assert seats.count() > 0 and _same(seats.select(*whole.columns), whole)


def test_a_new_origin_gives_flights_to_bookings_set_aside(spark):
    schema = "origin string, dest string, travel_day date"
    day = dt.date(2026, 4, 1)
    stored = spark.createDataFrame([("AAA", "CCC", day), ("AAA", "BBB", day), ("BBB", "BBB", day), ("BBB", "AAA", day)], schema)
    delivered = spark.createDataFrame([("CCC", "DDD", day), ("CCC", "CCC", day)], schema)
    assert [(r.origin, r.dest) for r in updates.changed_route_days(stored, delivered).collect()] == [("AAA", "CCC")]


def test_incremental_allocation_lists_every_seat(spark, folder):
    got, seats = jobs.incremental_allocation(spark, folder), jobs.assign_seats(spark, folder)
    people = jobs.clean_bookings(spark, folder).select("booking_seq", "first_name", "last_name", "address", "age")
    assert _same(got.select("seat_number", *people.columns), seats.select("seat_number", "booking_seq").join(people, "booking_seq").select("seat_number", *people.columns))


@pytest.mark.parametrize("split", ["week0.xml", "week3.xml"])
def test_the_run_before_a_file_equals_one_over_earlier_files_alone(spark, folder, split):
    p, pnr = jobs.pipeline(spark, folder), read_table(spark, folder, "pnr_rows")
    manifest, reservations = updates.run_before(p, split)
    alone = BookingPipeline(spark, pnr.filter(F.col("file_name") < split))
    assert _same(followup.manifest_with_holders(manifest, p.passengers), followup.manifest_with_holders(alone.manifest, alone.passengers))
    assert _same(reservations.select("booking_seq", "departure"), alone.reservations.select("booking_seq", "departure"))


def test_changes_lead_from_one_manifest_to_the_next(spark, folder):
    out = scratch_dir(spark, "changes-test")
    feed = jobs.flight_manifest_changes(spark, folder, out_dir=out)
    earlier, later = (spark.read.parquet(os.path.join(out, name)) for name in ("earlier", "later"))
    assert {r.change for r in feed.select("change").distinct().collect()} >= {"added", "passenger", "check_in"}
    seat = ["departure", "origin", "dest", "seat_number"]
    applied = earlier.join(feed, seat, "left_anti").unionByName(feed.filter("change <> 'removed'").drop("change"))
    assert _same(applied, later) and feed.count() == feed.select(*seat).distinct().count()
    assert followup.manifest_changes(later, later).isEmpty()


def test_kinds_of_change(spark):
    schema = "departure timestamp_ntz, origin string, dest string, seat_number string, first_name string, last_name string, address string, age int, checked_in int"
    row = lambda seat, name, flag: (dt.datetime(2026, 4, 1, 23), "AAA", "BBB", seat, name, "L", "A", 30, flag)
    earlier = spark.createDataFrame([row("1A", "Ann", 0), row("1D", "Ann", 1), row("1G", "Ann", 0), row("1K", "Ann", 0)], schema)
    later = spark.createDataFrame([row("1A", "Ann", 0), row("1D", "ann", 1), row("1G", "Ann", 1), row("2A", "Bo", 0)], schema)
    changes = {(r.seat_number, r.change, r.first_name, r.checked_in) for r in followup.manifest_changes(earlier, later).collect()}
    assert changes == {("1D", "passenger", "ann", 1), ("1G", "check_in", "Ann", 1), ("1K", "removed", None, None), ("2A", "added", "Bo", 0)}


def test_upserted_register_equals_register_over_everything(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    merged = jobs.upsert_passenger_register(spark, folder, out_dir=tempfile.mkdtemp(prefix="aerobook-upsert-"))
    assert _same(merged, jobs.register_passengers(spark, folder))

"""The whole allocation pipeline against the plain-Python model, on real and odd tables."""

import os

import pyarrow.parquet as pq
import pytest

from aerobook.plans.pipeline import BookingPipeline
from tests import model


def _rows(folder):
    return pq.read_table(os.path.join(folder, "pnr_rows.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    raw = model.assemble(_rows(folder))
    cleaned = model.clean(raw)
    valid = {s: v for s, v in cleaned.items() if v["status"] == "valid"}
    alloc = model.allocate(valid)
    fl = model.flights(valid, alloc)
    pax = model.register(valid)
    seats = model.seat_travellers(valid, alloc, fl, pax)
    return BookingPipeline.from_folder(spark, folder), raw, cleaned, valid, alloc, fl, pax, seats


def test_assembly_matches(case):
    p, raw, *_ = case
    got = {r["booking_seq"]: r.asDict() for r in p.raw.collect()}
    assert set(got) == set(raw)
    for seq, v in raw.items():
        for f in model.FIELDS:
            assert got[seq][f] == v[f], (seq, f)


def test_cleaning_matches(case):
    p, _, cleaned, *_ = case
    got = {r["booking_seq"]: r.asDict() for r in p.clean.collect()}
    assert set(got) == set(cleaned)
    for seq, v in cleaned.items():
        g = got[seq]
        for f in ["status", "booking_time", "age", "npass", "travel_day", "party_size"]:
            assert g[f] == v[f], (seq, f, g[f], v[f])


def test_allocation_matches(case):
    p, _, _, valid, alloc, *_ = case
    got = {r["booking_seq"]: r.asDict() for r in p.allocation.collect()}
    assert set(got) == set(valid)
    for seq, a in alloc.items():
        g = got[seq]
        assert (g["queue_pos"], g["waiting"], g["leg"], g["outcome"]) == (
            a["queue_pos"], a["waiting"], a["leg"], a["outcome"]), seq


def test_flights_match(case):
    p, *_, fl, _, _ = case
    got = {(r["travel_day"], r["origin"], r["dest"], r["leg"]): r["flight_id"] for r in p.flights.collect()}
    assert got == fl


def test_passengers_match(case):
    p, *_, pax, _ = case
    got = {(r["first_name"], r["last_name"], r["address"], r["age"]): r["passenger_id"]
           for r in p.passengers.collect()}
    assert got == pax


def test_seats_match(case):
    p, *_, seats = case
    got = {(r["flight_id"], r["seat_number"]): (r["passenger_id"], r["booking_seq"], r["member"], r["cabin"])
           for r in p.assignments.collect()}
    assert got == seats
    assert p.manifest.count() == len(seats)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_missing_fields_match(spark, data_dir, name):
    from aerobook.sources.tables import read_table
    from aerobook.sources.workbook import missing_booking_fields

    folder = os.path.join(data_dir, name)
    got = {(r.file_name, r.field): r.missing for r in missing_booking_fields(read_table(spark, folder, "pnr_rows")).collect()}
    assert got == model.missing_fields(_rows(folder))

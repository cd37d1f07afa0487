"""Properties of packing and seating on generated queues, and invariance under repartitioning."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerobook.config import AllocationConfig
from aerobook.operators import packing, seating
from aerobook.plans.pipeline import BookingPipeline
from aerobook.sources.tables import read_table
from tests import model

DAY = dt.date(2026, 4, 1)
SCHEMA = ("booking_seq bigint, first_name string, last_name string, address string, age int, origin string, "
          "dest string, travel_day date, requested_class string, booking_time string, npass int, "
          "party_size int, status string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=12), min_size=1, max_size=120),
    times=st.lists(st.sampled_from(["07:00:00", "07:00:01", "08:30:00", "99:99:99"]), min_size=120, max_size=120),
    capacity=st.integers(min_value=5, max_value=40),
    threshold=st.integers(min_value=1, max_value=60),
    slots=st.integers(min_value=1, max_value=4),
)
def test_packing_matches_walk_and_keeps_parties_whole(spark, sizes, times, capacity, threshold, slots):
    rows = [(i + 1, "A", "B", "C", 30, "AAA", "BBB", DAY, "economy", times[i], s - 1, s, "valid")
            for i, s in enumerate(sizes)]
    rows.append((1000, "R", "L", "A", 30, "BBB", "AAA", DAY, "economy", "12:00:00", 0, 1, "valid"))
    valid = spark.createDataFrame(rows, SCHEMA)
    config = AllocationConfig(capacity=capacity, threshold=threshold, slots=slots)
    placed = {r.booking_seq: r for r in packing.place_bookings(valid, config).collect()}
    # Every booking has exactly one outcome.
    assert set(placed) == {r[0] for r in rows}
    plain = {r[0]: dict(origin=r[5], dest=r[6], travel_day=DAY, booking_time=r[9], party_size=r[11]) for r in rows}
    exp = model.allocate(plain, capacity, threshold, slots)
    for seq, a in exp.items():
        got = placed[seq]
        assert (got.queue_pos, got.leg, got.outcome) == (a["queue_pos"], a["leg"], a["outcome"])
    # No leg holds more than the aircraft, apart from a single oversized opening party.
    load = {}
    for r in placed.values():
        if r.outcome == "confirmed":
            load.setdefault((r.origin, r.leg), []).append(r.party_size)
    for parties in load.values():
        assert sum(parties) <= capacity or len(parties) == 1


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["first", "business", "economy"])),
                min_size=1, max_size=80))
def test_seating_never_double_sells_or_overfills(spark, parties):
    rows, used = [], 0
    for i, (size, cls) in enumerate(parties):
        if used + size > 300:
            break
        used += size
        rows.append((1, i + 1, i + 1, i + 1, size, cls))
    if not rows:
        return
    df = spark.createDataFrame(rows, "flight_id bigint, passenger_id bigint, booking_seq bigint, queue_pos int, "
                                     "party_size int, requested_class string")
    seats = seating.assign_seats(df, seating.build_seat_map(spark)).collect()
    assert len(seats) == used == len({s.seat_number for s in seats})
    per_cabin = {}
    for s in seats:
        per_cabin[s.cabin] = per_cabin.get(s.cabin, 0) + 1
    assert per_cabin.get("first", 0) <= 50 and per_cabin.get("business", 0) <= 100
    assert per_cabin.get("economy", 0) <= 150


def test_repartitioned_input_gives_the_same_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    a = BookingPipeline.from_folder(spark, folder)
    shuffled = read_table(spark, folder, "pnr_rows").repartition(13, F.rand(5))
    b = BookingPipeline(spark, shuffled)
    for name in ["allocation", "passengers", "flights", "reservations", "assignments"]:
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


_WS = ["", " ", "\t", " ", "\r\n", "　"]
_VALUES = ["Ana", "AAA", "BBB", "2026-04-02", "2026-02-30", "first", "Economy", "7:5:3", "99:99:99",
           "12", "-3", "x", "2.0", "300", "", None]


@st.composite
def workbook_rows(draw):
    rows, seq = [], 0
    for f in range(draw(st.integers(1, 3))):
        for table in range(1, draw(st.integers(1, 2)) + 1):
            for row in range(1, draw(st.integers(1, 6)) + 1):
                cells, pos = [], 0
                for _ in range(draw(st.integers(0, 12))):
                    jump = draw(st.sampled_from([None, None, 1, 2, 3]))
                    idx = None if jump is None else pos + jump
                    pos = idx if idx is not None else pos + 1
                    value = draw(st.sampled_from(_VALUES))
                    if value is not None:
                        value = draw(st.sampled_from(_WS)) + value + draw(st.sampled_from(_WS))
                    cells.append({"ss_index": idx, "data_type": "String", "value": value})
                seq += draw(st.integers(1, 3))
                sheet = draw(st.sampled_from(["Sheet1", "Sheet1", "Sheet1", "Cover", "sheet1"]))
                rows.append({"row_seq": seq, "file_name": f"f{f}.xml", "sheet_name": sheet,
                             "table_no": table, "row_no": row, "cells": cells})
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(workbook_rows())
def test_assembly_and_cleaning_match_model_on_generated_rows(spark, rows):
    from aerobook.operators.cleaning import clean_bookings
    from aerobook.sources.workbook import assemble_booking_rows

    schema = ("row_seq bigint, file_name string, sheet_name string, table_no int, row_no int, "
              "cells array<struct<ss_index:int, data_type:string, value:string>>")
    df = spark.createDataFrame(
        [(r["row_seq"], r["file_name"], r["sheet_name"], r["table_no"], r["row_no"],
          [(c["ss_index"], c["data_type"], c["value"]) for c in r["cells"]]) for r in rows], schema)
    raw = assemble_booking_rows(df)
    got = {r.booking_seq: r.asDict() for r in raw.collect()}
    exp = model.assemble(rows)
    assert set(got) == set(exp)
    for seq, v in exp.items():
        assert all(got[seq][f] == v[f] for f in model.FIELDS), seq
    cleaned = {r.booking_seq: r.asDict() for r in clean_bookings(raw).collect()}
    for seq, v in model.clean(exp).items():
        assert cleaned[seq]["status"] == v["status"] and cleaned[seq]["booking_time"] == v["booking_time"]

"""Packing and seating rules on hand-built queues, and long random queues against the model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aerobook.config import AllocationConfig
from aerobook.operators import packing, seating
from tests import model

DAY = dt.date(2026, 4, 1)
SCHEMA = ("booking_seq bigint, first_name string, last_name string, address string, age int, origin string, "
          "dest string, travel_day date, requested_class string, booking_time string, npass int, "
          "party_size int, status string")


def _valid(spark, sizes, classes=None, times=None):
    """Bookings AAA->BBB in the given order, plus one BBB->AAA booking so BBB is served."""
    rows = []
    for i, size in enumerate(sizes):
        cls = classes[i] if classes else "economy"
        t = times[i] if times else f"{10 + i // 3600:02d}:{(i // 60) % 60:02d}:{i % 60:02d}"
        rows.append((i + 1, f"P{i}", "L", "A", 30, "AAA", "BBB", DAY, cls, t, size - 1, size, "valid"))
    rows.append((10_000_000, "R", "L", "A", 30, "BBB", "AAA", DAY, "economy", "12:00:00", 0, 1, "valid"))
    return spark.createDataFrame(rows, SCHEMA)


def _outcomes(spark, sizes, config=None, **kw):
    placed = packing.place_bookings(_valid(spark, sizes, **kw), config or AllocationConfig())
    got = placed.filter(F.col("origin") == "AAA").orderBy("queue_pos").collect()
    return [(r["leg"], r["outcome"]) for r in got]


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ([150, 150], [(0, "confirmed"), (0, "confirmed")]),
        ([298, 3, 2], [(0, "confirmed"), (None, "low_demand"), (0, "confirmed")]),
        ([300, 149], [(0, "confirmed"), (None, "low_demand")]),
        ([300, 150], [(0, "confirmed"), (1, "confirmed")]),
        ([300, 151], [(0, "confirmed"), (1, "confirmed")]),
        ([200, 250, 60], [(0, "confirmed"), (1, "confirmed"), (None, "low_demand")]),
        ([300] * 19, [(i, "confirmed") for i in range(18)] + [(None, "no_slot")]),
    ],
)
def test_hand_worked_queues(spark, sizes, expected):
    assert _outcomes(spark, sizes) == expected


def _model_outcomes(sizes, capacity, threshold, slots):
    valid = {}
    for i, s in enumerate(sizes):
        valid[i + 1] = dict(origin="AAA", dest="BBB", travel_day=DAY, booking_time=f"{i:08d}", party_size=s)
    valid[10_000_000] = dict(origin="BBB", dest="AAA", travel_day=DAY, booking_time="x", party_size=1)
    alloc = model.allocate(valid, capacity, threshold, slots)
    return [(alloc[i + 1]["leg"], alloc[i + 1]["outcome"]) for i in range(len(sizes))]


@pytest.mark.parametrize(
    "seed, n, max_size, capacity, threshold, slots",
    [
        (1, 6_500, 4, 300, 150, 18),    # past the queue head with the real rules
        (2, 900, 25, 20, 15, 3),        # parties larger than the aircraft
        (3, 700, 6, 10, 5, 1),          # a single daily slot
        (4, 1_200, 3, 7, 40, 4),        # threshold above capacity
    ],
)
def test_long_queues_match_sequential_walk(spark, seed, n, max_size, capacity, threshold, slots):
    rnd = random.Random(seed)
    sizes = [rnd.randint(1, max_size) for _ in range(n)]
    config = AllocationConfig(capacity=capacity, threshold=threshold, slots=slots)
    times = [f"{i:08d}" for i in range(n)]
    got = _outcomes(spark, sizes, config, times=times)
    assert got == _model_outcomes(sizes, capacity, threshold, slots)


@pytest.mark.parametrize("n, capacity, threshold, slots", [(900, 20, 15, 3), (700, 10, 5, 1)])
def test_queues_too_long_for_one_task_are_settled_alike(spark, n, capacity, threshold, slots):
    rnd = random.Random(n)
    sizes, times = [rnd.randint(1, 25) for _ in range(n)], [f"{i:08d}" for i in range(n)]
    placed = packing.place_bookings(_valid(spark, sizes, times=times), AllocationConfig(capacity, threshold, slots), longest=500)
    got = placed.filter("origin = 'AAA'").orderBy("queue_pos").collect()
    assert [(r.leg, r.outcome) for r in got] == _model_outcomes(sizes, capacity, threshold, slots)
    assert placed.filter("origin = 'BBB'").first().outcome == "confirmed"


def test_bookings_are_shuffled_once_to_be_packed(spark):
    placed = packing.place_bookings(_valid(spark, [150, 150, 2]))
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan and "Scan parquet" in plan


def _seat(spark, classes):
    rows = [(1, i + 1, i + 1, i + 1, 1, c) for i, c in enumerate(classes)]
    parties = spark.createDataFrame(
        rows, "flight_id bigint, passenger_id bigint, booking_seq bigint, queue_pos int, party_size int, "
              "requested_class string")
    seats = seating.assign_seats(parties, seating.build_seat_map(spark))
    return [r["seat_number"] for r in seats.orderBy("booking_seq").collect()]


@pytest.mark.parametrize(
    "classes, last",
    [
        (["first"] * 51, ["13A", "13K", "14A"]),
        (["business"] * 101, ["38H", "1A"]),
        (["economy"] * 151, ["53K", "1A"]),
        (["first"] * 151, ["38H", "39A"]),
    ],
)
def test_cabin_fallback_hand_cases(spark, classes, last):
    assert _seat(spark, classes)[-len(last):] == last


def test_random_cabins_match_seat_by_seat_model(spark):
    rnd = random.Random(7)
    rows, valid, alloc = [], {}, {}
    seq = 0
    for flight in range(1, 7):
        used = 0
        pos = 0
        while used < 300:
            size = min(rnd.randint(1, 5), 300 - used)
            used += size
            seq += 1
            pos += 1
            cls = rnd.choice(["first", "first", "business", "economy"])
            rows.append((flight, seq, seq, pos, size, cls))
            valid[seq] = dict(travel_day=DAY, origin="AAA", dest=f"D{flight}", party_size=size,
                              requested_class=cls, first_name=str(seq), last_name="", address="", age=0)
            alloc[seq] = dict(outcome="confirmed", leg=0, queue_pos=pos)
    parties = spark.createDataFrame(
        rows, "flight_id bigint, passenger_id bigint, booking_seq bigint, queue_pos int, party_size int, "
              "requested_class string")
    got = {(r["flight_id"], r["seat_number"]): (r["passenger_id"], r["booking_seq"], r["member"], r["cabin"])
           for r in seating.assign_seats(parties, seating.build_seat_map(spark)).collect()}
    flight_ids = {(DAY, "AAA", f"D{f}", 0): f for f in range(1, 7)}
    pax = {(str(s), "", "", 0): s for s in valid}
    assert got == model.seat_travellers(valid, alloc, flight_ids, pax)


def test_travellers_are_sorted_once_in_tasks_of_bounded_size(spark):
    rows = [(flight, pos, pos, pos, 3, "economy") for flight in range(1, 41) for pos in range(1, 101)]
    parties = spark.createDataFrame(
        rows, "flight_id bigint, passenger_id bigint, booking_seq bigint, queue_pos int, party_size int, "
              "requested_class string")
    seats = seating.assign_seats(parties, seating.build_seat_map(spark), in_one_task=1500)
    assert seats._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    per_task = seats.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 12000 and max(r["count"] for r in per_task) <= 3000

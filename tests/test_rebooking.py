"""Rebooking equals a plain loop that offers seats one party, or one ticket, after another."""

import datetime as dt
import os
import random

import pytest

from aerobook.operators import rebooking
from aerobook.plans import jobs

PLACED = "booking_seq bigint, travel_day date, origin string, dest string, queue_pos int, party_size int, leg int, outcome string"
FLIGHTS = "flight_id bigint, travel_day date, origin string, dest string, leg int, departure timestamp_ntz"
DAY = dt.date(2026, 4, 1)


def seated_in_turn(placed, flights, capacity):
    """(booking_seq, flight_id) of all cancelled parties."""
    free = {(f["origin"], f["dest"], f["travel_day"], f["leg"]): capacity for f in flights}
    for b in placed:
        if b["outcome"] == "confirmed":
            free[b["origin"], b["dest"], b["travel_day"], b["leg"]] -= b["party_size"]
    by_time = sorted(flights, key=lambda f: f["departure"])
    got = {}
    for b in sorted((b for b in placed if b["outcome"] in ("low_demand", "no_slot")), key=lambda b: (b["travel_day"], b["queue_pos"])):
        got[b["booking_seq"]] = None
        for f in by_time:
            key = f["origin"], f["dest"], f["travel_day"], f["leg"]
            if key[:2] == (b["origin"], b["dest"]) and f["departure"].date() >= b["travel_day"] and free[key] >= b["party_size"]:
                free[key] -= b["party_size"]
                got[b["booking_seq"]] = f["flight_id"]
                break
    return got


@pytest.mark.parametrize("seed", [1, 2])
def test_parties_of_random_queues(spark, seed):
    rng = random.Random(seed)
    placed, flights = [], []
    for route in (("AAA", "BBB"), ("BBB", "AAA"), ("CCC", "AAA")):
        for d in range(6):
            day = DAY + dt.timedelta(days=d)
            for leg in range(rng.randint(0, 3)):
                flights.append(dict(zip(("flight_id", "travel_day", "origin", "dest", "leg", "departure"), (
                    len(flights) + 1, day, *route, leg, dt.datetime.combine(day, dt.time(23 - leg))))))
                placed.append((day, *route, rng.randint(5, 30), leg, "confirmed"))
            placed += [(day, *route, rng.choice([1, 2, 3, 3, 8, 40]), None, rng.choice(["low_demand", "no_slot"])) for _ in range(rng.randint(0, 25))]
            placed.append((day, *route, 2, None, "self_route"))
    rows = [dict(zip(("booking_seq", "travel_day", "origin", "dest", "queue_pos", "party_size", "leg", "outcome"), (i, *p[:3], i, *p[3:]))) for i, p in enumerate(placed)]
    got = rebooking.rebook_cancelled_parties(spark.createDataFrame(rows, PLACED), spark.createDataFrame(flights, FLIGHTS), 30).collect()
    wanted = seated_in_turn(rows, flights, 30)
    assert len(got) == len(wanted) and {r.booking_seq: r.flight_id for r in got} == wanted
    assert any(wanted.values()) and not all(wanted.values())
    leaves = {f["flight_id"]: f["departure"] for f in flights}
    assert all(r.departure == leaves.get(r.flight_id) for r in got)


def test_only_parties_that_may_fit_are_walked(spark, monkeypatch):
    """On a route where half a million parties wait for 60 seats, the walk sees at most as many of a size as fit."""
    flight = [(1, DAY, "AAA", "BBB", 0, dt.datetime(2026, 4, 1, 23))]
    waiting = spark.range(500_000).selectExpr(
        "id AS booking_seq", "DATE'2026-04-01' AS travel_day", "'AAA' AS origin", "'BBB' AS dest", "CAST(id + 1 AS INT) AS queue_pos",
        "CAST(1 + id % 3 AS INT) AS party_size", "CAST(NULL AS INT) AS leg", "'no_slot' AS outcome",
    )
    walk = rebooking._offer_seats

    def counted(frames):
        frames = list(frames)
        assert sum(map(len, frames)) <= 1 + 60 + 30 + 20
        return walk(frames)

    monkeypatch.setattr(rebooking, "_offer_seats", counted)
    got = rebooking.rebook_cancelled_parties(waiting, spark.createDataFrame(flight, FLIGHTS), 60)
    assert got.count() == 500_000 and got.filter("flight_id IS NOT NULL").groupBy().sum("party_size").first()[0] == 60


def test_parties_of_a_whole_folder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    p = jobs.pipeline(spark, folder)
    wanted = seated_in_turn(
        [r.asDict() for r in p.placed.select("booking_seq", "travel_day", "origin", "dest", "queue_pos", "party_size", "leg", "outcome").collect()],
        _busy(p), p.config.capacity,
    )
    got = {r.booking_seq: r.flight_id for r in jobs.rebook_cancelled_parties(spark, folder).collect()}
    assert got == wanted and wanted


def _busy(p):
    """All flights of the routes on which packing cancelled anyone, which keeps the plain loop short."""
    routes = p.placed.filter("outcome IN ('low_demand', 'no_slot', 'confirmed')").select("origin", "dest").distinct()
    return [r.asDict() for r in p.flights.join(routes, ["origin", "dest"]).collect()]


def moved_in_turn(timetable, tickets):
    """(flight_code, new_flight_code): tickets, one ticket after another."""
    held = {}
    for t in set(tickets):
        held[t.flight_code] = held.get(t.flight_code, 0) + 1
    free = {f.flight_code: max(0, f.total_seats - held.get(f.flight_code, 0)) for f in timetable if f.status != "CANCELLED" and f.departure and f.total_seats is not None}
    others = sorted((f for f in timetable if f.flight_code in free), key=lambda f: (f.departure, f.flight_code))
    out = {}
    for c in sorted((f for f in timetable if f.status == "CANCELLED"), key=lambda f: (f.departure or dt.datetime.max, f.flight_code)):
        for _ in range(held.get(c.flight_code, 0)):
            new = next((f.flight_code for f in others if c.departure and (f.origin, f.dest) == (c.origin, c.dest) and f.departure >= c.departure and free[f.flight_code]), None)
            if new:
                free[new] -= 1
            out[c.flight_code, new] = out.get((c.flight_code, new), 0) + 1
    return out


def _moves(df):
    return {(r.flight_code, r.new_flight_code): r.tickets for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tickets_of_random_timetables(spark, monkeypatch, seed):
    monkeypatch.setattr(rebooking, "SEAT_RANGE", 4)
    rng = random.Random(seed)
    timetable = spark.createDataFrame([
        (f"F{i:03d}", rng.choice(["AAA", "BBB"]), "CCC", rng.choice([None, *[dt.datetime(2026, 4, d, 8) for d in range(1, 9)] * 4]),
         rng.choice([None, 2, 5, 9, 20]), rng.choice(["CANCELLED", "cancelled", "ON TIME", "ON TIME"]))
        for i in range(60)
    ], "flight_code string, origin string, dest string, departure timestamp_ntz, total_seats int, status string")
    tickets = spark.createDataFrame([(f"F{rng.randint(0, 62):03d}", f"T{rng.randint(0, 150)}") for _ in range(400)], "flight_code string, ticket_no string")
    wanted = moved_in_turn(timetable.collect(), tickets.collect())
    assert _moves(rebooking.rebook_cancelled_flights(timetable, tickets)) == wanted
    assert {new is None for _, new in wanted} == {True, False}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tickets_of_a_whole_folder(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    wanted = moved_in_turn(jobs.load_timetable(spark, folder).collect(), jobs.load_tickets(spark, folder).collect())
    assert _moves(jobs.rebook_cancelled_flights(spark, folder)) == wanted

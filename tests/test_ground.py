"""Place names, gates, aircraft and ticket seats equal plain loops over the same rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from aerobook.operators import ground, places, reseating
from aerobook.plans import jobs

TIMETABLE = ("flight_code string, carrier string, origin string, dest string, departure timestamp_ntz, arrival timestamp_ntz, "
             "total_seats int, status string")


def made_up_timetable(spark, rng, flights):
    start = dt.datetime(2026, 4, 1)
    rows = []
    for i in range(flights):
        leaves = start + dt.timedelta(minutes=rng.choice([rng.randint(0, 2000), 15 * rng.randint(0, 200)]))
        arrives = leaves + dt.timedelta(minutes=rng.choice([-10, 0, 30, 95, 240]))
        rows.append((
            f"F{i:04d}", rng.choice(["Air A", "Air A ", "Air B"]), *rng.choices(["AAA", "BBB", "CCC", "Old Town"], k=2),
            rng.choice([None, leaves, leaves, leaves, leaves]), rng.choice([None, arrives, arrives, arrives]),
            rng.choice([None, 1, 3, 8]), rng.choice(["CANCELLED", "cancelled", "ON TIME", "ON TIME"]),
        ))
    return spark.createDataFrame(rows, TIMETABLE)


def codes_by_counting(timetable, tickets):
    flights, shown = {f.flight_code: f for f in timetable}, defaultdict(Counter)
    code = lambda place: len(place) == 3 and all("A" <= c <= "Z" for c in place)
    for t in set(tickets):
        f = flights.get(t.flight_code)
        for a, b in ((t.origin, f.origin), (t.dest, f.dest)) if f else ():
            if code(a) != code(b):
                name, known = (b, a) if code(a) else (a, b)
                shown[name][known] += 1
    best = {name: min(n, key=lambda c: (-n[c], c)) for name, n in shown.items() if name.strip()}
    return {f.flight_code: tuple(p if code(p) else best.get(p) for p in (f.origin, f.dest)) for f in timetable}


def gates_in_turn(timetable):
    got, taken = {}, defaultdict(list)
    for f in sorted((f for f in timetable if f.departure and f.status != "CANCELLED"), key=lambda f: (f.departure, f.flight_code)):
        busy = {gate for since, gate in taken[f.origin] if since >= f.departure - dt.timedelta(minutes=45)}
        got[f.flight_code] = next(g for g in range(1, len(busy) + 2) if g not in busy)
        taken[f.origin] = [(t, g) for t, g in taken[f.origin] if g in busy] + [(f.departure, got[f.flight_code])]
    return got


def aircraft_by_replay(timetable):
    """Fly every flight in turn and add an aircraft wherever none is ready."""
    usable = [f for f in timetable if f.departure and f.arrival and f.arrival >= f.departure and f.status != "CANCELLED"]
    ready, added, leaving = defaultdict(list), Counter(), Counter()
    for f in sorted(usable, key=lambda f: f.departure):
        at = f.carrier.strip(), f.origin
        leaving[at] += 1
        first = min(ready[at], default=dt.datetime.max)
        if first <= f.departure:
            ready[at].remove(first)
        else:
            added[at] += 1
        ready[f.carrier.strip(), f.dest].append(f.arrival + dt.timedelta(hours=1))
    return {at: (n, added[at]) for at, n in leaving.items()}


def seats_in_turn(timetable, tickets):
    size, by_flight, got = {f.flight_code: f.total_seats for f in timetable}, defaultdict(set), {}
    for t in tickets:
        by_flight[t.flight_code].add((t.ticket_no, t.seat_no))
    for flight, sold in by_flight.items():
        last = size.get(flight)
        last = 10**9 if last is None else last
        keeper = {}
        for ticket, seat in sorted(sold, key=lambda t: t[0]):
            if seat is not None and 1 <= seat <= last:
                keeper.setdefault(seat, ticket)
        free = 1
        for ticket, seat in sorted(sold, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
            if keeper.get(seat) == ticket:
                got[flight, ticket, seat] = seat
                continue
            while free in keeper:
                free += 1
            got[flight, ticket, seat] = free if free <= last else None
            free += 1
    return got


def _seats(df):
    rows = df.collect()
    got = {(r.flight_code, r.ticket_no, r.seat_no): r.new_seat_no for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("seed", [1, 2])
def test_gates_and_aircraft_of_random_timetables(spark, seed):
    timetable = made_up_timetable(spark, random.Random(seed), 400)
    rows = timetable.collect()
    assert {r.flight_code: r.gate for r in ground.assign_gates(timetable).collect()} == gates_in_turn(rows)
    assert {(r.carrier, r.airport): (r.departures, r.aircraft) for r in ground.aircraft_needed(timetable).collect()} == aircraft_by_replay(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_seats_of_random_tickets(spark, monkeypatch, seed):
    monkeypatch.setattr(reseating, "SEAT_RANGE", 2)
    rng = random.Random(seed)
    timetable = made_up_timetable(spark, rng, 40)
    tickets = spark.createDataFrame(
        [(f"F{rng.randint(0, 44):04d}", f"T{rng.randint(0, 30)}", rng.choice([None, 0, 1, 1, 2, 3, 5, 9])) for _ in range(350)],
        "flight_code string, ticket_no string, seat_no int",
    )
    wanted = seats_in_turn(timetable.collect(), tickets.collect())
    assert _seats(reseating.reseat_double_booked_tickets(tickets, timetable)) == wanted
    assert None in wanted.values()


def test_places_get_the_code_most_tickets_show(spark):
    timetable = spark.createDataFrame(
        [("F1", "Old Town", "AAA"), ("F2", "BBB", "Old Town"), ("F3", " ", "Nowhere"), ("F4", "ZZZ\n", "AAA")], "flight_code string, origin string, dest string"
    )
    tickets = spark.createDataFrame(
        [("F1", "T1", "CCC", "AAA"), ("F1", "T1", "CCC", "AAA"), ("F2", "T2", "BBB", "BBB"), ("F2", "T3", "BBB", "old town"), ("F3", "T4", "AAA", "Nowhere")],
        "flight_code string, ticket_no string, origin string, dest string",
    )
    codes = places.place_codes(timetable, tickets)
    assert {r.place: r.code for r in codes.collect()} == {"Old Town": "BBB", "Nowhere": None, "old town": None, "ZZZ\n": None}
    got = {r.flight_code: (r.origin_code, r.dest_code) for r in places.with_airport_codes(timetable, codes).collect()}
    assert got == {"F1": ("BBB", "AAA"), "F2": ("BBB", "BBB"), "F3": (None, None), "F4": (None, "AAA")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_exports(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    timetable, tickets = jobs.load_timetable(spark, folder).collect(), jobs.load_tickets(spark, folder).collect()
    codes = codes_by_counting(timetable, tickets)
    assert {r.flight_code: (r.origin_code, r.dest_code) for r in jobs.resolve_airport_codes(spark, folder).collect()} == codes
    out = str(tmp_path / "seats")
    assert _seats(jobs.reseat_double_booked_tickets(spark, folder, out)) == seats_in_turn(timetable, tickets)
    assert spark.read.parquet(f"{out}/tickets").count() == len(tickets)

    coded = [type("Flight", (), f.asDict() | {end: code or f[end] for end, code in zip(("origin", "dest"), codes[f.flight_code])}) for f in timetable]
    assert {r.flight_code: r.gate for r in jobs.assign_gates(spark, folder).collect()} == gates_in_turn(coded)
    assert {(r.carrier, r.airport): (r.departures, r.aircraft) for r in jobs.aircraft_needed(spark, folder).collect()} == aircraft_by_replay(coded)

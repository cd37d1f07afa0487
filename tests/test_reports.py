"""Reports over the built tables, each checked against SQL that states its definition.

The pipeline's tables are stored as Parquet and read by DuckDB; the SQL below
restates each report directly (vacant seats, for example, are counted in the
full seat inventory rather than derived from sales).
"""

import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import functions as F
import pytest

from aerobook.operators import checkin, passengers, reports
from aerobook.plans import jobs
from aerobook.plans.pipeline import BookingPipeline
from aerobook.sources.tables import read_table


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def built(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    p = BookingPipeline.from_folder(spark, folder)
    out = tempfile.mkdtemp(prefix="aerobook-reports-")
    tables = {
        "flights": p.flights, "manifest": p.manifest, "inventory": p.inventory, "assignments": p.assignments,
        "placed": p.placed, "reservations": p.reservations, "passengers": p.passengers, "clean": p.clean,
        "requests": read_table(spark, folder, "checkin_requests"),
    }
    con = duckdb.connect()
    for name, df in tables.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return p, con, folder


CASES = {
    "route_day_summary": """
        SELECT travel_day, origin, dest, count(*), sum(party_size),
          count(*) FILTER (WHERE outcome = 'confirmed'), coalesce(sum(party_size) FILTER (WHERE outcome = 'confirmed'), 0),
          count(*) FILTER (WHERE outcome = 'low_demand'), count(*) FILTER (WHERE outcome = 'no_slot'),
          1 + coalesce(max(leg) FILTER (WHERE outcome = 'confirmed'), 0)
        FROM placed WHERE queue_pos IS NOT NULL GROUP BY ALL""",
    "route_demand": """
        SELECT travel_day, origin, dest, count(*), sum(party_size) FROM placed WHERE queue_pos IS NOT NULL GROUP BY ALL""",
    "cabin_moves": "SELECT requested_class, cabin, count(*) FROM assignments GROUP BY ALL",
    "load_factor_by_flight": """
        SELECT f.flight_id, f.origin, f.dest, f.departure, count(m.flight_id), count(m.flight_id) / 300.0
        FROM flights f LEFT JOIN manifest m USING (flight_id) GROUP BY ALL""",
    "daily_seats_by_origin": """
        SELECT f.travel_day, f.origin, count(DISTINCT f.flight_id), count(m.flight_id)
        FROM flights f LEFT JOIN manifest m USING (flight_id) GROUP BY ALL""",
    "departure_hour_profile": """
        SELECT hour(f.departure), count(DISTINCT f.flight_id), count(m.flight_id)
        FROM flights f LEFT JOIN manifest m USING (flight_id) GROUP BY ALL""",
    "party_size_outcomes": """
        SELECT party_size, count(*), count(*) FILTER (WHERE outcome = 'confirmed'),
          count(*) FILTER (WHERE outcome = 'low_demand'), count(*) FILTER (WHERE outcome = 'no_slot')
        FROM placed WHERE queue_pos IS NOT NULL GROUP BY ALL""",
    "cancelled_demand_by_route": """
        SELECT origin, dest, coalesce(sum(party_size) FILTER (WHERE outcome = 'confirmed'), 0) AS c,
          coalesce(sum(party_size) FILTER (WHERE outcome IN ('low_demand', 'no_slot')), 0) AS t,
          t / (c + t)
        FROM placed WHERE queue_pos IS NOT NULL GROUP BY ALL""",
    "seats_sold_by_route": "SELECT origin, dest, count(*), count(DISTINCT flight_id) FROM manifest GROUP BY ALL",
    "route_occupancy": """
        SELECT origin, dest, count(DISTINCT flight_id), count(*), 100.0 * count(*) / (300 * count(DISTINCT flight_id))
        FROM manifest GROUP BY ALL""",
    "remaining_seats": """
        SELECT i.flight_id, f.origin, f.dest, f.departure, count(*) FROM inventory i JOIN flights f USING (flight_id)
        WHERE i.passenger_id = 0 GROUP BY ALL""",
    "vacant_seats_by_cabin": "SELECT flight_id, cabin, count(*) FROM inventory WHERE passenger_id = 0 GROUP BY ALL",
    "weekly_top_routes": """
        SELECT * FROM (
          SELECT w, row_number() OVER (PARTITION BY w ORDER BY n DESC, origin, dest) AS r, origin, dest, n
          FROM (SELECT date_trunc('week', departure)::DATE AS w, origin, dest, count(*) AS n FROM manifest GROUP BY ALL))
        WHERE r <= 3""",
    "seats_sold_by_cabin": """
        SELECT f.origin, f.dest, a.cabin, count(*), count(*) FILTER (WHERE a.requested_class <> a.cabin)
        FROM assignments a JOIN flights f USING (flight_id) GROUP BY ALL""",
    "build_manifest": """
        SELECT i.flight_id, i.seat_number, i.passenger_id, f.departure, f.origin, f.dest, 0
        FROM inventory i JOIN flights f USING (flight_id) WHERE i.passenger_id <> 0""",
    "check_in_batch": """
        WITH hit AS (SELECT DISTINCT r.passenger_id, r.flight_id FROM reservations r
                     JOIN requests q ON q.booking_seq = r.booking_seq)
        SELECT m.flight_id, m.seat_number, m.passenger_id, m.departure, m.origin, m.dest,
          CASE WHEN h.flight_id IS NULL THEN 0 ELSE 1 END
        FROM manifest m LEFT JOIN hit h USING (passenger_id, flight_id)""",
    "unmatched_checkin_requests": """
        SELECT q.request_id, q.booking_seq, CASE WHEN q.booking_seq IS NULL THEN 'no_reference'
          WHEN c.booking_seq IS NULL THEN 'not_a_booking' WHEN c.status <> 'valid' THEN 'rejected'
          ELSE 'not_confirmed' END
        FROM (SELECT DISTINCT request_id, booking_seq FROM requests) q
        LEFT JOIN clean c ON c.booking_seq = q.booking_seq
        WHERE q.booking_seq IS NULL OR q.booking_seq NOT IN (SELECT booking_seq FROM reservations)""",
    "late_checkin_requests": """
        SELECT q.request_id, q.booking_seq, r.flight_id, r.departure, q.requested_at,
          CAST(floor(date_diff('second', r.departure, q.requested_at) / 60) AS BIGINT)
        FROM (SELECT DISTINCT * FROM requests) q JOIN reservations r USING (booking_seq)
        WHERE q.requested_at > r.departure""",
    "approx_frequent_identities": """
        SELECT first_name, last_name, address, age, count(*) FROM clean WHERE status = 'valid' GROUP BY ALL
        HAVING count(*) >= 0.00002 * (SELECT count(*) FROM clean WHERE status = 'valid')""",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_definition(spark, built, name):
    p, con, folder = built
    got = getattr(jobs, name)(spark, folder)
    assert _bag(got.collect()) == _bag(con.sql(CASES[name]).fetchall())


def test_seat_inventory_is_every_seat_of_every_flight(spark, built):
    p, con, _ = built
    flights, seats = con.sql("SELECT count(*) FROM flights").fetchall()[0][0], 300
    assert con.sql("SELECT count(*), count(DISTINCT (flight_id, seat_number)) FROM inventory").fetchall()[0] == (
        flights * seats, flights * seats)
    sold = con.sql("SELECT count(*) FROM inventory WHERE passenger_id <> 0").fetchall()[0][0]
    assert sold == con.sql("SELECT count(*) FROM assignments").fetchall()[0][0]


def test_schedule_and_point_queries(spark, built):
    p, con, folder = built
    a, b = "QGH", "QWX"
    days = [dt.date(2026, 4, 1), dt.date(2026, 4, 2)]
    got = reports.flight_schedule(p.flights, a, b, days)
    exp = con.sql(f"SELECT origin, dest, departure FROM flights WHERE origin IN ('{a}','{b}') "
                  f"AND dest IN ('{a}','{b}') AND travel_day IN ('2026-04-01','2026-04-02')").fetchall()
    assert _bag(got.collect()) == _bag(exp)

    got = reports.top_routes(p.manifest, dt.date(2026, 4, 1), 7, 3).collect()
    exp = con.sql("""SELECT row_number() OVER (ORDER BY n DESC, origin, dest), origin, dest, n FROM (
        SELECT origin, dest, count(*) AS n FROM manifest WHERE departure >= '2026-04-01' AND departure < '2026-04-08'
        GROUP BY ALL) ORDER BY n DESC, origin, dest LIMIT 3""").fetchall()
    assert [tuple(r) for r in got] == exp

    route = con.sql("SELECT origin, dest FROM manifest GROUP BY ALL ORDER BY count(*) DESC LIMIT 1").fetchall()[0]
    got = reports.next_available_flight(p.flights, p.assignments, *route).collect()
    exp = con.sql(f"""SELECT i.flight_id, f.origin, f.dest, f.departure, count(*) FROM inventory i
        JOIN flights f USING (flight_id) WHERE f.origin = '{route[0]}' AND f.dest = '{route[1]}'
        AND i.passenger_id = 0 GROUP BY ALL ORDER BY f.departure, i.flight_id LIMIT 1""").fetchall()
    assert [tuple(r) for r in got] == exp

    got = reports.occupancy_between(p.manifest, route[0], route[1]).collect()
    exp = con.sql(f"""SELECT origin, dest, 100.0 * count(*) / (300 * count(DISTINCT flight_id)) FROM manifest
        WHERE origin IN ('{route[0]}', '{route[1]}') AND dest IN ('{route[0]}', '{route[1]}') GROUP BY ALL""").fetchall()
    assert _bag(got) == _bag(exp)


def test_frequent_flyers_rank_by_reservations_then_seats(spark, built):
    p, con, folder = built
    got = [tuple(r) for r in jobs.frequent_flyers(spark, folder).orderBy("rank").collect()]
    exp = con.sql("""SELECT row_number() OVER (ORDER BY n DESC, s DESC, passenger_id), passenger_id, first_name,
        last_name, n, s FROM (SELECT r.passenger_id, count(*) AS n, sum(r.npass + 1) AS s FROM reservations r
        GROUP BY ALL) JOIN passengers USING (passenger_id) ORDER BY n DESC, s DESC, passenger_id LIMIT 20""").fetchall()
    assert got == exp


def test_near_duplicates_match_brute_force(spark, built):
    p, _, _ = built
    rows = p.passengers.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.first_name.casefold(), r.last_name.casefold(), r.address.casefold()), []).append(r)
    exp = set()
    for group in by_key.values():
        for x in group:
            for y in group:
                if x.passenger_id < y.passenger_id and abs(x.age - y.age) <= 1:
                    exp.add((x.passenger_id, y.passenger_id))
    got = {tuple(r) for r in passengers.near_duplicate_passengers(p.passengers).collect()}
    assert got == exp and len(exp) > 0


def test_check_in_hand_case(spark):
    manifest = spark.createDataFrame(
        [(1, "1A", 7, dt.datetime(2026, 4, 1, 23), "AAA", "BBB", 0),
         (1, "1D", 7, dt.datetime(2026, 4, 1, 23), "AAA", "BBB", 0),
         (1, "1G", 7, dt.datetime(2026, 4, 1, 23), "AAA", "BBB", 0),
         (1, "1K", 8, dt.datetime(2026, 4, 1, 23), "AAA", "BBB", 0)],
        "flight_id bigint, seat_number string, passenger_id bigint, departure timestamp_ntz, origin string, "
        "dest string, checked_in int")
    reservations = spark.createDataFrame([(100, 7, 1), (101, 8, 1)], "booking_seq bigint, passenger_id bigint, flight_id bigint")
    requests = spark.createDataFrame(
        [(1, 100), (1, 100), (2, 100), (3, 999), (4, None)], "request_id bigint, booking_seq bigint")
    got = {(r.seat_number, r.checked_in) for r in checkin.check_in_batch(manifest, reservations, requests).collect()}
    assert got == {("1A", 1), ("1D", 1), ("1G", 1), ("1K", 0)}


def test_tables_queryable_with_sql(spark, built):
    p, con, folder = built
    names = p.register_views(prefix="t_")
    assert "t_manifest" in names
    got = spark.sql("SELECT origin, dest, count(*) AS n FROM t_manifest GROUP BY origin, dest").collect()
    exp = con.sql("SELECT origin, dest, count(*) FROM manifest GROUP BY ALL").fetchall()
    assert _bag(got) == _bag(exp)


def test_late_arrival_hand_case(spark):
    t = dt.datetime
    # Made-up requests: (id, booking, requested_at, received_at).
    rows = [
        (1, 10, t(2026, 4, 1, 12, 0), t(2026, 4, 1, 12, 0)),
        (2, 11, t(2026, 4, 1, 9, 0), t(2026, 4, 1, 12, 0)),    # same arrival as 1: not compared with it
        (3, 12, t(2026, 4, 1, 9, 59), t(2026, 4, 1, 12, 1)),   # 2 h 1 min behind request 1: late
        (3, 12, t(2026, 4, 1, 9, 59), t(2026, 4, 1, 12, 1)),   # the same message again
        (4, 13, t(2026, 4, 1, 10, 0), t(2026, 4, 1, 12, 2)),   # exactly 2 h behind: not late
        (5, 14, t(2026, 4, 1, 15, 0), t(2026, 4, 1, 15, 30)),
        (6, 15, t(2026, 4, 1, 12, 30), t(2026, 4, 1, 16, 0)),  # 2 h 30 min behind request 5: late
    ]
    reqs = spark.createDataFrame(rows, "request_id bigint, booking_seq bigint, requested_at timestamp_ntz, "
                                       "received_at timestamp_ntz").withColumn("channel", F.lit("web"))
    got = {(r.request_id, r.lateness_minutes) for r in checkin.late_arrival_quarantine(reqs).collect()}
    assert got == {(3, 121), (6, 150)}

"""Estimates against exact answers, network searches against brute force, models against baselines."""

import datetime as dt
import math
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from aerobook.operators import network, packing
from aerobook.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_travellers_within_five_percent(spark, folder):
    p = jobs.pipeline(spark, folder)
    exact = {(r.origin, r.dest): r.n for r in p.reservations.groupBy("origin", "dest").agg(
        F.countDistinct("passenger_id").alias("n")).collect()}
    got = {(r.origin, r.dest): r.travellers_estimate for r in jobs.approx_distinct_travellers_by_route(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_booking_time_quantiles_within_rank_tolerance(spark, folder):
    p = jobs.pipeline(spark, folder)
    q = p.placed.filter(F.col("queue_pos").isNotNull() & (F.col("booking_time") != "99:99:99"))
    secs = defaultdict(list)
    for r in q.select("origin", "dest", "booking_time").collect():
        h, m, s = (int(x) for x in r.booking_time.split(":"))
        secs[(r.origin, r.dest)].append(h * 3600 + m * 60 + s)
    for r in jobs.approx_booking_time_quantiles(spark, folder).collect():
        values = sorted(secs[(r.origin, r.dest)])
        n = len(values)
        assert r.n == n
        for quant, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(quant * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_what_if_with_defaults_equals_route_day_summary(spark, folder):
    a = jobs.allocation_what_if(spark, folder)
    b = jobs.route_day_summary(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forecast_beats_same_weekday_last_week(spark, folder):
    demand = jobs.route_demand(spark, folder)
    fc = {(r.origin, r.dest, r.travel_day): r.predicted for r in jobs.route_demand_forecast(spark, folder).collect()}
    actual = {(r.origin, r.dest, r.travel_day): r.passengers for r in demand.collect()}
    days = sorted({k[2] for k in actual})
    test_days = days[-7:]
    assert {k[2] for k in fc} == set(test_days)
    naive_err = model_err = 0.0
    for (o, d, day), pred in fc.items():
        truth = actual.get((o, d, day), 0)
        naive = actual.get((o, d, day - dt.timedelta(days=7)), 0)
        assert pred >= 0
        model_err += abs(pred - truth)
        naive_err += abs(naive - truth)
    assert model_err <= naive_err


def test_no_show_model_scores_every_reservation(spark, folder):
    from aerobook.operators import risk

    reservations = jobs.pipeline(spark, folder).reservations
    scores = risk.no_show_risk_model(reservations, jobs.check_in_batch(spark, folder))
    rows = scores.collect()
    assert len(rows) == reservations.count() and {r.held_out for r in rows} == {True, False}
    assert all(0.0 <= r.no_show_probability <= 1.0 for r in rows)


def test_no_show_model_finds_passengers_who_tend_to_miss_flights(spark):
    """Made up for the test: 40 passengers fly on 12 days; those with odd numbers never check in."""
    from aerobook.operators import risk

    reservations = spark.range(480).selectExpr(
        "id AS booking_seq", "id % 40 AS passenger_id", "id AS flight_id",
        "TIMESTAMP_NTZ'2026-04-01 10:00:00' + make_dt_interval(int(id div 40)) AS departure",
        "'economy' AS requested_class", "'09:00:00' AS booking_time", "0 AS npass",
    )
    checked = reservations.selectExpr("passenger_id", "flight_id", "int(passenger_id % 2 = 0) AS checked_in")
    assert risk.held_out_auc(risk.no_show_risk_model(reservations, checked)) > 0.95
    first_day = risk.reservation_features(reservations, checked).filter("day = '2026-04-01'").agg(F.max("past_trips")).first()[0]
    assert first_day == 0


def _timetable_rows(spark, folder):
    tt = network.usable_timetable(jobs.load_timetable(spark, folder))
    return tt.filter(F.col("arrival") >= F.col("departure")).collect()


def test_earliest_arrival_matches_brute_force(spark, folder):
    rows = _timetable_rows(spark, folder)
    origin = max({r.origin for r in rows}, key=lambda o: (sum(r.origin == o for r in rows), o))
    start = min(r.departure for r in rows if r.origin == origin)
    conn = dt.timedelta(minutes=60)
    best = {origin: (start - conn, 0)}
    changed = True
    k = 0
    while changed:
        k += 1
        changed = False
        snapshot = dict(best)
        for r in rows:
            if r.origin in snapshot and r.departure >= snapshot[r.origin][0] + conn:
                cur = best.get(r.dest)
                if cur is None or r.arrival < cur[0]:
                    best[r.dest] = (r.arrival, k)
                    changed = True
    exp = {a: v for a, v in best.items() if a != origin}
    got = {r.airport: (r.earliest_arrival, r.legs) for r in
           network.earliest_arrival_paths(jobs.load_timetable(spark, folder), origin, start).collect()}
    assert got == exp


def test_route_hops_match_bfs(spark, folder):
    p = jobs.pipeline(spark, folder)
    edges = defaultdict(set)
    for r in p.reservations.select("origin", "dest").distinct().collect():
        edges[r.origin].add(r.dest)
    exp = {}
    for src in list(edges):
        seen = {src: 0}
        dq = deque([src])
        while dq:
            u = dq.popleft()
            for v in edges.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    dq.append(v)
        exp.update({(src, v): h for v, h in seen.items() if v != src})
    got = {(r.from_airport, r.to_airport): r.hops for r in jobs.route_network_hops(spark, folder).collect()}
    assert got == exp


def test_connections_on_made_up_timetable(spark):
    rows = [
        ("F1", "C", "AAA", dt.datetime(2026, 4, 1, 8), "BBB", dt.datetime(2026, 4, 1, 10), 2, 180, "ON TIME"),
        ("F2", "C", "BBB", dt.datetime(2026, 4, 1, 11), "CCC", dt.datetime(2026, 4, 1, 12), 1, 180, "ON TIME"),
        ("F3", "C", "BBB", dt.datetime(2026, 4, 1, 16), "DDD", dt.datetime(2026, 4, 1, 17), 1, 180, "ON TIME"),
        ("F4", "C", "BBB", dt.datetime(2026, 4, 1, 16, 1), "EEE", dt.datetime(2026, 4, 1, 17), 1, 180, "ON TIME"),
        ("F5", "C", "BBB", dt.datetime(2026, 4, 1, 12), "AAA", dt.datetime(2026, 4, 1, 14), 2, 180, "ON TIME"),
        ("F6", "C", "BBB", dt.datetime(2026, 4, 1, 10, 30), "FFF", dt.datetime(2026, 4, 1, 12), 1, 180, "ON TIME"),
        ("F7", "C", "BBB", dt.datetime(2026, 4, 1, 12), "GGG", dt.datetime(2026, 4, 1, 14), 2, 180, "CANCELLED"),
    ]
    tt = spark.createDataFrame(rows, "flight_code string, carrier string, origin string, departure timestamp_ntz, "
                                     "dest string, arrival timestamp_ntz, duration_hours int, total_seats int, status string")
    got = {(r.first_flight, r.second_flight, r.layover_minutes) for r in network.timetable_connections(tt).collect()}
    assert got == {("F1", "F2", 60), ("F1", "F3", 360)}

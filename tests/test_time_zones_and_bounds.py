"""Results that must not depend on the session's time zone, on rounding or on a number of rounds."""

import datetime as dt

import pytest

from aerobook.operators import checkin, network, reports

TIMETABLE = (
    "flight_code string, carrier string, origin string, departure timestamp_ntz, dest string, arrival timestamp_ntz, "
    "duration_hours int, total_seats int, status string"
)


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_skipped_by_daylight_saving_count_as_written(zoned):
    # Made-up requests; clocks in New York skip 02:00 to 03:00 on this day.
    at = dt.datetime(2026, 3, 8, 2, 30)
    requests = zoned.createDataFrame([(1, 10, at, at, "web")], "request_id long, booking_seq long, requested_at timestamp_ntz, received_at timestamp_ntz, channel string")
    assert [r.window_start for r in checkin.checkin_hourly_counts(requests).collect()] == [dt.datetime(2026, 3, 8, 2)]
    booked = zoned.createDataFrame([(10, 5, dt.datetime(2026, 3, 8, 0, 0))], "booking_seq long, flight_id long, departure timestamp_ntz")
    assert [r.minutes_late for r in checkin.late_checkin_requests(requests, booked).collect()] == [150]


def test_window_of_departures_is_the_same_in_every_zone(zoned):
    days = [dt.datetime(2026, 3, 31, 23), dt.datetime(2026, 4, 1, 0), dt.datetime(2026, 4, 7, 23), dt.datetime(2026, 4, 8, 0)]
    manifest = zoned.createDataFrame([("AAA", "BBB", d) for d in days], "origin string, dest string, departure timestamp_ntz")
    assert reports.top_routes(manifest, dt.date(2026, 4, 1)).first().seats_sold == 2


def test_a_long_chain_of_flights_is_followed_to_its_end(spark):
    day = dt.datetime(2026, 4, 1)
    chain = [(f"F{i}", "C", f"A{i:02}", day + dt.timedelta(hours=3 * i), f"A{i + 1:02}", day + dt.timedelta(hours=3 * i + 1), 1, 180, "ON TIME") for i in range(12)]
    found = network.earliest_arrival_paths(spark.createDataFrame(chain, TIMETABLE), "A00", day).collect()
    assert {r.airport: r.legs for r in found} == {f"A{i:02}": i for i in range(1, 13)}

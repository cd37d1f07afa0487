"""Hand-worked rule cases for cleaning, numbering and the point queries (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from aerobook.functions.text import pad_time, strip_text
from aerobook.operators import cleaning, passengers, reports

RAW = ("booking_seq bigint, first_name string, last_name string, address string, age string, origin string, "
       "dest string, travel_date string, requested_class string, booking_time string, npass string")


def _raw(spark, rows):
    base = ["A", "B", "C", "30", "AAA", "BBB", "2026-04-01", "economy", "10:00:00", "0"]
    out = []
    for i, changes in enumerate(rows, start=1):
        vals = list(base)
        for k, v in changes.items():
            vals[["first_name", "last_name", "address", "age", "origin", "dest", "travel_date",
                  "requested_class", "booking_time", "npass"].index(k)] = v
        out.append((i, *vals))
    return spark.createDataFrame(out, RAW)


def test_time_padding_and_stripping(spark):
    df = spark.createDataFrame([("1:2:3",), ("9:05:7",), ("99:99:99",), ("noon",)], "t string")
    assert [r[0] for r in df.select(pad_time("t")).collect()] == ["01:02:03", "09:05:07", "99:99:99", "noon"]
    df = spark.createDataFrame([("\t  QGH\r\n",), ("  ",)], "t string")
    assert [r[0] for r in df.select(strip_text("t")).collect()] == ["QGH", ""]


def test_statuses(spark):
    raw = _raw(spark, [{}, {"age": "x"}, {"requested_class": "premium"}, {"npass": "-2"}, {"npass": "300"},
                       {"npass": "-1"}, {"travel_date": "2026-02-30"}, {"booking_time": "noon"}, {"age": "-4"}])
    got = [r.status for r in cleaning.clean_bookings(raw).orderBy("booking_seq").collect()]
    assert got == ["valid", "bad_value", "bad_value", "bad_value", "party_too_large", "incomplete",
                   "bad_value", "bad_value", "valid"]


def test_passenger_keeps_number_of_last_booking(spark):
    raw = _raw(spark, [{"first_name": "X"}, {"first_name": "Y"}, {"first_name": "X"}])
    valid = cleaning.valid_bookings(cleaning.clean_bookings(raw))
    got = {r.first_name: r.passenger_id for r in passengers.register_passengers(valid).collect()}
    assert got == {"X": 3, "Y": 2}


def test_next_available_flight_and_occupancy_edges(spark):
    flights = spark.createDataFrame(
        [(1, "AAA", "BBB", dt.datetime(2026, 4, 1, 23)), (2, "AAA", "BBB", dt.datetime(2026, 4, 1, 22)),
         (3, "AAA", "CCC", dt.datetime(2026, 4, 1, 23))],
        "flight_id bigint, origin string, dest string, departure timestamp_ntz")
    sold = spark.createDataFrame([(1, 1, "first")], "flight_id bigint, passenger_id bigint, cabin string")
    got = reports.next_available_flight(flights, sold, "AAA", "BBB").collect()
    assert [(r.flight_id, r.remaining_seats) for r in got] == [(2, 300)]
    full = spark.range(300).select(F.lit(3).cast("bigint").alias("flight_id"), F.col("id").alias("passenger_id"),
                                   F.lit("economy").alias("cabin"))
    assert reports.next_available_flight(flights, full, "AAA", "CCC").count() == 0

    manifest = spark.range(450).select(
        F.when(F.col("id") < 300, 1).otherwise(2).cast("bigint").alias("flight_id"),
        F.lit("AAA").alias("origin"), F.lit("BBB").alias("dest"))
    got = reports.occupancy_between(manifest, "AAA", "BBB").collect()
    assert [(r.origin, r.dest, r.pct_full) for r in got] == [("AAA", "BBB", 75.0)]

"""Confirmations, boarding lists, seat usage, person numbers, counter check-in and the export load."""

import os

import pytest
from pyspark.sql import functions as F

from aerobook.operators import passengers
from aerobook.operators.export_load import settle_rows
from aerobook.plans import batch, jobs
from aerobook.plans.scratch import scratch_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_booking_gets_one_answer(spark, folder):
    answers = jobs.booking_confirmations(spark, folder)
    clean = jobs.clean_bookings(spark, folder)
    assert answers.count() == clean.count() == answers.select("booking_seq").distinct().count()
    confirmed = answers.filter("outcome = 'confirmed'").join(clean.select("booking_seq", "party_size"), "booking_seq")
    assert confirmed.filter("flight_id IS NULL OR size(seats) <> party_size OR moved > party_size").isEmpty()
    assert answers.filter("outcome <> 'confirmed' AND coalesce(flight_id, size(seats), moved) >= 0").isEmpty()
    seats = confirmed.select("flight_id", F.explode("seats").alias("seat"))
    assert seats.count() == seats.distinct().count() == jobs.assign_seats(spark, folder).count()


def test_boarding_lists_are_stored_by_day(spark, folder):
    out = scratch_dir(spark, "boarding-test")
    lists = jobs.boarding_lists(spark, folder, out_dir=out)
    checked = jobs.check_in_batch(spark, folder)
    assert _same(lists.select("flight_id", "seat_number", "checked_in"), checked.select("flight_id", "seat_number", "checked_in"))
    assert lists.schema["travel_day"].dataType.simpleString() == "date"
    assert any(name.startswith("travel_day=") for name in os.listdir(out))


def test_seat_usage_adds_up(spark, folder):
    usage = jobs.seat_map_usage(spark, folder)
    seats = jobs.assign_seats(spark, folder)
    moved = seats.filter("cabin <> requested_class")
    total = usage.agg(F.count("*"), F.sum("sold"), F.sum("moved_in"), F.sum("first_moved_in")).first()
    assert tuple(total) == (300, seats.count(), moved.count(), moved.select("flight_id").distinct().count())
    assert usage.filter("first_moved_in > moved_in OR moved_in > sold").isEmpty()


def test_person_numbers_follow_chains_of_pairs(spark):
    rows = [(7, "Ann", "Lee", "Pier 1", 31), (3, "ANN", "Lee", "pier 1", 30), (5, "ann", "LEE", "Pier 1", 32),
            (9, "Ann", "Lee", "Pier 1", 34), (2, "Ann", "Lee", "Pier 2", 31), (8, "Ann", "lee", "Pier 1", 34)]
    people = spark.createDataFrame(rows, "passenger_id bigint, first_name string, last_name string, address string, age int")
    found = {r.passenger_id: r.person_id for r in passengers.merge_duplicate_passengers(people).collect()}
    assert found == {7: 3, 3: 3, 5: 3, 9: 8, 8: 8, 2: 2}


def test_counter_check_ins_build_on_each_other(spark, folder):
    manifest, out = jobs.build_manifest(spark, folder), scratch_dir(spark, "counter-test")
    pairs = [tuple(r) for r in manifest.select("passenger_id", "flight_id").distinct().orderBy("flight_id", "passenger_id").limit(2).collect()]
    for pair in [*pairs, pairs[0], (-1, -1)]:
        after = batch.check_in_at_counter(manifest, out, *pair)
    flagged = after.filter("checked_in = 1")
    assert {tuple(r) for r in flagged.select("passenger_id", "flight_id").distinct().collect()} == set(pairs)
    assert _same(after.drop("checked_in"), manifest.drop("checked_in"))


def test_rows_are_settled_by_the_first_reason(spark):
    rows = [("a", 1, 0), ("a", 1, 0), ("b", 2, 0), ("b", 3, 0), ("c", 4, 0), ("d", 5, 1), ("d", 5, 1), (None, 1, 0), (None, 4, 0)]
    typed = spark.createDataFrame(rows, "code string, ref int, parse_errors int")
    known = spark.createDataFrame([(1,), (2,), (3,), (1,)], "id int")
    found = settle_rows(typed, [["code"]], {"ref": known})
    assert {(r.code, r.ref, r.outcome, r.copies) for r in found.collect()} == {
        ("a", 1, "stored", 1), ("a", 1, "repeat", 1), ("b", 2, "conflict", 1), ("b", 3, "conflict", 1),
        ("c", 4, "unknown_reference", 1), ("d", 5, "unparsed", 2), (None, 1, "stored", 1), (None, 4, "unknown_reference", 1),
    }


def test_export_load_accounts_for_every_row_and_can_run_again(spark, folder):
    out = scratch_dir(spark, "exports-test")
    runs = [{(r.table_name, r.outcome): r.row_count for r in jobs.export_load_run(spark, folder, out).collect()} for _ in range(2)]
    assert runs[0] == runs[1]
    for name in ("timetable", "profiles", "tickets"):
        given = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).count()
        assert sum(n for (table, _), n in runs[0].items() if table == name) == given
        assert spark.read.parquet(os.path.join(out, name)).count() == runs[0].get((name, "stored"), 0)
    profiles = spark.read.parquet(os.path.join(out, "profiles"))
    assert profiles.count() == profiles.select("passenger_code").distinct().count()

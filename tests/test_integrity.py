"""Key and reference checks on small made-up tables, and on the stored tables of a batch run."""

import datetime as dt
import os
import tempfile

from aerobook.operators import integrity
from aerobook.plans import batch
from aerobook.sources.tables import read_table


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    parent = spark.createDataFrame([(1,), (3,)], "id int")
    assert [r.v for r in integrity.check_not_null(df, ["k"]).collect()] == ["d"]
    assert {(r.k, r.rows) for r in integrity.check_unique(df, ["k"]).collect()} == {(2, 2)}
    assert {(r.k, r.rows) for r in integrity.check_primary_key(df, ["k"]).collect()} == {(2, 2), (None, 1)}
    orphans = integrity.check_foreign_key(df.dropna(), parent, ["k"], ["id"])
    assert sorted(r.v for r in orphans.collect()) == ["b", "c"]


def test_batch_run_tables_and_integrity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="aerobook-batch-")
    counts = {r.table_name: r.row_count for r in batch.reservation_batch_run(
        spark, read_table(spark, folder, "airport_lines"), read_table(spark, folder, "pnr_rows"), out).collect()}
    assert set(counts) == set(batch.STORED_TABLES)
    assert counts["seats"] == 300 and counts["seat_inventory"] == 300 * counts["flights"]
    again = {r.table_name: r.row_count for r in batch.reservation_batch_run(
        spark, read_table(spark, folder, "airport_lines"), read_table(spark, folder, "pnr_rows"), out).collect()}
    assert again == counts
    checks = {r.check: r.violations for r in integrity.built_table_integrity(batch.stored_tables(spark, out)).collect()}
    assert set(checks) == {"flight_key", "flight_slot", "inventory_key", "inventory_seat", "manifest_flight",
                           "manifest_passenger", "flight_airport"}
    assert checks["flight_key"] == checks["inventory_key"] == checks["manifest_flight"] == 0
    assert checks["manifest_passenger"] == checks["inventory_seat"] == 0


def test_one_violation_of_each_kind(spark):
    rows = {
        "timetable": [("F1", "Delhi", " 01/04/2026 10:00\u00a0", "120"), ("", "x" * 101, "31/02/2026 10:00", "-999"), (None, "DEL", "2026-04-01", "N/A")],
        "tickets": [("F1", "DEL", "01/04/2026 10:00", "7"), ("F1", "Delhi", "\t", "7"), ("F1", "Delhi", "01/04/2026 24:00", "12345678901234567890")],
    }
    tables = {
        "timetable": spark.createDataFrame(rows["timetable"], "flight_code string, origin string, departure string, total_seats string"),
        "tickets": spark.createDataFrame(rows["tickets"], "flight_code string, origin string, departure string, seat_no string"),
        "flights": spark.createDataFrame([(1, 10**6), (None, 2)], "flight_id bigint, leg int"),
    }
    found = {tuple(r) for r in integrity.declared_column_violations(tables).collect()}
    assert found == {
        ("timetable", "flight_code", "missing", 2), ("timetable", "origin", "width", 1), ("timetable", "departure", "type", 2),
        ("timetable", "total_seats", "type", 1), ("timetable", "total_seats", "width", 1),
        ("tickets", "origin", "width", 2), ("tickets", "departure", "missing", 1), ("tickets", "departure", "type", 1),
        ("flights", "flight_id", "missing", 1),
    }


def test_sound_seats_are_only_shuffled_by_flight(spark):
    """Two flights share their seat numbers; a seat without a number or flight counts like any other when it repeats."""
    sound = spark.range(600).selectExpr("id div 300 AS flight_id", "concat(id % 300, 'A') AS seat_number")
    repeats = integrity._seat_repeats(sound)
    assert repeats.first().v == 0
    repeats.collect()
    final_plan = repeats._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "seat_number" not in "".join(line for line in final_plan.splitlines() if "Exchange hashpartitioning" in line)
    broken = spark.createDataFrame([(1, None), (1, None), (None, "1A"), (None, "1A"), (None, "2A"), (2, "1A")], sound.schema)
    assert integrity._seat_repeats(sound.unionByName(broken)).first().v == 4


def test_built_tables_with_known_violations(spark):
    """Each check counts the rows that break it, here at least one."""
    at = dt.datetime(2026, 4, 1, 23)
    tables = {
        "airports": spark.createDataFrame([("AAA",), ("BBB",)], "airport_id string"),
        "passengers": spark.createDataFrame([(1,)], "passenger_id bigint"),
        "seats": spark.createDataFrame([("1A",)], "seat_number string"),
        "flights": spark.createDataFrame([(1, at, "AAA", "BBB"), (1, at, "AAA", "BBB"), (2, at, "AAA", "ZZZ")], "flight_id bigint, departure timestamp_ntz, origin string, dest string"),
        "seat_inventory": spark.createDataFrame([(1, "1A")] * 3 + [(1, "9Z")], "flight_id bigint, seat_number string"),
        "manifest": spark.createDataFrame([(1, 1), (8, 1), (2, 5), (2, 6)], "flight_id bigint, passenger_id bigint"),
    }
    assert {r.check: r.violations for r in integrity.built_table_integrity(tables).collect()} == {
        "flight_key": 2, "flight_slot": 2, "inventory_key": 3, "inventory_seat": 1, "manifest_flight": 1, "manifest_passenger": 2, "flight_airport": 1,
    }

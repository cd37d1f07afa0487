"""Stored tables for lookups, people booked on two flights at once, and how bookings were sold."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerobook.operators import followup, inventory, passengers, risk
from aerobook.operators.cleaning import IDENTITY
from aerobook.operators.numbering import in_stretches, number_within
from aerobook.plans import batch, jobs
from aerobook.plans.pipeline import BookingPipeline


def _ranges(path, column):
    """Smallest and largest value of ``column`` in every file under ``path``, from the files' statistics."""
    out = []
    for file in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        out += [(s.min, s.max) for s in stats]
    return sorted(out)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_lookups_leave_most_files_unread(spark, folder, tmp_path):
    out, p = str(tmp_path / "lookup"), jobs.pipeline(spark, folder)
    for _ in range(2):
        counts = jobs.store_tables_for_lookup(spark, folder, out).collect()
    built = {"flights": p.flights, "reservations": p.reservations, "seat_inventory": p.inventory, "manifest": p.manifest, "passengers": p.passengers}
    for name, df in built.items():
        own = [r for r in counts if r.table_name == name]
        assert sum(r.row_count for r in own) == df.count()
        assert len({r.travel_day for r in own}) == len(own)
    days = {r.travel_day: r.row_count for r in counts if r.table_name == "manifest"}
    assert days == {r.day: r.n for r in p.manifest.groupBy(F.to_date("departure").alias("day")).agg(F.count("*").alias("n")).collect()}

    for name in ("seat_inventory", "manifest", "reservations"):
        ranges = _ranges(os.path.join(out, name), "flight_id")
        flight = ranges[len(ranges) // 2][0]
        assert len(ranges) > 50 and sum(low <= flight <= high for low, high in ranges) <= 2
    one_day = spark.read.parquet(os.path.join(out, "manifest")).filter("travel_day = DATE'2026-04-02'")
    assert len(one_day.inputFiles()) and all("travel_day=2026-04-02" in r[0] for r in one_day.select(F.input_file_name()).distinct().collect())


def test_tables_stored_for_joins_meet_without_a_shuffle(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pnr_rows.parquet"))
    few = rows.join(rows.select("row_seq").orderBy("row_seq").limit(40), "row_seq")
    out, p = str(tmp_path / "joins"), BookingPipeline(spark, few)
    a_day = p.manifest.selectExpr("min(to_date(departure)) AS day").first().day
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in batch.store_tables_for_joins(p, out, 4).collect()}
    assert counts == {"flights": p.flights.count(), "reservations": p.reservations.count(), "seat_assignments": p.assignments.count(), "manifest": p.manifest.count()}

    # A later session's catalog does not know the tables yet. Dropping these entries leaves the files.
    for table in spark.catalog.listTables():
        if table.name.startswith("by_flight_"):
            spark.sql(f"DROP TABLE {table.name}")
    stored = batch.open_tables_for_joins(spark, out, 4)
    keys = ["flight_id", "passenger_id"]
    seats = lambda manifest, reservations: manifest.select(*keys, "seat_number", "departure").join(reservations.select(*keys, "booking_seq"), keys)
    day = lambda df: df.filter(F.col("travel_day") == a_day)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    try:
        joined = seats(day(stored["manifest"]), day(stored["reservations"]))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, joined.collect()))
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    assert "SortMergeJoin" in plan and "Exchange" not in plan and plan.count("PartitionFilters: [isnotnull(travel_day") == 2
    wanted = seats(p.manifest, p.reservations).filter(F.to_date("departure") == a_day)
    assert got and got == sorted(map(tuple, wanted.collect()))


def test_bookings_of_a_very_frequent_traveller_are_split_over_tasks(spark, tmp_path):
    """Sizes are set low here, so that few rows count as a skewed partition."""
    person = ["if(id % 2 = 0, 'Frequent', concat('Guest', id)) AS first_name", "'Example' AS last_name", "'Road 1' AS address", "30 AS age"]
    placed = spark.range(0, 40_000, 1, 16).selectExpr("id AS booking_seq", *person, "'confirmed' AS outcome", "'AAA' AS origin", "'BBB' AS dest", "DATE'2026-04-01' AS travel_day", "1 AS leg")
    placed.select(*IDENTITY).distinct().withColumn("passenger_id", F.xxhash64("first_name")).write.parquet(str(tmp_path / "register"))
    flights = spark.sql("SELECT 'AAA' AS origin, 'BBB' AS dest, DATE'2026-04-01' AS travel_day, 1 AS leg, 7L AS flight_id, TIMESTAMP'2026-04-01 22:00:00' AS departure")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in low.items():
        spark.conf.set(name, value)
    try:
        parties = inventory.confirmed_parties(placed, spark.read.parquet(str(tmp_path / "register")), flights)
        rows = parties.collect()
        plan = parties._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in low:
            spark.conf.unset(name)
    assert len(rows) == 40_000 and len({r.passenger_id for r in rows if r.first_name == "Frequent"}) == 1
    assert "skew=true" in plan


def test_bookings_meet_their_passenger_without_names(spark):
    """Also when people share a digest: here all of the same age do."""
    people = "concat('Guest', id % 7) AS first_name", "'Example' AS last_name", "'Road 1' AS address", "cast(id % 7 div 3 AS int) AS age"
    valid = spark.range(50).selectExpr("id AS booking_seq", *people)
    register = spark.range(7).selectExpr("id AS passenger_id", *people)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        holders = passengers.booking_holders(valid, register)
        shuffled = [line for line in _plan(holders).splitlines() if "Exchange hashpartitioning" in line]
        assert shuffled and "first_name" not in "".join(shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_age = passengers.booking_holders(valid, register, digest=lambda *identity: F.xxhash64("age"))
    for held in (holders, by_age):
        assert sorted(map(tuple, held.collect())) == [(n, n % 7) for n in range(50)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_seats_know_their_flight_without_a_join(spark):
    columns = {"flight_id": "1L", "seat_number": "'1A'", "passenger_id": "7L", "departure": "TIMESTAMP_NTZ'2026-04-01 23:00:00'", "origin": "'AAA'", "dest": "'BBB'"}
    seated = spark.range(3).selectExpr(*(f"{value} AS {name}" for name, value in columns.items()))
    manifest = inventory.build_manifest(seated)
    assert manifest.columns == inventory.MANIFEST_COLUMNS and manifest.filter("checked_in = 0").count() == 3
    assert "Join" not in _plan(manifest) and "Exchange" not in _plan(manifest)


def test_people_booked_on_two_flights_at_once(spark, folder):
    p = jobs.pipeline(spark, folder)
    person = {r.passenger_id: r.person_id for r in jobs.merge_duplicate_passengers(spark, folder).collect()}
    held = {}
    for r in p.reservations.collect():
        held.setdefault((person[r.passenger_id], r.departure), []).append(r)
    wanted = {
        key: (sorted({r.flight_id for r in rows}), len(rows), sum(r.npass + 1 for r in rows))
        for key, rows in held.items() if len({r.flight_id for r in rows}) > 1
    }
    got = {(r.person_id, r.departure): (r.flight_ids, r.reservations, r.seats) for r in jobs.impossible_reservations(spark, folder).collect()}
    assert got == wanted


def test_reservations_of_one_flight_are_no_conflict(spark):
    reservations = spark.createDataFrame(
        [(1, 10, "a", 0), (1, 10, "a", 2), (2, 10, "b", 0), (3, 11, "b", 1), (3, 12, "c", 1)], "passenger_id long, flight_id long, departure string, npass int"
    )
    persons = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "passenger_id long, person_id long")
    got = followup.impossible_reservations(reservations, persons).collect()
    assert [(r.person_id, r.departure, r.flight_ids, r.reservations, r.seats) for r in got] == [(2, "b", [10, 11], 2, 3)]


def test_one_hot_moment_is_numbered_in_several_ranges(spark):
    """All bookings of one route-day have the same booking time. Spark would put so few rows into one range, so that is turned off."""
    rows = spark.range(20_000).selectExpr("'A' AS route", "'09:00:00' AS time", "id * 7 % 20000 AS seq")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        ranges = in_stretches(rows, ["route", "time", "seq"])
    finally:
        spark.conf.unset(merging)
    sizes = [r["count"] for r in ranges.groupBy("stretch").count().collect()]
    numbered = number_within(ranges, ["route"], ["time", "seq"], [F.col("stretch")])
    assert numbered.filter("pos <> seq + 1").isEmpty() and sum(sizes) == 20_000
    assert max(sizes) < 10_000


def test_no_show_model_learns_from_how_bookings_were_sold(spark, folder):
    scores = jobs.no_show_risk_model(spark, folder)
    assert scores.count() == jobs.build_reservations(spark, folder).count()
    assert risk.held_out_auc(scores) > 0.55

"""Add newly delivered workbooks to a stored run without allocating everything again.

A delivery changes the queue of a route-day in two ways: it brings a booking for
it, or it makes its destination a served airport, so that bookings set aside
earlier get a flight. Those route-days are packed and seated again, and only the
travel days they lie on are rewritten in the stored tables. Every stored flight
keeps its number, and so does every registered passenger.

The delivery's own bookings are stored last. An update that was interrupted
finds them missing and is simply run again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.config import AllocationConfig
from aerobook.operators import cleaning, inventory, packing, passengers, schedule, seating
from aerobook.operators.cleaning import IDENTITY, ROUTE_DAY
from aerobook.operators.numbering import number_within, seq_block
from aerobook.plans import batch
from aerobook.plans.pipeline import BookingPipeline
from aerobook.sources.sinks import materialize
from aerobook.sources.workbook import assemble_booking_rows

LEG = [*ROUTE_DAY, "leg"]
FLIGHT_SCHEMA = "flight_id bigint, travel_day date, origin string, dest string, leg int, departure timestamp_ntz"


def changed_route_days(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Route-days whose queue differs once the valid bookings ``delivered`` join those ``stored``."""
    airports = lambda bookings: bookings.select(F.col("origin").alias("dest")).distinct()
    served = materialize(airports(stored).union(airports(delivered)).distinct())
    opened = materialize(airports(delivered).join(airports(stored), "dest", "left_anti"))
    travels = F.col("origin") != F.col("dest")
    queued = delivered.filter(travels).join(served, "dest", "left_semi").select(*ROUTE_DAY)
    reachable = stored.filter(travels).join(opened, "dest", "left_semi").select(*ROUTE_DAY)
    return queued.union(reachable).distinct()


def _not_stored(rows: DataFrame, stored: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose values of ``by`` are not in ``stored``.

    What both have in common is found first, which is no more than ``rows`` and
    leaves a large stored table where it is when few rows are delivered.
    """
    known = materialize(stored.select(*by).join(rows.select(*by), by, "left_semi"))
    return rows.join(known, by, "left_anti")


def _register(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Passengers who are not registered yet, numbered after those who are."""
    last = stored.agg(F.max("passenger_id")).first()[0] or 0
    travellers = materialize(delivered.groupBy(*IDENTITY).agg(F.min("booking_seq").alias("first")))
    unknown = _not_stored(travellers, stored, IDENTITY)
    numbered = number_within(unknown, [], ["first"], [seq_block("first")], pos_name="passenger_id")
    return numbered.withColumn("passenger_id", F.col("passenger_id") + last).select(*passengers.PASSENGER_COLUMNS)


def _new_flights(legs: DataFrame, last: int, config: AllocationConfig) -> DataFrame:
    """Flights of the given legs, numbered after flight ``last``."""
    numbered = number_within(legs, [], LEG, [F.col("travel_day")], pos_name="flight_id")
    return numbered.select((F.col("flight_id") + last).alias("flight_id"), *ROUTE_DAY, F.col("leg").cast("int").alias("leg"), schedule.departure_time(config).alias("departure"))


def run_before(p: BookingPipeline, split_file: str) -> tuple[DataFrame, DataFrame]:
    """Manifest and reservations of a run over the workbooks before ``split_file`` only.

    Route-days whose queue the other workbooks leave as it was are taken from the
    run ``p`` over all of them; the rest are packed and seated for themselves.
    Passengers keep the numbers of ``p``, in which everyone is registered.
    """
    early = p.valid.filter(F.col("file_name") < split_file)
    touched = materialize(changed_route_days(early, p.valid.filter(F.col("file_name") >= split_file)))
    queued = packing.route_outcome(early).filter("route_status IS NULL").drop("route_status").join(touched, ROUTE_DAY, "left_semi")
    packed = materialize(packing.pack_bookings(queued, p.config))
    last = p.flights.agg(F.max("flight_id")).first()[0] or 0
    legs = packed.filter(F.col("outcome") == packing.CONFIRMED).select(*LEG).distinct()
    parties = materialize(inventory.confirmed_parties(packed, p.passengers, materialize(_new_flights(legs, last, p.config))).select(*inventory.PARTY_COLUMNS))
    seated = seating.assign_seats(parties, p.seat_map, p.config.layout, inventory.FLIGHT_DETAILS)
    same_day = [F.to_date("departure") == touched.travel_day, *(F.col(f"run.{c}") == touched[c] for c in ("origin", "dest"))]
    untouched = lambda df: df.alias("run").join(touched, same_day, "left_anti")
    manifest = untouched(p.manifest).unionByName(inventory.build_manifest(seated))
    return manifest, untouched(p.reservations).unionByName(inventory.build_reservations(parties))


def add_delivery(spark: SparkSession, out_dir: str, pnr_rows: DataFrame, config: AllocationConfig | None = None) -> list[dt.date]:
    """Add workbook rows to the run stored under ``out_dir``; returns the travel days that were rewritten.

    Flights, reservations, seats and manifest then equal those of one run over all
    rows, apart from flight and passenger numbers. Rows already stored are ignored.
    """
    config = config or AllocationConfig()
    table = lambda name: spark.read.parquet(os.path.join(out_dir, name))
    clean = materialize(cleaning.clean_bookings(assemble_booking_rows(pnr_rows, keep_file=True)))
    # A table stored by day has no file, and so no schema, while it has no rows.
    by_day = lambda name, schema: spark.read.schema(schema).parquet(os.path.join(out_dir, name))
    bookings, flights = table("bookings"), by_day("flights", FLIGHT_SCHEMA)
    delivered = materialize(_not_stored(cleaning.valid_bookings(clean), bookings, ["booking_seq"]).select(*bookings.columns))
    if delivered.isEmpty():
        return []

    touched = materialize(changed_route_days(bookings, delivered))
    days = [r.travel_day for r in touched.select("travel_day").distinct().collect()]
    everyone = bookings.unionByName(delivered)
    queued = everyone.filter(F.col("travel_day").isin(days)).join(touched, ROUTE_DAY, "left_semi")
    packed = materialize(packing.pack_bookings(queued, config))

    last = flights.agg(F.max("flight_id")).first()[0] or 0
    needed = materialize(schedule.flight_legs(everyone, packed))
    opened = materialize(_new_flights(needed.join(flights, LEG, "left_anti"), last, config))
    days = sorted({*days, *(r.travel_day for r in opened.select("travel_day").distinct().collect())})
    repacked = flights.filter(F.col("travel_day").isin(days)).join(touched, ROUTE_DAY, "left_semi")
    renewed = materialize(repacked.join(needed, LEG, "left_semi").select(*opened.columns).unionByName(opened))

    newcomers = materialize(_register(table("passengers"), delivered))
    newcomers.write.mode("append").parquet(os.path.join(out_dir, "passengers"))
    parties = materialize(inventory.confirmed_parties(packed, table("passengers"), renewed))
    seat_map = seating.build_seat_map(spark, config.layout)
    seated = materialize(seating.assign_seats(parties, seat_map, config.layout, inventory.FLIGHT_DETAILS))

    outdated = materialize(repacked.select("flight_id"))
    built = batch.day_tables(renewed, parties, seated, seat_map)
    del built["seat_inventory"]
    for name, fresh in built.items():
        stored = by_day(name, fresh.schema)
        kept = stored.filter(F.col("travel_day").isin(days)).join(outdated, "flight_id", "left_anti")
        renewed_days = materialize(kept.unionByName(fresh.select(*stored.columns)))
        batch.replace_days(batch.gathered_by_day(name, renewed_days), os.path.join(out_dir, name))
    # The largest table follows from two others, so its days are written once and not copied before.
    rewritten = {name: by_day(name, df.schema).filter(F.col("travel_day").isin(days)) for name, df in built.items()}
    seats = inventory.build_seat_inventory(rewritten["flights"], seat_map, rewritten["seat_assignments"], keep=["travel_day"])
    batch.replace_days(seats, os.path.join(out_dir, "seat_inventory"))

    rejected = cleaning.rejected_bookings(clean)
    known = table("rejected_bookings").select("booking_seq")
    materialize(rejected.join(known, "booking_seq", "left_anti")).write.mode("append").parquet(os.path.join(out_dir, "rejected_bookings"))
    routed = packing.route_outcome(everyone).filter("route_status IS NOT NULL").withColumnRenamed("route_status", "outcome")
    batch.write_table(materialize(packing.unroutable_bookings(routed)), os.path.join(out_dir, "unroutable_bookings"))
    batch.in_day_order(delivered).write.mode("append").parquet(os.path.join(out_dir, "bookings"))
    return days


def seated_travellers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every sold seat of a stored run with the booking it belongs to and the identity on that booking."""
    table = lambda name: spark.read.parquet(os.path.join(out_dir, name))
    seats = table("seat_assignments").select("flight_id", "seat_number", "booking_seq")
    return (
        seats.join(table("flights").select("flight_id", "departure", "origin", "dest"), "flight_id")
        .join(table("bookings").select("booking_seq", *IDENTITY), "booking_seq")
        .select("flight_id", "departure", "origin", "dest", "seat_number", "booking_seq", *IDENTITY)
    )

"""Reservations, seat inventory and the check-in manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.operators.cleaning import IDENTITY, ROUTE_DAY
from aerobook.operators.packing import CONFIRMED

RESERVATION_COLUMNS = [
    "booking_seq", "passenger_id", "flight_id", "origin", "dest", "departure",
    "requested_class", "booking_time", "npass",
]
# What reservations and seating need of a confirmed party.
PARTY_COLUMNS = [*RESERVATION_COLUMNS, "party_size", "queue_pos"]
INVENTORY_COLUMNS = ["flight_id", "seat_number", "cabin", "passenger_id"]
# What the manifest tells of a seat's flight; every party carries it.
FLIGHT_DETAILS = ["departure", "origin", "dest"]
MANIFEST_COLUMNS = ["flight_id", "seat_number", "passenger_id", "departure", "origin", "dest", "checked_in"]


def confirmed_parties(placed: DataFrame, passengers: DataFrame, flights: DataFrame, by: Sequence[str] = IDENTITY) -> DataFrame:
    """Confirmed bookings with passenger, flight and queue details (wide form).

    ``passengers`` gives the passenger_id of every value of the columns ``by``.

    The identity join may meet a very frequent traveller. With ``passengers`` read
    from storage both sides are plain shuffles, and AQE's skew-join handling splits
    that key. The flight join key (route-day, leg) holds at most
    one aircraft load of parties.
    """
    conf = placed.filter(F.col("outcome") == CONFIRMED)
    with_pax = conf.join(passengers, list(by))
    return with_pax.join(
        flights.select(*ROUTE_DAY, "leg", "flight_id", "departure"), ROUTE_DAY + ["leg"]
    )


def build_reservations(parties: DataFrame) -> DataFrame:
    """One row per confirmed party, with the requested class and npass as booked."""
    return parties.select(*RESERVATION_COLUMNS)


def build_seat_inventory(flights: DataFrame, seat_map: DataFrame, assignments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every seat of every flight with its holder, 0 when vacant, and the columns of ``flights`` named in ``keep``.

    Flights and their sold seats are shuffled once, together, into ranges of
    flights, and gathered there into one row per flight. It is expanded to every
    seat against the broadcast seat map (fixed size). Flights are numbered by day,
    so each file of the result spans few travel days.
    """
    sold = assignments.select("flight_id", F.struct("seat_number", "passenger_id").alias("_seat"))
    listed = flights.select("flight_id", *keep).unionByName(sold, allowMissingColumns=True)
    per_flight = listed.repartitionByRange("flight_id").groupBy("flight_id").agg(
        F.map_from_entries(F.collect_list("_seat")).alias("_held"), *(F.max(c).alias(c) for c in keep)
    )
    grid = per_flight.crossJoin(F.broadcast(seat_map.select("seat_number", "cabin")))
    holder = F.try_element_at(F.col("_held"), F.col("seat_number"))
    return grid.select(
        "flight_id", "seat_number", "cabin", F.coalesce(holder, F.lit(0)).cast("bigint").alias("passenger_id"), *keep
    )


def build_manifest(seated: DataFrame) -> DataFrame:
    """Sold seats with their flight's departure and route, none checked in yet.

    Every seat assignment is exactly one inventory seat with a non-zero
    passenger, so the manifest is built from the assignments and never touches
    the vacant part of the inventory. They carry ``FLIGHT_DETAILS`` from their
    party, so no seat is shuffled to meet its flight.
    """
    return seated.select(*MANIFEST_COLUMNS[:-1], F.lit(0).alias("checked_in"))


def manifest_from_inventory(inventory: DataFrame, flights: DataFrame) -> DataFrame:
    """The manifest as the sold part of a stored inventory (used when only tables are at hand)."""
    return inventory.filter(F.col("passenger_id") != 0).join(
        flights.select("flight_id", "departure", "origin", "dest"), "flight_id"
    ).select(*MANIFEST_COLUMNS[:-1], F.lit(0).alias("checked_in"))


def _confirmed_sql() -> str:
    from aerobook.operators.cleaning import VALID_BOOKINGS_SQL
    from aerobook.operators.packing import PLACED_SQL
    from aerobook.operators.passengers import REGISTER_PASSENGERS_SQL
    from aerobook.operators.schedule import BUILD_FLIGHTS_SQL

    return f"""
WITH v AS ({VALID_BOOKINGS_SQL}), p AS ({PLACED_SQL}), f AS ({BUILD_FLIGHTS_SQL}), pax AS ({REGISTER_PASSENGERS_SQL})
SELECT p.booking_seq, pax.passenger_id, f.flight_id, f.travel_day, p.origin, p.dest, f.departure,
  v.requested_class, v.booking_time, v.npass, v.party_size, p.queue_pos
FROM p JOIN v ON v.booking_seq = p.booking_seq
JOIN pax ON pax.first_name = v.first_name AND pax.last_name = v.last_name AND pax.address = v.address
  AND pax.age = v.age
JOIN f ON f.travel_day = p.travel_day AND f.origin = p.origin AND f.dest = p.dest AND f.leg = p.leg
WHERE p.outcome = 'confirmed'
"""


# Reference SQL (DuckDB) over the pnr_rows view: confirmed parties with passenger and flight.
CONFIRMED_PARTIES_SQL = _confirmed_sql()
BUILD_RESERVATIONS_SQL = f"""
SELECT booking_seq, passenger_id, flight_id, origin, dest, departure, requested_class, booking_time, npass
FROM ({CONFIRMED_PARTIES_SQL})
"""

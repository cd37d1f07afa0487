"""What customers and staff are told after allocation: confirmations, boarding lists, seat usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOARDING_COLUMNS = [
    "travel_day", "flight_id", "departure", "origin", "dest", "seat_number", "first_name", "last_name", "checked_in",
]


def booking_confirmations(clean: DataFrame, placed: DataFrame, reservations: DataFrame, assignments: DataFrame) -> DataFrame:
    """One answer per booking row: flight, departure and seats, or the reason why it was turned down.

    ``moved`` counts the party's members seated outside the class they asked for.
    """
    seats = assignments.groupBy("booking_seq").agg(
        F.array_sort(F.collect_list(F.struct("member", "seat_number"))).alias("by_member"),
        F.count_if(F.col("cabin") != F.col("requested_class")).cast("int").alias("moved"),
    )
    return (
        clean.select("booking_seq", "file_name", "status")
        .join(placed.select("booking_seq", "outcome"), "booking_seq", "left")
        .join(reservations.select("booking_seq", "flight_id", "departure"), "booking_seq", "left")
        .join(seats, "booking_seq", "left")
        .select(
            "booking_seq", "file_name", F.coalesce("outcome", "status").alias("outcome"), "flight_id", "departure",
            F.col("by_member.seat_number").alias("seats"), "moved",
        )
    )


def boarding_lists(checked: DataFrame, passengers: DataFrame) -> DataFrame:
    """Every sold seat with the name of the person who booked it and whether they have checked in."""
    named = checked.join(passengers.select("passenger_id", "first_name", "last_name"), "passenger_id")
    return named.withColumn("travel_day", F.to_date("departure")).select(*BOARDING_COLUMNS)


def seat_map_usage(assignments: DataFrame, placed: DataFrame, seat_map: DataFrame) -> DataFrame:
    """Per seat of the plan: flights on which it was sold, went to a moved traveller, or to the flight's first one.

    A moved traveller sits in another cabin than the one asked for.
    """
    is_moved = F.col("cabin") != F.col("requested_class")
    sold = assignments.groupBy("seat_number").agg(F.count("*").alias("sold"), F.count_if(is_moved).alias("moved_in"))
    first = (
        assignments.filter(is_moved).join(placed.select("booking_seq", "queue_pos"), "booking_seq")
        .groupBy("flight_id").agg(F.min_by("seat_number", F.struct("queue_pos", "member")).alias("seat_number"))
        .groupBy("seat_number").agg(F.count("*").alias("first_moved_in"))
    )
    counts = ["sold", "moved_in", "first_moved_in"]
    return (
        seat_map.join(sold, "seat_number", "left").join(first, "seat_number", "left")
        .select("seat_number", "cabin", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
    )


SEAT = ["departure", "origin", "dest", "seat_number"]
HOLDER = ["first_name", "last_name", "address", "age"]


def manifest_with_holders(checked: DataFrame, passengers: DataFrame) -> DataFrame:
    """The manifest in terms that do not depend on a run: the seat by flight time and route, its holder by identity."""
    return checked.join(passengers, "passenger_id").select(*SEAT, *HOLDER, "checked_in")


def manifest_changes(earlier: DataFrame, later: DataFrame, holder: Sequence[str] = HOLDER) -> DataFrame:
    """Seats that differ between two manifests with holders, each with ``change`` and how it is in the later one.

    ``holder`` names the columns that tell passengers apart in both manifests.

    ``change`` is 'added', 'removed', 'passenger' (another holder) or 'check_in'
    (only the flag differs). Seats that are alike in both are left out.
    """
    state = [*holder, "checked_in"]
    before = earlier.select(*SEAT, F.struct(*state).alias("old"))
    after = later.select(*SEAT, F.struct(*state).alias("new"))
    same_holder = F.struct(*(f"old.{c}" for c in holder)) == F.struct(*(f"new.{c}" for c in holder))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same_holder, "passenger").otherwise("check_in")
    both = before.join(after, SEAT, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(*SEAT, change.alias("change"), "new.*")


def changes_with_holders(changes: DataFrame, passengers: DataFrame) -> DataFrame:
    """Changes found by passenger number, with the holder's identity in its place."""
    return changes.join(passengers, "passenger_id", "left").select(*SEAT, "change", *HOLDER, "checked_in")


def impossible_reservations(reservations: DataFrame, persons: DataFrame) -> DataFrame:
    """People with confirmed reservations on several flights that leave at the same moment.

    ``persons`` gives each passenger_id its person_id, so a person registered
    twice counts as one. Several reservations on a single flight are no conflict.
    """
    held = reservations.join(persons, "passenger_id").groupBy("person_id", "departure")
    return held.agg(
        F.sort_array(F.collect_set("flight_id")).alias("flight_ids"),
        F.count("*").alias("reservations"),
        F.sum(F.col("npass") + 1).cast("bigint").alias("seats"),
    ).filter(F.size("flight_ids") > 1)

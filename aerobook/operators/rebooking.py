"""A second chance for travellers whose flight was cancelled or never opened.

Both jobs hand out free seats first come first served, which is sequential per
route, but neither looks at a whole route row by row.

*Parties* turned away by packing: free seats only get fewer and travel days only
get later, so the first flight with room for a given party size never moves back,
and once a size finds no flight it never will again. The parties of one size that
find a seat are therefore the first of that size, at most as many as fit into all
free seats of the route. Only these go through the walk.

*Tickets* of cancelled flights take one seat each, so the walk has a closed form.
With the free seats of a route numbered in order of departure, the n-th ticket gets
seat ``n + max(first seat after departure - tickets before)`` over all cancelled
flights so far: a running sum and a running maximum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.operators.cleaning import ROUTE_DAY
from aerobook.operators.numbering import number_within, running_max_within, seq_block
from aerobook.operators.packing import CONFIRMED, LOW_DEMAND, NO_SLOT
from aerobook.sources.sinks import materialize

ROUTE = ["origin", "dest"]
REBOOKED = "booking_seq bigint, travel_day date, party_size int, flight_id bigint, departure timestamp_ntz"
#: Seats of a route are matched in ranges of this many.
SEAT_RANGE = 256


def free_seats(placed: DataFrame, flights: DataFrame, capacity: int) -> DataFrame:
    """Flights with seats that no confirmed party holds, and how many (``free``)."""
    used = placed.filter(F.col("outcome") == CONFIRMED).groupBy(*ROUTE_DAY, "leg").agg(F.sum("party_size").alias("used"))
    free = (F.lit(capacity) - F.coalesce("used", F.lit(0))).cast("int")
    return flights.join(used, [*ROUTE_DAY, "leg"], "left").withColumn("free", free).filter("free > 0")


def _offer_seats(frames):
    """Walk rows sorted by route, flights (by departure) before parties (by queue order)."""
    route, flights, following = None, [], {}
    for rows in frames:
        found = []
        for row in rows.itertuples(index=False):
            if (row.origin, row.dest) != route:
                route, flights, following = (row.origin, row.dest), [], {}
            if not row.is_party:
                flights.append([row.day, row.size, row.id, row.departure])
                continue
            at = following.get(row.size, 0)
            while at < len(flights) and (flights[at][0] < row.day or flights[at][1] < row.size):
                at += 1
            following[row.size] = at
            taken = [None, None]
            if at < len(flights):
                flights[at][1] -= row.size
                taken = flights[at][2:]
            found.append((row.id, row.travel_day, row.size, *taken))
        out = pd.DataFrame(found, columns=["booking_seq", "travel_day", "party_size", "flight_id", "departure"])
        yield out.astype({"flight_id": "Int64", "departure": "datetime64[ns]"})


def rebook_cancelled_parties(placed: DataFrame, flights: DataFrame, capacity: int = 300) -> DataFrame:
    """Every party that packing cancelled, with the next flight of its route that takes it whole (null: none).

    Parties are served by travel day, then queue position. Nobody already
    confirmed moves, and no flight is added or overfilled.
    """
    turned_away = placed.filter(F.col("outcome").isin(LOW_DEMAND, NO_SLOT)).select("booking_seq", "queue_pos", "party_size", *ROUTE_DAY)
    free = materialize(free_seats(placed, flights, capacity))
    room = free.groupBy(*ROUTE).agg(F.sum("free").alias("room"))
    ranked = materialize(
        number_within(
            turned_away.join(room, ROUTE, "left"), [*ROUTE, "party_size"], ["travel_day", "queue_pos"],
            [F.col("travel_day"), seq_block("queue_pos")], pos_name="size_rank",
        )
    )
    may_fit = F.coalesce(F.col("size_rank") * F.col("party_size") <= F.col("room"), F.lit(False))
    day = F.unix_date("travel_day").alias("day")
    offers = free.select(
        *ROUTE, F.lit(False).alias("is_party"), day, "travel_day", "departure", F.lit(0).cast("bigint").alias("pos"),
        F.col("free").alias("size"), F.col("flight_id").alias("id"),
    )
    wishes = ranked.filter(may_fit).select(
        *ROUTE, F.lit(True).alias("is_party"), day, "travel_day", F.lit(None).cast("timestamp_ntz").alias("departure"),
        F.col("queue_pos").cast("bigint").alias("pos"), F.col("party_size").alias("size"), F.col("booking_seq").alias("id"),
    )
    served = (
        offers.unionByName(wishes).repartition(*ROUTE)
        .sortWithinPartitions(*ROUTE, "is_party", "day", "departure", "pos")
        .mapInPandas(_offer_seats, REBOOKED)
    )
    hopeless = ranked.filter(~may_fit).select(
        "booking_seq", "travel_day", "party_size", F.lit(None).cast("bigint").alias("flight_id"), F.lit(None).cast("timestamp_ntz").alias("departure")
    )
    return served.unionByName(hopeless)


def _seat_ranges(first: str, seats: str):
    """The ranges of SEAT_RANGE seats that ``seats`` seats from ``first`` on lie in."""
    return F.explode(F.sequence(F.expr(f"{first} div {SEAT_RANGE}"), F.expr(f"({first} + {seats} - 1) div {SEAT_RANGE}"))).alias("part")


def rebook_cancelled_flights(timetable: DataFrame, tickets: DataFrame) -> DataFrame:
    """(flight_code, new_flight_code, tickets): where the ticket holders of cancelled timetable flights go.

    Exact repeats of a ticket count once. Cancelled flights are served by
    departure, then flight code; each ticket takes the first free seat of the same
    origin and dest that leaves no earlier. Those who find none, or whose flight
    has no departure, form the row without a new flight.
    """
    held = tickets.distinct().groupBy("flight_code").agg(F.count("*").alias("tickets"))
    flights = materialize(timetable.select("flight_code", *ROUTE, "departure", "total_seats", "status").join(held, "flight_code", "left").fillna(0, ["tickets"]))
    is_cancelled = F.coalesce(F.col("status") == "CANCELLED", F.lit(False))
    cancelled = flights.filter(is_cancelled & (F.col("tickets") > 0))
    seats = F.when(is_cancelled, 0).otherwise(F.greatest(F.col("total_seats") - F.col("tickets"), F.lit(0)))
    known = F.col("departure").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    line = flights.filter(known).select("flight_code", *ROUTE, "departure", "tickets", (~is_cancelled).alias("flies"), seats.cast("bigint").alias("free"))
    day = [F.to_date("departure")]
    # A cancelled flight comes before those that leave at the same moment, so the seats counted before it have all left.
    order = ["departure", "flies", "flight_code"]
    line = number_within(line.filter("NOT flies AND tickets > 0 OR free > 0"), ROUTE, order, day, "free", "place", "seats")
    line = materialize(line.withColumn("first_free", F.col("seats") - F.col("free")))
    waiting = number_within(line.filter("NOT flies"), ROUTE, order, day, "tickets", "turn", "served")
    waiting = waiting.withColumn("before", F.col("served") - F.col("tickets")).withColumn("lead", F.col("first_free") - F.col("before"))
    waiting = running_max_within(waiting, ROUTE, order, day, "lead", "most").withColumn("first_taken", F.col("before") + F.col("most"))
    taken = waiting.select("flight_code", *ROUTE, "first_taken", "tickets", _seat_ranges("first_taken", "tickets"))
    offered = line.filter("flies").select(F.col("flight_code").alias("new_flight_code"), *ROUTE, "first_free", "free", _seat_ranges("first_free", "free"))
    overlap = F.expr(
        f"least(first_taken + tickets, first_free + free, (part + 1) * {SEAT_RANGE}) - greatest(first_taken, first_free, part * {SEAT_RANGE})"
    )
    moved = materialize(
        taken.join(offered, [*ROUTE, "part"]).withColumn("both", overlap).filter("both > 0")
        .groupBy("flight_code", "new_flight_code").agg(F.sum("both").alias("tickets"))
    )
    placed = moved.groupBy("flight_code").agg(F.sum("tickets").alias("placed"))
    stranded = cancelled.join(placed, "flight_code", "left").select(
        "flight_code", F.lit(None).cast("string").alias("new_flight_code"), (F.col("tickets") - F.coalesce("placed", F.lit(0))).alias("tickets")
    )
    return moved.unionByName(stranded.filter("tickets > 0"))

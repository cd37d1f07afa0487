"""A seat of its own for every ticket of the export.

The n-th ticket to be moved takes the n-th seat that nobody keeps. That seat is
``n`` plus the kept seats below it, and a kept seat lies below it when fewer than
``n`` free seats do. Moved tickets and kept seats are therefore lined up by these
counts, and a running count of kept seats gives every new seat without a walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.operators.numbering import in_stretches, number_within, seq_block
from aerobook.sources.sinks import materialize

TICKET = ["flight_code", "ticket_no", "seat_no"]
#: Seats of a flight are counted in ranges of this many.
SEAT_RANGE = 4096
UNLIMITED = 2**31 - 1


def reseat_double_booked_tickets(tickets: DataFrame, timetable: DataFrame) -> DataFrame:
    """(flight_code, ticket_no, seat_no, new_seat_no), one row per ticket; ``new_seat_no`` is null once a flight is full.

    The smallest ticket_no sold an existing seat keeps it. The others, and those
    without a seat, take the lowest seats left in order of ticket_no, then seat_no.
    Flights without a known size have no upper limit.
    """
    size = F.coalesce("total_seats", F.lit(UNLIMITED)).alias("size")
    sold = materialize(tickets.select(*TICKET).distinct().join(timetable.select("flight_code", "total_seats"), "flight_code", "left").select(*TICKET, size))
    kept = sold.filter("seat_no BETWEEN 1 AND size").groupBy("flight_code", "seat_no").agg(F.min("ticket_no").alias("ticket_no"))
    kept = materialize(kept.select(*TICKET))
    moved = in_stretches(sold.join(kept, TICKET, "left_anti"), TICKET)
    moved = number_within(moved, ["flight_code"], ["ticket_no", "seat_no"], [F.col("stretch")], pos_name="turn")
    below = number_within(kept, ["flight_code"], ["seat_no"], [seq_block("seat_no", SEAT_RANGE)], pos_name="nth")
    line = moved.select(*TICKET, "size", "turn", F.lit(0).alias("keeps")).unionByName(
        below.select(*TICKET, F.lit(None).cast("int").alias("size"), (F.col("seat_no") - F.col("nth")).alias("turn"), F.lit(1).alias("keeps"))
    )
    # At equal counts the moved ticket comes first: its seat is the one right before the kept seat.
    order = ["turn", "keeps", "seat_no"]
    line = number_within(materialize(line), ["flight_code"], order, [seq_block("turn", SEAT_RANGE)], "keeps", "place", "kept_below")
    given = F.col("turn") + F.col("kept_below")
    seat = F.when(F.col("keeps") == 1, F.col("seat_no")).when(given <= F.col("size"), given).cast("int")
    return line.select(*TICKET, seat.alias("new_seat_no"))

"""Airport codes for the place names of the timetable and ticket exports.

The exports write a place as its code or as its name. Where a ticket and the
timetable name the same end of the same flight in the two ways, they show which
code a name stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.functions.text import strip_text

ENDS = ["origin", "dest"]


def is_code(place: str) -> Column:
    """Whether a place is written as three capital letters."""
    return F.col(place).rlike(r"\A[A-Z]{3}\z")


def place_codes(timetable: DataFrame, tickets: DataFrame) -> DataFrame:
    """(place, code) for every place name of either export; ``code`` is null where nothing shows it.

    A name's code is the one that most tickets show, repeats of a ticket counted
    once; ties go to the first code in code-point order.
    """
    # Counted per flight first, so that a flight with many tickets joins as a few rows.
    sold = tickets.distinct().groupBy("flight_code", *ENDS).agg(F.count("*").alias("tickets"))
    planned = timetable.select("flight_code", *[F.col(end).alias(f"planned_{end}") for end in ENDS])
    ways = F.explode(F.array(*[F.struct(F.col(a).alias("place"), F.col(b).alias("code")) for end in ENDS for a, b in ((end, f"planned_{end}"), (f"planned_{end}", end))]))
    shown = sold.join(planned, "flight_code").select("tickets", ways.alias("way")).select("tickets", "way.*")
    counts = shown.filter(is_code("code") & ~is_code("place")).groupBy("place", "code").agg(F.sum("tickets").alias("n"))
    best = counts.groupBy("place").agg(F.min(F.struct(-F.col("n"), "code"))["code"].alias("code"))
    written = [df.select(F.col(end).alias("place")) for df in (timetable, tickets) for end in ENDS]
    names = written[0].union(written[1]).union(written[2]).union(written[3]).distinct()
    return names.filter(~is_code("place") & (strip_text("place") != "")).join(best, "place", "left")


def with_airport_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """``flights`` with ``origin_code`` and ``dest_code``, null where a place has no code."""
    for end in ENDS:
        known = codes.select(F.col("place").alias(end), F.col("code").alias("_code"))
        flights = flights.join(known, end, "left").withColumn(f"{end}_code", F.when(is_code(end), F.col(end)).otherwise(F.col("_code"))).drop("_code")
    return flights


def under_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """``flights`` with each place replaced by its code, or left as written where it has none."""
    coded = with_airport_codes(flights, codes)
    return coded.withColumns({end: F.coalesce(f"{end}_code", end) for end in ENDS}).select(flights.columns)

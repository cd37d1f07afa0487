"""What a timetable needs on the ground: gates for its departures and aircraft for its carriers.

Both read a timetable whose places are airport codes (``places.under_codes``).
"""

from __future__ import annotations

import heapq
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.functions.text import strip_text
from aerobook.functions.timefmt import micros
from aerobook.operators.network import MINUTE, usable_timetable


def _gate_keeper(hold: int):
    """Hand out the lowest free gate to rows sorted by airport, stretch and departure."""

    def assign(frames):
        at, free, held, opened = None, [], deque(), 0
        for rows in frames:
            gates = []
            for airport, stretch, moment in zip(rows["airport"], rows["stretch"], rows["moment"]):
                if (airport, stretch) != at:
                    at, free, held, opened = (airport, stretch), [], deque(), 0
                while held and held[0][0] < moment - hold:
                    heapq.heappush(free, held.popleft()[1])
                if free:
                    gate = heapq.heappop(free)
                else:
                    gate = opened = opened + 1
                held.append((moment, gate))
                gates.append(gate)
            yield rows[["flight_code", "airport", "departure"]].assign(gate=gates)

    return assign


def assign_gates(timetable: DataFrame, hold_minutes: int = 45) -> DataFrame:
    """(flight_code, airport, departure, gate): a gate for every departure that is not cancelled.

    Flights of an airport take turns by departure, then flight_code. Each gets the
    lowest gate that no flight of the last ``hold_minutes`` (both ends included)
    uses. After a longer pause all gates are free again, so an airport is worked
    through in independent stretches between its pauses.
    """
    hold = hold_minutes * MINUTE
    departures = timetable.filter(F.col("departure").isNotNull() & F.coalesce(F.col("status") != "CANCELLED", F.lit(True))).select(
        "flight_code", F.col("origin").alias("airport"), "departure", micros("departure").alias("moment")
    )
    # Pauses are looked for among the distinct moments of an airport, however many flights share them.
    by_moment = Window.partitionBy("airport").orderBy("moment")
    paused = F.coalesce(F.col("moment") - F.lag("moment").over(by_moment) > hold, F.lit(False)).cast("int")
    stretches = departures.select("airport", "moment").distinct().withColumn("paused", paused)
    stretches = stretches.select("airport", "moment", F.sum("paused").over(by_moment).alias("stretch"))
    return (
        departures.join(stretches, ["airport", "moment"])
        .repartition("airport", "stretch")
        .sortWithinPartitions("airport", "stretch", "moment", "flight_code")
        .mapInPandas(_gate_keeper(hold), "flight_code string, airport string, departure timestamp_ntz, gate int")
    )


def aircraft_needed(timetable: DataFrame, turnaround_minutes: int = 60) -> DataFrame:
    """(carrier, airport, departures, aircraft): the fewest aircraft that must stand at each airport at the start.

    A carrier's aircraft move only by its own flights and can leave
    ``turnaround_minutes`` after they arrive. What an airport lacks is the largest
    lead of departures over arrivals that are ready again. Flights are first netted
    per minute, so the running sum covers the minutes of the timetable and not its flights.
    """
    flights = usable_timetable(timetable).filter("arrival >= departure").withColumn("carrier", strip_text("carrier"))
    leaves = F.struct(F.col("origin").alias("airport"), micros("departure").alias("moment"), F.lit(1).alias("departures"), F.lit(1).alias("taken"))
    ready = F.struct(
        F.col("dest").alias("airport"), (micros("arrival") + turnaround_minutes * MINUTE).alias("moment"), F.lit(0).alias("departures"), F.lit(-1).alias("taken")
    )
    moves = flights.select("carrier", F.explode(F.array(leaves, ready)).alias("move")).select("carrier", "move.*")
    netted = moves.groupBy("carrier", "airport", "moment").agg(F.sum("departures").alias("departures"), F.sum("taken").alias("taken"))
    so_far = Window.partitionBy("carrier", "airport").orderBy("moment")
    lacking = netted.withColumn("lacking", F.sum("taken").over(so_far))
    return (
        lacking.groupBy("carrier", "airport")
        .agg(F.sum("departures").alias("departures"), F.greatest(F.max("lacking"), F.lit(0)).cast("bigint").alias("aircraft"))
        .filter("departures > 0")
    )

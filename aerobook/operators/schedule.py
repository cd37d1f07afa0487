"""The flights table: a first flight for every date and served route, plus extra legs.

The grid of first flights is dates x ordered pairs of served airports. Both
sides are dimensions (calendar days, airport codes) measured before they are
broadcast; the grid itself is the table the schedule must contain, booked or
not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.config import AllocationConfig
from aerobook.operators.cleaning import ROUTE_DAY
from aerobook.operators.numbering import number_within
from aerobook.operators.packing import CONFIRMED, served_airports, travel_dates
from aerobook.sources.sinks import materialize

FLIGHT_COLUMNS = ["flight_id", "travel_day", "origin", "dest", "leg", "departure"]


def departure_time(config: AllocationConfig | None = None):
    """Departure of a leg: its travel day at hour ``first_departure_hour - leg``."""
    config = config or AllocationConfig()
    day = F.col("travel_day")
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.lit(config.first_departure_hour) - F.col("leg"),
        F.lit(0),
        F.lit(0),
    )


def flight_legs(valid: DataFrame, placed: DataFrame) -> DataFrame:
    """(travel_day, origin, dest, leg) of every flight, before numbering."""
    served = materialize(served_airports(valid))
    pairs = (
        served.select(F.col("airport_id").alias("origin"))
        .join(served.select(F.col("airport_id").alias("dest")), F.col("origin") != F.col("dest"))
    )
    base = materialize(travel_dates(valid)).crossJoin(materialize(pairs)).withColumn("leg", F.lit(0))
    extra = (
        placed.filter((F.col("outcome") == CONFIRMED) & (F.col("leg") > 0))
        .select(*ROUTE_DAY, "leg")
        .distinct()
    )
    return base.unionByName(extra)


def build_flights(valid: DataFrame, placed: DataFrame, config: AllocationConfig | None = None) -> DataFrame:
    """Flights numbered 1, 2, ... by travel day, origin, dest and leg, with departure times."""
    legs = flight_legs(valid, placed)
    numbered = number_within(
        legs,
        [],
        ["travel_day", "origin", "dest", "leg"],
        [F.col("travel_day")],
        pos_name="flight_id",
    )
    return numbered.select(
        "flight_id", *ROUTE_DAY, F.col("leg").cast("int").alias("leg"), departure_time(config).alias("departure")
    )


def _flights_sql() -> str:
    from aerobook.operators.cleaning import VALID_BOOKINGS_SQL
    from aerobook.operators.packing import PLACED_SQL

    return f"""
WITH v AS ({VALID_BOOKINGS_SQL}),
p AS ({PLACED_SQL}),
served AS (SELECT DISTINCT origin AS a FROM v),
days AS (SELECT DISTINCT travel_day FROM v),
legs AS (
  SELECT d.travel_day, o.a AS origin, t.a AS dest, 0 AS leg FROM days d, served o, served t WHERE o.a <> t.a
  UNION
  SELECT DISTINCT travel_day, origin, dest, leg FROM p WHERE outcome = 'confirmed' AND leg > 0
)
SELECT row_number() OVER (ORDER BY travel_day, origin, dest, leg) AS flight_id, travel_day, origin, dest,
  CAST(leg AS INTEGER) AS leg, CAST(travel_day AS TIMESTAMP) + to_hours(23 - leg) AS departure
FROM legs
"""


# Reference SQL (DuckDB) over the pnr_rows view.
BUILD_FLIGHTS_SQL = _flights_sql()

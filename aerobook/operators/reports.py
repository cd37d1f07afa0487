"""Reports over flights, the manifest, seat assignments and the packing result.

Vacant seats are derived as layout capacity minus sold seats per flight and
cabin. That equals counting passenger-0 rows of the seat inventory, but never
expands the inventory (300 rows per flight) just to count it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.config import SeatLayout
from aerobook.operators.packing import CONFIRMED, LOW_DEMAND, NO_SLOT

ROUTE = ["origin", "dest"]


def _days(days: Iterable) -> list[dt.date]:
    return [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days]


def flight_schedule(flights: DataFrame, a: str, b: str, days: Iterable) -> DataFrame:
    """Flights in either direction between a and b on the given set of days."""
    ends = [a, b]
    return flights.filter(
        F.col("origin").isin(ends) & F.col("dest").isin(ends) & F.col("travel_day").isin(_days(days))
    ).select("origin", "dest", "departure")


def _departing_between(manifest: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Manifest rows departing on start .. start + days - 1, as a half-open timestamp range."""
    lo = dt.datetime.combine(start, dt.time())
    hi = lo + dt.timedelta(days=days)
    return manifest.filter(
        (F.col("departure") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col("departure") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
    )


def top_routes(manifest: DataFrame, start, days: int = 7, k: int = 3) -> DataFrame:
    """The k directed routes with most seats sold on flights departing in the window."""
    start = _days([start])[0]
    counts = _departing_between(manifest, start, days).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("seats_sold"))
    top = counts.orderBy(F.desc("seats_sold"), "origin", "dest").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("seats_sold"), "origin", "dest"))
    return top.select(rank.cast("int").alias("rank"), "origin", "dest", "seats_sold")


def sold_by_flight_cabin(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("flight_id", "cabin").agg(F.count(F.lit(1)).alias("sold"))


def vacant_seats_by_cabin(flights: DataFrame, assignments: DataFrame, layout: SeatLayout | None = None) -> DataFrame:
    """Vacant seats per flight and cabin; full cabins have no row.

    Sales are gathered per flight into a small cabin -> sold map, so only one
    row per flight is shuffled; the cabins are expanded after the join.
    """
    layout = layout or SeatLayout()
    caps = flights.sparkSession.createDataFrame(
        list(layout.capacities().items()), "cabin string, seats int"
    )
    sold = sold_by_flight_cabin(assignments).groupBy("flight_id").agg(
        F.map_from_entries(F.collect_list(F.struct("cabin", "sold"))).alias("_sold")
    )
    per_flight = flights.select("flight_id").join(sold, "flight_id", "left")
    grid = per_flight.crossJoin(F.broadcast(caps))
    taken = F.coalesce(F.try_element_at(F.col("_sold"), F.col("cabin")), F.lit(0))
    out = grid.select("flight_id", "cabin", (F.col("seats") - taken).cast("bigint").alias("vacant"))
    return out.filter(F.col("vacant") > 0)


def remaining_seats(flights: DataFrame, assignments: DataFrame, layout: SeatLayout | None = None) -> DataFrame:
    """Every flight with at least one vacant seat and how many it has."""
    layout = layout or SeatLayout()
    sold = assignments.groupBy("flight_id").agg(F.count(F.lit(1)).alias("sold"))
    out = flights.join(sold, "flight_id", "left").select(
        "flight_id", "origin", "dest", "departure",
        (F.lit(layout.capacity) - F.coalesce("sold", F.lit(0))).cast("bigint").alias("remaining_seats"),
    )
    return out.filter(F.col("remaining_seats") > 0)


def next_available_flight(flights: DataFrame, assignments: DataFrame, origin: str, dest: str,
                          layout: SeatLayout | None = None) -> DataFrame:
    """Earliest flight on origin -> dest with a vacant seat (ties: smaller flight_id); 0 or 1 row."""
    route = flights.filter((F.col("origin") == origin) & (F.col("dest") == dest))
    sold_on_route = assignments.join(route.select("flight_id"), "flight_id", "left_semi")
    rem = remaining_seats(route, sold_on_route, layout)
    return rem.orderBy("departure", "flight_id").limit(1)


def occupancy_between(manifest: DataFrame, a: str, b: str, capacity: int = 300) -> DataFrame:
    """Percentage of seats filled per direction between a and b, over flights with sold seats."""
    ends = [a, b]
    sub = manifest.filter(F.col("origin").isin(ends) & F.col("dest").isin(ends))
    return route_occupancy(sub, capacity).select("origin", "dest", "pct_full")


def route_occupancy(manifest: DataFrame, capacity: int = 300) -> DataFrame:
    """Occupancy of every directed route with sold seats.

    Seats are first counted per flight (partial aggregation keeps the shuffle
    at one row per flight), then flights are counted per route.
    """
    per_flight = manifest.groupBy(*ROUTE, "flight_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_flight.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("n").cast("bigint").alias("seats_sold")
    )
    return agg.withColumn(
        "pct_full", F.lit(100.0) * F.col("seats_sold") / (F.lit(capacity) * F.col("flights"))
    )


def seats_sold_by_route(manifest: DataFrame) -> DataFrame:
    occ = route_occupancy(manifest)
    return occ.select("origin", "dest", "seats_sold", "flights")


def weekly_top_routes(manifest: DataFrame, k: int = 3) -> DataFrame:
    """Per Monday-starting week of departure, the k routes with most seats sold."""
    week = F.date_trunc("week", F.to_date("departure")).cast("date")
    counts = manifest.groupBy(week.alias("week_start"), *ROUTE).agg(F.count(F.lit(1)).alias("seats_sold"))
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(F.desc("seats_sold"), "origin", "dest")
    )
    return counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select(
        "week_start", "rank", "origin", "dest", "seats_sold"
    )


def seats_sold_by_cabin(assignments: DataFrame, flights: DataFrame) -> DataFrame:
    """Seated travellers per route and cabin, and how many asked for another class."""
    per_flight = assignments.groupBy("flight_id", "cabin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("requested_class") != F.col("cabin"), 1)).alias("moved"),
    )
    joined = per_flight.join(flights.select("flight_id", *ROUTE), "flight_id")
    return joined.groupBy(*ROUTE, "cabin").agg(
        F.sum("n").cast("bigint").alias("seats_sold"), F.sum("moved").cast("bigint").alias("moved_in")
    )


def cabin_moves(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("requested_class", "cabin").agg(F.count(F.lit(1)).alias("travellers"))


def _sold_per_flight(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("flight_id").agg(F.count(F.lit(1)).alias("seats_sold"))


def load_factor_by_flight(flights: DataFrame, manifest: DataFrame, capacity: int = 300) -> DataFrame:
    out = flights.join(_sold_per_flight(manifest), "flight_id", "left").select(
        "flight_id", "origin", "dest", "departure",
        F.coalesce("seats_sold", F.lit(0)).cast("bigint").alias("seats_sold"),
    )
    return out.withColumn("load_factor", F.col("seats_sold") / F.lit(float(capacity)))


def daily_seats_by_origin(flights: DataFrame, manifest: DataFrame) -> DataFrame:
    per = flights.join(_sold_per_flight(manifest), "flight_id", "left")
    return per.groupBy("travel_day", "origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("seats_sold"), F.lit(0)).cast("bigint").alias("seats_sold"),
    )


def departure_hour_profile(flights: DataFrame, manifest: DataFrame) -> DataFrame:
    per = flights.join(_sold_per_flight(manifest), "flight_id", "left")
    return per.groupBy(F.hour("departure").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("seats_sold"), F.lit(0)).cast("bigint").alias("seats_sold"),
    )


def frequent_flyers(parties: DataFrame, passengers: DataFrame, k: int = 20) -> DataFrame:
    """The k passengers with most confirmed reservations (ties: more seats, smaller id)."""
    per = parties.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("reservations"), F.sum("party_size").cast("bigint").alias("seats")
    )
    order = [F.desc("reservations"), F.desc("seats"), F.asc("passenger_id")]
    top = per.orderBy(*order).limit(k)
    named = top.join(passengers.select("passenger_id", "first_name", "last_name"), "passenger_id")
    rank = F.row_number().over(Window.orderBy(*order))
    return named.select(
        rank.cast("int").alias("rank"), "passenger_id", "first_name", "last_name", "reservations", "seats"
    )


def party_size_outcomes(placed: DataFrame) -> DataFrame:
    q = placed.filter(F.col("queue_pos").isNotNull())
    return q.groupBy("party_size").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("outcome") == CONFIRMED, 1)).alias("confirmed"),
        F.count(F.when(F.col("outcome") == LOW_DEMAND, 1)).alias("low_demand"),
        F.count(F.when(F.col("outcome") == NO_SLOT, 1)).alias("no_slot"),
    )


def cancelled_demand_by_route(placed: DataFrame) -> DataFrame:
    q = placed.filter(F.col("queue_pos").isNotNull())
    agg = q.groupBy(*ROUTE).agg(
        F.coalesce(F.sum(F.when(F.col("outcome") == CONFIRMED, F.col("party_size"))), F.lit(0))
        .cast("bigint").alias("carried"),
        F.coalesce(F.sum(F.when(F.col("outcome").isin(LOW_DEMAND, NO_SLOT), F.col("party_size"))), F.lit(0))
        .cast("bigint").alias("turned_away"),
    )
    return agg.withColumn(
        "share_turned_away", F.col("turned_away") / (F.col("carried") + F.col("turned_away")).cast("double")
    )


def booking_time_profile(valid: DataFrame) -> DataFrame:
    hour = F.split(F.col("booking_time"), ":").getItem(0).cast("int")
    return valid.groupBy(hour.alias("hour"), "requested_class").agg(F.count(F.lit(1)).alias("bookings"))


def unlisted_airports(valid: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by valid bookings that the airport list lacks, with use counts by role."""
    uses = valid.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("u")
    ).select("u.*")
    counts = uses.groupBy(F.col("code").alias("airport_code")).agg(
        F.sum("o").cast("bigint").alias("as_origin"), F.sum("d").cast("bigint").alias("as_dest")
    )
    return counts.join(airports.select(F.col("airport_id").alias("airport_code")), "airport_code", "left_anti")


def rejection_summary(clean: DataFrame) -> DataFrame:
    """Rejected booking rows per workbook file and status (clean rows carry file_name)."""
    return (
        clean.filter(F.col("status") != "valid")
        .groupBy("file_name", "status")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def resubmitted_bookings(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Booking rows repeating an earlier row's ten values, linked to the first occurrence.

    Groups are found by aggregation (partial counts per task, so a row repeated
    very often never gathers in one task); only rows of repeated groups are
    joined back.
    """
    groups = raw.groupBy(*fields).agg(
        F.min("booking_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") > 1)
    joined = raw.join(groups, fields)  # assembled fields are never null
    return joined.filter(F.col("booking_seq") > F.col("first_seq")).select(
        "booking_seq", "first_seq", "copies"
    )


def booking_field_width_violations(raw: DataFrame) -> DataFrame:
    """Assembled values breaking declared widths: codes exactly 3, names <= 100, address <= 200."""
    checks = [
        ("first_name", lambda n: n > 100),
        ("last_name", lambda n: n > 100),
        ("address", lambda n: n > 200),
        ("origin", lambda n: n != 3),
        ("dest", lambda n: n != 3),
    ]
    items = []
    for name, bad in checks:
        n = F.char_length(F.col(name))
        items.append(F.when(bad(n), F.struct(F.lit(name).alias("field"), n.cast("int").alias("value_length"))))
    return raw.select(
        "booking_seq", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v")
    ).select("booking_seq", "v.field", "v.value_length")


def _clean_sql(valid_only: bool) -> str:
    from aerobook.operators.cleaning import CLEAN_BOOKINGS_WITH_FILE_SQL, VALID_BOOKINGS_SQL

    return VALID_BOOKINGS_SQL if valid_only else CLEAN_BOOKINGS_WITH_FILE_SQL


def _raw_sql() -> str:
    from aerobook.sources.workbook import RAW_BOOKINGS_SQL

    return RAW_BOOKINGS_SQL


# Reference SQL (DuckDB) over the input-table views.
BOOKING_TIME_PROFILE_SQL = f"""
SELECT CAST(split_part(booking_time, ':', 1) AS INTEGER) AS hour, requested_class, count(*) AS bookings
FROM ({_clean_sql(True)}) GROUP BY ALL
"""
REJECTION_SUMMARY_SQL = f"""
SELECT file_name, status, count(*) AS bookings FROM ({_clean_sql(False)})
WHERE status <> 'valid' GROUP BY ALL
"""
RESUBMITTED_BOOKINGS_SQL = f"""
WITH r AS ({_raw_sql()}),
g AS (
  SELECT *, min(booking_seq) OVER w AS first_seq, count(*) OVER w AS copies FROM r
  WINDOW w AS (PARTITION BY first_name, last_name, address, age, origin, dest, travel_date,
                            requested_class, booking_time, npass)
)
SELECT booking_seq, first_seq, copies FROM g WHERE booking_seq > first_seq
"""
BOOKING_FIELD_WIDTH_VIOLATIONS_SQL = f"""
WITH r AS ({_raw_sql()})
SELECT booking_seq, field, value_length FROM (
  SELECT booking_seq, 'first_name' AS field, length(first_name) AS value_length FROM r WHERE length(first_name) > 100
  UNION ALL SELECT booking_seq, 'last_name', length(last_name) FROM r WHERE length(last_name) > 100
  UNION ALL SELECT booking_seq, 'address', length(address) FROM r WHERE length(address) > 200
  UNION ALL SELECT booking_seq, 'origin', length(origin) FROM r WHERE length(origin) <> 3
  UNION ALL SELECT booking_seq, 'dest', length(dest) FROM r WHERE length(dest) <> 3
)
"""
UNLISTED_AIRPORTS_SQL = f"""
WITH v AS ({_clean_sql(True)}),
al AS (SELECT DISTINCT trim(line, {__import__('aerobook.sources.workbook', fromlist=['_WS'])._WS}) AS airport_id
       FROM airport_lines),
u AS (SELECT origin AS code, 1 AS o, 0 AS d FROM v UNION ALL SELECT dest, 0, 1 FROM v)
SELECT code AS airport_code, sum(o) AS as_origin, sum(d) AS as_dest FROM u
WHERE code NOT IN (SELECT airport_id FROM al) GROUP BY code
"""


def _sold_sql() -> str:
    from aerobook.operators.inventory import CONFIRMED_PARTIES_SQL
    from aerobook.operators.packing import PLACED_SQL
    from aerobook.operators.schedule import BUILD_FLIGHTS_SQL

    # Sold seats of a flight are the travellers of its confirmed parties.
    return f"""
c AS ({CONFIRMED_PARTIES_SQL}),
fl AS ({BUILD_FLIGHTS_SQL}),
sold AS (SELECT flight_id, sum(party_size) AS seats FROM c GROUP BY flight_id),
busy AS (SELECT origin, dest FROM ({PLACED_SQL}) WHERE queue_pos IS NOT NULL GROUP BY ALL
         ORDER BY sum(party_size) DESC, origin, dest LIMIT 1),
first_days AS (SELECT DISTINCT travel_day FROM fl ORDER BY travel_day LIMIT 2)
"""


_S = _sold_sql()
SEATS_SOLD_BY_ROUTE_SQL = f"""
WITH {_S} SELECT origin, dest, sum(party_size) AS seats_sold, count(DISTINCT flight_id) AS flights FROM c GROUP BY ALL
"""
ROUTE_OCCUPANCY_SQL = f"""
WITH {_S} SELECT origin, dest, count(DISTINCT flight_id) AS flights, sum(party_size) AS seats_sold,
  100.0 * sum(party_size) / (300 * count(DISTINCT flight_id)) AS pct_full FROM c GROUP BY ALL
"""
LOAD_FACTOR_BY_FLIGHT_SQL = f"""
WITH {_S} SELECT fl.flight_id, origin, dest, departure, coalesce(seats, 0) AS seats_sold,
  coalesce(seats, 0) / 300.0 AS load_factor FROM fl LEFT JOIN sold USING (flight_id)
"""
DAILY_SEATS_BY_ORIGIN_SQL = f"""
WITH {_S} SELECT travel_day, origin, count(*) AS flights, coalesce(sum(seats), 0) AS seats_sold
FROM fl LEFT JOIN sold USING (flight_id) GROUP BY ALL
"""
DEPARTURE_HOUR_PROFILE_SQL = f"""
WITH {_S} SELECT CAST(hour(departure) AS INTEGER) AS hour, count(*) AS flights, coalesce(sum(seats), 0) AS seats_sold
FROM fl LEFT JOIN sold USING (flight_id) GROUP BY ALL
"""
REMAINING_SEATS_SQL = f"""
WITH {_S} SELECT fl.flight_id, origin, dest, departure, 300 - coalesce(seats, 0) AS remaining_seats
FROM fl LEFT JOIN sold USING (flight_id) WHERE coalesce(seats, 0) < 300
"""
TOP_ROUTES_SQL = f"""
WITH {_S}, w AS (SELECT origin, dest, sum(party_size) AS seats_sold FROM c
  WHERE departure >= (SELECT CAST(min(travel_day) AS TIMESTAMP) FROM fl)
    AND departure < (SELECT CAST(min(travel_day) AS TIMESTAMP) + INTERVAL 7 DAY FROM fl) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY seats_sold DESC, origin, dest) AS INTEGER) AS rank, origin, dest, seats_sold
FROM w ORDER BY seats_sold DESC, origin, dest LIMIT 3
"""
WEEKLY_TOP_ROUTES_SQL = f"""
WITH {_S}, w AS (SELECT CAST(date_trunc('week', departure) AS DATE) AS week_start, origin, dest,
  sum(party_size) AS seats_sold FROM c GROUP BY ALL)
SELECT * FROM (SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY seats_sold DESC, origin, dest)
  AS INTEGER) AS rank, origin, dest, seats_sold FROM w) WHERE rank <= 3
"""
FREQUENT_FLYERS_SQL = f"""
WITH {_S}, r AS (SELECT passenger_id, count(*) AS reservations, sum(party_size) AS seats FROM c GROUP BY ALL),
pax AS ({__import__('aerobook.operators.passengers', fromlist=['x']).REGISTER_PASSENGERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY reservations DESC, seats DESC, passenger_id) AS INTEGER) AS rank,
  passenger_id, first_name, last_name, reservations, seats
FROM r JOIN pax USING (passenger_id) ORDER BY reservations DESC, seats DESC, passenger_id LIMIT 20
"""
FLIGHT_SCHEDULE_SQL = f"""
WITH {_S}, ends AS (SELECT origin AS code FROM busy UNION SELECT dest FROM busy)
SELECT origin, dest, departure FROM fl
WHERE origin IN (SELECT code FROM ends) AND dest IN (SELECT code FROM ends)
  AND travel_day IN (SELECT travel_day FROM first_days)
"""
NEXT_AVAILABLE_FLIGHT_SQL = f"""
WITH {_S} SELECT fl.flight_id, fl.origin, fl.dest, departure, 300 - coalesce(seats, 0) AS remaining_seats
FROM fl JOIN busy ON fl.origin = busy.origin AND fl.dest = busy.dest LEFT JOIN sold USING (flight_id)
WHERE coalesce(seats, 0) < 300 ORDER BY departure, flight_id LIMIT 1
"""
OCCUPANCY_BETWEEN_SQL = f"""
WITH {_S}, ends AS (SELECT origin AS code FROM busy UNION SELECT dest FROM busy)
SELECT origin, dest, 100.0 * sum(party_size) / (300 * count(DISTINCT flight_id)) AS pct_full FROM c
WHERE origin IN (SELECT code FROM ends) AND dest IN (SELECT code FROM ends) GROUP BY ALL
"""
PARTY_SIZE_OUTCOMES_SQL = f"""
SELECT party_size, count(*) AS bookings, count(*) FILTER (WHERE outcome = 'confirmed') AS confirmed,
  count(*) FILTER (WHERE outcome = 'low_demand') AS low_demand, count(*) FILTER (WHERE outcome = 'no_slot') AS no_slot
FROM ({__import__('aerobook.operators.packing', fromlist=['x']).PLACED_SQL}) WHERE queue_pos IS NOT NULL GROUP BY ALL
"""
CANCELLED_DEMAND_BY_ROUTE_SQL = f"""
SELECT origin, dest, coalesce(sum(party_size) FILTER (WHERE outcome = 'confirmed'), 0) AS carried,
  coalesce(sum(party_size) FILTER (WHERE outcome IN ('low_demand', 'no_slot')), 0) AS turned_away,
  turned_away / (carried + turned_away) AS share_turned_away
FROM ({__import__('aerobook.operators.packing', fromlist=['x']).PLACED_SQL}) WHERE queue_pos IS NOT NULL GROUP BY ALL
"""

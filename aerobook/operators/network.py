"""Route-network questions: connections, earliest arrivals and hop counts.

The iterative ones advance a frontier one flight at a time. Every round joins
a table of at most one row per airport (or airport pair) against the flights,
and its result is materialised before the next round so lineage stays short.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.timefmt import micros
from aerobook.sources.sinks import materialize

MINUTE = 60_000_000


def usable_timetable(tt: DataFrame) -> DataFrame:
    return tt.filter(
        F.col("departure").isNotNull() & F.col("arrival").isNotNull() & (F.col("status") != "CANCELLED")
    )


def timetable_connections(tt: DataFrame, min_minutes: int = 60, max_minutes: int = 360) -> DataFrame:
    """Two-flight connections with a layover of 1 to 6 hours at the shared airport.

    Flights meet on (airport, hour bucket): each arrival is offered to the
    buckets its layover window covers, which keeps the join to plausible pairs
    even at hub airports.
    """
    hour = 60 * MINUTE
    f = usable_timetable(tt).select(
        "flight_code", "origin", "dest", micros("departure").alias("dep"), micros("arrival").alias("arr")
    )
    lo, hi = min_minutes * MINUTE, max_minutes * MINUTE
    first = f.select(
        F.col("flight_code").alias("first_flight"), F.col("origin").alias("o1"),
        F.col("dest").alias("via"), "arr",
        F.explode(
            F.sequence(F.floor((F.col("arr") + lo) / hour), F.floor((F.col("arr") + hi) / hour))
        ).alias("bucket"),
    )
    second = f.select(
        F.col("flight_code").alias("second_flight"), F.col("origin").alias("via"),
        F.col("dest").alias("d2"), "dep", F.floor(F.col("dep") / hour).alias("bucket"),
    )
    gap = F.col("dep") - F.col("arr")
    joined = first.join(second, ["via", "bucket"]).filter(
        (gap >= lo) & (gap <= hi) & (F.col("o1") != F.col("d2"))
    )
    return joined.select(
        "first_flight", "second_flight", "via", (gap / MINUTE).cast("bigint").alias("layover_minutes")
    )


def earliest_arrival_paths(tt: DataFrame, origin: str, start, connection_minutes: int = 60) -> DataFrame:
    """Earliest arrival at every airport reachable from ``origin`` leaving at or after ``start``.

    Round k keeps, per airport, the earliest arrival using at most k flights;
    an airport's ``legs`` is the first round that reached its final earliest
    arrival. Rounds stop when no arrival improves.
    """
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    spark = tt.sparkSession
    flights = usable_timetable(tt).filter(F.col("arrival") >= F.col("departure")).select(
        "origin", "dest", micros("departure").alias("dep"), micros("arrival").alias("arr")
    )
    flights = materialize(flights)
    conn = connection_minutes * MINUTE
    t0 = spark.range(1).select(micros(f"TIMESTAMP_NTZ'{start.isoformat(sep=' ')}'").alias("t0")).first()["t0"]
    best = spark.createDataFrame([(origin, t0 - conn, 0)], "airport string, ea long, legs int")
    for k in itertools.count(1):
        reached = flights.join(best.withColumnRenamed("airport", "origin"), "origin").filter(
            F.col("dep") >= F.col("ea") + F.lit(conn)
        )
        step = reached.groupBy(F.col("dest").alias("airport")).agg(F.min("arr").alias("new_ea"))
        merged = best.join(step, "airport", "full_outer").select(
            "airport",
            F.least(F.coalesce("ea", "new_ea"), F.coalesce("new_ea", "ea")).alias("ea"),
            F.when(F.col("ea").isNull() | (F.col("new_ea") < F.col("ea")), F.lit(k))
            .otherwise(F.col("legs")).cast("int").alias("legs"),
        )
        merged = materialize(merged)
        improved = merged.join(best, ["airport", "ea"], "left_anti").count()
        best = merged
        if improved == 0:
            break
    out = best.filter(F.col("airport") != origin)
    arrival = F.expr("timestampadd(MICROSECOND, ea, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return out.select("airport", arrival.alias("earliest_arrival"), "legs")


def route_network_hops(reservations: DataFrame) -> DataFrame:
    """Fewest flights between every ordered pair of airports over routes that carried passengers."""
    edges = materialize(reservations.select("origin", "dest").distinct())
    paths = edges.filter(F.col("origin") != F.col("dest")).select(
        F.col("origin").alias("from_airport"), F.col("dest").alias("to_airport"), F.lit(1).alias("hops")
    )
    frontier = paths = materialize(paths)
    for k in itertools.count(2):
        nxt = frontier.join(
            edges.withColumnRenamed("origin", "to_airport"), "to_airport"
        ).select("from_airport", F.col("dest").alias("to_airport"), F.lit(k).alias("hops"))
        nxt = nxt.filter(F.col("from_airport") != F.col("to_airport")).distinct()
        nxt = materialize(nxt.join(paths, ["from_airport", "to_airport"], "left_anti"))
        if nxt.isEmpty():
            return paths
        paths = paths.unionByName(nxt)
        frontier = nxt


def _timetable_sql() -> str:
    from aerobook.sources.exports import LOAD_TIMETABLE_SQL

    return LOAD_TIMETABLE_SQL


# Reference SQL (DuckDB) over the timetable view.
TIMETABLE_CONNECTIONS_SQL = f"""
WITH t AS (SELECT * FROM ({_timetable_sql()})
           WHERE departure IS NOT NULL AND arrival IS NOT NULL AND status <> 'CANCELLED')
SELECT a.flight_code AS first_flight, b.flight_code AS second_flight, a.dest AS via,
  date_diff('minute', a.arrival, b.departure) AS layover_minutes
FROM t a JOIN t b ON a.dest = b.origin AND a.origin <> b.dest
WHERE date_diff('minute', a.arrival, b.departure) BETWEEN 60 AND 360
"""

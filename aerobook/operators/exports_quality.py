"""Consistency checks and reports over the timetable, profile and ticket exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.timefmt import micros


def timetable_anomalies(tt: DataFrame) -> DataFrame:
    dep, arr, dur = F.col("departure"), F.col("arrival"), F.col("duration_hours")
    gap = micros("arrival") - micros("departure")
    issues = F.array(
        F.when(dep.isNull() | arr.isNull(), F.lit("missing_time")),
        F.when(arr < dep, F.lit("arrival_before_departure")),
        F.when(
            dep.isNotNull() & arr.isNotNull() & (arr >= dep) & dur.isNotNull()
            & (gap != dur.cast("bigint") * F.lit(3_600_000_000)),
            F.lit("duration_mismatch"),
        ),
    )
    return tt.select("flight_code", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def timetable_slot_conflicts(tt: DataFrame) -> DataFrame:
    grouped = tt.filter(F.col("departure").isNotNull()).groupBy("departure", "origin", "dest").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("flight_code")).alias("flight_codes")
    )
    return grouped.filter(F.col("n") >= 2).drop("n")


def profile_key_conflicts(profiles_text: DataFrame) -> DataFrame:
    """Passenger codes in two or more profile rows: rows, and distinct rows over all columns.

    Distinct rows are counted by first collapsing identical rows (an aggregate
    with partial counts), so a code repeated very often never gathers in one task.
    """
    cols = profiles_text.columns
    exact = profiles_text.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per = exact.groupBy("passenger_code").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per.filter(F.col("rows") >= 2)


def duplicate_profile_identities(profiles_text: DataFrame) -> DataFrame:
    codes = profiles_text.select("name", "address", "age", "passenger_code").distinct()
    grouped = codes.groupBy("name", "address", "age").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("passenger_code")).alias("passenger_codes")
    )
    return grouped.filter(F.col("n") >= 2).drop("n")


def double_booked_ticket_seats(tickets: DataFrame) -> DataFrame:
    held = tickets.filter(F.col("seat_no").isNotNull()).select("flight_code", "seat_no", "ticket_no").distinct()
    grouped = held.groupBy("flight_code", "seat_no").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("ticket_no")).alias("tickets")
    )
    return grouped.filter(F.col("n") >= 2).drop("n")


def ticket_orphans(tickets_text: DataFrame, timetable_text: DataFrame, profiles_text: DataFrame) -> DataFrame:
    per = tickets_text.groupBy("flight_code", "ticket_no").agg(F.count(F.lit(1)).alias("rows"))
    flights = timetable_text.select("flight_code").distinct()
    holders = profiles_text.select(F.col("passenger_code").alias("ticket_no")).distinct()
    no_flight = per.join(flights, "flight_code", "left_anti").withColumn("issue", F.lit("unknown_flight"))
    no_holder = per.join(holders, "ticket_no", "left_anti").withColumn("issue", F.lit("unknown_holder"))
    return no_flight.unionByName(no_holder).select("flight_code", "ticket_no", "issue", "rows")


def profile_unknown_flights(profiles_text: DataFrame, timetable_text: DataFrame) -> DataFrame:
    per = profiles_text.groupBy("flight_code").agg(F.count(F.lit(1)).alias("profiles"))
    return per.join(timetable_text.select("flight_code"), "flight_code", "left_anti")


def flight_service_counts(tickets: DataFrame) -> DataFrame:
    t = tickets.distinct()
    return t.groupBy("flight_code").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("meal"), 1)).alias("meals"),
        F.coalesce(F.sum("luggage_count"), F.lit(0)).cast("bigint").alias("bags"),
    )


def ticket_sales_vs_capacity(tickets: DataFrame, timetable: DataFrame) -> DataFrame:
    sold = tickets.distinct().groupBy("flight_code").agg(F.count(F.lit(1)).alias("tickets_sold"))
    joined = sold.join(timetable.select("flight_code", "total_seats"), "flight_code")
    return joined.select(
        "flight_code", "tickets_sold", "total_seats",
        (F.col("tickets_sold") > F.col("total_seats")).alias("oversold"),
    )


def gate_conflicts(tickets: DataFrame, window_minutes: int = 45) -> DataFrame:
    """Flight pairs whose tickets share gate and origin with departures at most 45 minutes apart.

    Rows meet on (gate, origin, time bucket): each row is offered to its own
    bucket and the next one, so the join is a bounded range join, never all
    pairs of a gate.
    """
    width = window_minutes * 60_000_000
    slots = (
        tickets.filter(F.col("gate").isNotNull() & F.col("departure").isNotNull())
        .select("flight_code", "gate", "origin", micros("departure").alias("t"))
        .distinct()
        .withColumn("b", F.floor(F.col("t") / F.lit(width)))
    )
    a = slots.select(F.col("flight_code").alias("flight_a"), "gate", "origin", F.col("t").alias("ta"), "b")
    # Times at most one bucket width apart lie in the same or a neighbouring bucket.
    b = slots.select(
        F.col("flight_code").alias("flight_b"), "gate", "origin", F.col("t").alias("tb"),
        F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("b"),
    )
    pairs = a.join(b, ["gate", "origin", "b"]).filter(
        (F.col("flight_a") < F.col("flight_b")) & (F.abs(F.col("ta") - F.col("tb")) <= F.lit(width))
    )
    return pairs.select("flight_a", "flight_b", "gate").distinct()


def ticket_timetable_mismatch(tickets: DataFrame, timetable: DataFrame) -> DataFrame:
    t = tickets.distinct().filter(F.col("departure").isNotNull())
    tt = timetable.filter(F.col("departure").isNotNull()).select(
        "flight_code", F.col("departure").alias("timetable_departure")
    )
    joined = t.join(tt, "flight_code").filter(F.col("departure") != F.col("timetable_departure"))
    minutes = ((micros("departure") - micros("timetable_departure")) / F.lit(60_000_000)).cast("bigint")
    return joined.select(
        "flight_code", "ticket_no", "seat_no", F.col("departure").alias("ticket_departure"),
        "timetable_departure", minutes.alias("minutes_off"),
    )


def passenger_itineraries(tickets: DataFrame, profiles: DataFrame, timetable: DataFrame) -> DataFrame:
    t = tickets.distinct()
    p = profiles.distinct().select(F.col("passenger_code").alias("ticket_no"), "name")
    tt = timetable.select("flight_code", "carrier", "departure", "arrival")
    return (
        t.select("ticket_no", "flight_code", "seat_no", "category")
        .join(p, "ticket_no")
        .join(tt, "flight_code")
        .select("ticket_no", "name", "flight_code", "carrier", "departure", "arrival", "seat_no", "category")
    )


def carrier_status_share(timetable_text: DataFrame) -> DataFrame:
    from aerobook.functions.text import strip_text

    status = F.upper(F.col("status"))
    per = timetable_text.groupBy(strip_text("carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(status == "CANCELLED", 1)).alias("cancelled"),
        F.count(F.when(status == "DELAYED", 1)).alias("delayed"),
    )
    return per.withColumn("share_cancelled", F.col("cancelled") / F.col("flights").cast("double"))


def timetable_airport_traffic(tt: DataFrame) -> DataFrame:
    moves = tt.select(
        F.explode(
            F.array(
                F.when(F.col("departure").isNotNull(), F.struct(
                    F.col("origin").alias("airport"), F.to_date("departure").alias("day"),
                    F.lit(1).alias("d"), F.lit(0).alias("a"))),
                F.when(F.col("arrival").isNotNull(), F.struct(
                    F.col("dest").alias("airport"), F.to_date("arrival").alias("day"),
                    F.lit(0).alias("d"), F.lit(1).alias("a"))),
            )
        ).alias("m")
    ).filter(F.col("m").isNotNull()).select("m.*")
    return moves.groupBy("airport", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )


def _loaded(name: str) -> str:
    from aerobook.sources import exports

    return "(" + {"timetable": exports.LOAD_TIMETABLE_SQL, "profiles": exports.LOAD_PROFILES_SQL,
                  "tickets": exports.LOAD_TICKETS_SQL}[name] + ")"


# Reference SQL (DuckDB) over the timetable, profiles and tickets views.
TIMETABLE_ANOMALIES_SQL = f"""
WITH t AS {_loaded('timetable')}
SELECT flight_code, 'missing_time' AS issue FROM t WHERE departure IS NULL OR arrival IS NULL
UNION ALL SELECT flight_code, 'arrival_before_departure' FROM t WHERE arrival < departure
UNION ALL SELECT flight_code, 'duration_mismatch' FROM t
  WHERE arrival >= departure AND duration_hours IS NOT NULL
    AND date_diff('minute', departure, arrival) <> duration_hours * 60
"""
TIMETABLE_SLOT_CONFLICTS_SQL = f"""
SELECT departure, origin, dest, list_sort(list(flight_code)) AS flight_codes
FROM {_loaded('timetable')} WHERE departure IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""
PROFILE_KEY_CONFLICTS_SQL = """
SELECT passenger_code, count(*) AS rows,
  count(DISTINCT (flight_code, passenger_code, name, address, phone, email, gender, nationality, age,
                  luggage_count)) AS distinct_rows
FROM profiles GROUP BY passenger_code HAVING count(*) >= 2
"""
DUPLICATE_PROFILE_IDENTITIES_SQL = """
SELECT name, address, age, list_sort(list(DISTINCT passenger_code)) AS passenger_codes
FROM profiles GROUP BY ALL HAVING count(DISTINCT passenger_code) >= 2
"""
DOUBLE_BOOKED_TICKET_SEATS_SQL = f"""
SELECT flight_code, seat_no, list_sort(list(DISTINCT ticket_no)) AS tickets
FROM {_loaded('tickets')} WHERE seat_no IS NOT NULL GROUP BY ALL HAVING count(DISTINCT ticket_no) >= 2
"""
TICKET_ORPHANS_SQL = """
SELECT flight_code, ticket_no, 'unknown_flight' AS issue, count(*) AS rows FROM tickets
WHERE flight_code NOT IN (SELECT flight_code FROM timetable) GROUP BY ALL
UNION ALL
SELECT flight_code, ticket_no, 'unknown_holder', count(*) FROM tickets
WHERE ticket_no NOT IN (SELECT passenger_code FROM profiles) GROUP BY ALL
"""
PROFILE_UNKNOWN_FLIGHTS_SQL = """
SELECT flight_code, count(*) AS profiles FROM profiles
WHERE flight_code NOT IN (SELECT flight_code FROM timetable) GROUP BY ALL
"""
FLIGHT_SERVICE_COUNTS_SQL = f"""
SELECT flight_code, count(*) AS tickets, count(*) FILTER (WHERE meal) AS meals,
  coalesce(sum(luggage_count), 0) AS bags
FROM (SELECT DISTINCT * FROM {_loaded('tickets')}) GROUP BY ALL
"""
TICKET_SALES_VS_CAPACITY_SQL = f"""
WITH s AS (SELECT flight_code, count(*) AS tickets_sold FROM (SELECT DISTINCT * FROM {_loaded('tickets')})
           GROUP BY ALL)
SELECT s.flight_code, tickets_sold, t.total_seats, tickets_sold > t.total_seats AS oversold
FROM s JOIN {_loaded('timetable')} t USING (flight_code)
"""
GATE_CONFLICTS_SQL = f"""
WITH t AS (SELECT DISTINCT flight_code, gate, origin, departure FROM {_loaded('tickets')}
           WHERE gate IS NOT NULL AND departure IS NOT NULL)
SELECT DISTINCT a.flight_code AS flight_a, b.flight_code AS flight_b, a.gate
FROM t a JOIN t b ON a.gate = b.gate AND a.origin = b.origin AND a.flight_code < b.flight_code
 AND abs(date_diff('minute', a.departure, b.departure)) <= 45
"""
TICKET_TIMETABLE_MISMATCH_SQL = f"""
SELECT k.flight_code, k.ticket_no, k.seat_no, k.departure AS ticket_departure,
  t.departure AS timetable_departure, date_diff('minute', t.departure, k.departure) AS minutes_off
FROM (SELECT DISTINCT * FROM {_loaded('tickets')}) k JOIN {_loaded('timetable')} t USING (flight_code)
WHERE k.departure IS NOT NULL AND t.departure IS NOT NULL AND k.departure <> t.departure
"""
PASSENGER_ITINERARIES_SQL = f"""
SELECT k.ticket_no, p.name, k.flight_code, t.carrier, t.departure, t.arrival, k.seat_no, k.category
FROM (SELECT DISTINCT * FROM {_loaded('tickets')}) k
JOIN (SELECT DISTINCT * FROM {_loaded('profiles')}) p ON p.passenger_code = k.ticket_no
JOIN {_loaded('timetable')} t ON t.flight_code = k.flight_code
"""
CARRIER_STATUS_SHARE_SQL = f"""
SELECT trim(carrier, {__import__('aerobook.sources.workbook', fromlist=['_WS'])._WS}) AS carrier,
  count(*) AS flights,
  count(*) FILTER (WHERE upper(status) = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE upper(status) = 'DELAYED') AS delayed,
  count(*) FILTER (WHERE upper(status) = 'CANCELLED') / count(*) AS share_cancelled
FROM timetable GROUP BY 1
"""
TIMETABLE_AIRPORT_TRAFFIC_SQL = f"""
WITH t AS {_loaded('timetable')},
m AS (SELECT origin AS airport, CAST(departure AS DATE) AS day, 1 AS d, 0 AS a FROM t WHERE departure IS NOT NULL
      UNION ALL SELECT dest, CAST(arrival AS DATE), 0, 1 FROM t WHERE arrival IS NOT NULL)
SELECT airport, day, sum(d) AS departures, sum(a) AS arrivals FROM m GROUP BY ALL
"""
